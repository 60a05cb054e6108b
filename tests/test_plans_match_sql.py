"""Tests that every plan with an exact result matches its DuckDB reference query.

Each plan runs on sample tables, empty tables, and edge-case tables with large-data settings.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from cardrisk.errors import MissingInputError
from cardrisk.plans.catalog import all_plans
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

PLANS = all_plans()


def get_reference_sql(name):
    sql_module = f"{PLANS[name].__module__}_sql"
    return find_spec(sql_module) and getattr(
        import_module(sql_module), name.upper(), None
    )


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Compare each selected plan with its reference SQL and return the futures by plan name.

    The comparisons run concurrently because a single one leaves most cores idle.
    """
    data_dir = request.getfixturevalue(f"{tables}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    plan_names = [case["name"] for case in cases if case["tables"] == tables]

    def compare(name):
        assert_matches_sql(
            PLANS[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    with settings(
        spark, LARGE_DATA_SETTINGS if tables == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in plan_names}


@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_sql(comparisons, tables, name):
    if (tables, name) == ("empty", "expand_transactions"):
        with pytest.raises(MissingInputError, match="no transactions"):
            comparisons[name].result()
    else:
        comparisons[name].result()
