"""Look up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardrisk.plans import (
    dashboard,
    exposure,
    ingest,
    investigation,
    layout,
    loads,
    models,
    patterns,
    profiles,
    quality,
    reports,
    streams,
    workflow,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(ingest, loads, quality, workflow, streams, layout),
    *(reports, dashboard, investigation, patterns, exposure, profiles, models),
)


def all_plans() -> dict[str, Plan]:
    """Return every public function of the plan modules, keyed by name, in pipeline order."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
