import random
from collections import Counter
from fnmatch import fnmatchcase

from cardrisk.llm.plans import URL_RULES
from cardrisk.llm.url_filter import (
    find_candidate_rules,
    classify_urls,
    create_rule_table,
)
from tests.llm.support import collect_by_id, with_clashing_columns

# All URLs in these tests are synthetic.


def pages(spark, urls):
    rows = [url if isinstance(url, tuple) else (n, url) for n, url in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id long, url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://a.org/net/es/": ("a.org", "/net/es/", None, "allow"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://a.net/es/"
        + "y/" * 200_000: ("a.net", "/es/" + "y/" * 200_000, "net/es/", "block"),
    }
    pages_df = with_clashing_columns(pages(spark, expected)).selectExpr(
        "*", "1 AS host", "2 AS rule"
    )
    actual = collect_by_id(
        classify_urls(pages_df, create_rule_table(spark, URL_RULES)), "page_id"
    )
    assert [tuple(actual[n])[1:] for n in range(len(expected))] == list(
        expected.values()
    )


def test_indexed_rule_lookup_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def join_random_segments(choices, separator):
        return separator.join(rng.choices(choices, k=rng.randint(1, 3)))

    literals = ["a", "b", "ab", "c-d"]
    patterns = [*literals, "*", "a*", "*b"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_segments(patterns, "."),
            "/" + join_random_segments([*patterns, ""], "/"),
        )
        for _ in range(80)
    ]
    urls = [
        (join_random_segments(literals, "."), "/" + join_random_segments(literals, "/"))
        for _ in range(200)
    ] + [("a", "/b")] * 100
    pages_df = pages(spark, [f"http://{host}{path}" for host, path in urls])
    actual = collect_by_id(
        classify_urls(pages_df, create_rule_table(spark, rules), default="block"),
        "page_id",
    )
    for n, (host, path) in enumerate(urls):
        matching_rules = [
            (len(h + p), verdict, h + p)
            for verdict, h, p in rules
            if fnmatchcase(f".{host}", f"*.{h}") and fnmatchcase(path, f"{p}*")
        ]
        assert (actual[n].verdict, actual[n].rule) == max(
            matching_rules, default=(0, "block", None)
        )[1:]


def test_rule_is_candidate_only_for_urls_with_its_rarest_token(spark):
    addresses = [(f"shop{n}.example.com/en/",) for n in range(20)] + [
        ("example.com/ads/1",)
    ]
    rules_df = create_rule_table(spark, [("block", "example.com", "/ads/")])
    candidates = find_candidate_rules(
        spark.createDataFrame(addresses, ["address"]), rules_df
    ).collect()
    assert [(row.address, row.token) for row in candidates] == [
        ("example.com/ads/1", "ads")
    ]


def test_handles_duplicate_rows_incomplete_rules_and_empty_inputs(spark):
    incomplete_rules = [("block", "a.org", None), ("allow", "a.org", "")]
    incomplete_rules += [("block", None, "/"), (None, "org", "")]
    pages_df = pages(
        spark, [(1, "x://a.org"), (1, "x://a.org"), (None, "x://a.organ/")]
    )
    rules_df = spark.createDataFrame(
        incomplete_rules * 2, "verdict string, host string, path string"
    )
    actual = Counter(
        (row.page_id, row.verdict)
        for row in classify_urls(pages_df, rules_df).collect()
    )
    assert actual == {(1, "block"): 2, (None, "allow"): 1}
    assert [
        row.rule
        for row in classify_urls(pages_df, create_rule_table(spark, [])).collect()
    ] == [None] * 3
    assert classify_urls(pages(spark, []), rules_df).collect() == []
