"""Allow or block URLs by pattern rules, using an inverted index to avoid a cross join.

Each rule is indexed by its literal token that occurs in the fewest URLs. A URL's tokens look up
its candidate rules, and only those regular expressions are evaluated. The rules are joined as a
DataFrame, so a list of millions never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
)

from cardrisk.llm.corpus import ascii_lower, checkpoint
from cardrisk.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[0-9A-Za-z]+"
# A rule's token is literal if it cannot be part of a longer URL token: it is neither adjacent to
# a wildcard nor at the end of the rule.
_LITERAL_TOKEN_PATTERN = "(?<![0-9A-Za-z*])[0-9A-Za-z]++(?=[^*])"
# Added to every URL's tokens. Rules without a literal token are indexed under it.
_MATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path extends from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a
    prefix of the URL's. ``*`` matches any text within the host or within the path. The longest
    rule takes precedence; ties prefer block rules, then the lexicographically greater rule. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    A null rule path is treated as empty, and rules without a host or a valid verdict are ignored.
    Each page row produces one output row, including duplicates and rows with a null id. Extra
    columns are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("address", concat("host", "path"))
    addresses = checkpoint(parsed_urls.select("address").distinct())
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    best_matches = checkpoint(
        find_candidate_rules(addresses, rules)
        .filter(regexp_like("address", col("regex")))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
        .select("address", "winner.rule", "winner.verdict")
    )
    return lookup(
        parsed_urls, best_matches, "address", "left", row_id="page_id"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` (host and path) to the rules indexed under any of its tokens."""
    url_tokens = addresses.select(
        "address", explode(_extract_tokens("address", _TOKEN_PATTERN)).alias("token")
    )
    rule_tokens = _compile_rules(rules).withColumn(
        "token", explode(_extract_tokens("rule", _LITERAL_TOKEN_PATTERN))
    )
    vocabulary = checkpoint(rule_tokens.select("token").distinct())
    token_counts = checkpoint(
        lookup(url_tokens, vocabulary, "token", row_id="address")
        .groupBy("token")
        .count()
    )
    rarest_first = struct(coalesce("count", lit(0)), -length("token"), "token")
    rule_index = checkpoint(
        lookup(rule_tokens, token_counts, "token", "left", row_id="rule")
        .groupBy("rule", "verdict", "regex")
        .agg(min_by("token", rarest_first).alias("token"))
    )
    return lookup(url_tokens, rule_index, "token", row_id="address")


def _extract_tokens(col_name: str, pattern: str) -> Column:
    tokens = regexp_extract_all(col_name, lit(pattern), 0)
    return array_union(tokens, array(lit(_MATCH_ALL_TOKEN)))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's text, verdict and regex for matching a URL's host and path."""

    def glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
        return replace(escaped, lit("*"), lit(wildcard_regex))

    host = ascii_lower(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        glob_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        glob_to_regex(path, ".*"),
    )
    return rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("rule"), "verdict", regex.alias("regex")
    )
