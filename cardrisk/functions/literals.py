"""Literals that are too large to pass to Spark one element at a time."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable[float], sql_type: str) -> Column:
    """Build a numeric array literal, sent in one JVM call. ``lit`` makes several calls per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{sql_type}>")
