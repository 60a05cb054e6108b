"""Deterministic sampling of a source file, independent of read order and partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, xxhash64

# Bernoulli sampling oversamples by this factor, then trims to the requested size.
_OVERSAMPLING_FACTOR = 1.2
_HISTOGRAM_BITS = 12


@dataclass(frozen=True)
class SamplingConfig:
    """Sample size and sampling method for a trial load.

    ``estimated_lines`` defaults to the size of the full public data set. For a smaller file, pass
    its actual line count, or the sample will be proportionally smaller.
    """

    size: int = 200_000
    method: str = "bernoulli"
    seed: int = 42
    estimated_lines: int = 24_386_900

    def apply(self, lines: DataFrame) -> DataFrame:
        if self.method == "head":
            return sample_head(lines, self.size)
        if self.method == "bernoulli":
            return sample_bernoulli(lines, self.size, self.seed, self.estimated_lines)
        raise ValueError(f"unknown sampling method {self.method!r}")


def sample_head(lines: DataFrame, size: int = SamplingConfig.size) -> DataFrame:
    """Return the ``size`` lines with the lowest ``row_no``."""
    return _smallest_n_by_key(lines, col("row_no"), size)


def sample_bernoulli(
    lines: DataFrame, size: int, seed: int, estimated_lines: int
) -> DataFrame:
    """Sample at most ``size`` lines by hashing the seed with each line's ``row_no``.

    Falls back to the first lines if the sample is empty, which can happen for a tiny file.
    """
    fraction = min(1.0, _OVERSAMPLING_FACTOR * size / estimated_lines)
    row_hash = xxhash64(lit(seed).cast("bigint"), "row_no")
    sampled_df = (
        lines
        if fraction == 1
        else lines.filter(row_hash < int(fraction * 2**64) - 2**63)
    )
    return (
        sample_head(lines, size)
        if sampled_df.isEmpty()
        else _smallest_n_by_key(sampled_df, row_hash, size)
    )


def _smallest_n_by_key(df: DataFrame, key: Column, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest values of a unique integer key.

    Sorting with a limit would shuffle ``n`` rows from every task into a single partition. Instead,
    successively finer histograms of a few thousand bins locate the n-th key, so the result is a
    plain filter.
    """
    if n <= 0:
        return df.limit(0)
    key_stats = (F.min(key), F.max(key), count("*"))
    low, high, row_count = df.agg(*key_stats).first()
    if row_count <= n:
        return df
    while n < row_count < high - low + 1:
        bin_index = shiftright(key, max((high - low).bit_length() - _HISTOGRAM_BITS, 0))
        bins = (
            df.filter(key.between(low, high))
            .groupBy(bin_index)
            .agg(*key_stats)
            .collect()
        )
        for _, low, high, row_count in sorted(bins):
            if n <= row_count:
                break
            n -= row_count
    return df.filter(key <= (high if n == row_count else low + n - 1))
