"""Deterministic sampling. Values depend only on the seed and the row, so reruns and task retries are reproducible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 12) + 0.5) / float(
        2**52
    )


def exponential(seed: int, *key_cols: Column | str) -> Column:
    """Return a positive value from the exponential distribution with mean 1."""
    return -F.log(uniform(seed, *key_cols))


def bounded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` rows, or all if there are fewer. The prefilter keeps about twice that many in total, not per task."""
    rand_col = uniform(seed, *df.columns)
    return (
        df.filter(rand_col < (2 * size + 50) / max(df.count(), 1))
        .orderBy(rand_col)
        .limit(size)
    )
