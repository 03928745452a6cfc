"""Helpers that prepare the smaller side of a join: broadcasting, materialization and Bloom filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrain.sources.scratch import materialize

BROADCAST_BYTES = 8 * 2**20

# Bloom filter size in 64-bit words. The false positive rate is about 1 in 16 at ten million keys.
_BLOOM_WORDS = 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the total file size for a scan, or a very large value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame is known to be small enough to broadcast."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a table to one partition if it is known to be small, so Spark can group it without a shuffle."""
    return table.coalesce(1) if is_broadcastable(table) else table


def broadcast_or_materialize(
    df: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Broadcast `df` if it is small. If given, `bounded_by` is measured instead and must have at least as many rows.

    Otherwise materialize `df`. Spark then knows its actual size and can split the skewed
    partitions of a shuffle join against it, which it cannot do against the output of an aggregation.
    """
    return (
        F.broadcast(df)
        if is_broadcastable(df if bounded_by is None else bounded_by)
        else materialize(df)
    )


def materialize_distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys for semi and anti joins. See `broadcast_or_materialize` for the rationale."""
    return materialize(rows.selectExpr(*keys).distinct())


def filter_by_keys(large_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large table to the materialized keys in `keys_df` without shuffling the whole table.

    Small key sets are broadcast. Larger ones are used to build a fixed-size Bloom filter, and only the rows that
    pass it take part in the exact join.
    """
    keys = keys_df.columns
    if is_broadcastable(keys_df):
        return large_df.join(F.broadcast(keys_df), keys, "left_semi")
    candidates, _ = split_by_bloom_filter(
        large_df, keys, select_key_hashes(keys_df, keys)
    )
    return candidates.join(keys_df, keys, "left_semi")


def left_join_sparse(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a large table to a sparse, materialized lookup table. Most unmatched rows skip the shuffle."""
    candidates, unmatched = split_by_bloom_filter(
        large_df, keys, select_key_hashes(lookup_df, keys)
    )
    return candidates.join(lookup_df, list(keys), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def select_key_hashes(
    rows: DataFrame, keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select each row's `key_hash`, which is much cheaper to shuffle than its keys."""
    return rows.select(F.xxhash64(*keys).alias("key_hash"), *map(F.expr, extra_columns))


def find_duplicate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the key hashes that occur more than once. These include the hash of every duplicate key."""
    return materialize(
        select_key_hashes(rows, keys)
        .groupBy("key_hash")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter, without shuffling them.

    `hashes` comes from `select_key_hashes`. Rows with equal keys are always in the same output. A saturated
    filter only adds false positives to the first.
    """

    def word_and_mask_exprs(key_hash: str) -> tuple[str, str]:
        mask = " | ".join(
            f"(1L << int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
        )
        return f"pmod({key_hash} >> 18, {_BLOOM_WORDS})", mask

    word_index, mask = word_and_mask_exprs("key_hash")
    bloom = F.broadcast(
        hashes.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
    )
    word_index, mask = word_and_mask_exprs(f"xxhash64({', '.join(keys)})")
    might_contain = F.expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0")
    return rows.join(bloom, might_contain, "left_semi"), rows.join(
        bloom, might_contain, "left_anti"
    )
