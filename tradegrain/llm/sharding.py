"""Weighted rendezvous hashing: each key is assigned to its highest-scoring shard.

A score depends only on the key and the shard's index and weight. Adding a shard therefore moves rows only into that
shard, and setting a weight to 0 reassigns only that shard's rows. Implemented entirely with column expressions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrain.errors import ConfigError
from tradegrain.functions.sql import array_of, double
from tradegrain.llm.draws import exponential
from tradegrain.operators.ordering import add_row_numbers
from tradegrain.sources.scratch import materialize


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard for a key. Shard i receives `weights[i] / sum(weights)` of all keys; null is a valid key.

    Keys are hashed as strings, so widening an integer column does not change assignments.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ConfigError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        return F.struct(
            (weight / exponential(seed, key.cast("string"), shard)).alias("bid"),
            shard.alias("shard"),
        )

    # Iterate over a constant array. One expression per shard exceeds the JVM method size limit at a few hundred shards.
    return F.array_max(
        F.transform(F.expr(array_of(map(double, weights))), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, the zero-based row number within each shard, ordered by key.

    Rows with equal or null keys share a shard and get consecutive slots in input order. Slots are computed with
    range partitioning, which can also split a single hot key. Existing `shard` and `slot` columns are replaced,
    and all other columns pass through unchanged. Empty input produces an empty result.
    """
    shard = rendezvous_shard(F.col(key), weights, seed)
    payload = F.struct(*(df[f"`{name}`"] for name in df.drop("shard", "slot").columns))
    sharded = df.select(payload, shard, key, F.monotonically_increasing_id()).toDF(
        "row", "shard", "key", "read_as"
    )
    numbered = add_row_numbers(
        materialize(sharded), ["shard", "key", "read_as"], "place"
    )
    # Safe to broadcast: at most one row per shard.
    shard_offsets = F.broadcast(
        numbered.groupBy("shard").agg(F.min("place").alias("first_place"))
    )
    return numbered.join(shard_offsets, "shard").selectExpr(
        "row.*", "shard", "place - first_place AS slot"
    )


def write_shards(
    df: DataFrame,
    folder: str,
    weights: Sequence[float],
    key: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write Parquet partitioned by `shard` to a new folder. Large shards are split across multiple tasks."""
    sharded = df.withColumn("shard", rendezvous_shard(F.col(key), weights, seed))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
