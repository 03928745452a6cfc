"""Data skew detection: find hot groups that are too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrain.functions.sql import array_of, named
from tradegrain.operators.joins import broadcast_or_materialize, coalesce_if_small
from tradegrain.sources.scratch import materialize
from tradegrain.sources.tables import create_local_df, collect_summary

# A group is hot when it would fill a shuffle partition by itself. That row threshold is clamped to these bounds.
MIN_HOT_GROUP_ROWS = 50_000
ALWAYS_HOT_GROUP_ROWS = 1_000_000

# Spark config key that overrides the computed threshold with a fixed row count.
HOT_GROUP_ROWS_CONF = "spark.tradegrain.hotGroupRows"

# Maximum number of large groups collected to the driver. Above this, they are materialized to a table instead.
FETCHED_GROUPS = 10_000

# Expected sample count for the smallest hot group. Groups above half this count are treated as hot.
_TARGET_SAMPLE_HITS = 50


@dataclass(frozen=True)
class HotGroups:
    """Join-ready lookup of the `_hot_hash` of each group (by `keys`) with roughly `min_rows` rows or more."""

    keys: tuple[str, ...]
    hashes: DataFrame
    min_rows: float

    def members(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            self.hashes, F.expr(f"{key_hash(self.keys)} = _hot_hash"), "left_semi"
        )

    def mark(self, rows: DataFrame, flag: str) -> DataFrame:
        """Add a boolean column, named by `flag`, indicating whether each row belongs to a hot group."""
        joined_df = rows.join(
            self.hashes, F.expr(f"{key_hash(self.keys)} = _hot_hash"), "left"
        )
        return joined_df.withColumn(flag, F.expr("_hot_hash IS NOT NULL")).drop(
            "_hot_hash"
        )


def key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_groups(
    rows: DataFrame, *key_sets: Sequence[str], min_rows: float | None = None
) -> list[HotGroups | None]:
    """Return the hot groups for each key set, or None if it has none. `min_rows` overrides the default threshold.

    Group sizes are estimated in one pass from a small sample of key hashes. The estimate only affects
    how a group is processed, so misclassifying a borderline group cannot change query results.
    """
    spark = rows.sparkSession
    min_rows = min_rows or int(spark.conf.get(HOT_GROUP_ROWS_CONF, "0"))
    min_group_size = min_rows or MIN_HOT_GROUP_ROWS
    fraction = min(_TARGET_SAMPLE_HITS / min_group_size, 1.0)
    # The constant key adds one extra group whose count is the total sample size.
    hashes_expr = array_of([*map(key_hash, key_sets), "0L"])
    keys_df = coalesce_if_small(
        rows.selectExpr(*sorted({key for key_set in key_sets for key in key_set}))
    )
    sample_df = keys_df.sample(fraction, seed=0).selectExpr(
        f"posexplode({hashes_expr}) AS (key_set, _hot_hash)"
    )
    candidates_df = (
        sample_df.groupBy("key_set", "_hot_hash")
        .count()
        .filter(f"count > {fraction * min_group_size / 2}")
    )
    group_counts = collect_summary(
        candidates_df.orderBy("key_set").limit(FETCHED_GROUPS + 1)
    )
    is_fully_collected = len(group_counts) <= FETCHED_GROUPS
    if not is_fully_collected:
        candidates_df = materialize(candidates_df)
        group_counts = collect_summary(
            candidates_df.groupBy("key_set").agg(*named(count="max(count)"))
        )
    if not min_rows:
        partition_rows = (
            max((group["count"] for group in group_counts), default=0)
            / fraction
            / get_shuffle_partitions(rows)
        )
        min_rows = min(max(partition_rows, MIN_HOT_GROUP_ROWS), ALWAYS_HOT_GROUP_ROWS)
    min_hits = fraction * min_rows / 2

    def build_hot_groups(key_set_index: int, keys: Sequence[str]) -> HotGroups | None:
        if not any(
            group["key_set"] == key_set_index and group["count"] > min_hits
            for group in group_counts
        ):
            return None
        groups_df = (
            create_local_df(spark, group_counts, candidates_df.schema)
            if is_fully_collected
            else candidates_df
        )
        hot_hashes_df = groups_df.filter(
            f"key_set = {key_set_index} AND count > {min_hits}"
        ).select("_hot_hash")
        return HotGroups(tuple(keys), broadcast_or_materialize(hot_hashes_df), min_rows)

    return [
        build_hot_groups(key_set_index, keys)
        for key_set_index, keys in enumerate(key_sets)
    ]
