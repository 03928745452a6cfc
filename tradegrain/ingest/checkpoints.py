"""Checkpoints that track the last ingested block of each pool."""

from pyspark.sql import DataFrame, SparkSession

from tradegrain.functions.sql import named
from tradegrain.operators.joins import coalesce_if_small
from tradegrain.schemas import POOL_CHECKPOINTS_SCHEMA
from tradegrain.sources.published import PublishedTable
from tradegrain.sources.tables import create_local_df


def highest_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Return the maximum `last_block` for each lowercased `pool_address`."""
    normalized = coalesce_if_small(checkpoints).selectExpr(
        "lower(pool_address) AS pool_address", "last_block"
    )
    return normalized.groupBy("pool_address").agg(*named(last_block="max(last_block)"))


class CheckpointTable:
    """Persistent checkpoint table. Before the first write, reads return `initial` or an empty DataFrame."""

    def __init__(
        self, spark: SparkSession, root: str, initial: DataFrame | None = None
    ):
        self._table = PublishedTable(spark, root)
        self._initial = (
            create_local_df(spark, [], POOL_CHECKPOINTS_SCHEMA)
            if initial is None
            else initial
        )

    def read(self) -> DataFrame:
        return self._table.read() if self._table.exists() else self._initial

    def advance(self, ranges: DataFrame) -> None:
        """Advance checkpoints to the end of each 'due' range, marking it as ingested."""
        self.raise_to(
            ranges.filter("status = 'due'").selectExpr(
                "pool_address", "to_block AS last_block"
            )
        )

    def raise_to(self, updates: DataFrame) -> None:
        """Upsert checkpoints. A checkpoint never decreases, even if the updates come from a stale plan.

        The `previous_block` and `action` columns record how this write affected each row.
        """
        previous = highest_checkpoints(self.read()).withColumnRenamed(
            "last_block", "previous_block"
        )
        action = """CASE WHEN previous_block IS NULL THEN 'inserted'
                         WHEN last_block > previous_block THEN 'advanced' ELSE 'kept' END"""
        merged_columns = named(
            last_block="greatest(previous_block, last_block)", action=action
        )
        joined = previous.join(highest_checkpoints(updates), "pool_address", "full")
        self._table.replace(
            joined.select("pool_address", "previous_block", *merged_columns)
        )
