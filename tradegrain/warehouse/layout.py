"""Directory layout of the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tradegrain.errors import InputError
from tradegrain.ingest.checkpoints import CheckpointTable
from tradegrain.session import run_concurrently
from tradegrain.sources.published import TableSet
from tradegrain.sources.segmented import DEFAULT_SEGMENT_ROWS, SegmentedTable
from tradegrain.sources.stores import BlockStore, Quarantine, SwapStore
from tradegrain.sources.tables import read_parquet


class Warehouse:
    """The standard layout of all stores under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.swaps = SwapStore(spark, f"{root}/swaps")
        self.blocks = BlockStore(spark, f"{root}/blocks")
        self.checkpoints = CheckpointTable(spark, f"{root}/checkpoints")
        self.log_quarantine = Quarantine(spark, f"{root}/quarantine/logs")
        self.header_quarantine = Quarantine(spark, f"{root}/quarantine/headers")
        self.raw = TableSet(spark, f"{root}/raw")
        self.marts = TableSet(spark, f"{root}/marts")
        self.snapshot = TableSet(spark, f"{root}/snapshot")

    def incremental_trades(
        self, segment_rows: int = DEFAULT_SEGMENT_ROWS
    ) -> SegmentedTable:
        return SegmentedTable(
            self.spark, f"{self.root}/incremental_trades", segment_rows
        )

    def adopt(
        self, raw_swaps: DataFrame, raw_blocks: DataFrame, checkpoints: DataFrame
    ) -> None:
        """Import swaps, blocks and checkpoints from earlier runs. Checkpoints advance only after the data is written."""
        run_concurrently(
            self.spark,
            lambda: self.swaps.append(raw_swaps, allow_empty=True),
            lambda: self.blocks.replace_chains(raw_blocks),
        )
        self.checkpoints.raise_to(checkpoints)


def read_trade_table(spark: SparkSession, path: str) -> DataFrame:
    """Read trades from published marts, a snapshot, or a plain Parquet table with any layout."""
    table_set = TableSet(spark, path)
    if not table_set.exists():
        return read_parquet(spark, path)
    tables = table_set.read()
    if "trades" not in tables:
        raise InputError(f"{path} holds no trade table, only: {', '.join(tables)}")
    return tables["trades"]
