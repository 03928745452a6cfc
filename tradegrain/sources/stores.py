"""Storage for ingested swaps, block facts and quarantined records."""

import re
from collections import Counter
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tradegrain.errors import InputError
from tradegrain.functions.sql import with_columns
from tradegrain.operators.joins import materialize_distinct_keys, filter_by_keys
from tradegrain.schemas import BLOCK_KEY, RAW_BLOCKS_SCHEMA, RAW_SWAPS_SCHEMA
from tradegrain.sources import files
from tradegrain.sources.folders import fill_null_chains, write_partitioned
from tradegrain.sources.published import VERSION_GLOB, ReleaseLog, new_version
from tradegrain.sources.segmented import (
    SegmentedTable,
    BlockRange,
    filter_by_block_ranges,
)
from tradegrain.sources.tables import create_local_df, read_parquet

SWAP_PARTITION_COLUMNS = ("chain", "pool", "ingested_date")

# `log_id` identifies the raw log delivery that a swap was decoded from. It is null for files without the column.
STORED_SWAPS_SCHEMA = f"{RAW_SWAPS_SCHEMA}, log_id bigint, pool string"

# Maps each write ID in a swap store to its file count.
Appends = dict[str, int]

# Spark gives all files of one write the same ID. A file that does not match counts as a separate write.
_WRITE_ID_PATTERN = re.compile(r".*/part-\d+-([0-9a-f-]{36})[^/]*")


class SwapStore:
    """Raw swaps, including duplicates, partitioned by `chain=/pool=/ingested_date=`.

    The store is append-only; deduplication happens in staging. A rewrite creates a new directory tree alongside
    the old one, and reads and appends switch to it once it is complete. Do not append during a rewrite.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = ReleaseLog(spark, root)

    def tree(self) -> str:
        """Return the base path of the current `chain=` partitions."""
        return "/".join([self.root, *self._releases.current().get("folders", [])])

    def is_empty(self) -> bool:
        return not files.exists(self.spark, f"{self.tree()}/chain=*")

    def read(self) -> DataFrame:
        """Read all rows, including the partition columns. Individual files may have different columns."""
        if self.is_empty():
            return create_local_df(self.spark, [], STORED_SWAPS_SCHEMA)
        return fill_null_chains(
            read_parquet(self.spark, self.tree(), STORED_SWAPS_SCHEMA)
        )

    def read_beyond(self, processed_appends: Appends) -> tuple[DataFrame, Appends]:
        """Return the rows of all unprocessed writes, regardless of ingestion date, and the current file count per write."""
        base_path = self.tree()
        write_id_by_file = {
            file: _WRITE_ID_PATTERN.sub(r"\1", file)
            for file in map(unquote, self.read().inputFiles())
        }
        current_appends = dict(Counter(write_id_by_file.values()))
        if new_files := [
            file
            for file, write_id in write_id_by_file.items()
            if processed_appends.get(write_id) != current_appends[write_id]
        ]:
            reader = self.spark.read.schema(STORED_SWAPS_SCHEMA).option(
                "basePath", base_path
            )
            return fill_null_chains(reader.parquet(*new_files)), current_appends
        return create_local_df(self.spark, [], STORED_SWAPS_SCHEMA), current_appends

    def append(self, swaps: DataFrame, allow_empty: bool = False) -> None:
        """Append swaps to the store. An empty batch raises `InputError` unless `allow_empty` is set."""
        if not allow_empty and swaps.isEmpty():
            raise InputError("refusing to write an empty batch of swaps")
        write_partitioned(
            with_columns(swaps, pool="lower(pool_address)"),
            self.tree(),
            SWAP_PARTITION_COLUMNS,
            "append",
        )

    def rewrite(self, swaps: DataFrame) -> None:
        """Atomically replace the store's contents with `swaps`, which must be derived from `read`."""
        previous_release = self._releases.current()
        rewrite_dir = f"_rewrites/{new_version()}"
        write_partitioned(swaps, f"{self.root}/{rewrite_dir}", SWAP_PARTITION_COLUMNS)
        self._releases.publish(
            previous_release,
            [rewrite_dir],
            patterns=["chain=*", f"_rewrites/{VERSION_GLOB}"],
        )


class BlockStore:
    """Block facts partitioned by chain.

    Unversioned `chain=` partitions written to the root by an external tool are also read, each one
    until its chain is replaced. Those files may use `timestamp` instead of `block_timestamp`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._table = SegmentedTable(spark, root)

    def read(self, block_ranges: Collection[BlockRange] | None = None) -> DataFrame:
        """Read blocks, optionally filtered to `block_ranges`. Returns an empty typed DataFrame if there are no files."""
        blocks = (
            self._table.read(block_ranges)
            if self._table.exists()
            else create_local_df(self.spark, [], RAW_BLOCKS_SCHEMA)
        )
        if (external_blocks := self._plain_rows()) is None:
            return blocks
        return blocks.unionByName(
            external_blocks
            if block_ranges is None
            else filter_by_block_ranges(external_blocks, block_ranges)
        )

    def contents(self) -> dict[str, BlockRange]:
        """Return the block range of each file. Two snapshots can differ only where these entries differ."""
        self._take_in_plain_rows()
        return {
            name: BlockRange(*segment[:3])
            for name, segment in self._table.segments().items()
        }

    def replace_chains(self, blocks: DataFrame) -> None:
        """Replace the chains present in `blocks`, leaving the partitions of other chains untouched."""
        self._table.replace_chains(blocks)

    def replace_blocks(self, blocks: DataFrame) -> None:
        """Upsert `blocks`, which must already be materialized, by block key. Only changed facts trigger a write."""
        self._take_in_plain_rows()
        self._table.ensure(blocks.schema)
        candidate_blocks = self._table.locate(self._table.spans_of(blocks))
        self._table.revise(
            filter_by_keys(
                candidate_blocks, materialize_distinct_keys(blocks, BLOCK_KEY)
            ),
            blocks,
        )

    def _plain_rows(self) -> DataFrame | None:
        if not (
            partition_dirs := files.glob_paths(
                self.spark, f"{self._table.root}/chain=*"
            )
        ):
            return None
        reader = self.spark.read.schema(
            f"{RAW_BLOCKS_SCHEMA}, timestamp bigint"
        ).option("basePath", self._table.root)
        external_blocks = fill_null_chains(reader.parquet(*partition_dirs))
        external_blocks = with_columns(
            external_blocks, block_timestamp="coalesce(block_timestamp, timestamp)"
        ).drop("timestamp")
        return external_blocks.filter(
            ~external_blocks["chain"].isin(
                {segment.chain for segment in self._table.segments().values()}
            )
        )

    def _take_in_plain_rows(self) -> None:
        if (
            external_blocks := self._plain_rows()
        ) is not None and not external_blocks.isEmpty():
            self.replace_chains(external_blocks)


class Quarantine:
    """Malformed records, stored unchanged with a `reason`. Records that are already quarantined are skipped."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, rejected_df: DataFrame, id_column: str) -> None:
        if files.exists(self.spark, f"{self.root}/*.parquet"):
            existing_ids = read_parquet(self.spark, self.root, f"{id_column} bigint")
            rejected_df = rejected_df.join(existing_ids, id_column, "left_anti")
        rejected_df.write.mode("append").parquet(self.root)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.root)
