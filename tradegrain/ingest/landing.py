"""Load JSON Lines files from the nodes into typed landing tables for the ingest jobs."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tradegrain.functions.sql import named, text, with_columns
from tradegrain.functions.words import parse_hex_quantity
from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.decode import decode_logs
from tradegrain.ingest.headers import parse_headers
from tradegrain.operators.groups import GroupLookup, build_groupings
from tradegrain.operators.joins import broadcast_or_materialize
from tradegrain.operators.ordering import add_running_counts
from tradegrain.plans.staging import stage_blocks
from tradegrain.schemas import BLOCK_KEY
from tradegrain.session import run_concurrently
from tradegrain.sources import files
from tradegrain.sources.json_files import NodeFormat, read_node_lines, require_files
from tradegrain.sources.scratch import materialize, scratch_scope
from tradegrain.sources.tables import create_local_df

_FILES_SCHEMA = "source_file string"
_QUARANTINE_SCHEMA = "source_file string, reason string, unreadable_line string"

# The chain is the name of the file's parent directory, minus any `chain=` prefix. Partition values are decoded
# twice because Spark escapes them on top of the path's URL encoding.
_PARENT_DIR = "url_decode(replace(element_at(split(source_file, '/'), -2), '+', '%2B'))"
_CHAIN_FROM_PATH = f"""CASE WHEN {_PARENT_DIR} = 'chain=__HIVE_DEFAULT_PARTITION__' THEN ''
    WHEN startswith({_PARENT_DIR}, 'chain=') THEN url_decode(replace(substr({_PARENT_DIR}, 7), '+', '%2B'))
    ELSE {_PARENT_DIR} END"""


class LandedTable:
    """A plain Parquet landing table of logs or headers. Each load is committed atomically as a `load=N` directory.

    N is the last line number allocated to the load. Source fields are stored unchanged. Rows also get a numeric
    `block_number` and are clustered by chain and block, so block filters benefit from data skipping.
    """

    def __init__(self, spark: SparkSession, root: str, node_format: NodeFormat):
        self.spark = spark
        self.root = root.rstrip("/")
        self._format = node_format

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.root}/load=*/_about")

    def read(self) -> DataFrame:
        return self._read_loads("", f"{self._format.schema}, block_number bigint")

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their source file and rejection reason."""
        return self._read_loads("_about/quarantine/", _QUARANTINE_SCHEMA)

    def land(
        self, source: str, chain: str | None = None, stamped: bool = False
    ) -> None:
        """Recursively load the files under `source` that have not been loaded yet, one record per JSON line.

        Records are assigned to `chain`, which defaults to the chain in their directory name. Delivery IDs continue
        from earlier loads, ordered by file name and line. If `stamped` is true, lines must already include the
        fetcher's delivery ID, chain and `fetched_at`, and are quarantined if any is missing.
        """
        require_files(self.spark, source)
        landed_files = self._read_loads("_about/files/", _FILES_SCHEMA)
        file_rows = [
            {"source_file": file}
            for file in read_node_lines(self.spark, [source], self._format).inputFiles()
        ]
        pending = create_local_df(self.spark, file_rows, _FILES_SCHEMA).join(
            landed_files, "source_file", "left_anti"
        )
        if not (new_files := [file for (file,) in pending.collect()]):
            return
        (last_load,) = files.glob_paths(self.spark, f"{self.root}/load=*", last=1) or [
            "load=0"
        ]
        last_id = int(last_load.rpartition("=")[2])
        with scratch_scope(self.spark):
            parsed = read_node_lines(
                self.spark, list(map(unquote, new_files)), self._format
            )
            lines = materialize(
                with_columns(parsed, read_as="monotonically_increasing_id()")
            )
            staging_dir = self._write_load(
                lines if stamped else self._stamp(lines, chain, last_id), new_files
            )
            files.rename_if_absent(
                self.spark,
                staging_dir,
                f"{self.root}/load={last_id + max(lines.count(), 1):018d}",
            )

    def _stamp(self, lines: DataFrame, chain: str | None, last_id: int) -> DataFrame:
        """Add a sequential delivery ID, the chain and `fetched_at` to each line.

        Row IDs are already contiguous within a file split, so only the splits need sorting.
        """
        split_key = ["source_file", "piece_start"]
        splits = lines.groupBy(*split_key).agg(
            *named(lines="count(*)", first_read_as="min(read_as)")
        )
        id_offsets = add_running_counts(splits, split_key, ["lines"])[0].selectExpr(
            *split_key,
            f"{last_id + 1}L + lines_before - first_read_as AS shift",
            f"{_CHAIN_FROM_PATH if chain is None else text(chain)} AS own_chain",
        )
        metadata_columns = {
            self._format.delivery_id: "read_as + shift",
            "chain": "own_chain",
            "fetched_at": "now()",
        }
        return with_columns(
            lines.join(broadcast_or_materialize(id_offsets), split_key),
            **metadata_columns,
        )

    def _write_load(self, lines: DataFrame, source_files: list[str]) -> str:
        classified = with_columns(
            lines,
            block_number=parse_hex_quantity(self._format.block_number),
            reason=f"""CASE WHEN unreadable_line IS NOT NULL THEN 'unreadable_json'
                            WHEN {self._format.delivery_id} IS NULL OR chain IS NULL OR fetched_at IS NULL
                            THEN 'no_delivery_fields' END""",
        )
        sort_key = ("chain", "block_number", self._format.delivery_id)
        valid = classified.filter("reason IS NULL").select(self.read().columns)
        file_rows = [{"source_file": file} for file in source_files]
        staging_dir = f"{self.root}/_unfinished-{uuid4().hex}"
        valid.repartitionByRange(*sort_key).sortWithinPartitions(
            *sort_key
        ).write.parquet(staging_dir)
        rejected = classified.filter("reason IS NOT NULL").select(
            self.quarantined().columns
        )
        run_concurrently(
            self.spark,
            lambda: rejected.write.parquet(f"{staging_dir}/_about/quarantine"),
            lambda: create_local_df(self.spark, file_rows, _FILES_SCHEMA)
            .coalesce(1)
            .write.parquet(f"{staging_dir}/_about/files"),
        )
        return staging_dir

    def _read_loads(self, subdir: str, schema: str) -> DataFrame:
        if not self.exists():
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.root}/load=*/{subdir}*.parquet"
        )


def swaps_with_block_metadata(
    logs: DataFrame, headers: DataFrame, config: PoolConfig
) -> DataFrame:
    """Return the decoded swaps with their block's builder, hash and timestamp.

    Conflicting headers for a block are ranked by content, never by ID.
    """
    blocks = stage_blocks(with_columns(parse_headers(headers), chain_id="0")).drop(
        "chain_id"
    )
    block_keys = logs.selectExpr(
        "chain", f"{parse_hex_quantity('block_number_hex')} AS block_number"
    )
    (by_block,) = build_groupings(block_keys, ["log_id"], BLOCK_KEY)
    return by_block.attach(decode_logs(logs, config.pool_lookup()), GroupLookup(blocks))


def describe_logs(logs: DataFrame) -> DataFrame:
    """Return each log's identifiers and payload size without the payload itself. Includes malformed logs."""
    return logs.selectExpr(
        "log_id",
        "chain",
        "lower(address) AS address",
        "lower(get(topics, 0)) AS topic0",
        "coalesce(array_size(topics), 0) AS topic_count",
        "length(data_hex) AS data_length",
        f"{parse_hex_quantity('block_number_hex')} AS block_number",
        f"{parse_hex_quantity('log_index_hex')} AS log_index",
        "transaction_hash AS tx_hash",
        "fetched_at",
    )
