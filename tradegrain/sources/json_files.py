"""JSON readers for node responses (JSON Lines) and trade exports (one array per file)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tradegrain.errors import InputError
from tradegrain.functions.sql import named, with_columns
from tradegrain.schemas import BLOCK_HEADERS_SCHEMA, RAW_LOGS_SCHEMA, TRADE_ROWS_SCHEMA
from tradegrain.sources import files
from tradegrain.sources.scratch import materialize
from tradegrain.sources.tables import create_local_df


@dataclass(frozen=True)
class NodeFormat:
    """A landing table's schema, ID and block number columns, and mapping of column names to node JSON fields."""

    schema: str
    delivery_id: str
    block_number: str
    node_names: dict[str, str]


NODE_LOGS = NodeFormat(
    RAW_LOGS_SCHEMA,
    "log_id",
    "block_number_hex",
    {
        "data_hex": "data",
        "block_number_hex": "blockNumber",
        "transaction_hash": "transactionHash",
        "log_index_hex": "logIndex",
    },
)
NODE_HEADERS = NodeFormat(
    BLOCK_HEADERS_SCHEMA,
    "header_id",
    "number_hex",
    {
        "number_hex": "number",
        "block_hash": "hash",
        "fee_recipient": "feeRecipient",
        "timestamp_hex": "timestamp",
    },
)


def read_node_lines(
    spark: SparkSession, locations: Sequence[str], node_format: NodeFormat
) -> DataFrame:
    """Read JSON Lines into the table's columns, adding each record's source file and input split offset.

    Corrupt records are kept in `unreadable_line`.
    """
    schema = StructType.fromDDL(node_format.schema)
    json_fields = [
        StructField(node_format.node_names.get(field.name, field.name), field.dataType)
        for field in schema
    ]
    records = spark.read.json(
        list(locations),
        StructType(json_fields).add("unreadable_line", "string"),
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="unreadable_line",
        allowSingleQuotes=False,
        recursiveFileLookup=True,
    )
    with_metadata = records.select(
        "*", "_metadata.file_path", "_metadata.file_block_start"
    )
    return with_metadata.toDF(
        *schema.names, "unreadable_line", "source_file", "piece_start"
    )


def read_trade_arrays(spark: SparkSession, *locations: str) -> DataFrame:
    """Read exported trades from files, directories or globs. Each file must contain one JSON array of objects.

    A missing `row_id` is generated from the trade's position in the input. The result is materialized, so the
    JSON is parsed once and the generated IDs are stable. Malformed JSON in an array raises an error naming the file.
    """
    for location in locations:
        require_files(spark, location)
    _require_json_arrays(spark, locations)
    trades = spark.read.json(
        list(locations), TRADE_ROWS_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    return materialize(
        with_columns(trades, row_id="coalesce(row_id, monotonically_increasing_id())")
    )


def read_checkpoint_files(spark: SparkSession, location: str) -> DataFrame:
    """Read an external tool's checkpoints: one JSON object per file, with the fields `pool` and `last_block`."""
    require_files(spark, location)
    checkpoints = spark.read.json(
        location, "pool string, last_block bigint", multiLine=True, mode="FAILFAST"
    )
    return checkpoints.withColumnRenamed("pool", "pool_address")


def require_files(spark: SparkSession, location: str) -> None:
    if not files.exists(spark, location):
        raise InputError(f"no file at {location}")


def _require_json_arrays(spark: SparkSession, locations: Sequence[str]) -> None:
    """Raise `InputError` unless every file starts with a JSON array.

    Spark would otherwise read a top-level object as one trade and silently skip empty files. The first input
    split of each file is read as records delimited by `{`, and the first record must open the array.
    """
    records = spark.read.text(list(locations), lineSep="{")
    if not (input_files := records.inputFiles()):
        raise InputError("the given folders hold no files")
    indexed_records = records.filter("_metadata.file_block_start = 0").selectExpr(
        "input_file_name() AS file",
        "monotonically_increasing_id() AS place",
        r"value RLIKE r'^\x{FEFF}?\s*\[' AS opens",
    )
    valid_files = (
        indexed_records.groupBy("file")
        .agg(*named(opens="min_by(opens, place)"))
        .filter("opens")
    )
    invalid_files = create_local_df(
        spark, ({"file": file} for file in input_files), "file string"
    ).join(valid_files, "file", "left_anti")
    if first_invalid := invalid_files.orderBy("file").first():
        raise InputError(f"{first_invalid.file} does not hold a JSON array of trades")
