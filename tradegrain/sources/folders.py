"""Helpers for Parquet datasets with Hive-style partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tradegrain.functions.sql import with_columns
from tradegrain.session import default_settings

# Opening a small file costs more than writing its data, so spread even small batches across many tasks.
_SMALL_WRITE_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for persistent tables.

    Unless the session sets a compression codec, use zstd, which halves the size of hex strings.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Write partitioned Parquet, with one file per small partition and large partitions split across tasks."""
    with default_settings(df.sparkSession, _SMALL_WRITE_TASKS_CONF):
        table_writer(df.hint("rebalance", *partition_cols)).partitionBy(
            *partition_cols
        ).mode(mode).parquet(path)


def fill_null_chains(df: DataFrame) -> DataFrame:
    """Restore empty `chain` partition values, which Spark reads back as null. A chain name is never null."""
    return with_columns(df, chain="coalesce(chain, '')")
