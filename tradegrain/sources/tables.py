"""Helpers for reading input tables and creating small local DataFrames."""

from collections.abc import Iterable
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradegrain.errors import InputError
from tradegrain.schemas import TABLE_SCHEMAS


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet files. With an explicit schema, columns are matched by name and missing ones are null."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"no table at {path}") from error
        raise


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir` with its declared schema."""
    return read_parquet(
        spark, table_location(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[dict[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame whose exact size is known to the planner. Missing fields are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def collect_summary(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary to the driver as dicts. Its size must not depend on the data volume."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Compute a fixed-size summary once, so that several outputs can reuse it."""
    return create_local_df(
        summary_df.sparkSession, collect_summary(summary_df), summary_df.schema
    )
