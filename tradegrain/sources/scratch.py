"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from pathlib import Path
from tempfile import mkdtemp
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tradegrain.errors import ConfigError
from tradegrain.sources.files import locate

_written_in_scope: ContextVar[list[str] | None] = ContextVar(
    "written_in_scope", default=None
)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can read and write."""
    return f"{_shared_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(
    frame: DataFrame,
    reader: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back with `reader`, which defaults to the DataFrame's session.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics. The files
    are deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    spark = reader or frame.sparkSession
    scratch_dir = new_scratch_folder(spark, "scratch")
    frame.write.parquet(scratch_dir, partitionBy=list(partition_by))
    if (scratch_dirs := _written_in_scope.get()) is None:
        _remove_at_exit(spark, scratch_dir)
    else:
        scratch_dirs.append(scratch_dir)
    return spark.read.schema(frame.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that `materialize` wrote inside the `with` block.

    Yields a `materialize` bound to the outer scope, for results that must outlive the block.
    """
    outer_context, scratch_dirs = copy_context(), []
    token = _written_in_scope.set(scratch_dirs)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _written_in_scope.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, path = locate(spark, scratch_dir)
            file_system.delete(path, True)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = Path(mkdtemp(prefix="tradegrain-")).as_uri()
    _remove_at_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    file_system, path = locate(spark, scratch_dir)
    file_system.deleteOnExit(path)
