"""Helpers for comparing Spark results with each other and with the reference SQL queries."""

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tradegrain.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_subtests_concurrently(
    subtests: pytest.Subtests, check: Callable[[str], None], names: Sequence[str]
) -> None:
    """Run `check` as one subtest per name in a thread pool, since a small query leaves most cores idle."""
    with ThreadPoolExecutor(4) as executor:
        for name, future in [(name, executor.submit(check, name)) for name in names]:
            with subtests.test(name):
                future.result()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_filtered_before_shuffle(plan: str, location: str) -> list[bool]:
    """For each scan of `location`, return whether a broadcast join filters its rows before any hash shuffle."""
    plan_fragments = re.split(f"FileScan.*{re.escape(location)}.*", plan)[:-1]
    return [
        "BroadcastHashJoin" in fragment.rpartition("Exchange hashpartitioning")[2]
        for fragment in plan_fragments
    ]


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet inside the `with` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


def count_written_rows(directory: Path) -> int:
    """Count the rows in all Parquet files under a directory, including superseded files."""
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles have a tolerance for summation order."""
    left, right = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _column_types(left) == _column_types(right)
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        differences = {
            name: (a, b)
            for name, a, b in zip(left.column_names, actual_row, expected_row)
            if not _values_equal(a, b)
        }
        assert not differences, f"{differences} in {actual_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows, using floating-point columns as the last sort keys because their final digits may differ."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        tuples, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return isclose(a, b, rel_tol=1e-9, abs_tol=1e-15) or (a != a and b != b)
    return a == b
