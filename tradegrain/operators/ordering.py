"""Global row numbers, running totals and forward fill, without moving all rows to a single partition.

Rows are range-partitioned, sorted and materialized once, which fixes the sampled partition boundaries. Each
partition is then processed independently and offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrain.functions.sql import array_of, named, with_columns
from tradegrain.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def add_row_numbers(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add consecutive 1-based row numbers as column `name`. Each `order_by` entry is 'column' or 'column DESC'."""
    sorted_df = _materialize_sorted_ranges(df, order_by)
    offsets = _collect_partition_offsets(sorted_df, rows="count(*)")["rows"]
    return with_columns(
        sorted_df, **{name: f"{_partition_value_expr(offsets)} + _place + 1"}
    ).drop("_range", "_place")


def add_running_counts(
    df: DataFrame, order_by: Sequence[str], count_columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add `<column>_before`, the sum over all preceding rows, for each count column; also return the grand totals."""
    sorted_df = _materialize_sorted_ranges(df, order_by)
    offsets = _collect_partition_offsets(
        sorted_df, **{column: f"sum({column})" for column in count_columns}
    )
    window = "OVER (PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    running_totals = {
        f"{column}_before": f"{_partition_value_expr(offsets[column])} + sum({column}) {window} - {column}"
        for column in count_columns
    }
    return with_columns(sorted_df, **running_totals).drop("_range", "_place"), {
        column: offsets[column][-1] for column in count_columns
    }


def forward_fill(df: DataFrame, order_by: Sequence[str], column: str) -> DataFrame:
    """Fill each null in `column` with the last preceding non-null value in the given order."""
    sorted_df = _materialize_sorted_ranges(df, order_by)
    last_values = sorted_df.groupBy("_range").agg(
        *named(_last=f"max_by({column}, _place) FILTER (WHERE {column} IS NOT NULL)")
    )
    # Safe to broadcast: one row per range, so the row count is bounded by the number of shuffle partitions.
    previous_values = F.broadcast(
        last_values.selectExpr(
            "_range", "lag(_last) IGNORE NULLS OVER (ORDER BY _range) AS _carried"
        )
    )
    local_fill = f"last({column}) IGNORE NULLS OVER (PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    return with_columns(
        sorted_df.join(previous_values, "_range"),
        **{column: f"coalesce({local_fill}, _carried)"},
    ).select(df.columns)


def _materialize_sorted_ranges(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sort_columns = [_sort_column(term) for term in order_by]
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return materialize(
        with_columns(
            sorted_df, _range="spark_partition_id()", _place=_ROW_INDEX_IN_PARTITION
        )
    )


def _sort_column(term: str) -> Column:
    return F.desc(term.removesuffix(" DESC")) if term.endswith(" DESC") else F.asc(term)


def _collect_partition_offsets(
    sorted_df: DataFrame, **aggregates: str
) -> dict[str, list[int]]:
    """Return each aggregate's starting offset per partition, then its grand total. Collects one row per partition."""
    totals = {
        row["_range"]: row
        for row in sorted_df.groupBy("_range").agg(*named(**aggregates)).collect()
    }
    partition_ids = range(max(totals, default=0) + 1)
    return {
        name: list(
            accumulate(
                (
                    totals[partition_id][name] if partition_id in totals else 0
                    for partition_id in partition_ids
                ),
                initial=0,
            )
        )
        for name in aggregates
    }


def _partition_value_expr(values: list[int]) -> str:
    return array_of(f"{value}L" for value in values) + "[_range]"
