"""Add group-level columns to every row, even when the group sizes are heavily skewed.

Window functions are the cheapest approach, because all columns for one grouping share a single shuffle, but a
window processes each group in one task. `build_groupings` therefore detects hot groups first. Their rows are
salted to distribute them across the cluster, and their values are computed with map-side partial aggregation.
Both paths produce exact results.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from tradegrain.functions.sql import named, struct_of, with_columns
from tradegrain.operators.joins import broadcast_or_materialize
from tradegrain.operators.ordering import add_row_numbers
from tradegrain.operators.skew import (
    HotGroups,
    find_hot_groups,
    key_hash,
    get_shuffle_partitions,
)
from tradegrain.sources.scratch import materialize


@dataclass(frozen=True)
class Grouping:
    """A set of grouping `keys` and the `hot` groups detected for them, if any.

    `identity` lists the columns that uniquely identify a row within its group; they are used to salt hot groups.
    """

    keys: tuple[str, ...]
    identity: tuple[str, ...]
    hot: HotGroups | None

    def attach(
        self,
        df: DataFrame,
        *specs: "Fact",
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add each spec's columns to every row. Hot groups are read twice, so `df` must be deterministic.

        `reduce` runs first and reduces the rows by a superset of the grouping keys, for example to
        deduplicate them. Passing it here lets it reuse the same shuffle.
        """
        if self.hot is None and (reduce or len(specs) > 1):
            df = df.repartition(*self.keys)
        if reduce:
            df = reduce(df)
        for spec in specs:
            df = spec.salted(df, self) if self.hot else spec.plain(df, self.keys)
        return df


def build_groupings(
    df: DataFrame, id_columns: Sequence[str], *key_sets: Sequence[str]
) -> list[Grouping]:
    """Build one grouping per key set. The groupings are also valid for any subset of the rows in `df`."""
    hot_groups = find_hot_groups(df, *key_sets)
    return [
        Grouping(tuple(keys), tuple(id_columns), hot)
        for keys, hot in zip(key_sets, hot_groups)
    ]


@dataclass(frozen=True, kw_only=True)
class GroupWindowSpec:
    """Window columns to compute in one ordered pass over a group. Each dictionary is keyed by output column name.

    within: additional partition columns that subdivide the group.
    totals: aggregates over the group.
    distinct: non-null columns whose distinct values are counted per group.
    tie_totals: aggregates over the rows that tie with the current row in `order`.
    neighbours: (expression, offset) pairs for lag (negative offset) or lead in `order`; null if there is no such row.
    """

    within: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    totals: dict[str, str] = field(default_factory=dict)
    distinct: dict[str, str] = field(default_factory=dict)
    tie_totals: dict[str, str] = field(default_factory=dict)
    neighbours: dict[str, tuple[str, int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.tie_totals and self.neighbours:
            raise ValueError("neighbours need an order without ties")

    def plain(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self._windowed(df, [*keys, *self.within])

    def salted(self, df: DataFrame, grouping: Grouping) -> DataFrame:
        """Evaluate the window with hot groups salted, then overwrite their partial results with exact values.

        A salted window partition holds a set of tied rows, or a single row if that set is itself hot or ties do not
        matter. The required columns of the hot rows are materialized once, and all later passes read only those.
        """
        hot_rows = materialize(
            grouping.hot.members(df.selectExpr(*self._inputs(df, grouping)))
        )
        group_keys = (*grouping.keys, *self.within)
        tie_keys = (*group_keys, *self.order) if self.tie_totals else group_keys
        hot_groups = {grouping.keys: grouping.hot}
        if subgroup_keys := sorted({group_keys, tie_keys} - {grouping.keys}):
            hot_groups |= zip(
                subgroup_keys,
                find_hot_groups(
                    hot_rows, *subgroup_keys, min_rows=grouping.hot.min_rows
                ),
            )
        if hot_groups[group_keys] is None:
            return self._windowed(df, group_keys)

        def add_salted_keys(input_df: DataFrame) -> DataFrame:
            flags = {
                keys: f"_is_hot_{len(keys)}"
                for keys, groups in hot_groups.items()
                if groups
            }
            for keys, flag in flags.items():
                input_df = hot_groups[keys].mark(input_df, flag)
            salts = [
                f"IF({flags[grouping.keys]} AND {flags[group_keys]}, {key_hash(tie_keys)}, NULL)"
            ]
            if hot_groups[tie_keys]:
                salts.append(
                    f"IF({' AND '.join(flags.values())}, {struct_of(grouping.identity)}, NULL)"
                )
            return with_columns(input_df, **_slot([*group_keys, *salts])).drop(
                *flags.values()
            )

        result = self._windowed(add_salted_keys(df), _SLOT_COLUMNS)
        if self.neighbours:
            lag_lead_df = self._look_in_runs(
                hot_groups[group_keys].members(hot_rows),
                group_keys,
                grouping.hot.min_rows,
            )
            grouped = add_salted_keys(lag_lead_df).groupBy(*_SLOT_COLUMNS)
            result = _apply_exact_values(
                result,
                grouped.agg(
                    *_exact_aggregate_columns(
                        {name: f"first({name})" for name in self.neighbours}
                    )
                ),
            )
        distinct_counts = {
            name: f"count(DISTINCT {column})" for name, column in self.distinct.items()
        }
        for keys, aggregates in (
            (group_keys, self.totals | distinct_counts),
            (tie_keys, self.tie_totals),
        ):
            if hot_groups[keys] and aggregates:
                totals = (
                    hot_groups[keys]
                    .members(hot_rows)
                    .groupBy(*named(**_slot(keys)))
                    .agg(*_exact_aggregate_columns(aggregates))
                )
                result = _apply_exact_values(
                    with_columns(result, **_slot(keys)),
                    broadcast_or_materialize(totals, hot_groups[keys].hashes),
                )
        return result.drop(*_SLOT_COLUMNS)

    def _windowed(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Compute the columns in one window, since Spark copies every row per window. Distinct counts need a second."""
        if self.distinct:
            ranks = {
                name: f"dense_rank() OVER ({_window_clause(partition_by, [column])})"
                for name, column in self.distinct.items()
            }
            df = with_columns(df, **ranks)
        window = _window_clause(partition_by, self.order)
        unbounded_window = (
            f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        return with_columns(
            df,
            **{
                name: f"{expr} OVER ({unbounded_window})"
                for name, expr in self.totals.items()
            },
            **{
                name: f"bigint(max({name}) OVER ({unbounded_window}))"
                for name in self.distinct
            },
            **{
                name: f"{expr} OVER ({window} RANGE CURRENT ROW)"
                for name, expr in self.tie_totals.items()
            },
            **self._looks(window),
        )

    def _look_in_runs(
        self, df: DataFrame, group_keys: Sequence[str], hot_threshold: float
    ) -> DataFrame:
        """Compute lag/lead values over small ordered chunks, each padded with the rows just beyond its boundaries."""
        chunk_size = max(int(hot_threshold) // 20, 1)
        max_offset = max(abs(offset) for _, offset in self.neighbours.values())
        numbered = add_row_numbers(df, [*group_keys, *self.order], "_position")
        chunk_ids = f"sequence((_position - {max_offset}) DIV {chunk_size}, (_position + {max_offset}) DIV {chunk_size})"
        padded = numbered.selectExpr("*", f"explode({chunk_ids}) AS _run")
        lag_lead_df = with_columns(
            padded, **self._looks(_window_clause(["_run", *group_keys], ["_position"]))
        )
        return lag_lead_df.filter(f"_run = _position DIV {chunk_size}")

    def _looks(self, window: str) -> dict[str, str]:
        return {
            name: f"{'lag' if offset < 0 else 'lead'}({expr}, {abs(offset)}) OVER ({window})"
            for name, (expr, offset) in self.neighbours.items()
        }

    def _inputs(self, df: DataFrame, grouping: Grouping) -> list[str]:
        """Return the partition, identity and sort columns, plus any columns referenced by an expression."""
        exprs = [
            *self.totals.values(),
            *self.distinct.values(),
            *self.tie_totals.values(),
        ]
        exprs += [expr for expr, _ in self.neighbours.values()]
        names = {
            *grouping.keys,
            *grouping.identity,
            *self.within,
            *self.order,
            *re.findall(r"\w+", " ".join(exprs)),
        }
        return [column for column in df.columns if column in names]


@dataclass(frozen=True)
class GroupLookup:
    """Columns from a lookup table with at most one row per group. Unmatched groups get nulls."""

    table: DataFrame

    def plain(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.join(self.table, list(keys), "left")

    def ranged(
        self, df: DataFrame, keys: Sequence[str], range_keys: Sequence[str]
    ) -> DataFrame:
        """Like `plain`, but range-partition the result by `range_keys`. Later windows preserve this partitioning.

        A join would hash-partition the rows, so the lookup table is unioned and shuffled with them instead.
        """
        lookup_struct = struct_of(
            column for column in self.table.columns if column not in keys
        )
        lookup = self.table.dropna(subset=list(keys)).selectExpr(
            *keys, f"{lookup_struct} AS _entry"
        )
        combined = df.unionByName(lookup, allowMissingColumns=True).repartitionByRange(
            *range_keys
        )
        enriched = with_columns(
            combined, _found=f"first(_entry, true) OVER ({_window_clause(keys, ())})"
        )
        return enriched.filter("_entry IS NULL").selectExpr(*df.columns, "_found.*")

    def salted(self, df: DataFrame, grouping: Grouping) -> DataFrame:
        """Perform a salted left join, replicating each hot group's lookup row once per salt value."""
        salt_count = f"IF(_is_hot, {8 * get_shuffle_partitions(df)}L, 1L)"
        marked, lookup = (
            grouping.hot.mark(side, "_is_hot") for side in (df, self.table)
        )
        salted_df = with_columns(
            marked, _salt=f"pmod({key_hash(grouping.identity)}, {salt_count})"
        )
        replicated = lookup.selectExpr(
            "*", f"explode(sequence(0L, {salt_count} - 1)) AS _salt"
        )
        return salted_df.join(replicated, [*grouping.keys, "_salt"], "left").drop(
            "_salt", "_is_hot"
        )


Fact = GroupWindowSpec | GroupLookup

_SLOT_COLUMNS = ["_slot_hash", "_slot"]


def _window_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_by)}" + (
        f" ORDER BY {', '.join(order_by)}" if order_by else ""
    )


def _slot(keys: Sequence[str]) -> dict[str, str]:
    """Build a composite key: a leading hash for faster sorting, and a struct of the keys for null-safe joins."""
    return {"_slot_hash": key_hash(keys), "_slot": struct_of(keys)}


def _exact_aggregate_columns(aggregates: dict[str, str]) -> list[Column]:
    return named(
        **{f"_exact_{name}": aggregate for name, aggregate in aggregates.items()},
        _is_exact="true",
    )


def _apply_exact_values(df: DataFrame, exact_df: DataFrame) -> DataFrame:
    """Overwrite columns with their `_exact_*` values in rows whose `_slot` has a match in `exact_df`."""
    names = [
        column.removeprefix("_exact_")
        for column in exact_df.columns
        if column.startswith("_exact_")
    ]
    joined = df.join(exact_df, _SLOT_COLUMNS, "left")
    replaced = with_columns(
        joined, **{name: f"IF(_is_exact, _exact_{name}, {name})" for name in names}
    )
    return replaced.selectExpr(*df.columns)
