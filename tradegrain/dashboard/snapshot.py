"""Publish the marts and data quality metrics as a single snapshot."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named, text
from tradegrain.inference.table import stat_tests
from tradegrain.plans.marts import orderflow_signals, volume_by_protocol
from tradegrain.quality.kpis import build_kpi_table
from tradegrain.quality.scorecard import tally, threshold_sweep
from tradegrain.session import run_concurrently
from tradegrain.settings import DustLimits
from tradegrain.sources.published import Draft, TableSet
from tradegrain.sources.scratch import scratch_scope
from tradegrain.sources.tables import materialize_summary, collect_summary

_NOTES = (
    "Noise and orderflow flags come from fixed rules and stay on every trade. "
    "Orderflow flags and the tests on them show structure, not proof that value was extracted."
)
_MARTS = {
    "volume_by_protocol": volume_by_protocol,
    "orderflow_signals": orderflow_signals,
}


def export_snapshot(
    trades: DataFrame,
    snapshot: TableSet,
    source: str,
    limits: DustLimits = DustLimits(),
    source_kind: str = "warehouse",
) -> dict[str, DataFrame]:
    """Publish the canonical trades and six derived tables, and return all seven.

    Derived tables are computed from the written trades, so they stay consistent even if the source changes mid-export.
    Readers switch to the new snapshot atomically and continue to see the previous one if the export fails.
    """
    draft = snapshot.draft()
    _write_derived_tables(
        draft, draft.write("trades", trades), _MARTS, limits, source, source_kind
    )
    draft.publish(**limits.as_notes())
    return snapshot.read()


def snapshot_marts(marts: TableSet, snapshot: TableSet) -> dict[str, DataFrame]:
    """Publish a snapshot like `export_snapshot`, but link the three existing marts instead of rewriting them.

    Dust thresholds come from the marts' metadata. Publishing is skipped if the snapshot already uses this mart version.
    """
    mart_parts = marts.parts()
    limits = DustLimits(**marts.notes()["dust_limits"])
    version_paths = mart_parts["volume_by_protocol"].paths
    if snapshot.notes().get("marts") != version_paths:
        draft = snapshot.draft()
        trades, *_ = (
            draft.link(name, mart_parts[name]) for name in ("trades", *_MARTS)
        )
        _write_derived_tables(draft, trades, {}, limits, marts.root, "warehouse")
        draft.publish(marts=version_paths, **limits.as_notes())
    return snapshot.read()


def _write_derived_tables(
    draft: Draft,
    trades: DataFrame,
    mart_builders: dict[str, Callable],
    limits: DustLimits,
    source: str,
    source_kind: str,
) -> None:
    def write_table(name: str, build_table: Callable[[DataFrame], DataFrame]) -> None:
        draft.write(name, build_table(trades))

    def write_quality_tables() -> None:
        metrics = materialize_summary(tally(trades, limits))
        draft.write("qc_kpis", build_kpi_table(metrics))
        draft.write("dust_threshold_sweep", threshold_sweep(metrics))
        draft.write("run_meta", run_meta(metrics, source, source_kind))

    table_builders = {"stat_tests": stat_tests, **mart_builders}
    with scratch_scope(trades.sparkSession):
        run_concurrently(
            trades.sparkSession,
            write_quality_tables,
            *(partial(write_table, *item) for item in table_builders.items()),
        )


def run_meta(metrics: DataFrame, source: str, source_kind: str) -> DataFrame:
    """Return snapshot metadata, including the generation time, source and trade count."""
    return metrics.select(
        *named(
            generated_at="current_timestamp()",
            source=text(source),
            source_kind=text(source_kind),
            trade_count="trades",
            notes=text(_NOTES),
        )
    )


def describe_snapshot(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's row count, along with the source kind and trade count from the snapshot metadata."""
    (metadata,) = collect_summary(tables["run_meta"])
    metadata_exprs = {
        "source_kind": text(metadata["source_kind"]),
        "trade_count": f"{metadata['trade_count']}L",
    }
    return reduce(
        DataFrame.union,
        (
            table.agg(
                *named(table_name=text(name), row_count="count(*)", **metadata_exprs)
            )
            for name, table in tables.items()
        ),
    )
