"""Build, validate and publish the three data marts."""

import logging
from functools import reduce

from pyspark.sql import DataFrame

from tradegrain.errors import ChecksFailed
from tradegrain.functions.sql import text
from tradegrain.plans.checks import describe_failures, run_checks
from tradegrain.plans.marts import MART_KEY, orderflow_signals, volume_by_protocol
from tradegrain.plans.staging import stage_blocks, stage_swaps
from tradegrain.plans.trades import canonical_trades
from tradegrain.session import run_concurrently
from tradegrain.settings import DustLimits
from tradegrain.sources.published import Draft, TableSet
from tradegrain.sources.scratch import scratch_scope
from tradegrain.warehouse.incremental import IncrementalTrades

log = logging.getLogger(__name__)


def register_views(
    raw_swaps: DataFrame, raw_blocks: DataFrame, limits: DustLimits = DustLimits()
) -> dict[str, DataFrame]:
    """Register 'staged_swaps', 'staged_blocks' and 'trades' as Spark SQL temporary views."""
    views = {
        "staged_swaps": stage_swaps(raw_swaps),
        "staged_blocks": stage_blocks(raw_blocks),
        "trades": canonical_trades(raw_swaps, raw_blocks, limits),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def build_marts(
    raw_swaps: DataFrame,
    raw_blocks: DataFrame,
    marts: TableSet,
    limits: DustLimits = DustLimits(),
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Rebuild 'trades', 'volume_by_protocol' and 'orderflow_signals', and write data quality results to 'checks'.

    Checks run on the written tables before they are published. Failures are only recorded unless
    `strict` is set, in which case the build raises `ChecksFailed` and the previous marts remain current.
    """
    views = register_views(raw_swaps, raw_blocks, limits)
    draft = marts.draft()
    _finalize_marts(
        draft,
        views["staged_swaps"],
        draft.write("trades", views["trades"]),
        limits,
        strict,
    )
    return marts.read()


def build_marts_from_trade_table(
    trades: IncrementalTrades, marts: TableSet, strict: bool = False
) -> None:
    """Build the marts like `build_marts`, but link 'trades' to an existing trade table's files without rewriting them.

    The rebuild is skipped if the published marts already reference the same files.
    """
    trade_parts = trades.parts()
    if marts.exists() and marts.parts()["trades"].paths == trade_parts.paths:
        _report(marts.read()["checks"], strict)
        return
    draft = marts.draft()
    linked_trades = draft.link("trades", trade_parts)
    # The staged swap checks read only keys and protocols, so they can run on the trade table instead.
    _finalize_marts(draft, linked_trades, linked_trades, trades.limits, strict)


def _finalize_marts(
    draft: Draft,
    staged_swaps: DataFrame,
    trades: DataFrame,
    limits: DustLimits,
    strict: bool,
) -> None:
    volume, signals = run_concurrently(
        trades.sparkSession,
        lambda: draft.write("volume_by_protocol", volume_by_protocol(trades)),
        lambda: draft.write("orderflow_signals", orderflow_signals(trades)),
    )
    with scratch_scope(trades.sparkSession):
        check_results = run_checks(
            written=trades,
            stage_swaps=staged_swaps,
            canonical_trades=trades,
            volume_by_protocol=volume,
            orderflow_signals=signals,
        )
        _report(draft.write("checks", check_results), strict)
    draft.publish(**limits.as_notes())


def _report(check_results: DataFrame, strict: bool) -> None:
    if failures := describe_failures(check_results):
        if strict:
            raise ChecksFailed(failures)
        log.warning("failed checks: %s", failures)


def reconcile_marts(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the trade counts and volumes of all three marts in a common schema for reconciliation."""
    volume_columns = ("clean_trade_count", "volume_quote_stable")
    mart_specs = {
        "trades": (volume_by_protocol(tables["trades"]), *volume_columns),
        "volume_by_protocol": (tables["volume_by_protocol"], *volume_columns),
        "orderflow_signals": (
            tables["orderflow_signals"],
            "clean_trades",
            "total_volume_quote_stable",
        ),
    }
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(
                f"{text(name)} AS mart",
                *MART_KEY,
                "trade_count",
                f"{clean_count_column} AS clean_trade_count",
                f"coalesce({volume_column}, 0D) AS volume",
                "coalesce(clean_volume_quote_stable, 0D) AS clean_volume",
            )
            for name, (df, clean_count_column, volume_column) in mart_specs.items()
        ),
    )
