"""Dashboard panels: small tables served from a snapshot in display order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrain.dashboard import views
from tradegrain.plans.marts import MART_KEY, VOLUME_MEASURES
from tradegrain.quality.kpis import select_kpis

Snapshot = dict[str, DataFrame]


def _market_figures_from_marts(snapshot: Snapshot) -> DataFrame:
    """Rebuild the `aggregate_market_metrics` output from the two stored marts to avoid scanning the trades."""
    return snapshot["volume_by_protocol"].join(
        snapshot["orderflow_signals"].drop(*VOLUME_MEASURES), list(MART_KEY)
    )


def _sort_by_volume_desc(mart: DataFrame, volume_column: str) -> DataFrame:
    return mart.orderBy(F.desc_nulls_last(volume_column), *MART_KEY)


PANELS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "totals": lambda snapshot: views.headline_totals(
        _market_figures_from_marts(snapshot)
    ),
    "noise": lambda snapshot: views.noise_summary(
        _market_figures_from_marts(snapshot)
    ).orderBy(*MART_KEY),
    "volume": lambda snapshot: _sort_by_volume_desc(
        snapshot["volume_by_protocol"], "clean_volume_quote_stable"
    ),
    "orderflow": lambda snapshot: _sort_by_volume_desc(
        snapshot["orderflow_signals"], "interesting_volume_quote_stable"
    ),
    "latest_trades": lambda snapshot: views.first_pages(snapshot["trades"]).orderBy(
        "page", "row_position"
    ),
    "kpis": lambda snapshot: snapshot["qc_kpis"].orderBy("display_order"),
    "rates": lambda snapshot: select_kpis(snapshot["qc_kpis"], unit="share").orderBy(
        "display_order"
    ),
    "dust_sweep": lambda snapshot: snapshot["dust_threshold_sweep"].orderBy(
        "dust_usdc_threshold"
    ),
    "stat_tests": lambda snapshot: snapshot["stat_tests"].orderBy("test_name"),
    "run": lambda snapshot: snapshot["run_meta"],
}
