"""Dashboard queries over a directory of input tables. Any writes go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tradegrain.dashboard import snapshot, views
from tradegrain.plans.marts import aggregate_market_metrics
from tradegrain.plans.queries import canonical_trades, flagged_trades
from tradegrain.sources.published import TableSet
from tradegrain.sources.scratch import new_scratch_folder


def noise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return noise metrics per chain and protocol, ranked by clean volume and by orderflow-flagged volume."""
    return views.noise_summary(
        aggregate_market_metrics(flagged_trades(spark, data_dir))
    )


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trade counts and volumes across all chains and protocols."""
    return views.headline_totals(
        aggregate_market_metrics(flagged_trades(spark, data_dir))
    )


def trades_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trades, formatted and numbered for display."""
    return views.trades_view(canonical_trades(spark, data_dir))


def orderflow_trades_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orderflow-flagged trades, formatted and numbered for display."""
    return views.orderflow_trades_view(canonical_trades(spark, data_dir))


def first_page_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of both the trades view and the orderflow view."""
    return views.first_pages(canonical_trades(spark, data_dir))


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically publish the seven dashboard tables and return their row counts."""
    target = TableSet(spark, new_scratch_folder(spark, "snapshot"))
    return snapshot.describe_snapshot(
        snapshot.export_snapshot(canonical_trades(spark, data_dir), target, data_dir)
    )
