"""Quality reports over a directory of input tables. Any output files are written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tradegrain.plans.queries import flagged_trades, noise_flagged_trades
from tradegrain.quality import kpis, rubric, scorecard
from tradegrain.sources.scratch import new_scratch_folder
from tradegrain.sources.tables import read_table, table_location


def annotate_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the noise and orderflow labels for each exported trade."""
    return rubric.annotate_trades(read_table(spark, data_dir, "trade_rows")).selectExpr(
        "row_id",
        "is_dust",
        "is_self_churn",
        "is_clean",
        "same_tx_swap_count",
        "is_multi_swap_tx",
        "same_block_pool_swap_count",
        "same_block_pool_tx_count",
        "is_same_block_pool_burst",
        "is_potential_sandwich_leg",
        "is_orderflow_interesting",
    )


def rubric_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-trade flag mismatches between the warehouse rules and the export rules."""
    return rubric.find_rule_mismatches(flagged_trades(spark, data_dir))


def qc_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall label distribution, clean versus total volume and caveats, and write them as JSON."""
    source = table_location(data_dir, "raw_swaps")
    return scorecard.headline_scorecard(
        scorecard.score_trades(
            flagged_trades(spark, data_dir),
            source,
            new_scratch_folder(spark, "reports"),
        )
    )


def qc_kpis(
    spark: SparkSession,
    data_dir: str,
    unit: str | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Return the twelve KPIs, optionally filtered by unit or metric name."""
    return kpis.select_kpis(
        kpis.build_kpi_table(scorecard.tally(flagged_trades(spark, data_dir))),
        unit,
        metric,
    )


def dust_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rate and clean volume at five USD dust thresholds."""
    return scorecard.threshold_sweep(
        scorecard.tally(noise_flagged_trades(spark, data_dir))
    )


def pool_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return noise metrics per pool to show where total volume is misleading."""
    return scorecard.pool_scorecard(flagged_trades(spark, data_dir))
