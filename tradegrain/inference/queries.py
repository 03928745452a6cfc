"""Queries that compute confidence intervals and hypothesis tests from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tradegrain.inference import independence, intervals, rank_test, table
from tradegrain.plans.queries import flagged_trades, noise_flagged_trades, price_trades
from tradegrain.sources.scratch import materialize


def wilson_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clean, interesting and dust rates with 95% Wilson intervals."""
    return intervals.wilson_rates(flagged_trades(spark, data_dir))


def bootstrap_noise_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the noise share of dollar volume with a 95% bootstrap interval."""
    return intervals.noise_share_interval(noise_flagged_trades(spark, data_dir))


def bootstrap_mean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean dollar volume per trade with a 95% bootstrap interval."""
    return intervals.mean_volume_interval(price_trades(spark, data_dir))


def mann_whitney_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether dollar volume differs between orderflow-interesting trades and other trades."""
    return rank_test.mann_whitney(flagged_trades(spark, data_dir))


def recipient_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interesting and other trades for the top four fee recipients, grouping the rest as 'other'."""
    return independence.recipient_crosstab(
        flagged_trades(spark, data_dir, with_blocks=True)
    )


def chi2_recipient_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether interesting orderflow is independent of the block's fee recipient."""
    return independence.chi_square(recipient_crosstab(spark, data_dir))


def stat_tests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of confidence intervals and hypothesis tests."""
    trades = flagged_trades(spark, data_dir, with_blocks=True)
    return table.stat_tests(materialize(trades.selectExpr(*table.TESTED_COLUMNS)))
