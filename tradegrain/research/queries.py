"""Research queries over a directory of input tables. Any output files go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tradegrain.plans.pricing import price_swaps
from tradegrain.plans.queries import flagged_trades, noise_flagged_trades, stage_swaps
from tradegrain.research import markets, orderflow, patterns, traders, valuation
from tradegrain.sources.scratch import new_scratch_folder
from tradegrain.sources.tables import read_table, table_location


def orderflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orderflow pattern volume with noise volume in the exported trades, and write a JSON report."""
    source = table_location(data_dir, "trade_rows")
    return orderflow.report_orderflow(
        read_table(spark, data_dir, "trade_rows"),
        source,
        new_scratch_folder(spark, "reports"),
    )


def flag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade count and volume by combination of noise and orderflow flags."""
    return orderflow.flag_overlap(flagged_trades(spark, data_dir))


def noise_orderflow_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much interesting orderflow the noise flags alone would detect."""
    return orderflow.compare_noise_to_orderflow(flagged_trades(spark, data_dir))


def builder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of interesting orderflow by block builder."""
    return orderflow.builder_concentration(
        flagged_trades(spark, data_dir, with_blocks=True)
    )


def sandwich_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every A-B-A pattern with its three legs."""
    return patterns.sandwich_triples(read_table(spark, data_dir, "raw_swaps"))


def front_run_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades sandwiched by another trader's round trip, with the return on that round trip."""
    return patterns.front_run_candidates(read_table(spark, data_dir, "raw_swaps"))


def multi_swap_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each multi-swap transaction to distinguish routed trades from round trips."""
    return patterns.multi_swap_routes(read_table(spark, data_dir, "raw_swaps"))


def daily_pool_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily trades, traders, and total and clean USD volume per pool."""
    return markets.daily_pool_volume(flagged_trades(spark, data_dir, with_blocks=True))


def pool_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC prices and VWAP per pool."""
    return markets.price_candles(flagged_trades(spark, data_dir, with_blocks=True))


def value_unquoted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value trades that have no USD volume at the latest prior USD price of one of their tokens."""
    return valuation.value_unquoted_trades(noise_flagged_trades(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per chain and protocol."""
    return markets.size_quantiles(price_swaps(stage_swaps(spark, data_dir)))


def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trader and transaction counts per protocol, per chain and overall."""
    return traders.distinct_traders(noise_flagged_trades(spark, data_dir))


def frequent_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routers and bots that receive at least 1% of a chain's swaps."""
    return traders.frequent_traders(stage_swaps(spark, data_dir))


def top_churn_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 traders per chain by self-churn trade count."""
    return traders.top_churn_traders(noise_flagged_trades(spark, data_dir))


def churn_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of wallets and contracts linked by self-churn trades."""
    return traders.churn_clusters(noise_flagged_trades(spark, data_dir))
