"""Pool volume, price and trade size metrics over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradegrain.functions.measures import volume_sum_or_zero
from tradegrain.functions.sql import (
    array_of,
    double,
    named,
    named_struct,
    inline_structs,
)
from tradegrain.functions.times import utc_date, utc_hour
from tradegrain.plans.marts import MART_KEY

SIZE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def daily_pool_volume(timestamped_trades: DataFrame) -> DataFrame:
    """Aggregate trades, traders and USD volume per pool and UTC day, excluding trades without a timestamp."""
    valid_trades = timestamped_trades.filter("block_time IS NOT NULL")
    return valid_trades.groupBy(
        "chain", "pool_address", *named(trade_date=utc_date("block_time"))
    ).agg(
        *named(
            trades="count(*)",
            clean_trades="count_if(is_clean)",
            traders="count(DISTINCT trader)",
            volume=volume_sum_or_zero(),
            clean_volume=volume_sum_or_zero("is_clean"),
            interesting_volume=volume_sum_or_zero("is_orderflow_interesting"),
        )
    )


def price_candles(timestamped_trades: DataFrame) -> DataFrame:
    """Build hourly OHLC candles per pool. Dust and self-churn are excluded because their prices are unreliable."""
    price_col = "price_token1_per_token0"
    sort_key = "struct(block_number, log_index, tx_hash)"
    valid_trades = timestamped_trades.filter(
        f"is_clean AND {price_col} IS NOT NULL AND block_time IS NOT NULL"
    )
    return valid_trades.groupBy(
        "chain", "pool_address", *named(hour_start=utc_hour("block_time"))
    ).agg(
        *named(
            trades="count(*)",
            open_price=f"min_by({price_col}, {sort_key})",
            high_price=f"max({price_col})",
            low_price=f"min({price_col})",
            close_price=f"max_by({price_col}, {sort_key})",
            vwap=f"sum({price_col} * volume_token0) / sum(volume_token0)",
            volume_token0="sum(volume_token0)",
        )
    )


def size_quantiles(
    priced_trades: DataFrame, percentiles: Sequence[int] = SIZE_PERCENTS
) -> DataFrame:
    """Estimate USD trade size quantiles per chain and protocol, to help choose a dust threshold."""
    fractions = array_of(double(pct / 100) for pct in percentiles)
    size_stats = (
        priced_trades.filter("volume_quote_stable IS NOT NULL")
        .groupBy(*MART_KEY)
        .agg(
            *named(
                n="count(*)",
                sizes=f"percentile_approx(volume_quote_stable, {fractions}, {_QUANTILE_ACCURACY})",
            )
        )
    )
    quantiles = (
        named_struct(percent=str(pct), n="n", volume=f"sizes[{i}]")
        for i, pct in enumerate(percentiles)
    )
    return size_stats.selectExpr(*MART_KEY, inline_structs(quantiles))
