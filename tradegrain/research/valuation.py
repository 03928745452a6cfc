"""USD valuation of trades in pools without a stablecoin, which the volume metrics exclude."""

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named, named_struct, inline_structs
from tradegrain.operators.ordering import forward_fill
from tradegrain.plans.flags import HAS_KNOWN_DIRECTION
from tradegrain.sources.scratch import materialize

_TRADE_ORDER = ("block_number", "log_index", "tx_hash")
_IS_PRICE_SOURCE = (
    f"is_clean AND {HAS_KNOWN_DIRECTION} AND price_token1_per_token0 IS NOT NULL"
)


def value_unquoted_trades(trades: DataFrame) -> DataFrame:
    """Value each trade that has no USD volume at the latest prior USD price of one of its tokens.

    `trades` comes from `build_noise_flagged_trades`. Prices come from clean trades against a stablecoin in any
    pool on the same chain, with no staleness limit. Trades with no matching price are kept with a null valuation.

    This is an as-of join: price observations and lookups are sorted together by chain, token and trade order,
    and the latest price is forward-filled across range partitions. This avoids skew from sending all rows for
    the most widely traded token to one task.
    """
    is_unquoted = "volume_quote_stable IS NULL"
    is_token0_priced = "quote_token <=> 'token1'"
    sides = (
        named_struct(
            side="0",
            token="token0_symbol",
            amount="volume_token0",
            is_priced=is_token0_priced,
        ),
        named_struct(
            side="1",
            token="token1_symbol",
            amount="volume_token1",
            is_priced=f"NOT {is_token0_priced}",
        ),
    )
    token_rows = trades.selectExpr("*", inline_structs(sides)).filter(
        f"{is_unquoted} OR is_priced AND {_IS_PRICE_SOURCE}"
    )
    usd_price = (
        "IF(side = 0, price_token1_per_token0, try_divide(1, price_token1_per_token0))"
    )
    price_source = named_struct(
        **{column: column for column in (*_TRADE_ORDER, "chain", "token")},
        usd_price=usd_price,
    )
    events = token_rows.select(
        "chain",
        "token",
        *_TRADE_ORDER,
        "pool_address",
        "side",
        "amount",
        *named(asks=is_unquoted, source=f"IF({is_unquoted}, NULL, {price_source})"),
    )
    filled_lookups = forward_fill(
        materialize(events), ["chain", "token", *_TRADE_ORDER], "source"
    ).filter("asks")
    is_valid_match = (
        "amount IS NOT NULL AND source.chain = chain AND source.token = token"
    )
    latest_prices = filled_lookups.groupBy(
        "chain", "tx_hash", "log_index", "block_number", "pool_address"
    ).agg(
        *named(
            best=f"max(struct(source, -side AS preference, amount)) FILTER (WHERE {is_valid_match})"
        )
    )
    return latest_prices.selectExpr(
        "* EXCEPT (best)",
        "best.source.token AS priced_token",
        "best.source.usd_price",
        "best.source.tx_hash AS source_tx_hash",
        "best.source.log_index AS source_log_index",
        "block_number - best.source.block_number AS age_blocks",
        "best.source.usd_price * best.amount AS volume_usd",
    )
