"""Detailed views of the trade patterns behind the orderflow flags, for analysts to audit."""

from pyspark.sql import DataFrame

from tradegrain.functions.measures import volume_sum
from tradegrain.functions.sql import named, named_struct, with_columns
from tradegrain.operators.groups import GroupWindowSpec, build_groupings
from tradegrain.plans import flags
from tradegrain.plans.pricing import price_swaps
from tradegrain.plans.staging import stage_swaps, cast_swaps
from tradegrain.plans.trades import group_trades_by_transaction
from tradegrain.schemas import BLOCK_KEY, SWAP_KEY

# Legs are first concatenated in chunks of this many log indexes. A route is a single value, so it must be
# aggregated per transaction, but that step then only collects the partial route strings.
LEGS_PER_CHUNK = 1024

_LEG_FIELDS = {
    "tx_hash": "tx_hash",
    "log_index": "log_index",
    "trader": "trader",
    "volume": "volume_quote_stable",
}


def sandwich_triples(raw_swaps: DataFrame) -> DataFrame:
    """Return every A-B-A direction sequence in a pool and block with its three legs, including overlapping ones."""
    legs = {"first": "opening", "middle": "leg", "last": "closing"}
    is_alternating = flags.is_alternating("opening.code", "leg.code", "closing.code")
    return (
        _with_adjacent_trades(raw_swaps, **_LEG_FIELDS)
        .filter(is_alternating)
        .selectExpr(
            "chain",
            "block_number",
            "pool_address",
            "opening.direction AS outer_direction",
            *(
                f"{leg}.{field} AS {position}_{field}"
                for position, leg in legs.items()
                for field in _LEG_FIELDS
            ),
            "opening.trader = closing.trader AND opening.trader <> trader AS same_outer_trader",
            "size(array_distinct(array(opening.tx_hash, tx_hash, closing.tx_hash))) AS tx_count",
        )
    )


def front_run_candidates(raw_swaps: DataFrame) -> DataFrame:
    """Find trades that another trader precedes in the same direction and follows in the opposite direction.

    The three trades must be in separate transactions. This A-A-B pattern is how a sandwich attack profits, and
    the A-B-A flag does not detect it. `round_trip_return` is the outer trader's return per token at their two
    execution rates, before gas.
    """
    trades = _with_adjacent_trades(
        raw_swaps, **_LEG_FIELDS, rate="try_divide(amount_bought, amount_sold)"
    )
    candidates = trades.filter(
        """opening.code = leg.code AND leg.code + closing.code = 3
           AND opening.trader = closing.trader AND opening.trader <> trader
           AND tx_hash NOT IN (opening.tx_hash, closing.tx_hash) AND opening.tx_hash <> closing.tx_hash"""
    )
    return candidates.selectExpr(
        "chain",
        "tx_hash",
        "log_index",
        "block_number",
        "pool_address",
        "trader",
        "volume_quote_stable",
        "opening.trader AS outer_trader",
        "opening.tx_hash AS opening_tx_hash",
        "closing.tx_hash AS closing_tx_hash",
        "opening.volume AS opening_volume",
        "opening.rate * closing.rate - 1 AS round_trip_return",
    )


def multi_swap_routes(
    raw_swaps: DataFrame, stretch_legs: int = LEGS_PER_CHUNK
) -> DataFrame:
    """Summarize each multi-swap transaction: its route, whether its legs are chained, and its gross volume.

    Gross volume counts a routed trade once per leg; the largest leg is a better estimate of the amount traded.
    """
    window_spec = GroupWindowSpec(
        order=("log_index",),
        distinct={"pool_count": "pool_address"},
        neighbours={"token_before": ("token_bought", -1)},
    )
    trades, by_transaction = group_trades_by_transaction(raw_swaps)
    legs = by_transaction.attach(trades.filter("is_multi_swap_tx"), window_spec)
    route_chunks = (
        with_columns(legs, stretch=f"log_index DIV {stretch_legs}")
        .groupBy("chain", "tx_hash", "stretch")
        .agg(
            *named(
                swaps="count(*)",
                pool_count="max(pool_count)",
                route=_ordered_concat_expr("log_index", "pool_address"),
                token_in="min_by(token_sold, log_index)",
                token_out="max_by(token_bought, log_index)",
                is_chained="bool_and(token_before IS NULL OR token_before = token_sold)",
                has_self_churn="bool_or(is_self_churn)",
                gross_volume=volume_sum(),
                max_leg_volume="max(volume_quote_stable)",
            )
        )
    )
    token_in = "min_by(token_in, stretch)"
    token_out = "max_by(token_out, stretch)"
    return route_chunks.groupBy("chain", "tx_hash").agg(
        *named(
            swaps="sum(swaps)",
            pool_count="max(pool_count)",
            route=_ordered_concat_expr("stretch", "route"),
            token_in=token_in,
            token_out=token_out,
            is_chained="bool_and(is_chained)",
            is_cycle=f"bool_and(is_chained) AND {token_in} = {token_out}",
            has_self_churn="bool_or(has_self_churn)",
            gross_volume="sum(gross_volume)",
            max_leg_volume="max(max_leg_volume)",
        )
    )


def _with_adjacent_trades(raw_swaps: DataFrame, **fields: str) -> DataFrame:
    """Add structs of `fields` for the current (`leg`), previous (`opening`) and next (`closing`) trade.

    Adjacent trades are taken from the same pool and block.
    """
    (by_block,) = build_groupings(cast_swaps(raw_swaps), SWAP_KEY, BLOCK_KEY)
    leg = named_struct(**fields, direction="direction", code=flags.DIRECTION_CODE)
    outer_legs = {"opening": (leg, -1), "closing": (leg, 1)}
    window_spec = GroupWindowSpec(
        within=("pool_address",), order=flags.LOG_ORDER, neighbours=outer_legs
    )
    return with_columns(
        by_block.attach(price_swaps(stage_swaps(raw_swaps)), window_spec), leg=leg
    )


def _ordered_concat_expr(order_col: str, value_col: str) -> str:
    return f"array_join(sort_array(collect_list(struct({order_col}, {value_col}))).{value_col}, '>')"
