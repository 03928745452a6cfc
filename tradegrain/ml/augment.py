"""Seeded synthetic trades for five scenarios, used to augment exports too small to cover them all."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tradegrain.errors import ConfigError
from tradegrain.functions.seeded import uniform
from tradegrain.functions.sql import array_of, double, named_struct, text, with_columns
from tradegrain.settings import DEFAULT_SEED

DEFAULT_DRAWS = 80

# Not a valid address, so synthetic trades never share a group with exported trades.
SYNTHETIC_POOL = "drawn-pool"

# USD price of token1 in the synthetic pool, where token0 is the stablecoin.
_TOKEN_PRICE = 2000.0

_FORTH, _BACK = "'0_to_1'", "'1_to_0'"


class TradeLeg(NamedTuple):
    """One trade in a scenario. `transaction` and `trader` are indices local to each sample."""

    direction: str
    volume_factor: float = 1.0
    transaction: int = 0
    trader: int = 0


class TradeScenario(NamedTuple):
    """A template for synthetic trades. The size range is in USD if `stable`, otherwise in whole-token units."""

    name: str
    smallest: float
    largest: float
    legs: tuple[TradeLeg, ...]
    stable: bool = True
    first_block: int = 50_000
    first_log_index: int = 1


TRADE_SCENARIOS = (
    TradeScenario(
        "clean", 20, 5000, (TradeLeg(f"IF(second_chance < 0.5D, {_FORTH}, {_BACK})"),)
    ),
    TradeScenario("dust", 0.01, 0.99, (TradeLeg(_FORTH),)),
    TradeScenario("micro", 1e-12, 1e-7, (TradeLeg(_BACK),), stable=False),
    TradeScenario("churn", 10, 200, (TradeLeg(_FORTH), TradeLeg(_BACK, 0.99))),
    TradeScenario(
        "sandwich",
        50,
        400,
        (
            TradeLeg(_FORTH),
            TradeLeg(_BACK, 0.6, transaction=1, trader=1),
            TradeLeg(_FORTH, 0.9, transaction=2),
        ),
        first_block=60_000,
        first_log_index=10,
    ),
)


def generate_synthetic_trades(
    spark: SparkSession, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `draws` scenarios uniformly from `TRADE_SCENARIOS` and return their trades, without a `row_id`."""
    if draws < 0:
        raise ConfigError(f"the number of draws must not be negative, got {draws}")
    samples = spark.range(draws).selectExpr(
        "id AS draw",
        f"int({uniform(seed, 'id', '0')} * {len(TRADE_SCENARIOS)}) AS kind_number",
        f"{uniform(seed, 'id', '1')} AS first_chance",
        f"{uniform(seed, 'id', '2')} AS second_chance",
    )
    when_clauses = (
        f"WHEN {index} THEN {array_of(_synthetic_trade_expr(scenario, leg_index, leg) for leg_index, leg in enumerate(scenario.legs))}"
        for index, scenario in enumerate(TRADE_SCENARIOS)
    )
    return samples.selectExpr(f"inline(CASE kind_number {' '.join(when_clauses)} END)")


def augment(
    trade_rows: DataFrame, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append synthetic trades to the exported trades, which get `kind` 'base' and are otherwise unchanged."""
    exported = trade_rows.selectExpr("'base' AS kind", "bigint(NULL) AS draw", "*")
    return exported.unionByName(
        generate_synthetic_trades(trade_rows.sparkSession, draws, seed),
        allowMissingColumns=True,
    )


def build_augmented_export(
    trade_rows: DataFrame, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the output of `augment` in the export schema, with large negative row IDs for synthetic trades."""
    row_id = f"coalesce(row_id, {-(2**62)} + draw * 16 + log_index)"
    return with_columns(augment(trade_rows, draws, seed), row_id=row_id).drop(
        "kind", "draw"
    )


def _synthetic_trade_expr(
    scenario: TradeScenario, leg_index: int, leg: TradeLeg
) -> str:
    first_amount, second_amount = (
        f"({double(scenario.smallest)} + {random_column} * {double(scenario.largest - scenario.smallest)})"
        for random_column in ("first_chance", "second_chance")
    )
    usd_amount = f"({first_amount} * {double(leg.volume_factor)})"
    token_amount = f"({usd_amount} / {double(_TOKEN_PRICE)})"
    sells_stablecoin = f"{leg.direction} = {_FORTH}"
    return named_struct(
        kind=text(scenario.name),
        draw="draw",
        tx_hash=f"concat('drawn-tx-', draw, '-{leg.transaction}')",
        pool_address=text(SYNTHETIC_POOL),
        trader=f"concat('drawn-trader-', draw, '-{leg.trader}')",
        direction=leg.direction,
        amount_sold=(
            f"IF({sells_stablecoin}, {usd_amount}, {token_amount})"
            if scenario.stable
            else first_amount
        ),
        amount_bought=(
            f"IF({sells_stablecoin}, {token_amount}, {usd_amount})"
            if scenario.stable
            else second_amount
        ),
        volume_quote_stable=usd_amount if scenario.stable else "double(NULL)",
        quote_is_stable=str(scenario.stable),
        block_number=f"draw + {scenario.first_block}",
        log_index=f"{scenario.first_log_index + leg_index}L",
    )
