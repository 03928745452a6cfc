"""Tests for the canonical trades table: hand-computed results and physical plan structure."""

from datetime import date, timedelta

import pytest

from tests.compare import physical_plan, rows
from tests.made_up import (
    BACK,
    START_TIMESTAMP,
    FORTH,
    UNKNOWN,
    V2_POOL,
    address,
    block,
    create_table_df,
    swap,
)
from tradegrain.plans import queries
from tradegrain.plans.checks import run_checks
from tradegrain.plans.trades import canonical_trades
from tradegrain.session import default_settings
from tradegrain.settings import DustLimits

SWAPS = [
    swap("plain", 0, 1, dollars=3000),
    swap("replayed", 0, 2),
    swap("replayed", 0, 2, dollars=60, ingested_date=date(2025, 2, 1)),
    swap("moved", 5, 1, dollars=10, ingested_date=date(2025, 2, 1)),
    swap("moved", 5, 3, dollars=20),
    swap("at the limit", 0, 4, dollars=1),
    swap("small", 0, 5, dollars=0.999999),
    swap(
        "tiny", 0, 6, quote_is_stable=False, amount_sold_raw="0", amount_bought_raw="5"
    ),
    swap(
        "huge",
        0,
        7,
        amount0_raw="9" * 39,
        amount_sold_raw="9" * 39,
        amount_bought_raw="9" * 38,
    ),
    swap("churn", 0, 8),
    swap("churn", 1, 8, BACK),
    swap("half churn", 0, 9),
    swap("half churn", 1, 9, UNKNOWN),
    swap("route", 0, 10),
    swap("route", 1, 10, BACK, pool_address=V2_POOL),
    *(
        swap(f"run {i}", i * 7, 11, direction)
        for i, direction in enumerate((BACK, BACK, FORTH, BACK, UNKNOWN, BACK))
    ),
]


@pytest.fixture(scope="module")
def trades(spark):
    blocks_df = create_table_df(
        spark,
        "raw_blocks",
        block(1),
        block(1, fee_recipient=address(9), block_timestamp=None),
    )
    trade_rows = (
        canonical_trades(
            create_table_df(spark, "raw_swaps", *SWAPS), blocks_df, timed=True
        )
        .toArrow()
        .to_pylist()
    )
    assert len(trade_rows) == len(SWAPS) - 2
    return {(trade["tx_hash"], trade["log_index"]): trade for trade in trade_rows}


def flagged(trades, flag):
    return sorted(tx_hash for (tx_hash, _), trade in trades.items() if trade[flag])


def test_amounts_are_scaled_and_priced(trades):
    trade = trades["plain", 0]
    actual = [
        trade[name]
        for name in ("pool", "amount_sold", "amount_bought", "price_token1_per_token0")
    ]
    assert actual == ["USD/TKN", 3000, 1.5, 0.0005]


def test_deduplication_prefers_highest_block_then_latest_ingest_date(trades):
    assert (
        trades["moved", 5]["volume_quote_stable"],
        trades["replayed", 0]["volume_quote_stable"],
    ) == (20, 60)
    assert trades["plain", 0]["same_block_pool_swap_count"] == 1


def test_amount_over_38_digits_becomes_null_without_dropping_trade(trades):
    trade = trades["huge", 0]
    assert (
        trade["amount_sold_raw"],
        trade["volume_quote_stable"],
        trade["amount_bought_raw"],
    ) == (None, None, 10**38 - 1)


def test_noise_flags(trades):
    assert flagged(trades, "is_dust") == ["small", "tiny"]
    assert flagged(trades, "is_self_churn") == ["churn", "churn", "half churn"]
    assert len(flagged(trades, "is_clean")) == len(trades) - 5


def test_orderflow_flags(trades):
    assert set(flagged(trades, "is_multi_swap_tx")) == {"churn", "half churn", "route"}
    assert flagged(trades, "is_same_block_pool_burst") == [f"run {i}" for i in range(6)]
    assert flagged(trades, "is_potential_sandwich_leg") == ["run 1", "run 2", "run 3"]
    assert len(flagged(trades, "is_orderflow_interesting")) == 12


def test_trades_are_enriched_with_builder_and_time_from_latest_block_record(trades):
    details = [
        (trade["fee_recipient"], trade["block_time"])
        for trade in (trades["plain", 0], trades["small", 0])
    ]
    assert details == [
        (address(0xFEE), START_TIMESTAMP + timedelta(seconds=1)),
        (None, None),
    ]


def test_both_dust_limits_are_configurable(spark):
    non_stable_swaps = [
        swap(f"unvalued {size}", 0, dollars=size, quote_is_stable=False)
        for size in (2, 3)
    ]
    swaps_df = create_table_df(
        spark,
        "raw_swaps",
        swap("valued 9", 0, dollars=9),
        swap("valued 10", 0, dollars=10),
        *non_stable_swaps,
    )
    trades_df = canonical_trades(
        swaps_df, create_table_df(spark, "raw_blocks"), DustLimits(stable=10, token=3)
    )
    assert rows(trades_df.filter("is_dust"), "tx_hash") == [
        ("unvalued 2",),
        ("valued 9",),
    ]


def test_checks_count_every_kind_of_failure(spark):
    invalid_swaps = [swap("a", 0)] * 3 + [
        swap("b", None, protocol="other_v1"),
        swap("c", 0, protocol=None),
    ]
    checks_df = run_checks(
        stage_swaps=create_table_df(spark, "raw_swaps", *invalid_swaps)
    )
    assert rows(
        checks_df.filter("NOT passed"), "check_name", "rows_checked", "failures"
    ) == [
        ("accepted_values:protocol", 5, 1),
        ("not_null:log_index", 5, 1),
        ("unique:grain", 5, 1),
    ]


@pytest.mark.parametrize(
    ("query", "shuffles", "windows"),
    [
        (queries.canonical_trades, 3, 4),
        (queries.orderflow_signals, 3, 3),
        (queries.volume_by_protocol, 2, 2),
    ],
)
def test_plans_have_expected_shuffle_and_window_counts(
    spark, sample_dir, query, shuffles, windows
):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(query(spark, sample_dir))
    assert (plan.count("Exchange "), plan.count("Window [")) == (shuffles, windows)


def test_selective_query_pushes_down_filter_and_prunes_block_join_and_columns(
    spark, sample_dir
):
    trades_df = queries.canonical_trades(spark, sample_dir)
    plan = physical_plan(trades_df.filter("chain = 'a'").select("protocol", "is_clean"))
    assert "EqualTo(chain,a)" in plan
    assert "Join" not in plan
    assert "token0_symbol" not in plan
