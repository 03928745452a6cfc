"""Test approximate aggregates against exact values, and pattern detection against hand-computed results."""

import numpy as np
from pytest import approx

from tests.compare import assert_tables_equal, collect_single_row, rows, run_sql
from tests.made_up import BACK, FORTH, address, create_table_df, swap
from tradegrain.research import patterns, queries, traders
from tradegrain.research.markets import SIZE_PERCENTS
from tradegrain.specs import render_spec_sql


def test_approx_volume_quantiles_are_within_rank_error(spark, mixed_dir):
    trades_pdf = (
        run_sql(render_spec_sql("canonical_trades"), mixed_dir)
        .to_pandas()
        .dropna(subset="volume_quote_stable")
    )
    volumes_by_market = {
        market: np.sort(group.volume_quote_stable)
        for market, group in trades_pdf.groupby(["chain", "protocol"])
    }
    quantiles = rows(queries.approx_volume_quantiles(spark, mixed_dir))
    assert len(quantiles) == len(volumes_by_market) * len(SIZE_PERCENTS)
    for chain, protocol, percentile, n, volume in quantiles:
        ranks = np.flatnonzero(volumes_by_market[chain, protocol] == volume) + 1
        assert n == len(volumes_by_market[chain, protocol])
        assert abs(ranks - n * percentile / 100).min() <= n / 1000 + 1


def test_distinct_counts_are_exact_below_sketch_capacity(spark, mixed_dir):
    exact_counts = run_sql(render_spec_sql("exact_distinct_traders"), mixed_dir)
    assert_tables_equal(queries.approx_distinct_traders(spark, mixed_dir), exact_counts)


def test_distinct_counts_are_within_tolerance_above_sketch_capacity(spark):
    trades_df = spark.range(400_000).selectExpr(
        "string(id % 3) AS chain",
        "'any' AS protocol",
        "string(id) AS tx_hash",
        "string(id % 100000) AS trader",
        "false AS is_clean",
    )
    totals = collect_single_row(
        traders.distinct_traders(trades_df).where("level = 'all'")
    )
    counts = [totals[column] for column in ("traders", "clean_traders", "transactions")]
    assert counts == approx([100_000, 0, 400_000], rel=0.03)


def test_route_is_unchanged_when_aggregated_in_chunks(spark):
    pools = [address(log_index % 3) for log_index in range(10)]
    legs = [
        swap("tx", log_index, 1, (FORTH, BACK)[log_index % 2], pool_address=pool)
        for log_index, pool in enumerate(pools)
    ]
    route = collect_single_row(
        patterns.multi_swap_routes(
            create_table_df(spark, "raw_swaps", *reversed(legs)), stretch_legs=3
        )
    )
    assert (route["route"], route["pool_count"], route["is_cycle"]) == (
        ">".join(pools),
        3,
        True,
    )
    assert (route["gross_volume"], route["max_leg_volume"]) == (500, 50)


def test_front_run_candidate_reports_round_trip_return(spark):
    swaps = [
        swap("opening", 0, dollars=2000),
        swap("enclosed", 1, trader=address(3)),
        swap(
            "closing",
            2,
            direction=BACK,
            dollars=2000,
            amount_bought_raw=str(2100 * 10**6),
        ),
    ]
    candidate = collect_single_row(
        patterns.front_run_candidates(create_table_df(spark, "raw_swaps", *swaps))
    )
    assert (candidate["tx_hash"], candidate["outer_trader"]) == ("enclosed", address(1))
    assert candidate["round_trip_return"] == approx(0.05)
