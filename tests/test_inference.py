"""Check confidence intervals and hypothesis tests against brute-force results and published critical values."""

from collections import Counter
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest
from pytest import approx

from tests.compare import assert_tables_equal, collect_single_row, rows, run_sql
from tradegrain.inference import queries
from tradegrain.inference.distributions import chi_square_tail, exact_u_cdf
from tradegrain.inference.independence import chi_square
from tradegrain.inference.intervals import mean_volume_interval
from tradegrain.inference.rank_test import mann_whitney
from tradegrain.sources.tables import create_local_df
from tradegrain.specs import render_spec_sql


@pytest.fixture(scope="module")
def all_trades(mixed_dir):
    return run_sql(render_spec_sql("canonical_trades"), mixed_dir).to_pandas()


def create_two_group_trades(spark, interesting_volumes, other_volumes):
    labelled_volumes = [(volume, True) for volume in interesting_volumes] + [
        (volume, False) for volume in other_volumes
    ]
    trades = [
        {
            "chain": "alpha",
            "tx_hash": "tx",
            "log_index": log_index,
            "volume_quote_stable": volume,
            "flag": flag,
        }
        for log_index, (volume, flag) in enumerate(labelled_volumes)
    ]
    schema = "chain string, tx_hash string, log_index bigint, volume_quote_stable double, flag boolean"
    return create_local_df(spark, trades, schema).withColumnRenamed(
        "flag", "is_orderflow_interesting"
    )


def reference_u_statistic(sample_a, sample_b):
    differences = np.subtract.outer(sample_a, sample_b)
    return (differences > 0).sum() + (differences == 0).sum() / 2


def assert_close_to_reference_bootstrap(interval, statistic_fn, sample_size):
    rng = np.random.default_rng(0)
    ci_low, ci_high = np.percentile(
        [
            statistic_fn(rng.integers(sample_size, size=sample_size))
            for _ in range(10_000)
        ],
        [2.5, 97.5],
    )
    assert (interval["n"], interval["replicates"]) == (sample_size, 800)
    assert interval["estimate"] == approx(
        statistic_fn(np.arange(sample_size)), abs=1e-6
    )
    assert [interval["ci_low"], interval["ci_high"]] == approx(
        [ci_low, ci_high], abs=0.15 * (ci_high - ci_low)
    )


def test_noise_share_interval_matches_reference_bootstrap(spark, mixed_dir, all_trades):
    volumes = all_trades.volume_quote_stable.fillna(0).to_numpy()
    noisy_volumes = volumes * ~all_trades.is_clean.to_numpy()
    interval = collect_single_row(queries.bootstrap_noise_share(spark, mixed_dir))
    assert_close_to_reference_bootstrap(
        interval,
        lambda indices: noisy_volumes[indices].sum() / volumes[indices].sum(),
        len(volumes),
    )


def test_mean_volume_interval_matches_reference_bootstrap(spark, mixed_dir, all_trades):
    volumes = all_trades.volume_quote_stable.dropna().to_numpy()
    interval = collect_single_row(queries.bootstrap_mean_volume(spark, mixed_dir))
    assert_close_to_reference_bootstrap(
        interval, lambda indices: volumes[indices].mean(), len(volumes)
    )


def test_bootstrap_handles_outlier_and_skips_null_and_non_finite_volumes(spark):
    volumes = np.array([*range(120), 1e6])
    interval = collect_single_row(
        mean_volume_interval(
            create_two_group_trades(spark, volumes, [None, float("nan"), float("inf")])
        )
    )
    assert_close_to_reference_bootstrap(
        interval, lambda indices: volumes[indices].mean(), len(volumes)
    )


def test_bootstrap_depends_on_seed_but_not_row_order(spark):
    trades_df = create_two_group_trades(spark, np.arange(200.0), [])
    interval = mean_volume_interval(trades_df).toArrow()
    assert_tables_equal(mean_volume_interval(trades_df.repartition(7)), interval)
    assert (
        collect_single_row(mean_volume_interval(trades_df, seed=7))["ci_low"]
        != interval["ci_low"][0].as_py()
    )


def test_mann_whitney_matches_pairwise_reference(spark, mixed_dir, all_trades):
    volumes = all_trades.volume_quote_stable.fillna(0).to_numpy()
    is_interesting = all_trades.is_orderflow_interesting
    interesting_volumes = volumes[is_interesting]
    other_volumes = volumes[~is_interesting]
    n = len(volumes)
    u = reference_u_statistic(interesting_volumes, other_volumes)
    n_pairs = len(interesting_volumes) * len(other_volumes)
    u_std = np.sqrt(n_pairs / n * all_trades.volume_quote_stable.fillna(0).rank().var())
    assert collect_single_row(queries.mann_whitney_volume(spark, mixed_dir)) == {
        "n_interesting": len(interesting_volumes),
        "n_other": len(other_volumes),
        "statistic": u,
        "p_value": approx(
            2 * NormalDist().cdf(-(abs(u - n_pairs / 2) - 0.5) / u_std), abs=1e-6
        ),
        "median_interesting": np.median(interesting_volumes),
        "median_other": np.median(other_volumes),
        "estimate": np.median(interesting_volumes) - np.median(other_volumes),
    }


@pytest.mark.parametrize(
    ("interesting", "other", "expected"),
    [
        ([1.0, 2.0, 4.0], [3.0, 5.0, 6.0, 7.0], [(1.0, round(2 * 2 / 35, 6))]),
        ([None, 0.0, 0.0], [0.0, None, -0.0], [(4.5, 1.0)]),
        ([1.0, 2.0], [3.0, 4.0, 5.0], []),
    ],
    ids=["exact", "all tied", "too few"],
)
def test_mann_whitney_on_small_samples(spark, interesting, other, expected):
    assert (
        rows(
            mann_whitney(create_two_group_trades(spark, interesting, other)),
            "statistic",
            "p_value",
        )
        == expected
    )


@pytest.mark.parametrize(("small", "large"), [(3, 3), (3, 11), (5, 7), (8, 8)])
def test_exact_u_cdf_matches_enumeration(small, large):
    u_counts = Counter(
        sum(ranks) - sum(range(small))
        for ranks in combinations(range(small + large), small)
    )
    for u in u_counts:
        assert exact_u_cdf(u, small, large) == approx(
            sum(u_counts[k] for k in range(u + 1)) / u_counts.total()
        )


def test_exact_u_cdf_handles_very_large_sample():
    assert exact_u_cdf(3 * 10**12 // 2, 3, 10**12) == approx(0.5)


@pytest.mark.parametrize(
    ("dof", "critical_value"),
    [(1, 3.841459), (2, 5.991465), (3, 7.814728), (4, 9.487729)],
)
def test_chi_square_tail_at_five_percent_critical_values(dof, critical_value):
    assert chi_square_tail(critical_value, dof) == approx(0.05, abs=1e-7)


def test_chi_square_matches_reference_formula(spark, mixed_dir):
    crosstab_pdf = run_sql(render_spec_sql("recipient_crosstab"), mixed_dir).to_pandas()
    observed_counts = crosstab_pdf[["interesting_trades", "other_trades"]].to_numpy()
    expected_counts = (
        np.outer(observed_counts.sum(axis=1), observed_counts.sum(axis=0))
        / observed_counts.sum()
    )
    statistic = ((observed_counts - expected_counts) ** 2 / expected_counts).sum()
    p_value = np.exp(-statistic / 2) * (1 + statistic / 2)
    expected_row = (observed_counts.sum(), 4, round(statistic, 4), round(p_value, 6))
    assert rows(queries.chi2_recipient_test(spark, mixed_dir)) == [expected_row]


@pytest.mark.parametrize(
    ("observed", "expected"),
    [
        ([(30, 10), (10, 30)], [(1, 18.05)]),
        ([(5, 5), (5, 6)], [(1, 0.0)]),
        ([(3, 4)], []),
        ([(3, 0), (4, 0)], []),
    ],
    ids=["corrected", "corrected to zero", "one group", "one kind"],
)
def test_chi_square_on_small_contingency_tables(spark, observed, expected):
    groups = [
        {"interesting_trades": n_interesting, "other_trades": n_other}
        for n_interesting, n_other in observed
    ]
    crosstab_df = create_local_df(
        spark, groups, "interesting_trades bigint, other_trades bigint"
    )
    assert rows(chi_square(crosstab_df), "dof", "statistic") == expected


def test_stat_tests_table_reports_all_tests(spark, mixed_dir, all_trades):
    results = {
        row.test_name: row
        for row in queries.stat_tests_table(spark, mixed_dir).collect()
    }
    assert all(
        row.n == len(all_trades) and row.hypothesis and row.interpretation
        for row in results.values()
    )
    mann_whitney_row = results.pop("mannwhitney_volume_interesting_vs_other")
    chi_square_row = results.pop("chi2_interesting_vs_fee_recipient")
    medians = (
        all_trades.volume_quote_stable.fillna(0)
        .groupby(all_trades.is_orderflow_interesting)
        .median()
    )
    assert (mann_whitney_row.estimate, mann_whitney_row.ci_low) == (
        approx(medians[True] - medians[False], abs=1e-6),
        None,
    )
    assert (chi_square_row.estimate, chi_square_row.ci_low) == (4, None)
    assert results["wilson_dust_rate"].estimate == round(all_trades.is_dust.mean(), 6)
    assert len(results) == 4
    assert all(
        row.ci_low < row.statistic == row.estimate < row.ci_high and not row.p_value
        for row in results.values()
    )


def test_inference_queries_handle_empty_input(spark, empty_dir):
    assert rows(queries.stat_tests_table(spark, empty_dir)) == []
    assert rows(queries.bootstrap_mean_volume(spark, empty_dir)) == [(0, 800, 0, 0, 0)]
