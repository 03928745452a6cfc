"""Test the data quality scorecard and KPIs against hand-computed results for ten trades."""

import pytest

from tests.compare import collect_single_row, rows, run_sql
from tests.made_up import BACK, FORTH, address, create_table_df, trade_row
from tradegrain.errors import InputError
from tradegrain.quality import kpis, queries, scorecard
from tradegrain.sources.reports import read_latest_report
from tradegrain.sources.tables import create_local_df
from tradegrain.specs import render_spec_sql

EXPORTED_TRADES = [
    trade_row(1, "large", dollars=700.0),
    trade_row(2, "modest", dollars=7.0),
    trade_row(3, "borderline", dollars=2.7),
    trade_row(4, "dust", dollars=0.3),
    trade_row(5, "without amounts", dollars=None),
    trade_row(6, "churn", FORTH, 45.0),
    trade_row(7, "churn", BACK, 45.0),
    trade_row(8, "opening", FORTH, 80.0, block_number=50),
    trade_row(9, "middle", BACK, 40.0, block_number=50, trader=address(3)),
    trade_row(10, "closing", FORTH, 80.0, block_number=50),
]


@pytest.fixture(scope="module")
def report_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("reports"))


@pytest.fixture(scope="module")
def tallies(spark, report_folder):
    return scorecard.score_export(
        create_table_df(spark, "trade_rows", *EXPORTED_TRADES),
        "ten trades",
        report_folder,
    )


def test_kpi_table_matches_expected_values(tallies):
    assert rows(
        kpis.build_kpi_table(tallies).where("definition <> ''"),
        "display_order",
        "metric",
        "value",
        "unit",
    ) == [
        (1, "trades", 10, "count"),
        (2, "clean_rate", 0.6, "share"),
        (3, "dust_rate", 0.2, "share"),
        (4, "self_churn_rate", 0.2, "share"),
        (5, "noise_share_of_volume", 0.0903, "share"),
        (6, "interesting_rate", 0.5, "share"),
        (7, "interesting_volume_share", 0.29, "share"),
        (8, "sandwich_proxy_rate", 0.3, "share"),
        (9, "multi_swap_rate", 0.2, "share"),
        (10, "burst_rate", 0.3, "share"),
        (11, "total_volume_quote_stable", 1000, "usd"),
        (12, "clean_volume_quote_stable", 909.7, "usd"),
    ]


def test_select_kpis_filters_by_unit_or_metric(tallies):
    kpi_df = kpis.build_kpi_table(tallies)
    assert rows(kpis.select_kpis(kpi_df, unit="usd"), "display_order") == [(11,), (12,)]
    assert rows(kpis.select_kpis(kpi_df, metric="burst_rate"), "value") == [(0.3,)]


def test_warehouse_kpis_match_pandas_reference(spark, odd_dir):
    trades_pdf = run_sql(render_spec_sql("canonical_trades"), odd_dir).to_pandas()
    volume = trades_pdf.volume_quote_stable
    expected = {
        "trades": len(trades_pdf),
        "clean_rate": trades_pdf.is_clean.mean(),
        "dust_rate": trades_pdf.is_dust.mean(),
        "self_churn_rate": trades_pdf.is_self_churn.mean(),
        "noise_share_of_volume": volume[~trades_pdf.is_clean].sum() / volume.sum(),
        "interesting_rate": trades_pdf.is_orderflow_interesting.mean(),
        "interesting_volume_share": volume[trades_pdf.is_orderflow_interesting].sum()
        / volume.sum(),
        "sandwich_proxy_rate": trades_pdf.is_potential_sandwich_leg.mean(),
        "multi_swap_rate": trades_pdf.is_multi_swap_tx.mean(),
        "burst_rate": trades_pdf.is_same_block_pool_burst.mean(),
        "total_volume_quote_stable": volume.sum(),
        "clean_volume_quote_stable": volume[trades_pdf.is_clean].sum(),
    }
    assert dict(
        rows(queries.qc_kpis(spark, odd_dir), "metric", "value")
    ) == pytest.approx(expected, abs=5e-5)


def test_kpis_are_zero_for_empty_input(spark, empty_dir):
    assert rows(queries.qc_kpis(spark, empty_dir), "value") == [(0,)] * 12


def test_report_includes_dust_threshold_sweep(spark, tallies, report_folder):
    report = read_latest_report(spark, report_folder, "scorecard")
    dust_rate_by_threshold = {
        entry["dust_usdc_threshold"]: entry["dust_rate"]
        for entry in report["threshold_sweep"]
    }
    assert dust_rate_by_threshold == {0.1: 0.1, 0.5: 0.2, 1: 0.2, 5: 0.3, 10: 0.4}
    assert (
        report["source"],
        report["caveats"],
        report["volume_impact"]["noisy_volume"],
    ) == ("ten trades", [], 90.3)


def test_scores_legacy_schema_with_missing_flag_columns(spark, tmp_path):
    labelled_rows = [
        {"is_clean": True, "is_self_churn": False, "volume_quote_stable": 20.0},
        {"is_clean": False, "is_self_churn": True, "volume_quote_stable": 80.0},
    ]
    trades_df = create_local_df(
        spark,
        labelled_rows,
        "is_clean boolean, is_self_churn boolean, volume_quote_stable double",
    )
    scores = collect_single_row(
        scorecard.headline_scorecard(
            scorecard.score_trades(trades_df, "older table", str(tmp_path))
        )
    )
    assert (
        scores["orderflow_interesting"],
        scores["noise_caveat"],
        scores["flat_sweep_caveat"],
    ) == (0, True, True)
    assert len(read_latest_report(spark, str(tmp_path), "scorecard")["caveats"]) == 2


def test_rejects_unlabelled_table(spark):
    with pytest.raises(InputError, match="is_clean"):
        scorecard.tally(create_table_df(spark, "trade_rows"))
