"""Tests for the dashboard snapshot and the panels served from it."""

import pytest

from tests.compare import assert_tables_equal, collect_single_row, rows, run_sql
from tests.stops import stopped_before_publishing
from tradegrain.dashboard.panels import PANELS
from tradegrain.dashboard.snapshot import describe_snapshot, export_snapshot
from tradegrain.plans.queries import canonical_trades
from tradegrain.sources.published import TableSet
from tradegrain.specs import render_spec_sql


@pytest.fixture(scope="module")
def snapshot(spark, odd_dir, tmp_path_factory):
    tables = TableSet(spark, str(tmp_path_factory.mktemp("snapshot")))
    export_snapshot(canonical_trades(spark, odd_dir), tables, odd_dir)
    return tables


def test_snapshot_tables_have_consistent_counts(snapshot, odd_dir):
    num_trades, num_markets = (
        run_sql(render_spec_sql(name), odd_dir).num_rows
        for name in ("canonical_trades", "volume_by_protocol")
    )
    expected_counts = {
        "dust_threshold_sweep": 5,
        "orderflow_signals": num_markets,
        "qc_kpis": 12,
        "run_meta": 1,
        "stat_tests": 6,
        "trades": num_trades,
        "volume_by_protocol": num_markets,
    }
    assert rows(describe_snapshot(snapshot.read())) == [
        (*entry, "warehouse", num_trades) for entry in expected_counts.items()
    ]


@pytest.mark.parametrize(
    ("panel", "statement"),
    [
        ("totals", "headline_totals"),
        ("noise", "noise_summary"),
        ("volume", "volume_by_protocol"),
        ("orderflow", "orderflow_signals"),
        ("latest_trades", "first_page_trades"),
        ("dust_sweep", "dust_threshold_sweep"),
    ],
)
def test_panels_match_reference_sql(snapshot, odd_dir, panel, statement):
    assert_tables_equal(
        PANELS[panel](snapshot.read()), run_sql(render_spec_sql(statement), odd_dir)
    )


@pytest.mark.parametrize(
    ("panel", "column", "descending"),
    [
        ("volume", "clean_volume_quote_stable", True),
        ("kpis", "display_order", False),
        ("rates", "display_order", False),
        ("stat_tests", "test_name", False),
    ],
)
def test_panel_rows_are_sorted_in_display_order(snapshot, panel, column, descending):
    values = [row[column] for row in PANELS[panel](snapshot.read()).collect()]
    assert len(values) > 1
    assert values == sorted(values, reverse=descending)


def test_failed_export_keeps_previous_snapshot_current(snapshot, odd_dir):
    with stopped_before_publishing(snapshot.root):
        export_snapshot(
            snapshot.read()["trades"].filter("false"), snapshot, "elsewhere"
        )
    assert collect_single_row(PANELS["run"](snapshot.read()))["source"] == odd_dir
