"""Check that every query with a SQL spec matches the result of running that spec in DuckDB."""

from functools import partial

from tests.compare import (
    assert_tables_equal,
    physical_plan,
    recorded_plans,
    run_sql,
    run_subtests_concurrently,
)
from tradegrain.catalog import named_queries
from tradegrain.operators import joins
from tradegrain.specs import list_spec_names, render_spec_sql

QUERIES = named_queries()


def check(spark, data_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, data_dir), run_sql(render_spec_sql(name), data_dir)
    )


def test_queries_match_specs_on_sample_and_edge_case_rows(spark, mixed_dir, subtests):
    run_subtests_concurrently(
        subtests,
        partial(check, spark, mixed_dir),
        sorted(QUERIES.keys() & list_spec_names()),
    )


def test_queries_match_specs_with_skewed_keys(
    spark, mixed_dir, small_hot_limit, subtests
):
    query_names = [
        "annotate_trade_rows",
        "builder_concentration",
        "canonical_trades",
        "churn_address_clusters",
        "flag_multi_swap",
        "flag_self_churn",
        "landing_delay_audit",
        "multi_swap_routes",
        "sandwich_triples",
        "timed_trades",
    ]
    run_subtests_concurrently(subtests, partial(check, spark, mixed_dir), query_names)


def test_hot_transactions_and_blocks_need_two_scans_after_skew_detection(
    spark, mixed_dir, small_hot_limit
):
    with recorded_plans() as plans:
        plans.append(physical_plan(QUERIES["canonical_trades"](spark, mixed_dir)))
    assert "".join(plans).count("raw_swaps.parquet") == 2


def test_queries_match_specs_when_config_exceeds_broadcast_threshold(
    spark, odd_dir, monkeypatch, subtests
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    run_subtests_concurrently(
        subtests, partial(check, spark, odd_dir), ["validate_config", "chunk_manifest"]
    )


def test_queries_match_specs_on_empty_input(spark, empty_dir, subtests):
    query_names = [
        "backfill_swaps",
        "build_marts",
        "churn_address_clusters",
        "dust_threshold_sweep",
        "enrich_blocks",
        "headline_totals",
        "merge_block_store",
        "merge_new_swaps",
        "orderflow_report",
        "qc_scorecard",
        "recipient_crosstab",
        "schema_checks",
        "trades_view",
        "triage_logs",
        "value_unquoted_trades",
        "wilson_rate_intervals",
    ]
    run_subtests_concurrently(subtests, partial(check, spark, empty_dir), query_names)
