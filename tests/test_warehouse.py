"""Tests for warehouse write jobs, including idempotency and failure recovery."""

from datetime import timedelta

import pytest

from tests import made_up
from tests.compare import (
    assert_tables_equal,
    physical_plan,
    recorded_plans,
    rows,
    count_written_rows,
    run_sql,
    scans_filtered_before_shuffle,
)
from tests.made_up import BACK, START_DATE, block, create_table_df, header, log, swap
from tests.stops import stopped_before_publishing
from tradegrain.dashboard.changes import trade_changes
from tradegrain.errors import ChecksFailed, ConfigError
from tradegrain.ingest.config import valid_chains
from tradegrain.operators import joins
from tradegrain.plans.checks import run_checks
from tradegrain.plans.staging import stage_swaps
from tradegrain.plans.trades import canonical_trades
from tradegrain.session import default_settings
from tradegrain.settings import DustLimits
from tradegrain.sources.published import TableSet, superseded
from tradegrain.sources.segmented import SegmentedTable
from tradegrain.sources.stores import SwapStore
from tradegrain.sources.tables import read_table
from tradegrain.specs import render_spec_sql
from tradegrain.warehouse import audits, merges, queries
from tradegrain.warehouse.build import build_marts
from tradegrain.warehouse.incremental import IncrementalTrades
from tradegrain.warehouse.layout import Warehouse
from tradegrain.warehouse.loading import load_raw_tables
from tradegrain.warehouse.maintenance import compact
from tradegrain.warehouse.refresh import refresh


def test_failed_check_is_recorded_and_aborts_build_only_in_strict_mode(spark, tmp_path):
    marts = TableSet(spark, str(tmp_path))
    blocks_df = create_table_df(spark, "raw_blocks")
    unsupported_swap = swap("a", 0, protocol="other_v1")
    tables = build_marts(
        create_table_df(spark, "raw_swaps", unsupported_swap), blocks_df, marts
    )
    assert rows(tables["checks"].filter("NOT passed"), "model") == [
        ("canonical_trades",),
        ("stage_swaps",),
    ]
    assert {"staged_swaps", "staged_blocks", "trades"} <= {
        view.name for view in spark.catalog.listTables()
    }

    with pytest.raises(ChecksFailed, match="accepted_values:protocol"):
        build_marts(
            create_table_df(spark, "raw_swaps", unsupported_swap, swap("b", 1)),
            blocks_df,
            marts,
            strict=True,
        )
    assert rows(marts.read()["trades"], "tx_hash") == [("a",)]


def test_checks_on_written_table_detect_all_duplicate_keys_by_hash(spark):
    keys = [("a", 0), ("a", 0), ("a", 0), ("a", 1), (None, 0), (None, 0), ("b", 0)]
    swaps_df = create_table_df(spark, "raw_swaps", *(swap(*key) for key in keys))
    checks_df = run_checks(written=swaps_df, stage_swaps=swaps_df)
    failed_checks = rows(
        checks_df.filter("NOT passed"), "check_name", "rows_checked", "failures"
    )
    assert failed_checks == [("not_null:tx_hash", 7, 2), ("unique:grain", 7, 2)]
    assert_tables_equal(checks_df, run_checks(stage_swaps=swaps_df))


def test_empty_stores_load_as_empty_typed_tables_with_a_warning(
    spark, tmp_path, caplog
):
    warehouse = Warehouse(spark, str(tmp_path))
    tables = load_raw_tables(warehouse.swaps, warehouse.blocks, warehouse.raw)
    assert (
        rows(tables["swaps"], "fee_tier")
        == rows(tables["blocks"], "fee_recipient")
        == []
    )
    assert "no swap files" in caplog.text


def test_compaction_preserves_staged_swaps_and_recovers_from_failure(
    spark, odd_dir, tmp_path
):
    store = SwapStore(spark, str(tmp_path))
    raw_swaps_df = read_table(spark, odd_dir, "raw_swaps")
    store.append(raw_swaps_df)
    store.append(raw_swaps_df)
    with stopped_before_publishing(tmp_path):
        compact(store)

    expected = run_sql(render_spec_sql("stage_swaps"), odd_dir)
    rows_before, rows_after, partition_count = map(
        sum, zip(*rows(compact(store), "rows_before", "rows_after", "folders_after"))
    )
    assert (rows_before, rows_after) == (2 * raw_swaps_df.count(), expected.num_rows)
    assert len(store.read().inputFiles()) == partition_count
    assert_tables_equal(stage_swaps(store.read()), expected)
    superseded_paths = superseded(spark, store.root)
    assert f"{tmp_path}/chain=alpha" in superseded_paths
    assert store.tree() not in superseded_paths


def test_swap_merge_moves_updated_row_between_segments_and_is_idempotent(
    spark, tmp_path
):
    table = SegmentedTable(spark, str(tmp_path), segment_rows=1)
    table.replace(
        stage_swaps(
            create_table_df(
                spark, "raw_swaps", swap("moves", 0, 5), swap("stays", 0, 25)
            )
        )
    )
    incoming_df = create_table_df(
        spark,
        "raw_swaps",
        swap("moves", 0, 15),
        swap("stays", 0, 24),
        swap("new", 0, 35),
    )
    assert rows(merges.merge_swaps(table, incoming_df), "tx_hash", "action") == [
        ("moves", "replaced"),
        ("new", "inserted"),
    ]
    merges.merge_swaps(table, incoming_df)
    assert rows(table.read(), "block_number", "tx_hash") == [
        (15, "moves"),
        (25, "stays"),
        (35, "new"),
    ]


@pytest.mark.parametrize("bloom_words", [1, 2**20])
def test_merge_shuffles_only_candidate_duplicates_by_key(
    spark, odd_dir, monkeypatch, bloom_words
):
    monkeypatch.setattr(joins, "_BLOOM_WORDS", bloom_words)
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans() as plans:
        merged_df = queries.merge_new_swaps(spark, odd_dir)
        assert scans_filtered_before_shuffle(
            physical_plan(merged_df), "staged-swaps"
        ) == [True, True]
    (initial_write_plan,) = [
        plan
        for plan in plans
        if "raw_swaps.parquet" in plan and "rangepartitioning" in plan
    ]
    assert scans_filtered_before_shuffle(initial_write_plan, "raw_swaps.parquet") == [
        True,
        True,
    ]
    assert_tables_equal(merged_df, run_sql(render_spec_sql("merge_new_swaps"), odd_dir))


def test_header_merge_prefers_header_on_tie_and_is_idempotent(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path))
    merges.create_block_table(
        table,
        create_table_df(
            spark, "raw_blocks", block(1), block(2), block(3, block_timestamp=None)
        ),
    )
    headers = [
        header(1, 1),
        header(2, 2, timestamp_hex=None),
        header(3, 3, timestamp_hex=None),
    ]
    for _ in range(2):
        merges.merge_headers(table, create_table_df(spark, "block_headers", *headers))
        assert rows(table.read(), "block_number", "origin") == [
            (1, "header"),
            (2, "stored"),
            (3, "header"),
        ]


def test_incremental_trades_match_full_rebuild_after_out_of_order_appends(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    raw_swaps_df = read_table(spark, odd_dir, "raw_swaps")
    warehouse.blocks.replace_chains(read_table(spark, odd_dir, "raw_blocks"))
    mart = IncrementalTrades(warehouse.incremental_trades(segment_rows=50))
    for day_offset, max_day_offset in ((1, 1), (2, 2), (0, 2)):
        warehouse.swaps.append(
            raw_swaps_df.filter(
                raw_swaps_df.ingested_date == START_DATE + timedelta(day_offset)
            )
        )
        if day_offset == 2:
            with stopped_before_publishing(tmp_path / "incremental_trades"):
                mart.catch_up(warehouse.swaps, warehouse.blocks)
            assert mart.last_ingest_day() == START_DATE + timedelta(1)
        mart.catch_up(warehouse.swaps, warehouse.blocks)
        assert mart.last_ingest_day() == START_DATE + timedelta(max_day_offset)
    assert_tables_equal(
        mart.read(), run_sql(render_spec_sql("canonical_trades"), odd_dir)
    )


def test_block_inserts_and_deletes_propagate_to_existing_trades(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.swaps.append(
        create_table_df(spark, "raw_swaps", swap("older", 0, 5), swap("newer", 0, 25))
    )
    mart = IncrementalTrades(warehouse.incremental_trades(segment_rows=1))
    builder = made_up.address(0xFEE)
    mart.catch_up(warehouse.swaps, warehouse.blocks)
    for block_number, expected in (
        (5, [(5, builder), (25, None)]),
        (25, [(5, None), (25, builder)]),
    ):
        warehouse.blocks.replace_chains(
            create_table_df(spark, "raw_blocks", block(block_number))
        )
        mart.catch_up(warehouse.swaps, warehouse.blocks)
        assert rows(mart.read(), "block_number", "fee_recipient") == expected


def test_changed_dust_limits_require_rebuild(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.swaps.append(
        create_table_df(spark, "raw_swaps", swap("small", 0, dollars=3))
    )
    IncrementalTrades(warehouse.incremental_trades()).catch_up(
        warehouse.swaps, warehouse.blocks
    )
    stricter_mart = IncrementalTrades(
        warehouse.incremental_trades(), DustLimits(stable=5)
    )
    with pytest.raises(ConfigError, match="built with DustLimits"):
        stricter_mart.catch_up(warehouse.swaps, warehouse.blocks)
    stricter_mart.catch_up(warehouse.swaps, warehouse.blocks, rebuild=True)
    assert rows(stricter_mart.read(), "is_dust") == [(True,)]


def test_initial_trade_load_shuffles_swaps_only_twice(spark, odd_dir, tmp_path):
    mart = IncrementalTrades(SegmentedTable(spark, str(tmp_path)))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), recorded_plans() as plans:
        mart.apply(
            read_table(spark, odd_dir, "raw_swaps"),
            read_table(spark, odd_dir, "raw_blocks"),
        )
    (plan,) = plans
    # One of the two hash exchanges comes from staging the blocks.
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("Exchange rangepartitioning"),
    ) == (2, 1)
    assert_tables_equal(
        mart.read(), run_sql(render_spec_sql("canonical_trades"), odd_dir)
    )


def test_upserts_filter_stored_rows_before_any_shuffle(spark, tmp_path):
    history_df = create_table_df(spark, "raw_swaps", swap("a", 0, 5), swap("b", 0, 6))
    batch_df = create_table_df(spark, "raw_swaps", swap("a", 0, 7))
    staging_table = SegmentedTable(spark, f"{tmp_path}/staged")
    blocks_df = create_table_df(spark, "raw_blocks")
    mart = IncrementalTrades(SegmentedTable(spark, f"{tmp_path}/trades"))
    staging_table.replace(stage_swaps(history_df))
    mart.apply(history_df, blocks_df)
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans() as plans:
        merges.merge_swaps(staging_table, batch_df)
        mart.apply(batch_df, blocks_df)
    # Skip plans that end in range partitioning, since those rewrite the changed segments.
    fragments_above_scans = [
        text
        for plan in plans
        if "rangepartitioning" not in plan
        for text in plan.split(str(tmp_path))[:-1]
    ]
    assert len(fragments_above_scans) >= 4
    assert all(
        "BroadcastHashJoin" in text.rpartition("Exchange hashpartitioning")[2]
        for text in fragments_above_scans
    )


def test_refresh_writes_each_trade_once_and_matches_full_rebuild(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    config = made_up.two_pool_config(spark)
    logs_df = create_table_df(
        spark, "raw_logs", *(log(log_id, block=log_id // 2) for log_id in range(100))
    )
    headers_df = create_table_df(
        spark, "block_headers", *(header(number, number) for number in range(60))
    )

    def refresh_and_count_written_rows(tip):
        tips_df = create_table_df(
            spark, "chain_tips", {"chain": "alpha", "tip_block": tip}
        )
        snapshot = refresh(warehouse, logs_df, headers_df, config, tips_df)
        assert all(
            "/incremental_trades/" in file for file in snapshot["trades"].inputFiles()
        )
        return [
            count_written_rows(tmp_path / name)
            for name in ("incremental_trades", "blocks")
        ]

    assert [refresh_and_count_written_rows(tip) for tip in (41, 41, 51)] == [
        [80, 40],
        [80, 40],
        [100, 50],
    ]
    assert_tables_equal(
        warehouse.snapshot.read()["trades"],
        canonical_trades(warehouse.swaps.read(), warehouse.blocks.read()),
    )


def test_remined_swap_is_counted_once_in_both_audits(spark):
    chains_df = valid_chains(
        create_table_df(spark, "chains", made_up.chain(), made_up.chain("quiet", 2))
    )
    swaps_df = create_table_df(
        spark,
        "raw_swaps",
        swap("moved", 0, 5),
        swap("moved", 0, 8),
        swap("replay", 0),
        swap("replay", 0),
    )
    audit_rows = rows(audits.remined_swaps(swaps_df, chains_df))
    assert audit_rows == [
        ("alpha", 2, 2, 1, 0.5, 3, 3),
        ("quiet", 2, 0, 0, None, None, None),
    ]

    def make_delivery(log_id, block_number, offset_seconds):
        fetched_at = made_up.START_TIMESTAMP + timedelta(seconds=offset_seconds)
        return log(
            log_id, block=block_number, transaction_hash="moved", fetched_at=fetched_at
        )

    logs_df = create_table_df(
        spark,
        "raw_logs",
        make_delivery(1, 5, 6),
        make_delivery(2, 8, 4008),
        make_delivery(3, 8, 9000),
    )
    headers_df = create_table_df(spark, "block_headers", header(1, 5), header(2, 8))
    delays_df = audits.compute_arrival_delays(
        logs_df, made_up.two_pool_config(spark), headers_df
    )
    assert rows(delays_df) == [("alpha", START_DATE, 1, 1, 4000, 4000)]


def test_trade_changes_reports_differing_rows_and_columns(spark):
    unchanged_swap = swap("stays", 0, 1)
    blocks_df = create_table_df(spark, "raw_blocks", block(4))
    old_df = canonical_trades(
        create_table_df(
            spark, "raw_swaps", unchanged_swap, swap("goes", 0, 2), swap("moves", 0, 3)
        ),
        blocks_df,
    )
    new_df = canonical_trades(
        create_table_df(
            spark,
            "raw_swaps",
            unchanged_swap,
            unchanged_swap,
            swap("moves", 0, 4),
            swap("comes", 0, 5),
        ),
        blocks_df,
    )
    assert rows(
        trade_changes(old_df, new_df),
        "tx_hash",
        "change",
        "changed_columns",
        "old_volume",
        "new_volume",
    ) == [
        ("comes", "added", None, None, 50),
        ("goes", "removed", None, 50, None),
        ("moves", "changed", "block_number,fee_recipient", 50, 50),
    ]


def test_remined_swap_clears_stale_flags_in_previous_block(spark, tmp_path):
    blocks_df = create_table_df(spark, "raw_blocks")
    mart = IncrementalTrades(SegmentedTable(spark, str(tmp_path), segment_rows=1))
    sandwich_swaps = [
        swap("a", 0, 5),
        swap("b", 1, 5, BACK),
        swap("c", 2, 5),
        swap("d", 3, 5, pool_address=made_up.V2_POOL),
    ]
    mart.apply(create_table_df(spark, "raw_swaps", *sandwich_swaps), blocks_df)
    mart.apply(
        create_table_df(
            spark, "raw_swaps", swap("b", 1, 15, BACK), swap("a", 9, 25, BACK)
        ),
        blocks_df,
    )
    columns = (
        "block_number",
        "tx_hash",
        "same_block_pool_swap_count",
        "is_potential_sandwich_leg",
        "is_self_churn",
    )
    assert rows(mart.read(), *columns) == [
        (5, "a", 2, False, True),
        (5, "c", 2, False, False),
        (5, "d", 1, False, False),
        (15, "b", 1, False, False),
        (25, "a", 1, False, True),
    ]
