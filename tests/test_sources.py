"""Tests for published tables, stores, scratch storage and file readers."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import collect_single_row, rows, count_written_rows
from tests.made_up import V3_POOL, block, create_table_df, swap
from tests.stops import stopped_before_publishing
from tradegrain.errors import ConfigError, InputError, WriteConflict
from tradegrain.ingest.landing import LandedTable, describe_logs
from tradegrain.session import default_settings
from tradegrain.sources import files, segmented
from tradegrain.sources.json_files import NODE_HEADERS, NODE_LOGS, read_trade_arrays
from tradegrain.sources.published import (
    PublishedTable,
    ReleaseLog,
    TableSet,
    superseded,
)
from tradegrain.sources.scratch import materialize, new_scratch_folder, scratch_scope
from tradegrain.sources.segmented import SegmentedTable, BlockRange
from tradegrain.sources.stores import BlockStore, Quarantine, SwapStore
from tradegrain.sources.tables import read_table
from tradegrain.sources.yaml_files import (
    read_chain_list,
    read_pool_list,
    read_run_settings,
)


def test_table_replace_is_atomic_for_readers(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    table.replace(spark.range(1), step=1)
    old_snapshot_df = table.read()
    with stopped_before_publishing(tmp_path):
        table.replace(spark.range(5), step=2)
    assert (rows(table.read()), table.notes()) == ([(0,)], {"step": 1})

    table.replace(spark.range(2), step=3)
    assert (rows(table.read()), rows(old_snapshot_df)) == ([(0,), (1,)], [(0,)])
    *old_folders, old_release = superseded(spark, str(tmp_path))
    assert (len(old_folders), Path(old_release).name) == (2, "000000000001.json")
    assert not any(
        folder in file for folder in old_folders for file in table.read().inputFiles()
    )


def test_second_concurrent_writer_raises_write_conflict(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    first_draft = tables.draft()
    second_draft = tables.draft()
    first_draft.write("numbers", spark.range(1))
    with pytest.raises(InputError, match="nothing has been published"):
        tables.read()
    first_draft.publish()
    with pytest.raises(WriteConflict):
        second_draft.publish()
    assert list(tables.read()) == ["numbers"]


def test_finds_current_release_across_sharded_directories(spark, tmp_path):
    releases = ReleaseLog(spark, str(tmp_path))
    for number in (998, 999, 999_999):
        releases.publish({"number": number}, [], patterns=[])
        assert releases.current()["number"] == number + 1
    (tmp_path / "_releases/000001/001").mkdir()
    assert releases.current()["number"] == 1_000_000
    assert len({file.parent for file in tmp_path.rglob("*.json")}) == 3


def test_update_rewrites_only_changed_segments(spark, tmp_path):
    special_char_chain = "a/b c%20=é"
    table = SegmentedTable(spark, str(tmp_path), segment_rows=2)
    other_chain_blocks = [block(1, chain=""), block(1, chain=special_char_chain)]
    table.replace(
        create_table_df(
            spark, "raw_blocks", *map(block, range(1, 7)), *other_chain_blocks
        )
    )
    block_ranges = [BlockRange("alpha", 2, 3), BlockRange(special_char_chain, 0, 9)]
    for _ in range(2):
        table.revise(
            table.locate(block_ranges),
            create_table_df(
                spark, "raw_blocks", block(2), block(5, chain=special_char_chain)
            ),
        )
        assert count_written_rows(tmp_path) == 8 + 2
    retained_rows = [("alpha", number) for number in (1, 2, 4, 5, 6)]
    assert rows(table.read(), "chain", "block_number") == [
        ("", 1),
        (special_char_chain, 5),
        *retained_rows,
    ]
    assert len(superseded(spark, str(tmp_path))) == 2 + 1


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_persistent_tables_use_zstd_unless_session_sets_codec(
    spark, tmp_path, chosen, codec
):
    swaps_df = create_table_df(spark, "raw_swaps", swap("a", 0)).coalesce(1)
    with default_settings(spark, chosen):
        SwapStore(spark, f"{tmp_path}/store").append(swaps_df)
        SegmentedTable(spark, f"{tmp_path}/segmented").replace(swaps_df)
        PublishedTable(spark, f"{tmp_path}/published").replace(swaps_df)
        TableSet(spark, f"{tmp_path}/set").draft().write("swaps", swaps_df)
    actual_codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    ]
    assert actual_codecs == [codec] * 4


def test_small_segments_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segmented, "MERGED_SEGMENTS", 3)
    table = SegmentedTable(spark, str(tmp_path))
    table.replace(create_table_df(spark, "raw_blocks"))
    for number in range(4):
        table.revise(
            table.locate([]), create_table_df(spark, "raw_blocks", block(number))
        )
    assert list(table.segments().values()) == [("alpha", 0, 3, 4)]


def test_retention_preserves_files_linked_by_sibling_table_set(spark, tmp_path):
    table = SegmentedTable(spark, f"{tmp_path}/table")
    tables = TableSet(spark, f"{tmp_path}/set")
    table.replace(create_table_df(spark, "raw_blocks", block(1)))
    draft = tables.draft()
    draft.link("blocks", table.parts())
    draft.publish()
    table.replace(create_table_df(spark, "raw_blocks", block(2)))
    assert rows(tables.read()["blocks"], "block_number") == [(1,)]
    assert [Path(location).suffix for location in superseded(spark, table.root)] == [
        ".json"
    ]


def test_swap_store_append_preserves_existing_files_and_rejects_empty_batch(
    spark, tmp_path
):
    store = SwapStore(spark, str(tmp_path))
    store.append(create_table_df(spark, "raw_swaps", swap("old", 0)).drop("fee_tier"))
    store.append(
        create_table_df(
            spark,
            "raw_swaps",
            swap("new", 0, pool_address=made_up.uppercase_hex(V3_POOL)),
        )
    )
    assert (
        len(
            list(
                tmp_path.glob(
                    f"chain=alpha/pool={V3_POOL}/ingested_date=2025-01-01/*.parquet"
                )
            )
        )
        == 2
    )
    assert rows(store.read(), "tx_hash", "pool", "fee_tier") == [
        ("new", V3_POOL, 500),
        ("old", V3_POOL, None),
    ]
    with pytest.raises(InputError, match="empty batch"):
        store.append(create_table_df(spark, "raw_swaps"))


def test_unversioned_block_partitions_are_read_until_chain_is_replaced(spark, tmp_path):
    store = BlockStore(spark, f"{tmp_path}/blocks")
    assert rows(store.read()) == []
    existing_df = create_table_df(
        spark,
        "raw_blocks",
        block(1, block_timestamp=7),
        block(2, chain="beta", block_timestamp=8),
    )
    existing_df.withColumnRenamed("block_timestamp", "timestamp").write.partitionBy(
        "chain"
    ).parquet(f"{tmp_path}/blocks")
    store.replace_chains(
        create_table_df(spark, "raw_blocks", block(3, block_timestamp=9))
    )
    assert rows(store.read(), "chain", "block_number", "block_timestamp") == [
        ("alpha", 3, 9),
        ("beta", 2, 8),
    ]


def test_quarantine_deduplicates_by_delivery_id(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.add(spark.range(0, 2), "id")
    quarantine.add(spark.range(1, 3), "id")
    assert rows(quarantine.read()) == [(0,), (1,), (2,)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark) as retain:
        scoped_file = materialize(spark.range(2)).inputFiles()[0]
        retained_df = retain(spark.range(1))
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file)
    assert rows(outer_df) == rows(retained_df) == [(0,)]


def test_scratch_folders_use_configured_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=None
    )
    assert new_scratch_folder(fake_spark, "scratch").startswith(
        "hdfs:///shared/scratch-"
    )


def test_cluster_without_checkpoint_dir_raises_config_error():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        new_scratch_folder(fake_spark, "scratch")


@pytest.mark.parametrize(
    ("table", "node_format"), [("raw_logs", NODE_LOGS), ("block_headers", NODE_HEADERS)]
)
def test_node_files_round_trip_and_bad_lines_are_quarantined(
    spark, odd_dir, tmp_path, table, node_format
):
    valid_lines = [
        json.dumps(
            {
                node_format.node_names.get(name, name): value
                for name, value in row.items()
            },
            default=str,
        )
        for row in made_up.generate_edge_case_tables()[table]
    ]
    # Synthetic corrupt records.
    corrupt_lines = ['{"chain": "alpha", ', "not json", '{"chain": "alpha"}']
    (tmp_path / "sent.json").write_text("\n".join(corrupt_lines + valid_lines))
    landing_table = LandedTable(spark, f"{tmp_path}/landed", node_format)
    landing_table.land(f"{tmp_path}/sent.json", stamped=True)
    assert rows(landing_table.read().drop("block_number")) == rows(
        read_table(spark, odd_dir, table)
    )
    assert rows(landing_table.quarantined(), "reason", "unreadable_line") == [
        ("no_delivery_fields", None),
        ("unreadable_json", corrupt_lines[1]),
        ("unreadable_json", corrupt_lines[0]),
    ]


def test_raw_responses_get_ids_in_file_and_line_order_and_are_ingested_once(
    spark, tmp_path
):
    def write_responses(relative_path, *block_numbers):
        (tmp_path / "sent" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "sent" / relative_path).write_text(
            "\n".join(
                json.dumps({"number": hex(n), "gasUsed": 1}) for n in block_numbers
            )
        )

    landing_table = LandedTable(spark, f"{tmp_path}/landed", NODE_HEADERS)
    write_responses("alpha/first answers.json", *range(40), 39)
    write_responses("chain=b+c/answers.json", 7)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        landing_table.land(f"{tmp_path}/sent")
    landing_table.land(f"{tmp_path}/sent")
    write_responses("alpha/a later file.json", 99)
    landing_table.land(f"{tmp_path}/sent", chain="named")
    expected = [("alpha", number) for number in (*range(40), 39)] + [
        ("b+c", 7),
        ("named", 99),
    ]
    landed_df = spark.read.parquet(landing_table.root).filter("fetched_at IS NOT NULL")
    assert rows(landed_df, "header_id", "chain", "block_number") == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]


def test_describe_logs_returns_nulls_for_malformed_fields(spark):
    log_row = collect_single_row(
        describe_logs(
            create_table_df(
                spark, "raw_logs", made_up.log(1, topics=None, log_index_hex="7")
            )
        )
    )
    actual = [
        log_row[name]
        for name in (
            "topic0",
            "topic_count",
            "data_length",
            "block_number",
            "log_index",
        )
    ]
    assert actual == [None, 0, 322, 100, None]


def test_trades_without_ids_are_numbered_in_file_order(spark, tmp_path):
    exported_trades = [{"tx_hash": "b"}, {"tx_hash": "a", "amount_sold": 2}]
    (tmp_path / "my trades.json").write_text(json.dumps(exported_trades, indent=2))
    (tmp_path / "none.json").write_text(" []")
    trades_df = read_trade_arrays(spark, str(tmp_path))
    assert [
        trade[1:] for trade in rows(trades_df, "row_id", "tx_hash", "amount_sold")
    ] == [("b", None), ("a", 2.0)]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [(None, "no file"), ("", "JSON array"), ("{}", "JSON array")],
)
def test_missing_or_non_array_trade_file_raises_input_error(
    spark, tmp_path, content, complaint
):
    if content is not None:
        (tmp_path / "trades.json").write_text(content)
    with pytest.raises(InputError, match=complaint):
        read_trade_arrays(spark, f"{tmp_path}/trades.json")


def test_truncated_json_array_error_includes_file_name(spark, tmp_path):
    # Synthetic corrupt file.
    (tmp_path / "cut.json").write_text('[{"tx_hash": "a"}, {"tx_')
    with pytest.raises(Exception, match=r"cut\.json"):
        read_trade_arrays(spark, str(tmp_path))


def test_yaml_config_lists_are_parsed_and_validated(spark, tmp_path):
    file = tmp_path / "lists.yaml"
    file.write_text(
        "chains:\n  - {name: alpha, chain_id: 1, note: ignored}\npools:\n  - {name: a, fee_tier: many}\n"
    )
    assert rows(read_chain_list(spark, str(file))) == [("alpha", 1, None)]
    with pytest.raises(ConfigError, match="no valid list of pools"):
        read_pool_list(spark, str(file))


def test_settings_apply_defaults_and_resolve_directories(spark, tmp_path):
    file = tmp_path / "config/pipelines.yaml"
    file.parent.mkdir()
    file.write_text("dust_usdc_threshold: 5\nunknown: 1\ncheckpoint_dir: /elsewhere\n")
    settings = read_run_settings(spark, str(file))
    assert (settings.limits.stable, settings.ingest.lookback) == (5, 5000)
    assert (settings.data_dir, settings.checkpoint_dir) == (
        f"file:{tmp_path}/data",
        "file:/elsewhere",
    )


def test_dust_limits_accept_scientific_notation(spark, tmp_path):
    file = tmp_path / "pipelines.yaml"
    file.write_text("dust_token_threshold: 1e-9\ndust_usdc_threshold: 2.5E1\n")
    limits = read_run_settings(spark, str(file)).limits
    assert (limits.token, limits.stable) == (1e-9, 25)
    file.write_text("dust_token_threshold: tiny\n")
    with pytest.raises(ConfigError):
        read_run_settings(spark, str(file))


@pytest.mark.parametrize(
    "content",
    ["chunk_size: ten", "chunk_size: true", "lookback_blocks: 0", "- a list", "a: ["],
)
def test_invalid_settings_file_raises_config_error(spark, tmp_path, content):
    (tmp_path / "pipelines.yaml").write_text(content)
    with pytest.raises(ConfigError):
        read_run_settings(spark, f"{tmp_path}/pipelines.yaml")
