"""Tests for diffing two stored trade tables without shuffling unchanged trades."""

from tests.compare import physical_plan, rows, scans_filtered_before_shuffle
from tests.made_up import create_table_df, swap
from tradegrain.dashboard.changes import trade_changes
from tradegrain.functions.sql import with_columns
from tradegrain.plans.trades import canonical_trades
from tradegrain.sources.published import PublishedTable


def stored(trades, path):
    table = PublishedTable(trades.sparkSession, str(path))
    table.replace(trades)
    return table.read()


def write_trades(spark, path, *tx_hashes):
    swaps = create_table_df(
        spark,
        "raw_swaps",
        *(swap(tx_hash, 0, i) for i, tx_hash in enumerate(tx_hashes))
    )
    return stored(canonical_trades(swaps, create_table_df(spark, "raw_blocks")), path)


def test_unchanged_trades_are_filtered_before_full_row_shuffle(spark, tmp_path):
    changes = trade_changes(
        write_trades(spark, tmp_path / "old", "a"),
        write_trades(spark, tmp_path / "new", "a", "b"),
    )
    assert scans_filtered_before_shuffle(physical_plan(changes), str(tmp_path)) == [
        True,
        True,
    ]
    assert rows(changes, "tx_hash", "change") == [("b", "added")]


def test_detects_minimal_value_changes_and_ignores_type_changes(spark, tmp_path):
    trades = write_trades(
        spark, tmp_path / "trades", "same", "time", "bit", "null", None
    )
    old_df = with_columns(
        trades,
        block_time="timestamp_micros(0)",
        amount_sold="1D",
        token_bought="string(NULL)",
    )
    new_df = with_columns(
        old_df,
        log_index="int(log_index)",
        block_time="timestamp_micros(IF(tx_hash = 'time', 1, 0))",
        amount_sold="IF(tx_hash = 'bit', 1.0000000000000002D, 1D)",
        token_sold="IF(tx_hash = 'null', NULL, token_sold)",
        token_bought="IF(tx_hash = 'null', token_sold, NULL)",
    )
    changes = trade_changes(
        stored(old_df, tmp_path / "old"), stored(new_df, tmp_path / "new")
    )
    assert rows(changes, "tx_hash", "change", "changed_columns") == [
        (None, "added", None),
        (None, "removed", None),
        ("bit", "changed", "amount_sold"),
        ("null", "changed", "token_sold,token_bought"),
        ("time", "changed", "block_time"),
    ]
