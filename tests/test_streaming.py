"""Check that streaming jobs match their batch equivalents despite out-of-order input and a mid-run failure."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from random import Random

import pytest

from tests import made_up
from tests.compare import assert_tables_equal, rows, count_written_rows, run_sql
from tests.made_up import BACK, FORTH, log, swap
from tests.stops import stopped_before_publishing
from tradegrain.errors import ConfigError
from tradegrain.ingest.config import PoolConfig
from tradegrain.schemas import TABLE_SCHEMAS
from tradegrain.settings import DustLimits
from tradegrain.sources.tables import read_table
from tradegrain.specs import render_spec_sql
from tradegrain.streaming.finality import FinalizedBlockFlagsJob
from tradegrain.streaming.headers import SwapHeaderJoinJob
from tradegrain.streaming.ingest import SwapIngestJob, IngestProgressJob
from tradegrain.streaming.runner import await_all, read_parquet_stream
from tradegrain.streaming.volume import HourlyVolumeJob, VolumeMartJob
from tradegrain.streaming.winners import CurrentSwapsJob


class Inbox:
    """A streaming source directory for one table, read one file per micro-batch."""

    def __init__(self, spark, base_dir, table):
        self._folder = base_dir / table
        self._table = table
        self._folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self._folder), TABLE_SCHEMAS[table], files_per_batch=1
        )

    def land(self, *table_rows):
        file_index = len(list(self._folder.iterdir()))
        made_up.write_table(
            self._folder / f"{file_index}.parquet", self._table, list(table_rows)
        )

    def land_odd_half(self, half_index):
        shuffled_rows = made_up.generate_edge_case_tables()[self._table]
        Random(4).shuffle(shuffled_rows)
        self.land(*shuffled_rows[half_index::2])


def run_with_failure_and_restart(sources, start_job, stop_at=None):
    """Run a job on half the edge-case rows, then resume on the rest, failing once before publishing to `stop_at` if set."""
    for half_index in (0, 1):
        for source in sources:
            source.land_odd_half(half_index)
        if half_index and stop_at:
            with stopped_before_publishing(stop_at):
                await_all(start_job())
        await_all(start_job())


def run_spec_query(spec_name, data_dir):
    return run_sql(render_spec_sql(spec_name), data_dir).to_pylist()


@pytest.fixture
def logs(spark, tmp_path):
    return Inbox(spark, tmp_path, "raw_logs")


@pytest.fixture
def config(spark, odd_dir):
    return PoolConfig.read(spark, odd_dir)


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"


def test_each_delivery_is_decoded_or_quarantined_once(
    spark, logs, config, out, odd_dir
):
    job = SwapIngestJob(spark, out)
    run_with_failure_and_restart([logs], lambda: job.start(logs.stream, config))
    assert_tables_equal(
        job.read(), run_sql(render_spec_sql("dated_deliveries"), odd_dir)
    )
    malformed_ids = [
        (row["log_id"],)
        for row in run_spec_query("triage_logs", odd_dir)
        if row["status"] == "malformed"
    ]
    assert rows(job.quarantined(), "log_id") == sorted(malformed_ids)


def test_current_swaps_match_latest_deliveries(spark, logs, config, out, odd_dir):
    job = CurrentSwapsJob(spark, out, segment_rows=50)
    run_with_failure_and_restart(
        [logs], lambda: job.start(logs.stream, config), stop_at=f"{out}/swaps"
    )
    assert_tables_equal(
        job.read(),
        run_sql(render_spec_sql("latest_deliveries"), odd_dir).select(
            job.read().columns
        ),
    )


def test_rows_written_per_batch_are_independent_of_history_size(spark, tmp_path):
    tip, written_counts = 100_000, []
    replayed_log = log(1, block=tip - 3, transaction_hash="tx103")
    remined_log = log(2, block=tip + 1, transaction_hash="tx105")
    for history_size in (1000, 10_000):
        (run_dir := tmp_path / str(history_size)).mkdir()
        logs = Inbox(spark, run_dir, "raw_logs")
        job = CurrentSwapsJob(spark, f"{run_dir}/out")
        logs.land(
            *(log(100 + depth, block=tip - depth) for depth in range(history_size))
        )
        logs.land(
            replayed_log,
            remined_log,
            *(log(log_id, block=tip + log_id) for log_id in range(3, 23)),
            log(23, topics=[]),
        )
        (query,) = job.start(logs.stream, made_up.two_pool_config(spark))
        await_all([query])
        assert job.read().count() == history_size + 20
        assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 22
        written_counts.append(count_written_rows(run_dir / "out") - history_size)
    assert written_counts[0] == written_counts[1] < 600


def test_restart_with_changed_dust_limits_raises_config_error(spark, tmp_path, out):
    job = VolumeMartJob(spark, out)
    swaps = Inbox(spark, tmp_path, "raw_swaps")
    await_all(job.start(swaps.stream))
    with pytest.raises(ConfigError, match="built with DustLimits"):
        job.start(swaps.stream, DustLimits(stable=5))


def test_progress_counts_every_delivery_once(spark, logs, config, out, odd_dir):
    job = IngestProgressJob(spark, out)
    tips_df = read_table(spark, odd_dir, "chain_tips")
    run_with_failure_and_restart(
        [logs], lambda: job.start(logs.stream, config, tips_df), stop_at=f"{out}/pools"
    )
    status_counts = Counter(
        row["status"] for row in run_spec_query("triage_logs", odd_dir)
    )
    progress = job.read().toPandas()
    assert (progress.events.sum(), progress.malformed_logs.sum()) == (
        status_counts["swap"],
        status_counts["malformed"],
    )
    assert (
        progress.blocks_behind_tip
        == progress.chain.map(dict(rows(tips_df))) - 3_000_000
    ).all()


def test_streaming_volume_mart_matches_batch_mart(spark, tmp_path, out, odd_dir):
    job = VolumeMartJob(spark, out, segment_rows=50)
    swaps = Inbox(spark, tmp_path, "raw_swaps")
    run_with_failure_and_restart(
        [swaps], lambda: job.start(swaps.stream), stop_at=f"{out}/mart"
    )
    assert_tables_equal(
        job.read(), run_sql(render_spec_sql("volume_by_protocol"), odd_dir)
    )


def test_round_trip_across_segments_is_self_churn_until_one_leg_is_superseded(
    spark, tmp_path, out
):
    job = VolumeMartJob(spark, out, segment_rows=1)
    swaps = Inbox(spark, tmp_path, "raw_swaps")

    def process_batches(*batches):
        for batch in batches:
            swaps.land(*batch)
        await_all(job.start(swaps.stream))
        return rows(job.read(), "trade_count", "self_churn_trade_count", "min_block")

    assert process_batches(
        [swap("trip", 0, 5), swap("trip", 1, 25, BACK)], [swap("other", 0, 26)]
    ) == [(3, 2, 5)]
    assert process_batches([swap("trip", 0, 45, BACK)]) == [(3, 0, 25)]


def test_exact_replay_within_hot_transaction_is_idempotent(
    spark, tmp_path, out, small_hot_limit
):
    job = VolumeMartJob(spark, out)
    swaps = Inbox(spark, tmp_path, "raw_swaps")
    legs = [
        swap("crowded", index, direction=(FORTH, BACK)[index % 2], dollars=index)
        for index in range(400)
    ]
    swaps.land(*legs)
    swaps.land(*legs[::3])
    await_all(job.start(swaps.stream))
    assert rows(job.read(), "trade_count", "self_churn_trade_count") == [(400, 400)]


def test_hourly_volume_aggregates_latest_deliveries(
    spark, logs, config, out, odd_dir, tmp_path
):
    job = HourlyVolumeJob(spark, out, segment_rows=50)
    headers_df = read_table(spark, odd_dir, "block_headers")
    run_with_failure_and_restart(
        [logs],
        lambda: job.start(logs.stream, config, headers_df),
        stop_at=f"{out}/hours",
    )

    latest_dir = made_up.write_tables(
        tmp_path / "winners",
        {"raw_swaps": run_spec_query("latest_deliveries", odd_dir)},
    )
    block_times = {
        (h["chain"], h["block_number"]): h["block_timestamp"]
        for h in run_spec_query("decode_block_headers", odd_dir)
    }
    hourly_measures = defaultdict(list)
    for trade in run_spec_query("canonical_trades", latest_dir):
        if (
            timestamp := block_times.get((trade["chain"], trade["block_number"]))
        ) is not None and timestamp < 253_402_300_800:
            hour = datetime.fromtimestamp(timestamp - timestamp % 3600, UTC)
            measures = (1, trade["is_dust"], trade["volume_quote_stable"] or 0)
            hourly_measures[trade["chain"], trade["protocol"], hour].append(measures)
    expected = [
        (*key, *(pytest.approx(sum(measure)) for measure in zip(*hourly_measures[key])))
        for key in sorted(hourly_measures)
    ]
    assert rows(job.read()) == expected


def test_restart_with_new_headers_backfills_swaps_missing_timestamps(spark, logs, out):
    job = HourlyVolumeJob(spark, out)
    config = made_up.two_pool_config(spark)
    logs.land(log(1, block=7))
    await_all(
        job.start(logs.stream, config, made_up.create_table_df(spark, "block_headers"))
    )
    assert rows(job.read()) == []
    await_all(
        job.start(
            logs.stream,
            config,
            made_up.create_table_df(spark, "block_headers", made_up.header(1, 7)),
        )
    )
    assert rows(job.read(), "hour_start", "volume") == [(made_up.START_TIMESTAMP, 5)]


def test_swaps_join_headers_regardless_of_arrival_order(
    spark, logs, config, out, odd_dir, tmp_path
):
    job = SwapHeaderJoinJob(spark, out, segment_rows=50)
    headers = Inbox(spark, tmp_path, "block_headers")
    run_with_failure_and_restart(
        [logs, headers],
        lambda: job.start(logs.stream, config, headers.stream),
        stop_at=f"{out}/swaps",
    )
    assert_tables_equal(
        job.read(), run_sql(render_spec_sql("swaps_with_headers"), odd_dir)
    )


def test_flags_are_published_after_finality_and_updated_by_late_data(spark, logs, out):
    job = FinalizedBlockFlagsJob(
        spark, out, interval="100 milliseconds", segment_rows=2
    )
    reverse_swap_data = (-5, 7, 0, 0, 0)
    (query,) = job.start(logs.stream, made_up.two_pool_config(spark))

    def process_logs(*new_logs):
        logs.land(*new_logs)
        query.processAllAvailable()
        return rows(
            job.read(),
            "block_number",
            "tx_hash",
            "same_block_pool_tx_count",
            "is_potential_sandwich_leg",
        )

    try:
        assert process_logs(log(1, block=10), log(3, block=10), log(4, block=11)) == []
        assert process_logs(log(5, block=12)) == [
            (10, "tx1", 2, False),
            (10, "tx3", 2, False),
        ]
        assert process_logs(log(2, reverse_swap_data, block=10)) == [
            (10, f"tx{leg}", 3, True) for leg in (1, 2, 3)
        ]
        remined_log = log(6, reverse_swap_data, block=13, transaction_hash="tx2")
        assert process_logs(remined_log) == [
            (10, "tx1", 2, False),
            (10, "tx3", 2, False),
            (11, "tx4", 1, False),
        ]
        assert len(process_logs(log(7, topics=[]))) == 3
    finally:
        query.stop()
