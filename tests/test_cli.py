"""End-to-end tests for the CLI commands."""

import json

import pytest
import yaml

from tests import made_up
from tests.compare import rows
from tests.made_up import block, header, log, swap, trade_row
from tradegrain.cli import main
from tradegrain.sources.reports import read_latest_report
from tradegrain.sources.segmented import SegmentedTable
from tradegrain.streaming.ingest import IngestProgressJob


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, checks its exit status and returns the printed rows."""

    def run_command(command, status=0):
        assert main(command.split()) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def data(spark, tmp_path):
    """Write two swaps and three logs: a reversal of one swap, a reorg of the other, and a log in an unconfirmed block."""
    reversal = log(
        1,
        (-5 * 10**6, 10**15, 0, 0, 0),
        100,
        transaction_hash="reversed",
        log_index_hex="0x1",
    )
    tables = {
        "raw_swaps": [swap("reversed", 0, 90), swap("moved", 0, 91)],
        "raw_blocks": [block(90)],
        "raw_logs": [
            reversal,
            log(2, block=101, transaction_hash="moved"),
            log(3, block=102),
        ],
        "block_headers": [header(1, 101), header(2, 0, number_hex=None)],
        "pools": [made_up.pool(), made_up.pool(made_up.V2_POOL, "other_v1")],
        "chains": [made_up.chain()],
        "chain_tips": [{"chain": "alpha", "tip_block": 103}],
        "pool_checkpoints": [{"pool_address": made_up.V3_POOL, "last_block": 95}],
    }
    return made_up.write_tables(tmp_path / "data", tables)


def test_refresh_runs_end_to_end_and_is_idempotent(spark, run, data, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}/stores"
    run(f"adopt {warehouse_arg} --data {data}")
    run(f"refresh {warehouse_arg} --data {data} --strict", status=2)
    assert not (tmp_path / "stores/marts").exists()

    (market,) = run(f"refresh {warehouse_arg} --data {data}")
    assert (
        market["trade_count"],
        market["self_churn_trade_count"],
        market["trades_with_recipient"],
    ) == (3, 2, 2)
    assert (market["clean_volume_quote_stable"], market["max_block"]) == (5, 101)
    assert run(f"refresh {warehouse_arg} --data {data}") == [market]

    assert run(f"panel totals {warehouse_arg}")[0]["volume_stable"] == 60
    assert run(f"scorecard {tmp_path}/stores/marts --out {tmp_path}/reports")[0][
        "noise_caveat"
    ]
    assert run(f"superseded {tmp_path}/stores/snapshot") == []
    assert len(run(f"superseded {tmp_path}/stores/checkpoints")) == 4

    run(f"build {warehouse_arg} --dust-dollars 6")
    changes = run(
        f"changes {tmp_path}/stores/snapshot {tmp_path}/stores/marts --out {tmp_path}/changes"
    )
    assert changes == [{"chain": "alpha", "added": 0, "removed": 0, "changed": 2}]


def test_run_uses_config_files_and_repair_backfills_skipped_blocks(run, data, tmp_path):
    configs = {
        "pools": {"pools": [made_up.pool()]},
        "chains": {"chains": [made_up.chain(confirmations=0)]},
    }
    (tmp_path / "config").mkdir()
    for name, content in (
        configs | {"pipelines": {"lookback_blocks": 1, "confirmations": 1}}
    ).items():
        run(f"run {tmp_path}/config --data {data}", status=2)
        (tmp_path / f"config/{name}.yaml").write_text(
            yaml.safe_dump(content | {"data_dir": "stores"})
        )
    (pool,) = run(f"run {tmp_path}/config --data {data}")
    assert (
        pool["from_block"],
        pool["to_block"],
        pool["trades"],
        pool["clean_volume"],
    ) == (102, 102, 1, 5)

    repair_command = (
        f"repair --warehouse {tmp_path}/stores --data {data} --run-date 2020-01-01"
    )
    assert [
        (pool["restored_swaps"], pool["first_block"]) for pool in run(repair_command)
    ] == [(2, 100)]
    assert run(repair_command) == []


def test_stages_run_individually(run, data, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}/stores"
    (planned,) = run(
        f"plan {warehouse_arg} --data {data} --lookback 1 --requests {tmp_path}/requests"
    )
    (ingested,) = run(
        f"backfill {warehouse_arg} --data {data} --lookback 1 --run-date 2025-03-01"
    )
    assert (planned["from_block"], ingested["events"], ingested["last_block"]) == (
        101,
        1,
        101,
    )
    assert run(f"enrich-blocks {warehouse_arg} --data {data}") == [
        {"chain": "alpha", "written": 1, "lacking_header": 0}
    ]
    assert [table["row_count"] for table in run(f"load-raw {warehouse_arg}")] == [1, 1]
    assert (
        run(f"build {warehouse_arg} --dust-dollars 6 --strict")[0]["dust_trade_count"]
        == 1
    )
    assert len(run(f"snapshot {warehouse_arg}")) == 7
    assert run(f"compact {warehouse_arg}")[0]["rows_after"] == 1
    assert run(f"update-trades {warehouse_arg}") == [{"last_ingest_day": "2025-03-01"}]


@pytest.mark.parametrize(("protocol", "status"), [("uniswap_v2", 0), ("other_v1", 1)])
def test_exit_status_reflects_check_result(run, tmp_path, protocol, status):
    partition_dir = tmp_path / "swaps/chain=alpha/pool=any/ingested_date=2025-01-01"
    made_up.write_table(
        partition_dir / "swaps.parquet", "raw_swaps", [swap("tx", 0, protocol=protocol)]
    )
    assert len(run(f"check --warehouse {tmp_path}", status)) == 16


def test_reporting_training_and_scoring_from_small_export(spark, run, data, tmp_path):
    export_path = tmp_path / "trades.json"
    out_dir = f"{tmp_path}/out"
    export_path.write_text(
        json.dumps([trade_row(1, "a"), trade_row(2, "b", dollars=0.7)])
    )
    assert [
        step["dust"]
        for step in run(f"scorecard-from-files {export_path} --out {out_dir}")
    ] == [0, 0, 1, 1, 1]

    (evidence,) = run(
        f"orderflow-report --files {export_path} --out {out_dir} --augment --seed 7"
    )
    assert read_latest_report(spark, out_dir, "orderflow")["evidence"] == evidence
    (train_result,) = run(
        f"train --files {export_path} --out {out_dir} --target noise --augment --seed 7"
    )
    assert train_result["n_rows"] == evidence["trades"] > 82
    assert train_result["f1"] >= 0.75

    run(f"adopt --warehouse {tmp_path}/stores --data {data}")
    run(
        f"score --warehouse {tmp_path}/stores --model {train_result['model_file']} --out {out_dir}/scores"
    )
    assert rows(spark.read.parquet(f"{out_dir}/scores"), "tx_hash", "label") == [
        ("moved", 0),
        ("reversed", 0),
    ]


def test_reads_options_from_file_and_pools_from_yaml(run, data, tmp_path):
    (tmp_path / "pools.yaml").write_text(yaml.safe_dump({"pools": [made_up.pool()]}))
    (tmp_path / "options").write_text(f"--data={data}\n--pools={tmp_path}/pools.yaml\n")
    assert [
        pool["status"] for pool in run(f"validate-config @{tmp_path}/options --strict")
    ] == ["active"]


def test_adopt_imports_checkpoints_from_json_files(run, data, tmp_path):
    (tmp_path / "pool.json").write_text(
        json.dumps({"pool": made_up.V3_POOL, "last_block": 77}, indent=2)
    )
    run(
        f"adopt --warehouse {tmp_path}/stores --data {data} --pool-checkpoints {tmp_path}/*.json"
    )
    assert (
        run(f"plan --warehouse {tmp_path}/stores --data {data}")[0]["from_block"] == 78
    )


def test_audits_read_warehouse_tables(spark, run, data, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}/stores"
    data_arg = f"--data {data}"
    run(f"adopt {warehouse_arg} {data_arg}")
    expected_counts = {
        "folders": 1,
        "duplicates": 0,
        f"reorgs {data_arg}": 1,
        f"blocks {data_arg}": 1,
        f"gaps {data_arg}": 1,
    }
    for i, (audit, count) in enumerate(expected_counts.items()):
        run(f"audit {audit} {warehouse_arg} --out {tmp_path}/{i}")
        assert spark.read.parquet(f"{tmp_path}/{i}").count() == count


def test_landed_records_are_merged_into_new_tables(spark, run, data, tmp_path):
    (tmp_path / "headers.json").write_text(
        json.dumps({"number": "0x10", "miner": "0xAB"})
    )
    landed = run(
        f"land headers {tmp_path}/headers.json --chain alpha --out {tmp_path}/landed"
    )
    assert landed == [{"loaded": 1, "quarantined": 0}]
    run(f"merge-headers --block-headers {tmp_path}/landed --out {tmp_path}/blocks")
    assert rows(
        SegmentedTable(spark, f"{tmp_path}/blocks").read(),
        "block_number",
        "fee_recipient",
    ) == [(16, "0xab")]
    assert run(f"merge-swaps --data {data} --out {tmp_path}/swaps") == [
        {"action": "inserted", "count": 3}
    ]


def test_named_query_writes_output(spark, run, data, tmp_path):
    run(f"query stage_blocks --data {data} --out {tmp_path}/blocks")
    assert rows(spark.read.parquet(f"{tmp_path}/blocks"), "block_number") == [(90,)]


def test_stream_processes_available_data_and_terminates(spark, run, data, tmp_path):
    made_up.write_table(tmp_path / "inbox/logs.parquet", "raw_logs", [log(1)])
    run(f"stream progress --data {data} --inbox {tmp_path}/inbox --out {tmp_path}/out")
    assert rows(
        IngestProgressJob(spark, f"{tmp_path}/out").read(),
        "events",
        "blocks_behind_tip",
    ) == [(1, 3)]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("validate-config", "give --pools or --data"),
        ("validate-config --chunk-size 0", "chunk size"),
        ("scorecard {0}/missing --out {0}", "no table at"),
        ("snapshot --warehouse {0}", "nothing has been published"),
    ],
)
def test_invalid_input_logs_error_message(run, tmp_path, caplog, line, complaint):
    run(line.format(tmp_path), status=2)
    assert complaint in caplog.text
