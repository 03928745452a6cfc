"""Test config validation, range planning, log decoding and ingestion against hand-computed results."""

import json

import pytest

from tests import made_up
from tests.compare import physical_plan, recorded_plans, rows
from tests.made_up import (
    BACK,
    FORTH,
    UNKNOWN,
    V2_POOL,
    V3_POOL,
    address,
    chain,
    create_table_df,
    header,
    log,
    pool,
    swap,
)
from tests.stops import stopped_before_publishing
from tradegrain.errors import ConfigError
from tradegrain.ingest import queries, ranges
from tradegrain.ingest.backfill import backfill
from tradegrain.ingest.checkpoints import CheckpointTable
from tradegrain.ingest.config import PoolConfig, valid_chains
from tradegrain.ingest.decode import decode_logs
from tradegrain.ingest.enrich import enrich_blocks
from tradegrain.ingest.landing import LandedTable
from tradegrain.ingest.triage import V3_SWAP_TOPIC, classify_and_quarantine_logs
from tradegrain.settings import DustLimits, IngestSettings
from tradegrain.sources.json_files import NODE_LOGS
from tradegrain.sources.stores import BlockStore, Quarantine, SwapStore
from tradegrain.warehouse.layout import Warehouse


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (IngestSettings, {"chunk_size": 0}),
        (IngestSettings, {"chunk_size": 10_001}),
        (IngestSettings, {"lookback": 0}),
        (IngestSettings, {"confirmations": -1}),
        (DustLimits, {"stable": -1}),
        (DustLimits, {"token": float("nan")}),
    ],
)
def test_rejects_invalid_settings(settings, values):
    with pytest.raises(ConfigError):
        settings(**values)


@pytest.mark.parametrize(
    ("pools", "chains", "complaint"),
    [
        ([], [chain()], "pool table is empty"),
        ([pool()], [], "chain table is empty"),
        ([pool(enabled=False)], [chain()], "no pool is active"),
        (
            [pool()],
            [chain(confirmations=-500)],
            "must not be negative, got -500 for alpha",
        ),
    ],
)
def test_rejects_invalid_config(spark, pools, chains, complaint):
    with pytest.raises(ConfigError, match=complaint):
        PoolConfig(
            create_table_df(spark, "pools", *pools),
            create_table_df(spark, "chains", *chains),
        ).validate()


def test_invalid_pool_is_logged_and_raises_only_in_strict_mode(spark, caplog):
    pools_df = create_table_df(
        spark, "pools", pool(), pool(V2_POOL, token0_decimals=19)
    )
    config = PoolConfig(pools_df, create_table_df(spark, "chains", chain()))
    config.validate()
    assert "1 bad_decimals" in caplog.text
    with pytest.raises(ConfigError, match="1 bad_decimals"):
        config.validate(strict=True)


def test_decodes_v2_and_v3_swaps_from_trader_perspective(spark):
    v3_pool_state = (2**96, 1, 0)
    cases = {
        (7, -9, *v3_pool_state): (FORTH, "7", "-9", "USD", "7", "9"),
        (-7, 9, *v3_pool_state): (BACK, "-7", "9", "TKN", "9", "7"),
        (-7, 0, *v3_pool_state): (UNKNOWN, "-7", "0", "USD", "7", "0"),
        (7, 0, 0, 9): (FORTH, "-7", "9", "USD", "7", "9"),
        (0, 9, 7, 0): (BACK, "7", "-9", "TKN", "9", "7"),
        (1, 2, 3, 4): (FORTH, "-1", "4", "USD", "1", "4"),
        (0, 9, 0, 4): (UNKNOWN, "0", "-5", "USD", "9", "4"),
    }
    logs_df = create_table_df(
        spark,
        "raw_logs",
        *(log(log_id, data_words) for log_id, data_words in enumerate(cases)),
    )
    swap_columns = (
        "direction",
        "amount0_raw",
        "amount1_raw",
        "token_sold",
        "amount_sold_raw",
        "amount_bought_raw",
    )
    decoded = rows(
        decode_logs(logs_df, made_up.two_pool_config(spark).pool_lookup()),
        "log_id",
        "trader",
        "sender",
        *swap_columns,
    )
    assert decoded == [
        (log_id, address(1), address(2), *expected)
        for log_id, expected in enumerate(cases.values())
    ]


def test_decode_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = physical_plan(queries.decode_swaps(spark, sample_dir))
    assert "hashpartitioning" not in plan
    assert "Python" not in plan


def test_malformed_logs_are_quarantined_unchanged_with_first_validation_error(
    spark, tmp_path
):
    # Synthetic malformed logs, keyed by the expected quarantine reason.
    malformed_logs = {
        "bad_address_topic": log(1, topics=[V3_SWAP_TOPIC], data_hex=None),
        "bad_data": log(2, data_hex="0x" + "zz" * 160),
        "bad_block_number": log(3, block_number_hex="latest"),
        "bad_log_index": log(4, log_index_hex=""),
        "no_transaction_hash": log(5, transaction_hash=None),
    }
    logs_df = create_table_df(
        spark,
        "raw_logs",
        *malformed_logs.values(),
        log(6),
        log(7, topics=[]),
        log(8, chain="beta"),
    )
    quarantine = Quarantine(spark, str(tmp_path))
    statuses = rows(
        classify_and_quarantine_logs(
            logs_df, made_up.two_pool_config(spark).pool_lookup(), quarantine
        ),
        "log_id",
        "status",
    )
    assert [status for _, status in statuses] == ["malformed"] * 5 + [
        "swap",
        "other_event",
        "unknown_pool",
    ]
    assert rows(quarantine.read()) == [
        (*raw_log.values(), reason) for reason, raw_log in malformed_logs.items()
    ]


def test_log_requests_cover_range_without_gaps_or_overlap(spark, monkeypatch):
    monkeypatch.setattr(ranges, "CHUNKS_PER_RUN", 2)
    config = made_up.two_pool_config(spark, IngestSettings(chunk_size=4, lookback=10))
    tips_df = create_table_df(spark, "chain_tips", {"chain": "alpha", "tip_block": 102})
    checkpoints_df = create_table_df(
        spark, "pool_checkpoints", {"pool_address": V2_POOL, "last_block": 100}
    )
    requests_df = ranges.build_log_requests(
        ranges.plan_ranges(config, tips_df, checkpoints_df), chunk_size=4
    )
    expected_chunks = [(0, 91, 94), (1, 95, 98), (2, 99, 100)]
    assert rows(requests_df) == [
        ("alpha", V3_POOL, V3_SWAP_TOPIC, *chunk) for chunk in expected_chunks
    ]


def test_stale_plan_does_not_rewind_checkpoint(spark, tmp_path):
    checkpoints = CheckpointTable(spark, str(tmp_path))
    for last_block in (200, 150):
        checkpoints.raise_to(
            create_table_df(
                spark,
                "pool_checkpoints",
                {"pool_address": V3_POOL, "last_block": last_block},
            )
        )
    assert rows(checkpoints.read(), "last_block", "action") == [(200, "kept")]


def test_ingest_failure_before_checkpoint_commit_loses_no_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    logs_df = create_table_df(
        spark,
        "raw_logs",
        *(log(block_number, block=block_number) for block_number in (90, 91, 100, 101)),
        log(5, data_hex=""),
    )
    config = made_up.two_pool_config(spark, IngestSettings(lookback=10))

    def backfill_and_get_block_numbers(tip_block):
        tips_df = create_table_df(
            spark, "chain_tips", {"chain": "alpha", "tip_block": tip_block}
        )
        backfill(
            logs_df,
            config,
            tips_df,
            warehouse.swaps,
            warehouse.checkpoints,
            warehouse.log_quarantine,
        )
        return [
            block_number
            for (block_number,) in rows(warehouse.swaps.read(), "block_number")
        ]

    with stopped_before_publishing(tmp_path / "checkpoints"):
        backfill_and_get_block_numbers(102)
    assert backfill_and_get_block_numbers(102) == [91, 91, 100, 100]
    assert backfill_and_get_block_numbers(103) == [91, 91, 100, 100, 101]
    assert backfill_and_get_block_numbers(103) == [91, 91, 100, 100, 101]
    assert rows(warehouse.checkpoints.read(), "pool_address", "last_block") == [
        (V3_POOL, 101),
        (V2_POOL, 101),
    ]
    assert rows(warehouse.log_quarantine.read(), "log_id") == [(5,)]
    assert not list(tmp_path.glob(f"swaps/*/pool={V2_POOL}"))


def test_backfill_scans_blocks_once_and_resumes_from_failed_window(spark, tmp_path):
    class FailOnSecondAppendStore(SwapStore):
        def append(self, swaps, allow_empty=False):
            if not self.is_empty():
                raise OSError("stopped by the test")
            super().append(swaps)

    node_logs = [
        {
            NODE_LOGS.node_names.get(key, key): value
            for key, value in log(n, block=n).items()
        }
        for n in range(110)
    ]
    (tmp_path / "logs.json").write_text(
        "\n".join(json.dumps(record, default=str) for record in node_logs)
    )
    landing_table = LandedTable(spark, f"{tmp_path}/landed", NODE_LOGS)
    warehouse = Warehouse(spark, f"{tmp_path}/stores")
    landing_table.land(f"{tmp_path}/logs.json", chain="alpha")
    config = made_up.two_pool_config(
        spark, IngestSettings(lookback=25, window_blocks=10)
    )
    tips_df = create_table_df(spark, "chain_tips", {"chain": "alpha", "tip_block": 102})
    shared_stores = (warehouse.checkpoints, warehouse.log_quarantine)

    with pytest.raises(OSError):
        backfill(
            landing_table.read(),
            config,
            tips_df,
            FailOnSecondAppendStore(spark, warehouse.swaps.root),
            *shared_stores,
        )
    assert rows(warehouse.checkpoints.read(), "last_block") == [(85,), (85,)]
    with recorded_plans() as plans:
        backfill(landing_table.read(), config, tips_df, warehouse.swaps, *shared_stores)
    (scan,) = [
        line
        for plan in plans
        for line in plan.splitlines()
        if landing_table.root in line
    ]
    assert (
        "GreaterThanOrEqual(block_number,86)" in scan
        and "LessThanOrEqual(block_number,100)" in scan
    )
    assert rows(warehouse.swaps.read(), "block_number") == [
        (block_number,) for block_number in range(76, 101)
    ]


def test_enrichment_reports_missing_headers_and_preserves_other_chains(spark, tmp_path):
    store = BlockStore(spark, str(tmp_path))
    store.replace_chains(
        create_table_df(
            spark, "raw_blocks", made_up.block(1), made_up.block(2, chain="beta")
        )
    )
    swaps_df = create_table_df(
        spark, "raw_swaps", swap("a", 0, 100), swap("b", 1, 100), swap("c", 0, 101)
    )
    headers_df = create_table_df(
        spark,
        "block_headers",
        header(1, 100, fee_recipient="", miner="0xAB"),
        header(2, 500),
    )
    report = enrich_blocks(
        swaps_df,
        headers_df,
        valid_chains(create_table_df(spark, "chains", chain())),
        store,
    )
    assert report == [{"chain": "alpha", "written": 1, "lacking_header": 1}]
    stored_blocks = rows(store.read(), "chain", "block_number", "fee_recipient")
    assert stored_blocks == [("alpha", 100, "0xab"), ("beta", 2, address(0xFEE))]
