"""End-to-end warehouse refresh, from raw logs to the dashboard tables."""

import logging

from pyspark.sql import DataFrame

from tradegrain.dashboard.snapshot import snapshot_marts
from tradegrain.functions.sql import named
from tradegrain.ingest.backfill import backfill
from tradegrain.ingest.config import PoolConfig, valid_chains
from tradegrain.ingest.enrich import upsert_blocks
from tradegrain.ingest.headers import invalid_headers
from tradegrain.plans.marts import MART_KEY
from tradegrain.settings import DustLimits
from tradegrain.warehouse.build import build_marts_from_trade_table
from tradegrain.warehouse.incremental import IncrementalTrades
from tradegrain.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    logs: DataFrame,
    headers: DataFrame,
    config: PoolConfig,
    chain_tips: DataFrame,
    limits: DustLimits = DustLimits(),
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Ingest swaps, enrich blocks, build the marts, publish the snapshot and return its tables.

    The run stops at the first failed stage. Each stage resumes from persisted state, so a rerun produces
    the same result as an uninterrupted run. Only new and changed swaps, blocks and trades are written.
    Mart and snapshot metrics are recomputed from the trade table if it has changed.
    """
    trades = IncrementalTrades(warehouse.incremental_trades(), limits)
    trades.require_same_limits()
    log.info("ingesting swaps")
    backfill(
        logs,
        config,
        chain_tips,
        warehouse.swaps,
        warehouse.checkpoints,
        warehouse.log_quarantine,
        strict=strict,
    )
    swaps = warehouse.swaps.read()
    log.info("storing block facts")
    warehouse.header_quarantine.add(invalid_headers(headers), "header_id")
    upsert_blocks(swaps, headers, valid_chains(config.chains), warehouse.blocks)
    log.info("updating the trades")
    trades.catch_up(warehouse.swaps, warehouse.blocks)
    log.info("building the marts")
    build_marts_from_trade_table(trades, warehouse.marts, strict)
    log.info("publishing the snapshot")
    return snapshot_marts(warehouse.marts, warehouse.snapshot)


def describe_refresh(snapshot: dict[str, DataFrame]) -> DataFrame:
    """Return the volume mart with counts of orderflow-interesting trades and trades with a known block builder."""
    trade_counts = named(
        interesting_trades="count_if(is_orderflow_interesting)",
        trades_with_recipient="count(fee_recipient)",
    )
    return snapshot["volume_by_protocol"].join(
        snapshot["trades"].groupBy(*MART_KEY).agg(*trade_counts), list(MART_KEY)
    )
