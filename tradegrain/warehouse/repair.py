"""Repair the swap store gaps detected by `audits.find_store_gaps`."""

from datetime import date

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named, with_columns
from tradegrain.ingest.config import PoolConfig
from tradegrain.operators.joins import filter_by_keys
from tradegrain.plans.staging import winning_copies
from tradegrain.schemas import SWAP_KEY
from tradegrain.settings import DustLimits
from tradegrain.sources.scratch import materialize
from tradegrain.warehouse.audits import get_checkpointed_swaps
from tradegrain.warehouse.incremental import IncrementalTrades
from tradegrain.warehouse.layout import Warehouse


def restore_missing_swaps(
    warehouse: Warehouse,
    logs: DataFrame,
    config: PoolConfig,
    ingest_date: date,
    limits: DustLimits = DustLimits(),
) -> DataFrame:
    """Append checkpointed swaps missing from the store, update the trade table, and return the restored swaps.

    Existing swap rows and checkpoints are unchanged. Any ingest date can be used, since the trade table tracks
    the store by file rather than by date. A rerun restores no further swaps and completes any interrupted update.
    """
    config.validate()
    trades = IncrementalTrades(warehouse.incremental_trades(), limits)
    trades.require_same_limits()
    expected = materialize(
        winning_copies(
            get_checkpointed_swaps(logs, config, warehouse.checkpoints.read())
        )
    )
    existing_keys = filter_by_keys(
        warehouse.swaps.read().select(*SWAP_KEY), expected.select(*SWAP_KEY)
    )
    missing = expected.join(existing_keys.distinct(), list(SWAP_KEY), "left_anti")
    restored = materialize(with_columns(missing, ingested_date=f"DATE '{ingest_date}'"))
    warehouse.swaps.append(restored, allow_empty=True)
    trades.catch_up(warehouse.swaps, warehouse.blocks)
    return restored


def describe_restored_swaps(restored: DataFrame) -> DataFrame:
    """Return the count and block range of restored swaps for each pool."""
    return restored.groupBy("chain", "pool_address").agg(
        *named(
            restored_swaps="count(*)",
            first_block="min(block_number)",
            last_block="max(block_number)",
        )
    )
