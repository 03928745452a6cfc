"""Run the ingestion and trade pipelines from a directory of YAML config files."""

from pyspark.sql import DataFrame

from tradegrain.functions.measures import volume_sum_or_zero
from tradegrain.functions.sql import named
from tradegrain.ingest.backfill import backfill
from tradegrain.ingest.checkpoints import CheckpointTable
from tradegrain.ingest.config import PoolConfig
from tradegrain.sources.yaml_files import (
    read_chain_list,
    read_pool_list,
    read_run_settings,
)
from tradegrain.warehouse.incremental import IncrementalTrades
from tradegrain.warehouse.layout import Warehouse

_TRADE_MEASURES = {
    "trades": "count(*)",
    "dust_trades": "count_if(is_dust)",
    "clean_trades": "count_if(is_clean)",
    "clean_volume": volume_sum_or_zero("is_clean"),
}


def run_configured_pipelines(
    config_dir: str,
    logs: DataFrame,
    chain_tips: DataFrame,
    initial_checkpoints: DataFrame | None = None,
) -> DataFrame:
    """Ingest and label trades as `pipelines.yaml`, `pools.yaml` and `chains.yaml` direct, and report on each pool.

    Nothing is written unless all three files are usable. `first_checkpoints` count until a run has saved its own.
    """
    spark = logs.sparkSession
    settings = read_run_settings(spark, f"{config_dir}/pipelines.yaml")
    pools = read_pool_list(spark, f"{config_dir}/pools.yaml")
    config = PoolConfig(
        pools, read_chain_list(spark, f"{config_dir}/chains.yaml"), settings.ingest
    )
    warehouse = Warehouse(spark, settings.data_dir)
    trades = IncrementalTrades(warehouse.incremental_trades(), settings.limits)
    trades.require_same_limits()

    checkpoints = CheckpointTable(spark, settings.checkpoint_dir, initial_checkpoints)
    backfill_ranges = backfill(
        logs, config, chain_tips, warehouse.swaps, checkpoints, warehouse.log_quarantine
    )
    trades.catch_up(warehouse.swaps, warehouse.blocks)

    event_counts = (
        warehouse.swaps.read()
        .groupBy(*named(pool_address="pool"))
        .agg(*named(events="count(*)"))
    )
    trade_stats = trades.read().groupBy("pool_address").agg(*named(**_TRADE_MEASURES))
    return (
        backfill_ranges.join(event_counts, "pool_address", "left")
        .join(trade_stats, "pool_address", "left")
        .selectExpr(
            *(
                "chain",
                "pool_address",
                "confirmations",
                "from_block",
                "to_block",
                "status",
                "chunks",
            ),
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("events", *_TRADE_MEASURES)
            ),
        )
    )
