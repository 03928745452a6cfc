"""Run the ingest steps on a directory of input tables. All writes go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tradegrain.ingest import backfill, decode, enrich, headers, ranges, triage
from tradegrain.ingest.checkpoints import CheckpointTable
from tradegrain.ingest.config import PoolConfig, valid_chains
from tradegrain.sources.scratch import new_scratch_folder
from tradegrain.sources.stores import BlockStore, Quarantine, SwapStore
from tradegrain.sources.tables import read_table

_AMOUNT_COLUMNS = (
    "log_id",
    "direction",
    "amount0_raw",
    "amount1_raw",
    "amount_sold_raw",
    "amount_bought_raw",
)


def validate_config(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the config and report whether each pool is ingested or why it is skipped."""
    config = PoolConfig.read(spark, data_dir)
    config.validate(strict)
    return config.report()


def plan_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of finalized blocks left to ingest for each active pool."""
    return _plan_ranges(spark, data_dir, PoolConfig.read(spark, data_dir)).selectExpr(
        *ranges.RANGE_COLUMNS
    )


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks that contain swaps within the pending block ranges."""
    config = PoolConfig.read(spark, data_dir)
    return ranges.chunk_manifest(
        read_table(spark, data_dir, "raw_logs"),
        config,
        _plan_ranges(spark, data_dir, config),
    )


def triage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw log and quarantine the malformed ones."""
    quarantine = Quarantine(spark, new_scratch_folder(spark, "log-quarantine"))
    return triage.classify_and_quarantine_logs(
        *_read_logs_and_pools(spark, data_dir), quarantine
    )


def decode_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the swap logs of all chains and protocols into a common schema, with pool metadata."""
    return decode.decode_logs(*_read_logs_and_pools(spark, data_dir))


def decode_v2_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the direction and exact amounts of the V2 swap logs."""
    return (
        decode_swaps(spark, data_dir).filter(triage.IS_V2).selectExpr(*_AMOUNT_COLUMNS)
    )


def decode_v3_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the direction and exact amounts of the V3-family swap logs."""
    return (
        decode_swaps(spark, data_dir)
        .filter(f"NOT {triage.IS_V2}")
        .selectExpr(*_AMOUNT_COLUMNS)
    )


def decode_v3_pool_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each V3-family pool's price, liquidity and tick at the end of every block in which it traded."""
    return decode.decode_pool_states(*_read_logs_and_pools(spark, data_dir))


def decode_block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's fee recipient, hash and timestamp. Headers without a valid block number are quarantined."""
    raw_headers = read_table(spark, data_dir, "block_headers")
    Quarantine(spark, new_scratch_folder(spark, "header-quarantine")).add(
        headers.invalid_headers(raw_headers), "header_id"
    )
    return headers.decode_headers(raw_headers)


def advance_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkpoint table as it would be after a completed ingest run."""
    checkpoints = CheckpointTable(
        spark,
        new_scratch_folder(spark, "checkpoints"),
        read_table(spark, data_dir, "pool_checkpoints"),
    )
    checkpoints.advance(plan_block_ranges(spark, data_dir))
    return checkpoints.read()


def backfill_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill into an empty store and return statistics for each active pool."""
    scratch_dir = new_scratch_folder(spark, "backfill")
    store = SwapStore(spark, f"{scratch_dir}/swaps")
    checkpoints = CheckpointTable(
        spark,
        f"{scratch_dir}/checkpoints",
        read_table(spark, data_dir, "pool_checkpoints"),
    )
    ingested = backfill.backfill(
        read_table(spark, data_dir, "raw_logs"),
        PoolConfig.read(spark, data_dir),
        read_table(spark, data_dir, "chain_tips"),
        store,
        checkpoints,
        Quarantine(spark, f"{scratch_dir}/quarantine"),
    )
    return backfill.run_statistics(ingested, store, checkpoints)


def enrich_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fee recipient, hash and timestamp of the blocks that contain swaps, and return the stored rows."""
    store = BlockStore(spark, new_scratch_folder(spark, "blocks"))
    enrich.enrich_blocks(
        read_table(spark, data_dir, "raw_swaps"),
        read_table(spark, data_dir, "block_headers"),
        valid_chains(read_table(spark, data_dir, "chains")),
        store,
    )
    return store.read()


def _plan_ranges(spark: SparkSession, data_dir: str, config: PoolConfig) -> DataFrame:
    tips, checkpoints = (
        read_table(spark, data_dir, name) for name in ("chain_tips", "pool_checkpoints")
    )
    return ranges.plan_ranges(config, tips, checkpoints)


def _read_logs_and_pools(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "raw_logs"),
        PoolConfig.read(spark, data_dir).pool_lookup(),
    )
