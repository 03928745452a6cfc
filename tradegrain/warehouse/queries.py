"""Entry points that run warehouse jobs on a directory of input tables. Writes go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tradegrain.ingest.config import PoolConfig, valid_chains
from tradegrain.ingest.queries import decode_swaps
from tradegrain.operators.joins import left_join_sparse
from tradegrain.plans.staging import stage_swaps
from tradegrain.schemas import SWAP_KEY
from tradegrain.sources.published import TableSet
from tradegrain.sources.scratch import new_scratch_folder
from tradegrain.sources.segmented import SegmentedTable
from tradegrain.sources.stores import SwapStore
from tradegrain.sources.tables import read_table
from tradegrain.warehouse import audits, build, maintenance, merges


def write_swap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write swaps partitioned by chain, pool and ingest date, and return per-partition statistics."""
    store = SwapStore(spark, new_scratch_folder(spark, "swaps"))
    store.append(read_table(spark, data_dir, "raw_swaps"))
    return maintenance.describe_partitions(store)


def merge_new_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged swaps, upsert the decoded logs, and return every swap with its merge action."""
    table = SegmentedTable(spark, new_scratch_folder(spark, "staged-swaps"))
    raw_swaps = read_table(spark, data_dir, "raw_swaps")
    table.replace(stage_swaps(raw_swaps, written=True), places=raw_swaps)
    merge_actions = merges.merge_swaps(table, decode_swaps(spark, data_dir))
    return left_join_sparse(table.read(), merge_actions, SWAP_KEY).selectExpr(
        "chain",
        "tx_hash",
        "log_index",
        "block_number",
        "pool_address",
        "trader",
        "direction",
        "amount_sold_raw",
        "amount_bought_raw",
        "coalesce(action, 'kept') AS action",
    )


def merge_block_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged blocks, upsert the block headers, and return the merged table."""
    table = SegmentedTable(spark, new_scratch_folder(spark, "staged-blocks"))
    merges.create_block_table(table, read_table(spark, data_dir, "raw_blocks"))
    merges.merge_headers(table, read_table(spark, data_dir, "block_headers"))
    return table.read()


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the three marts, and return their reconciliation report."""
    raw_swaps, raw_blocks = (
        read_table(spark, data_dir, name) for name in ("raw_swaps", "raw_blocks")
    )
    return build.reconcile_marts(
        build.build_marts(
            raw_swaps, raw_blocks, TableSet(spark, new_scratch_folder(spark, "marts"))
        )
    )


def audit_duplicate_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the swaps that are stored more than once."""
    return audits.find_duplicate_swaps(read_table(spark, data_dir, "raw_swaps"))


def audit_reorg_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each chain's swaps that were re-mined despite having the required confirmations."""
    chains = valid_chains(read_table(spark, data_dir, "chains"))
    return audits.remined_swaps(read_table(spark, data_dir, "raw_swaps"), chains)


def landing_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from block time to a swap's first arrival, per chain and day."""
    logs, headers = (
        read_table(spark, data_dir, name) for name in ("raw_logs", "block_headers")
    )
    return audits.compute_arrival_delays(
        logs, PoolConfig.read(spark, data_dir), headers
    )


def audit_unenriched_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocks that have swaps but no row in `raw_blocks` yet."""
    return audits.find_unenriched_blocks(
        *(
            read_table(spark, data_dir, name)
            for name in ("raw_swaps", "raw_blocks", "block_headers")
        )
    )


def audit_store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the swaps covered by each pool's checkpoint that are missing from the store."""
    return audits.find_store_gaps(
        read_table(spark, data_dir, "raw_swaps"),
        read_table(spark, data_dir, "raw_logs"),
        PoolConfig.read(spark, data_dir),
        read_table(spark, data_dir, "pool_checkpoints"),
    )
