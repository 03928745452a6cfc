"""Store block metadata for the blocks that contain swaps."""

import logging

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named
from tradegrain.ingest.headers import decode_headers
from tradegrain.operators.joins import filter_by_keys
from tradegrain.schemas import BLOCK_KEY
from tradegrain.sources.scratch import materialize
from tradegrain.sources.stores import BlockStore
from tradegrain.sources.tables import collect_summary

log = logging.getLogger(__name__)

BLOCK_COLUMNS = (
    "chain",
    "chain_id",
    "block_number",
    "fee_recipient",
    "block_hash",
    "block_timestamp",
)


def swap_blocks(swaps: DataFrame) -> DataFrame:
    """Return the distinct (chain, block_number) keys of the stored swaps, including superseded versions."""
    return swaps.selectExpr("chain", "block_number").distinct()


def enrich_blocks(
    swaps: DataFrame, headers: DataFrame, chains: DataFrame, store: BlockStore
) -> list[dict]:
    """Overwrite each chain's block metadata with the headers of its swap blocks.

    `chains` comes from `valid_chains`. A chain with no output rows keeps its existing partition. Returns
    per-chain counts of blocks written and blocks still missing a header.
    """
    blocks_with_headers = swap_blocks(swaps).join(
        decode_headers(headers), list(BLOCK_KEY), "left"
    )
    blocks = materialize(blocks_with_headers.join(chains, "chain", "left"))
    is_complete = "header_id IS NOT NULL AND chain_id IS NOT NULL"
    store.replace_chains(blocks.filter(is_complete).selectExpr(*BLOCK_COLUMNS))
    counts = named(
        written=f"count_if({is_complete})", lacking_header="count_if(header_id IS NULL)"
    )
    report = sorted(
        collect_summary(blocks.groupBy("chain").agg(*counts)),
        key=lambda row: row["chain"],
    )
    for row in report:
        log.info(
            "%(chain)s: %(written)d blocks written, %(lacking_header)d lack a header",
            row,
        )
    return report


def upsert_blocks(
    swaps: DataFrame, headers: DataFrame, chains: DataFrame, store: BlockStore
) -> None:
    """Upsert the metadata of blocks that contain swaps.

    Unlike `enrich_blocks`, a block without a header keeps its stored metadata, and no chain is filtered out.
    """
    decoded_headers = materialize(decode_headers(headers))
    swap_block_keys = swap_blocks(
        filter_by_keys(swaps, decoded_headers.select(*BLOCK_KEY))
    )
    updates = decoded_headers.join(swap_block_keys, list(BLOCK_KEY), "left_semi").join(
        chains, "chain", "left"
    )
    store.replace_blocks(materialize(updates.selectExpr(*BLOCK_COLUMNS)))
