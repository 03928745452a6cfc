"""Upserts into the staged swap and block tables. Only new or modified segments are written."""

from pyspark.sql import DataFrame

from tradegrain.functions.sql import with_columns
from tradegrain.ingest.headers import decode_headers
from tradegrain.operators.joins import (
    select_key_hashes,
    filter_by_keys,
    split_by_bloom_filter,
)
from tradegrain.operators.ranking import first_row_per_key
from tradegrain.plans.staging import stage_blocks, stage_swaps
from tradegrain.schemas import BLOCK_KEY, SWAP_KEY
from tradegrain.sources.scratch import materialize
from tradegrain.sources.segmented import STORED_AT, SegmentedTable

_BLOCK_FACTS = (
    "chain",
    "block_number",
    "fee_recipient",
    "block_hash",
    "block_timestamp",
)


def merge_swaps(table: SegmentedTable, decoded_swaps: DataFrame) -> DataFrame:
    """Upsert decoded swaps into a table of staged swaps.

    An incoming swap replaces the existing row unless that row has a higher block number. Returns the merged
    keys with an `action` of 'inserted' or 'replaced'. An existing row may be in any block, so all stored keys
    are scanned and filtered to those in the batch. A Bloom filter lets most new swaps bypass the join.
    """
    merge_key = list(SWAP_KEY)
    incoming = materialize(stage_swaps(decoded_swaps))
    table.ensure(incoming.schema)
    existing_keys = table.read().selectExpr(*merge_key, "block_number AS stored_block")
    matched_keys = materialize(
        filter_by_keys(existing_keys, incoming.select(merge_key))
    )
    possible_matches, inserts = split_by_bloom_filter(
        incoming, merge_key, select_key_hashes(matched_keys, merge_key)
    )
    joined = possible_matches.join(matched_keys, merge_key, "left")
    upserts = materialize(
        joined.filter("stored_block IS NULL OR block_number >= stored_block")
    )
    updates = upserts.filter("stored_block IS NOT NULL")
    candidate_rows = table.locate(
        table.spans_of(updates, "stored_block", "stored_block")
    )
    table.revise(
        filter_by_keys(candidate_rows, updates.select(merge_key)),
        upserts,
        added=inserts,
    )
    merged = upserts.unionByName(inserts, allowMissingColumns=True)
    return merged.selectExpr(
        *merge_key, "IF(stored_block IS NULL, 'inserted', 'replaced') AS action"
    )


def create_block_table(table: SegmentedTable, raw_blocks: DataFrame) -> None:
    """Initialize a block table from raw blocks."""
    table.replace(
        stage_blocks(raw_blocks).selectExpr(*_BLOCK_FACTS, "'stored' AS origin"),
        places=raw_blocks,
    )


def merge_headers(table: SegmentedTable, headers: DataFrame) -> None:
    """Upsert headers into a block table. A header replaces the existing row unless that row has a later timestamp."""
    incoming = materialize(
        with_columns(
            decode_headers(headers).selectExpr(*_BLOCK_FACTS), origin="'header'"
        )
    )
    table.ensure(incoming.schema)
    existing = filter_by_keys(
        table.locate(table.spans_of(incoming)), incoming.select(*BLOCK_KEY)
    )
    block_versions = incoming.unionByName(existing, allowMissingColumns=True)
    table.revise(
        existing,
        first_row_per_key(
            block_versions,
            BLOCK_KEY,
            ["block_timestamp DESC", f"{STORED_AT} IS NOT NULL"],
        ),
    )
