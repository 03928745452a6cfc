"""Load the many small files of the swap and block stores into two raw tables."""

import logging

from pyspark.sql import DataFrame

from tradegrain.functions.sql import named, text
from tradegrain.session import run_concurrently
from tradegrain.sources.published import TableSet
from tradegrain.sources.stores import BlockStore, SwapStore

log = logging.getLogger(__name__)

# Column to null-check in each table. Nulls indicate files with an older schema or blocks without a builder.
_COMPLETENESS_CHECK_COLUMNS = {"swaps": "quote_is_stable", "blocks": "fee_recipient"}


def load_raw_tables(
    swap_store: SwapStore, block_store: BlockStore, raw_tables: TableSet
) -> dict[str, DataFrame]:
    """Create or replace the 'swaps' and 'blocks' tables. An empty store yields an empty table with the expected schema."""
    if swap_store.is_empty():
        log.warning("no swap files under %s", swap_store.root)
    draft = raw_tables.draft()
    run_concurrently(
        raw_tables.spark,
        lambda: draft.write("swaps", swap_store.read()),
        lambda: draft.write("blocks", block_store.read()),
    )
    draft.publish()
    return raw_tables.read()


def describe_raw_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, block range and incomplete row count per table and chain."""
    swaps, blocks = (
        tables[name].selectExpr(
            f"{text(name)} AS table_name",
            "chain",
            "block_number",
            f"{column} IS NULL AS is_null",
        )
        for name, column in _COMPLETENESS_CHECK_COLUMNS.items()
    )
    return (
        swaps.union(blocks)
        .groupBy("table_name", "chain")
        .agg(
            *named(
                row_count="count(*)",
                min_block="min(block_number)",
                max_block="max(block_number)",
                null_rows="count_if(is_null)",
            )
        )
    )
