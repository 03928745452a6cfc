"""Parse and deduplicate block headers to get each block's builder and timestamp."""

from pyspark.sql import DataFrame

from tradegrain.functions.words import parse_hex_quantity, is_hex_quantity
from tradegrain.operators.ranking import first_row_per_key
from tradegrain.schemas import BLOCK_KEY

_HAS_VALID_NUMBER = is_hex_quantity("number_hex")


def parse_headers(headers: DataFrame) -> DataFrame:
    """Parse the headers that have a valid block number. Supports batch and streaming input.

    Nodes report the builder in either `fee_recipient` or `miner`.
    """
    return headers.filter(_HAS_VALID_NUMBER).selectExpr(
        "chain",
        f"{parse_hex_quantity('number_hex')} AS block_number",
        "header_id",
        "lower(coalesce(nullif(fee_recipient, ''), miner)) AS fee_recipient",
        "block_hash",
        f"{parse_hex_quantity('timestamp_hex')} AS block_timestamp",
    )


def deduplicate_headers(parsed_headers: DataFrame) -> DataFrame:
    """Keep the header with the latest timestamp for each block, breaking ties by the highest `header_id`."""
    return first_row_per_key(
        parsed_headers, BLOCK_KEY, ["block_timestamp DESC", "header_id DESC"]
    )


def decode_headers(headers: DataFrame) -> DataFrame:
    """Return one fee recipient, hash and timestamp per (chain, block_number)."""
    return deduplicate_headers(parse_headers(headers))


def invalid_headers(headers: DataFrame) -> DataFrame:
    """Return the raw headers that have no valid block number, with a `reason` column added."""
    return headers.filter(f"({_HAS_VALID_NUMBER}) IS NOT TRUE").selectExpr(
        "*", "'bad_block_number' AS reason"
    )
