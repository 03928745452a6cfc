"""Input table schemas and the key columns shared across jobs."""

# Each key starts with its most selective column, because Spark's sort compares a prefix of the first column.
SWAP_KEY = ("tx_hash", "chain", "log_index")
TRANSACTION_KEY = ("tx_hash", "chain")
BLOCK_KEY = ("block_number", "chain")

# Supported protocols, grouped by Swap event layout.
V2_PROTOCOLS = ("uniswap_v2",)
V3_PROTOCOLS = ("uniswap_v3", "camelot_v3", "aerodrome_slipstream", "pharaoh_v3")
PROTOCOLS = V2_PROTOCOLS + V3_PROTOCOLS

SWAP_FACTS_SCHEMA = """
    chain string, chain_id bigint, protocol string, pool_address string,
    block_number bigint, log_index bigint, tx_hash string, trader string, sender string,
    token0_symbol string, token1_symbol string, token0_decimals bigint, token1_decimals bigint,
    amount0_raw string, amount1_raw string, token_sold string, token_bought string,
    amount_sold_raw string, amount_bought_raw string, sold_decimals bigint, bought_decimals bigint,
    direction string, quote_token string, quote_is_stable boolean, fee_tier bigint
"""

RAW_SWAPS_SCHEMA = f"{SWAP_FACTS_SCHEMA}, ingested_date date"

RAW_BLOCKS_SCHEMA = """
    chain string, chain_id bigint, block_number bigint,
    fee_recipient string, block_hash string, block_timestamp bigint
"""

RAW_LOGS_SCHEMA = """
    log_id bigint, chain string, address string, topics array<string>, data_hex string,
    block_number_hex string, transaction_hash string, log_index_hex string, fetched_at timestamp
"""

BLOCK_HEADERS_SCHEMA = """
    header_id bigint, chain string, number_hex string, block_hash string,
    fee_recipient string, miner string, timestamp_hex string, fetched_at timestamp
"""

TRADE_ROWS_SCHEMA = """
    row_id bigint, tx_hash string, pool_address string, trader string, direction string,
    amount_sold double, amount_bought double, volume_quote_stable double, quote_is_stable boolean,
    block_number bigint, log_index bigint
"""

POOLS_SCHEMA = """
    pool_name string, chain string, protocol string, address string, enabled boolean, fee_tier bigint,
    token0_symbol string, token1_symbol string, token0_decimals bigint, token1_decimals bigint,
    token0_address string, token1_address string, quote_is_stable boolean, quote_token string
"""

CHAINS_SCHEMA = "chain string, chain_id bigint, confirmations bigint"

CHAIN_TIPS_SCHEMA = "chain string, tip_block bigint"

POOL_CHECKPOINTS_SCHEMA = "pool_address string, last_block bigint"

TABLE_SCHEMAS = {
    "raw_swaps": RAW_SWAPS_SCHEMA,
    "raw_blocks": RAW_BLOCKS_SCHEMA,
    "raw_logs": RAW_LOGS_SCHEMA,
    "block_headers": BLOCK_HEADERS_SCHEMA,
    "trade_rows": TRADE_ROWS_SCHEMA,
    "pools": POOLS_SCHEMA,
    "chains": CHAINS_SCHEMA,
    "chain_tips": CHAIN_TIPS_SCHEMA,
    "pool_checkpoints": POOL_CHECKPOINTS_SCHEMA,
}
