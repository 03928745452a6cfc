"""Decode V2 and V3 Swap events into a common schema.

V2 data holds four unsigned words: token0 in, token1 in, token0 out, token1 out. V3 data holds the two
signed amounts, positive when the pool received the token, followed by the pool's price, liquidity and
tick. Decoded V2 amounts have the opposite sign: negative when the pool received the token.
"""

from pyspark.sql import DataFrame

from tradegrain.functions import words
from tradegrain.functions.sql import named, with_columns
from tradegrain.ingest.triage import IS_V2, triage_logs
from tradegrain.operators.ranking import first_row_per_key

DECODED_COLUMNS = (
    "log_id",
    "chain",
    "chain_id",
    "protocol",
    "pool_address",
    "block_number",
    "log_index",
    "tx_hash",
    "trader",
    "sender",
    "token0_symbol",
    "token1_symbol",
    "token0_decimals",
    "token1_decimals",
    "amount0_raw",
    "amount1_raw",
    "token_sold",
    "token_bought",
    "amount_sold_raw",
    "amount_bought_raw",
    "sold_decimals",
    "bought_decimals",
    "direction",
    "quote_token",
    "quote_is_stable",
    "fee_tier",
)

_IN0, _IN1, _OUT0, _OUT1 = (f"word{index}" for index in range(4))
_ZERO = words.ZERO_WORD

_DIRECTION = f"""IF({IS_V2},
    CASE WHEN {_IN0} > {_ZERO} AND {_OUT1} > {_ZERO} THEN '0_to_1'
         WHEN {_IN1} > {_ZERO} AND {_OUT0} > {_ZERO} THEN '1_to_0' ELSE 'unknown' END,
    CASE WHEN {words.is_positive("word0")} AND {words.is_negative("word1")} THEN '0_to_1'
         WHEN {words.is_positive("word1")} AND {words.is_negative("word0")} THEN '1_to_0' ELSE 'unknown' END)"""

_REVERSED = "direction = '1_to_0'"

# Select the words holding the sold and bought amounts. V2 swaps with an unknown direction use the
# first non-zero word on each side.
_SOLD_WORD = f"IF({_REVERSED} OR {IS_V2} AND {_IN0} = {_ZERO}, word1, word0)"
_BOUGHT_WORD = f"""IF({IS_V2},
    IF(direction = '0_to_1' OR {_OUT0} = {_ZERO}, {_OUT1}, {_OUT0}),
    IF({_REVERSED}, word0, word1))"""


def decode_logs(logs: DataFrame, pools: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode each well-formed Swap event in a batch or streaming DataFrame into one row, without deduplicating.

    `pools` comes from `PoolConfig.pool_lookup`. Amounts are exact decimal strings of arbitrary length.
    `extra_columns` are SQL expressions over the log and pool columns.
    """
    return decode_triaged(triage_logs(logs, pools), *extra_columns)


def decode_triaged(triaged: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode swaps from the output of `triage_logs`. See `decode_logs`."""
    parsed_logs = with_columns(
        _filter_swap_logs(triaged),
        sender=words.topic_address("get(topics, 1)"),
        trader=words.topic_address("get(topics, 2)"),
        **{f"word{index}": words.word("data_hex", index) for index in range(4)},
    )
    with_sides = with_columns(
        with_columns(parsed_logs, direction=_DIRECTION),
        sold_word=_SOLD_WORD,
        bought_word=_BOUGHT_WORD,
    )
    with_amounts = with_columns(
        with_sides,
        sold=words.to_decimal_string("sold_word", signed=f"NOT {IS_V2}"),
        bought=words.to_decimal_string("bought_word", signed=f"NOT {IS_V2}"),
    )
    swaps = with_columns(
        with_amounts,
        tx_hash="transaction_hash",
        amount0_raw=_token_amount(
            "0_to_1", _IN0, _OUT0, v3_amount=f"IF({_REVERSED}, bought, sold)"
        ),
        amount1_raw=_token_amount(
            "1_to_0", _IN1, _OUT1, v3_amount=f"IF({_REVERSED}, sold, bought)"
        ),
        amount_sold_raw="replace(sold, '-')",
        amount_bought_raw="replace(bought, '-')",
        token_sold=f"IF({_REVERSED}, token1_symbol, token0_symbol)",
        token_bought=f"IF({_REVERSED}, token0_symbol, token1_symbol)",
        sold_decimals=f"IF({_REVERSED}, token1_decimals, token0_decimals)",
        bought_decimals=f"IF({_REVERSED}, token0_decimals, token1_decimals)",
    )
    return swaps.selectExpr(*DECODED_COLUMNS, *extra_columns)


def decode_pool_states(logs: DataFrame, pools: DataFrame) -> DataFrame:
    """Decode each V3 pool's price, liquidity and tick after its last swap per block. Out-of-range values are null."""
    state_words = {
        name: words.word("data_hex", i)
        for i, name in enumerate(("price", "depth", "tick"), start=2)
    }
    states = with_columns(
        _filter_swap_logs(triage_logs(logs, pools)).filter(f"NOT {IS_V2}"),
        **state_words,
    )
    latest = first_row_per_key(
        states,
        ["block_number", "pool_address", "chain"],
        ["log_index DESC", "log_id DESC"],
    )
    return latest.select(
        "chain",
        "pool_address",
        "block_number",
        "log_index",
        *named(
            sqrt_price_x96=words.unsigned_to_decimal_string("price", bits=160),
            liquidity=words.unsigned_to_decimal_string("depth", bits=128),
            tick=words.int24("tick"),
        ),
    )


def _filter_swap_logs(triaged: DataFrame) -> DataFrame:
    return with_columns(
        triaged.filter("verdict = 'swap'"),
        block_number=words.parse_hex_quantity("block_number_hex"),
        log_index=words.parse_hex_quantity("log_index_hex"),
    )


def _token_amount(
    sell_direction: str, amount_in: str, amount_out: str, v3_amount: str
) -> str:
    """Return a token's signed amount, reusing `sold` and `bought` except for V2 swaps with an unknown direction."""
    return f"""CASE WHEN NOT {IS_V2} THEN {v3_amount}
                    WHEN direction = 'unknown' THEN {words.difference_to_decimal_string(amount_out, amount_in)}
                    WHEN direction = '{sell_direction}' THEN '-' || sold
                    ELSE bought END"""
