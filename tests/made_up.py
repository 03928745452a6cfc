"""Factories for test input rows. All chains, addresses, hashes and amounts are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradegrain.ingest.config import PoolConfig
from tradegrain.ingest.triage import V2_SWAP_TOPIC, V3_SWAP_TOPIC
from tradegrain.schemas import TABLE_SCHEMAS
from tradegrain.settings import IngestSettings
from tradegrain.sources.tables import create_local_df

FORTH = "0_to_1"
BACK = "1_to_0"
UNKNOWN = "unknown"
START_DATE = date(2025, 1, 1)
START_TIMESTAMP = datetime(2025, 1, 1, 20, tzinfo=UTC)
START_EPOCH_SECONDS = int(START_TIMESTAMP.timestamp())

_FIVE_DOLLARS_SOLD = (5 * 10**6, -(10**15), 2**96, 10**18, 0)


def address(number: int) -> str:
    return f"0x{number:040x}"


def uppercase_hex(hex_text: str) -> str:
    return "0x" + hex_text[2:].upper()


def word(value: int) -> str:
    return f"{value % 2**256:064x}"


V3_POOL, V2_POOL = address(0xAA), address(0xBB)


def swap(
    tx_hash: str,
    log_index: int,
    block: int = 100,
    direction: str = FORTH,
    dollars: float = 50,
    **other,
) -> dict:
    """Build a raw_swaps row for a pool where token0 is USD and token1 is priced at 2,000 USD."""
    stable = ("USD", 6, round(dollars * 10**6))
    volatile = ("TKN", 18, round(dollars * 10**6) * 10**12 // 2000)
    sold, bought = (volatile, stable) if direction == BACK else (stable, volatile)
    sign = -1 if direction == BACK else 1
    return {
        "chain": "alpha",
        "chain_id": 1,
        "protocol": "uniswap_v3",
        "pool_address": V3_POOL,
        "block_number": block,
        "log_index": log_index,
        "tx_hash": tx_hash,
        "trader": address(1),
        "sender": address(2),
        "token0_symbol": "USD",
        "token1_symbol": "TKN",
        "token0_decimals": 6,
        "token1_decimals": 18,
        "amount0_raw": str(sign * stable[2]),
        "amount1_raw": str(-sign * volatile[2]),
        "token_sold": sold[0],
        "sold_decimals": sold[1],
        "amount_sold_raw": str(sold[2]),
        "token_bought": bought[0],
        "bought_decimals": bought[1],
        "amount_bought_raw": str(bought[2]),
        "direction": direction,
        "quote_token": "token0",
        "quote_is_stable": True,
        "fee_tier": 500,
        "ingested_date": START_DATE,
    } | other


def block(number: int, **other) -> dict:
    return {
        "chain": "alpha",
        "chain_id": 1,
        "block_number": number,
        "fee_recipient": address(0xFEE),
        "block_hash": f"0x{word(number)}",
        "block_timestamp": START_EPOCH_SECONDS + number,
    } | other


def log(
    log_id: int, words: Iterable[int] = _FIVE_DOLLARS_SOLD, block: int = 100, **other
) -> dict:
    """Build a Swap event log for the V2 pool if given four data words, otherwise for the V3 pool."""
    data = [word(value) for value in words]
    pool_address, topic = (
        (V2_POOL, V2_SWAP_TOPIC) if len(data) == 4 else (V3_POOL, V3_SWAP_TOPIC)
    )
    return {
        "log_id": log_id,
        "chain": "alpha",
        "address": pool_address,
        "topics": [topic, f"0x{word(2)}", f"0x{word(1)}"],
        "data_hex": "0x" + "".join(data),
        "block_number_hex": hex(block),
        "transaction_hash": f"tx{log_id}",
        "log_index_hex": "0x0",
        "fetched_at": START_TIMESTAMP,
    } | other


def header(header_id: int, number: int, **other) -> dict:
    return {
        "header_id": header_id,
        "chain": "alpha",
        "number_hex": hex(number),
        "block_hash": f"0x{word(number)}",
        "fee_recipient": address(0xFEE),
        "timestamp_hex": hex(START_EPOCH_SECONDS + number),
        "fetched_at": START_TIMESTAMP,
    } | other


def trade_row(
    row_id: int,
    tx_hash: str,
    direction: str = FORTH,
    dollars: float | None = 50.0,
    **other,
) -> dict:
    """Build an exported trade row. By default, each trade is in its own block."""
    return {
        "row_id": row_id,
        "tx_hash": tx_hash,
        "pool_address": V3_POOL,
        "trader": address(1),
        "direction": direction,
        "amount_sold": dollars,
        "amount_bought": dollars and dollars / 2000,
        "volume_quote_stable": dollars,
        "quote_is_stable": True,
        "block_number": row_id,
        "log_index": row_id,
    } | other


def pool(
    pool_address: str | None = V3_POOL, protocol: str = "uniswap_v3", **other
) -> dict:
    return {
        "pool_name": f"{protocol} at {pool_address}",
        "chain": "alpha",
        "protocol": protocol,
        "address": pool_address,
        "fee_tier": 500,
        "token0_symbol": "USD",
        "token1_symbol": "TKN",
        "token0_decimals": 6,
        "token1_decimals": 18,
        "token0_address": address(0xD0),
        "token1_address": address(0xD1),
    } | other


def chain(
    name: str = "alpha", chain_id: int = 1, confirmations: int | None = 2
) -> dict:
    return {"chain": name, "chain_id": chain_id, "confirmations": confirmations}


def create_table_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    return create_local_df(spark, rows, TABLE_SCHEMAS[table_name])


def two_pool_config(
    spark: SparkSession, settings: IngestSettings = IngestSettings()
) -> PoolConfig:
    """Build a config with one V2 pool and one V3 pool on the same chain."""
    pools = create_table_df(spark, "pools", pool(), pool(V2_POOL, "uniswap_v2"))
    return PoolConfig(pools, create_table_df(spark, "chains", chain()), settings)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to `data_dir` and return its path. Tables not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


# The last chain name needs escaping in a partition path and is partly numeric.
_EDGE_CASE_CHAINS = ("alpha", "beta", "7 é/x=%'")
_EDGE_CASE_POOLS = {
    name: (address(0xA0 + i), address(0xB0 + i))
    for i, name in enumerate(_EDGE_CASE_CHAINS)
}
_EDGE_CASE_BLOCKS = (
    9,
    99,
    100,
    100,
    100,
    101,
    999_999,
    1_000_000,
    1_000_001,
    3_000_000,
)
_EDGE_CASE_AMOUNTS = (
    "0",
    "-0",
    " 42 ",
    "999999",
    "1000000",
    "9" * 38,
    "-" + "9" * 38,
    "1" + "0" * 38,
    "7" * 78,
    "n/a",
    "",
)
_EDGE_CASE_WORDS = (
    0,
    0,
    1,
    -1,
    10**6,
    -(10**18),
    2**60,
    -(2**60),
    2**120,
    -(2**120) - 1,
    10**38,
    2**255 - 1,
    -(2**255),
)
_EDGE_CASE_EPOCH_SECONDS = (None, 0, 253_402_300_800)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables from a key space small enough to produce every kind of key collision."""
    rng = Random(seed)
    # Stored rows with the same key, block and ingestion date must be exact duplicates.
    dedup_columns = ("chain", "tx_hash", "log_index", "block_number", "ingested_date")
    swaps = list(
        {
            tuple(map(row.get, dedup_columns)): row
            for row in (_random_swap(rng) for _ in range(700))
        }.values()
    )
    isolated_swaps = [
        swap(f"lone{number}", 0, 500 + number, dollars=number) for number in range(10)
    ]
    blocks = [_random_block(rng) for _ in range(30)]
    return {
        "raw_swaps": swaps + swaps[:20] + [swaps[20]] * 60 + isolated_swaps,
        "raw_blocks": blocks + blocks[:3],
        "raw_logs": [_random_log(rng, -number) for number in range(1, 700)],
        "block_headers": [_random_header(rng, -number) for number in range(1, 45)],
        "trade_rows": [_random_trade_row(rng, -number) for number in range(1, 500)],
        "pools": _edge_case_pools(),
        "chains": [
            chain(),
            chain(),
            chain("beta", 2, 0),
            chain(_EDGE_CASE_CHAINS[2], 3, None),
            chain("twice", 4),
            chain("twice", 4, None),
            chain("young", 5, 50),
            chain("tipless", 6),
        ],
        "chain_tips": [
            {"chain": name, "tip_block": tip}
            for name, tip in zip(
                (*_EDGE_CASE_CHAINS, "young"), (1_000_002, 113, 3_000_500, 49)
            )
        ],
        "pool_checkpoints": [
            {"pool_address": pool_address, "last_block": last_block}
            for pool_address, last_block in (
                (address(0xA0), 9),
                (uppercase_hex(address(0xA0)), 99),
                (address(0xA1), 101),
                (address(0xB2), 100),
                (address(0xDEAD), 5),
            )
        ],
    }


def _edge_case_pools() -> list[dict]:
    valid_pools = [
        pool(
            uppercase_hex(pool_address),
            protocol,
            chain=chain_name,
            quote_token=quote_token,
        )
        for chain_name, addresses in _EDGE_CASE_POOLS.items()
        for pool_address, protocol, quote_token in zip(
            addresses, ("camelot_v3", "uniswap_v2"), (None, "token1")
        )
    ]
    return [
        *valid_pools,
        valid_pools[0],
        {},
        pool(None),
        pool(address(0xC0), token1_symbol=None),
        pool(address(0xC1), "other_v1"),
        pool(address(0xC2), token0_decimals=19),
        pool(address(0xC3)),
        pool(uppercase_hex(address(0xC3)), chain="nowhere"),
        pool(address(0xC4), enabled=False),
        pool(address(0xC5), chain="twice"),
        pool(address(0xC6), chain="young"),
        pool(address(0xC7), chain="tipless"),
    ]


def _randomize_case(rng: Random, hex_text: str) -> str:
    return rng.choice(
        (
            hex_text,
            hex_text,
            uppercase_hex(hex_text),
            hex_text[:20] + hex_text[20:].upper(),
        )
    )


def _random_overrides(rng: Random, probability: float, **choices: tuple) -> dict:
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < probability
    }


def _random_swap(rng: Random) -> dict:
    chain_name = rng.choice(_EDGE_CASE_CHAINS)
    is_hot_key = rng.random() < 0.25
    return swap(
        (
            "crowded"
            if is_hot_key
            else f"{rng.choice(('tx', 'tx', 'TX'))}{rng.randrange(90)}"
        ),
        rng.randrange(60 if is_hot_key else 3),
        rng.choice(_EDGE_CASE_BLOCKS),
        rng.choices((FORTH, BACK, UNKNOWN, "0_TO_1"), (8, 8, 2, 1))[0],
        rng.choice((0.1, 0.5, 1, 5, 10, rng.uniform(0, 3), rng.uniform(0, 5000))),
        chain=chain_name,
        protocol=rng.choice(("uniswap_v3", "uniswap_v2", "Uniswap_v2")),
        pool_address=_randomize_case(rng, rng.choice(_EDGE_CASE_POOLS[chain_name])),
        trader=_randomize_case(rng, address(0xE0 + rng.randrange(3))),
        sender=_randomize_case(rng, address(0xE0 + rng.randrange(30))),
        ingested_date=START_DATE + timedelta(rng.randrange(3)),
    ) | _random_overrides(
        rng,
        0.1,
        amount0_raw=tuple(
            amount for amount in _EDGE_CASE_AMOUNTS if not amount.endswith("9" * 38)
        ),
        amount1_raw=_EDGE_CASE_AMOUNTS,
        amount_sold_raw=_EDGE_CASE_AMOUNTS,
        amount_bought_raw=_EDGE_CASE_AMOUNTS,
        quote_token=(None, "TOKEN0"),
        quote_is_stable=(None, False),
        fee_tier=(None, 2**31),
        token1_symbol=(" Ünï 🦄 ", ""),
    )


def _random_block(rng: Random) -> dict:
    return block(
        rng.choice(_EDGE_CASE_BLOCKS),
        chain=rng.choice(_EDGE_CASE_CHAINS),
        chain_id=rng.randrange(2),
        fee_recipient=_randomize_case(rng, address(0xF0 + rng.randrange(6))),
        block_timestamp=START_EPOCH_SECONDS + rng.choice((0, 3599, 3600, 4 * 3600)),
    ) | _random_overrides(
        rng,
        0.2,
        fee_recipient=(None, ""),
        block_hash=(None,),
        block_timestamp=(-1, *_EDGE_CASE_EPOCH_SECONDS),
    )


def _random_log(rng: Random, log_id: int) -> dict:
    chain_name = rng.choice(_EDGE_CASE_CHAINS)
    is_v2 = rng.random() < 0.5
    words = [
        rng.choice((*_EDGE_CASE_WORDS, rng.randrange(-(2**24), 2**24)))
        for _ in range(4 if is_v2 else 5)
    ]
    base_log = log(log_id, words, rng.choice(_EDGE_CASE_BLOCKS))
    data = _randomize_case(rng, base_log["data_hex"])
    topics = [_randomize_case(rng, topic) for topic in base_log["topics"]]
    raw_log = base_log | {
        "chain": chain_name,
        "address": _randomize_case(rng, _EDGE_CASE_POOLS[chain_name][is_v2]),
        "data_hex": data,
        "topics": topics,
        "transaction_hash": f"tx{rng.randrange(120)}",
        "log_index_hex": f"0x{rng.randrange(3):03x}",
        "fetched_at": START_TIMESTAMP
        + timedelta(microseconds=rng.randrange(3 * 86_400 * 10**6)),
    }
    # Inject synthetic malformed values, along with a few unusual but valid ones.
    return raw_log | _random_overrides(
        rng,
        0.06,
        address=(None, "", address(0xC4), address(0xA1)),
        topics=(
            None,
            [],
            [None],
            topics[:2],
            [*topics[:2], None],
            [*topics[:2], topics[2] + "\n"],
            [*topics, "more"],
        ),
        data_hex=(
            None,
            "",
            "0x",
            data[2:],
            data + "ab",
            data + "a",
            data[:-2],
            data[:-2] + "é",
            "0X" + data[2:],
        ),
        block_number_hex=(None, "0x", "100", "0x" + "1" * 16, "0x64\n", " 0x64"),
        log_index_hex=(None, "0xg", "0x" + "F" * 15),
        transaction_hash=(None, "", "TX1"),
    )


def _random_header(rng: Random, header_id: int) -> dict:
    number = rng.choice(_EDGE_CASE_BLOCKS)
    return header(
        header_id,
        number,
        chain=rng.choice((*_EDGE_CASE_CHAINS, "twice")),
        fee_recipient=rng.choice(
            (None, "", uppercase_hex(address(0xF0 + rng.randrange(6))))
        ),
        miner=rng.choice((None, "", uppercase_hex(address(0xFA)))),
        timestamp_hex=hex(START_EPOCH_SECONDS + rng.choice((0, 3599, 3600, 4 * 3600))),
        fetched_at=START_TIMESTAMP + timedelta(hours=rng.randrange(72)),
    ) | _random_overrides(
        rng,
        0.2,
        number_hex=(None, "pending", f"0x{number:015X}"),
        timestamp_hex=(None, "", "0x0", hex(253_402_300_800)),
        block_hash=(None, ""),
    )


def _random_trade_row(rng: Random, row_id: int) -> dict:
    edge_case_values = (
        None,
        0.0,
        1e-6,
        9e-7,
        -1.0,
        float("nan"),
        float("inf"),
        -float("inf"),
    )
    return trade_row(
        row_id,
        rng.choice(("crowded", *[f"tx{rng.randrange(250)}"] * 5)),
        rng.choices((FORTH, BACK, UNKNOWN, ""), (8, 8, 1, 1))[0],
        rng.choice((0.1, 1.0, 10.0, rng.uniform(0, 3), rng.uniform(0, 5000))),
        pool_address=rng.choice((V3_POOL, uppercase_hex(V3_POOL))),
        trader=address(rng.randrange(2)),
        block_number=rng.choice((None, 0, rng.randrange(80), rng.randrange(80))),
        log_index=rng.choice((None, 0, 1, 2, 3)),
    ) | _random_overrides(
        rng,
        0.25,
        amount_sold=(1e38, *edge_case_values),
        amount_bought=edge_case_values,
        volume_quote_stable=edge_case_values,
        quote_is_stable=(None, False),
    )
