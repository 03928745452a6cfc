"""Tests for 256-bit word decoding, using Python integers as the reference."""

from random import Random

import pytest

from tests.compare import rows
from tests.made_up import word
from tradegrain.functions import words
from tradegrain.functions.sql import named
from tradegrain.sources.tables import create_local_df


def signed(hex_word):
    return int.from_bytes(bytes.fromhex(hex_word), signed=True)


@pytest.fixture(scope="module")
def decoded(spark):
    rng = Random(3)
    powers = [2**exponent for exponent in range(257)] + [
        10**exponent for exponent in range(78)
    ]
    boundary_values = [power + offset for power in powers for offset in (-1, 0, 1)]
    magnitudes = boundary_values + [
        rng.getrandbits(rng.randint(1, 256)) for _ in range(500)
    ]
    case_converters = (str.lower, str.upper, str.title)
    hex_words = [
        rng.choice(case_converters)(word(sign * value))
        for value in magnitudes
        for sign in (1, -1)
    ]
    pairs = [
        {"a": hex_word, "b": rng.choice((rng.choice(hex_words), hex_word.swapcase()))}
        for hex_word in hex_words
    ]
    columns = named(
        unsigned=words.to_decimal_string("a"),
        signed=words.to_decimal_string("a", signed="true"),
        difference=words.difference_to_decimal_string("a", "b"),
        uint160=words.unsigned_to_decimal_string("a", bits=160),
        int24=words.int24("a"),
    )
    return (
        create_local_df(spark, pairs, "a string, b string")
        .repartition(2)
        .select("*", *columns)
        .collect()
    )


def test_words_decode_exactly(decoded):
    for row in decoded:
        assert (row.unsigned, row.signed) == (str(int(row.a, 16)), str(signed(row.a)))


def test_differences_are_exact_and_never_negative_zero(decoded):
    for row in decoded:
        assert row.difference == str(int(row.a, 16) - int(row.b, 16))


def test_out_of_range_uint160_and_int24_values_are_null(decoded):
    for row in decoded:
        assert row.uint160 == (row.unsigned if int(row.a, 16) < 2**160 else None)
        assert row.int24 == (
            signed(row.a) if -(2**23) <= signed(row.a) < 2**23 else None
        )


def test_parse_hex_quantity_returns_null_for_invalid_input(spark):
    expected = {"0x0": 0, "0x00fF": 255, "0x" + "f" * 15: 2**60 - 1}
    expected |= dict.fromkeys(
        (None, "", "0x", "ff", "0XFF", "0x-1", "0x1\n", " 0x1", "0x" + "1" * 16)
    )
    input_df = create_local_df(
        spark, [{"text": text} for text in expected], "text string"
    )
    assert (
        dict(rows(input_df.selectExpr("text", words.parse_hex_quantity("text"))))
        == expected
    )
