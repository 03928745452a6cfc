"""SQL expressions for parsing hex quantities and 256-bit words in EVM logs.

A word is 64 case-insensitive hex digits. Spark's maximum decimal precision is 38 and a word can need 78
digits, so words are decoded to exact decimal strings. Most values fit in a bigint and nearly all others
in a decimal; only the remainder fall back to slower multi-precision arithmetic.
"""

from tradegrain.functions.sql import array_of, named_struct

WORD_DIGITS = 64
ZERO_WORD = f"'{'0' * WORD_DIGITS}'"

# Multi-precision arithmetic splits a word into five binary limbs and converts them to groups of decimal
# digits. These widths keep every intermediate value below 34 digits.
_LIMB_BITS = 52
_LIMB_SPANS = ((52, 13), (39, 13), (26, 13), (13, 13), (1, 12))
_GROUP_DIGITS = 16
_GROUPS = 4


def is_hex_quantity(column: str) -> str:
    """Check whether a string is '0x' followed by 1 to 15 hex digits. Null input yields null."""
    return rf"{column} RLIKE r'^0x[0-9a-fA-F]{{1,15}}\z'"


def parse_hex_quantity(column: str) -> str:
    """Parse a hex quantity as a bigint, or return null if it is invalid."""
    return f"CASE WHEN {is_hex_quantity(column)} THEN {_parse_hex_slice(column, 3, 15)} END"


def is_topic(column: str) -> str:
    """Check whether a string is '0x' followed by exactly one word. Never true for null input."""
    return f"(octet_length({column}) = {2 + WORD_DIGITS} AND startswith({column}, '0x') AND {_is_hex(column, '2')})"


def topic_address(topic: str) -> str:
    """Extract the lowercase address from the last 40 hex digits of a well-formed topic."""
    return f"concat('0x', lower(substr({topic}, 27)))"


def has_min_words(data: str, min_words: str) -> str:
    """Check whether log data is even-length hex with at least `min_words` words. The '0x' prefix is optional."""
    length = f"(octet_length({data}) - {_prefix_length(data)})"
    return f"({length} >= {min_words} * {WORD_DIGITS} AND {length} % 2 = 0 AND {_is_hex(data, _prefix_length(data))})"


def word(data: str, index: int) -> str:
    """Extract the word at zero-based `index` from well-formed log data. Slicing bytes avoids a character scan."""
    start = f"{_prefix_length(data)} + {index * WORD_DIGITS + 1}"
    return f"string(substr(binary({data}), {start}, {WORD_DIGITS}))"


def is_negative(signed_word: str) -> str:
    """Check whether a two's-complement word is negative."""
    return f"({signed_word} >= '8')"


def is_positive(signed_word: str) -> str:
    """Check whether a two's-complement word is strictly positive."""
    return f"({signed_word} > {ZERO_WORD} AND {signed_word} < '8')"


def to_decimal_string(hex_word: str, signed: str = "false") -> str:
    """Convert a word to a decimal string, treating it as two's complement in rows where `signed` is true."""
    negative = f"({signed} AND {is_negative(hex_word)})"
    as_bigint = f"conv(substr({hex_word}, 49), 16, -10)"
    high_bits = f"{_parse_hex_slice(hex_word, 35, 15)} - IF({negative}, {2**60}, 0)"
    as_decimal = f"string(CAST({high_bits} AS DECIMAL(19, 0)) * {2**60} + {_parse_hex_slice(hex_word, 50, 15)})"
    *lower_limbs, top_limb = _split_limbs(hex_word)
    as_bignum = _limbs_to_decimal_string(
        [*lower_limbs, f"{top_limb} - IF({negative}, {2**48}, 0)"], negative
    )

    def fits_in(bits: int) -> str:
        """Check whether everything above the lowest `bits` bits is sign extension."""
        zeros, ones, upper_ones = (
            f"startswith({hex_word}, '{digit * (WORD_DIGITS - bits // 4)}')"
            for digit in "0fF"
        )
        return f"{zeros} OR {signed} AND ({ones} OR {upper_ones})"

    return f"CASE WHEN {fits_in(60)} THEN {as_bigint} WHEN {fits_in(120)} THEN {as_decimal} ELSE {as_bignum} END"


def difference_to_decimal_string(minuend: str, subtrahend: str) -> str:
    """Return the difference of two unsigned words as a decimal string."""
    limbs = [
        f"{left} - {right}"
        for left, right in zip(_split_limbs(minuend), _split_limbs(subtrahend))
    ]
    return _limbs_to_decimal_string(limbs, f"lower({minuend}) < lower({subtrahend})")


def unsigned_to_decimal_string(hex_word: str, bits: int) -> str:
    """Convert an unsigned word to a decimal string, or null if it overflows `bits` bits."""
    return f"CASE WHEN startswith({hex_word}, '{'0' * (WORD_DIGITS - bits // 4)}') THEN {to_decimal_string(hex_word)} END"


def int24(hex_word: str) -> str:
    """Decode a two's-complement word as an int, or null if it overflows 24 bits."""
    value = (
        f"{_parse_hex_slice(hex_word, 59, 6)} - IF({is_negative(hex_word)}, {2**24}, 0)"
    )
    return f"CASE WHEN {hex_word} RLIKE '(?i)^(0{{58}}[0-7]|f{{58}}[89a-f])' THEN int({value}) END"


def _prefix_length(data: str) -> str:
    return f"IF(startswith({data}, '0x'), 2, 0)"


def _is_hex(column: str, byte_offset: str) -> str:
    """Check for valid hex after `byte_offset`. On long strings, `unhex` is several times faster than a regex."""
    return f"unhex(string(substr(binary({column}), {byte_offset} + 1))) IS NOT NULL"


def _parse_hex_slice(column: str, start: int, length: int) -> str:
    return f"bigint(conv(substr({column}, {start}, {length}), 16, 10))"


def _split_limbs(hex_word: str) -> list[str]:
    """Split a word into limbs, least significant first."""
    return [_parse_hex_slice(hex_word, start, length) for start, length in _LIMB_SPANS]


def _limbs_to_decimal_string(limbs: list[str], negative: str) -> str:
    """Return the sum of `limbs[i] * 2^(52 * i)` as a decimal string. Individual limbs may be negative.

    The decimal digit groups of each power of two are precomputed, so each output group is a short sum
    of products plus the carry from the next lower group.
    """
    base = 10**_GROUP_DIGITS
    group_sums = [
        " + ".join(
            f"CAST(limbs[{i}] AS DECIMAL(16, 0)) * {factor}"
            for i in range(len(limbs))
            if (factor := 2 ** (_LIMB_BITS * i) // base**group % base)
        )
        for group in range(_GROUPS)
    ]
    # `transform` is only used to bind the limbs to a lambda variable, so each is parsed once.
    sums_array = (
        f"transform(array({array_of(limbs)}), limbs -> {array_of(group_sums)})[0]"
    )
    sum_with_carry = f"(part * IF({negative}, -1, 1) + done.carry)"
    group_value = f"pmod({sum_with_carry}, {base})"
    initial = named_struct(carry="0L", digits="''")
    merge = named_struct(
        carry=f"({sum_with_carry} - {group_value}) DIV {base}",
        digits=f"lpad(string({group_value}), {_GROUP_DIGITS}, '0') || done.digits",
    )
    padded = f"aggregate({sums_array}, {initial}, (done, part) -> {merge}, done -> done.carry || done.digits)"
    return f"IF({negative}, '-', '') || regexp_replace({padded}, '^0+(?=.)', '')"
