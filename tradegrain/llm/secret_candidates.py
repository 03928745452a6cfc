"""Secret candidate extraction and context-independent features of candidate values."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from tradegrain.llm.arrays import to_byte_buffer
from tradegrain.llm.text import Words

CANDIDATES_SCHEMA = (
    "array<struct<start long, value string, before string, after string>>"
)

# Any run of at least this many base64 or identifier characters is a candidate, regardless of context.
MIN_TOKEN_LENGTH = 16

_TOKEN_BYTES = (string.ascii_letters + string.digits + "+/_-").encode()
_TOKEN_TRANSLATION_TABLE = bytes(
    byte if byte in _TOKEN_BYTES else ord(" ") for byte in range(256)
)

# Shorter values, or those with other characters, qualify when assigned (optionally quoted) or used as a URL password.
_ASSIGNMENT_PATTERN = re.compile(
    rb"""[:=](?://[\w.%-]+:([!-.0-?A-~]{4,})@|[ \t]*["']?(?!//)([!#-&(-~]{8,}))"""
)
_CONTEXT_BYTES = 48

_LOWER, _UPPER, _DIGIT, _OTHER = range(4)
_CHAR_CLASSES = bytes(
    (
        _LOWER
        if char.islower()
        else _UPPER if char.isupper() else _DIGIT if char.isdigit() else _OTHER
    )
    for char in (bytes([byte]) for byte in range(256))
)


def find_candidates(texts: pa.Array) -> pa.Array:
    """Return each text's candidates as `CANDIDATES_SCHEMA`: zero-based character offset, value and context."""
    data, offsets = to_byte_buffer(texts)
    tokens = Words.of(texts, _TOKEN_TRANSLATION_TABLE)
    long_token_indices = np.flatnonzero(tokens.lengths >= MIN_TOKEN_LENGTH)
    text_indices = np.searchsorted(tokens.offsets, long_token_indices, "right") - 1
    # `Words` prepends one space to every text.
    starts = (
        tokens.starts[long_token_indices] - offsets[text_indices] - text_indices - 1
    )
    spans = list(
        zip(starts.tolist(), (starts + tokens.lengths[long_token_indices]).tolist())
    )
    span_bounds = pairwise(
        np.searchsorted(text_indices, np.arange(len(offsets))).tolist()
    )
    candidates = [
        list(_extract_candidates(data[begin:end].tobytes(), spans[first:last]))
        for (begin, end), (first, last) in zip(pairwise(offsets.tolist()), span_bounds)
    ]
    fields = {
        "start": pa.int64(),
        "value": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
    }
    return pa.array(candidates, pa.list_(pa.struct(fields)))


def _extract_candidates(
    text: bytes, token_spans: list[tuple[int, int]]
) -> Iterator[tuple[int, str, str, str]]:
    """Yield non-overlapping candidates. An assigned value takes precedence over the tokens it contains."""
    spans = token_spans + [
        match.span(match.lastindex) for match in _ASSIGNMENT_PATTERN.finditer(text)
    ]
    byte_offset = char_offset = 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= byte_offset:
            char_start = char_offset + len(text[byte_offset:start].decode())
            before = text[max(start - _CONTEXT_BYTES, 0) : start]
            after = text[end : end + _CONTEXT_BYTES]
            yield char_start, text[start:end].decode(), before.decode(
                errors="ignore"
            ), after.decode(errors="ignore")
            byte_offset = end
            char_offset = char_start + end - start


class ShapeFeatureExtractor:
    """Computes shape features of values within a task, using a dictionary of lowercase words."""

    def __init__(self, dictionary: Iterable[str]) -> None:
        self._words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._words.add_word(word)
        self._words.make_automaton()

    def measure(self, value: str) -> list[float]:
        """Return length, entropy, dictionary coverage, the ratios of hex digits and of pairs such as "aa" or "ab", and
        the frequencies of the 16 transitions between lowercase, uppercase, digit and other characters.
        """
        data = value.encode()
        length = max(len(data), 1)
        num_pairs = max(len(data) - 1, 1)
        transitions = Counter(pairwise(data.translate(_CHAR_CLASSES)))
        return [
            len(data),
            sum(count * math.log2(length / count) for count in Counter(data).values())
            / length,
            self._covered(value.lower()) / length,
            1 - len(data.translate(None, string.hexdigits.encode())) / length,
            sum(0 <= second - first <= 1 for first, second in pairwise(data))
            / num_pairs,
            *(
                transitions.get((first, second), 0) / num_pairs
                for first in range(4)
                for second in range(4)
            ),
        ]

    def _covered(self, value: str) -> int:
        covered = bytearray(len(value))
        for last, length in self._words.iter(value) if len(self._words) else ():
            covered[last + 1 - length : last + 1] = b"\x01" * length
        return covered.count(1)
