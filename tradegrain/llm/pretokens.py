"""Vectorized pre-tokenization for byte-level BPE, the splitting step that runs before merges.

A pre-token is an English contraction suffix; a run of letters, digits or symbols with an optional leading space;
or a run of whitespace, excluding its last character when more text follows.
"""

import sys

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tradegrain.llm.arrays import to_byte_buffer, to_binary

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)


class PreTokenizer:
    """Pre-tokenizer that lazily caches character classes from the tokenizer library to match its Unicode version."""

    def __init__(self) -> None:
        self._library = ByteLevel(add_prefix_space=False)
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        self._ascii_classes = self._classify(np.arange(128)).tobytes() + bytes(128)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a flat binary array, along with each text's offsets into it."""
        data, text_offsets = to_byte_buffer(texts)
        classes = self._byte_classes(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        split_mask = is_text_boundary.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]

        is_space = classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        is_prefix_space = is_last_space & (data[:-1] == ord(" "))
        split_mask[1:-1] &= ~is_prefix_space
        split_mask[:-2] |= is_prefix_space
        standalone_spaces = np.flatnonzero(is_last_space & ~is_prefix_space)
        while (is_continuation_byte := (data[standalone_spaces] & 0xC0) == 0x80).any():
            standalone_spaces -= is_continuation_byte
        split_mask[standalone_spaces] = True

        _split_contractions(data, is_text_boundary, split_mask)
        offsets = np.flatnonzero(split_mask)
        return to_binary(data, offsets), np.searchsorted(offsets, text_offsets)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(
            bytearray(data).translate(self._ascii_classes), np.uint8
        )
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        encoded = data[non_ascii_indices]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii_indices] = self._classify(code_points)[
            np.cumsum(encoded >= 0xC0) - 1
        ]
        return classes

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!"))
                if len(self._library.pre_tokenize_str(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, _SPACE)
        return self._classes[code_points]


def _split_contractions(
    data: np.ndarray, is_text_boundary: np.ndarray, split_mask: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        split_mask[matches + 1] = False
        split_mask[matches + 1 + len(suffix)] = True
