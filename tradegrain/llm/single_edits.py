"""Find every passage that matches a benchmark item with one word substituted, inserted or deleted.

One edit changes up to `width` shingles, which is a large fraction of a short item, but it affects at most one of two
non-overlapping shingles. Each item is indexed under two such anchor shingles. Wherever an anchor occurs in a text,
the surrounding words are compared with the item's.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradegrain.llm.arrays import (
    slice_by_size,
    count_per_row,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tradegrain.llm.text import (
    STRIP_PUNCTUATION_TABLE,
    Words,
    hash_ngrams,
    find_ngram_starts,
)

_WORDS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Shingled:
    """Word and shingle hashes for a batch of texts, ignoring case and punctuation, with per-text offsets."""

    words: np.ndarray
    word_offsets: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingled":
        words = Words.of(pc.utf8_lower(texts), STRIP_PUNCTUATION_TABLE)
        hashes, (starts, counts) = words.hashes(), find_ngram_starts(
            words.offsets, width
        )
        return cls(
            hashes,
            words.offsets,
            hash_ngrams(hashes, width)[starts],
            lengths_to_offsets(counts),
        )


class SingleEditIndex:
    """An index of the items long enough to have two anchors. `weights` holds one weight per item shingle."""

    def __init__(
        self, items: Shingled, weights: np.ndarray, width: int, threshold: float
    ) -> None:
        self._words = items.words
        self._word_offsets = items.word_offsets
        self._width = width
        self._lengths = np.diff(items.word_offsets)
        self._dispensable = _find_replaceable_words(
            items.word_offsets, weights, width, threshold
        )
        self._editable = count_per_row(self._dispensable, items.word_offsets) > 0
        anchors = _anchors(items.offsets, weights, width)
        is_second, item = np.nonzero(anchors >= 0)
        positions = anchors[is_second, item]
        order = np.argsort(items.shingles[positions])
        self._anchors = items.shingles[positions][order]
        self._filed = np.stack([item, positions - items.offsets[item], is_second])[
            :, order
        ]

    def search(
        self, texts: Shingled, hits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (first shingle, shingle count, item). `hits` indexes shingles in any item."""
        anchor_starts = np.searchsorted(self._anchors, texts.shingles[hits])
        counts = (
            np.searchsorted(self._anchors, texts.shingles[hits], "right")
            - anchor_starts
        )
        for batch in slice_by_size(counts, _WORDS_PER_BATCH):
            hit = hits[batch].repeat(counts[batch])
            item, anchor_offset, is_second = self._filed[
                :, concat_ranges(anchor_starts[batch], counts[batch])
            ]
            text = np.searchsorted(texts.offsets, hit, "right") - 1
            for length_delta in (-1, 0, 1):
                # The edit is either after the first anchor or before the second.
                start = hit - anchor_offset - length_delta * is_second
                length = self._lengths[item] + length_delta
                word = start - texts.offsets[text] + texts.word_offsets[text]
                in_bounds = np.flatnonzero(
                    (start >= texts.offsets[text])
                    & (word + length <= texts.word_offsets[text + 1])
                )
                for chunk in slice_by_size(length[in_bounds], _WORDS_PER_BATCH):
                    candidates = in_bounds[chunk]
                    matches = candidates[
                        self._one_edit_apart(
                            texts.words,
                            word[candidates],
                            item[candidates],
                            length_delta,
                        )
                    ]
                    yield start[matches], length[matches] - self._width + 1, item[
                        matches
                    ]

    def _one_edit_apart(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        items: np.ndarray,
        length_delta: int,
    ) -> np.ndarray:
        """Check whether each passage matches its item after one allowed edit at the first mismatched word."""
        item_starts = self._word_offsets[items]
        lengths = self._lengths[items]
        edit_pos = _common_prefix_lengths(
            words, starts, self._words, item_starts, lengths - (length_delta <= 0)
        )
        text_pos = edit_pos + (length_delta >= 0)
        item_pos = edit_pos + (length_delta <= 0)
        suffix_len = lengths - item_pos
        allowed = (
            self._editable[items]
            if length_delta > 0
            else self._dispensable[item_starts + edit_pos]
        )
        return allowed & (
            _common_prefix_lengths(
                words,
                starts + text_pos,
                self._words,
                item_starts + item_pos,
                suffix_len,
            )
            == suffix_len
        )


def _common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length of each pair of word sequences."""
    offsets = lengths_to_offsets(lengths)
    mismatches = np.flatnonzero(
        np.append(
            left[concat_ranges(left_starts, lengths)]
            != right[concat_ranges(right_starts, lengths)],
            1,
        )
    )
    return np.minimum(
        mismatches[np.searchsorted(mismatches, offsets[:-1])] - offsets[:-1], lengths
    )


def _anchors(offsets: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    """Select each item's two rarest non-overlapping shingles (or -1), so common instructions match few items."""
    anchors = np.full((2, len(offsets) - 1), -1)
    for min_weight in np.unique(weights):
        positions = np.flatnonzero(weights >= min_weight)
        bounds = np.searchsorted(positions, offsets)
        first = positions.take(bounds[:-1], mode="clip")
        last = positions.take(bounds[1:] - 1, mode="clip")
        is_disjoint = last - first >= width
        anchors[:, is_disjoint] = first[is_disjoint], last[is_disjoint]
    return anchors


def _find_replaceable_words(
    word_offsets: np.ndarray, weights: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Return a mask of the words that can be replaced without word-level similarity dropping below `threshold`.

    A word takes the weight of its most common shingle. An item's only distinguishing word is never replaceable.
    """
    (starts, _), item = find_ngram_starts(word_offsets, width), parent_indices(
        np.diff(word_offsets)
    )
    word_weights = np.full(len(item), weights.max(initial=1))
    for offset in range(width):
        word_weights[starts + offset] = np.minimum(
            word_weights[starts + offset], weights
        )
    max_weights = np.zeros(len(word_offsets) - 1, word_weights.dtype)
    np.maximum.at(max_weights, item, word_weights)
    is_rarest = word_weights == max_weights[item]
    total = np.bincount(item, word_weights)[item]
    is_distinguishing = is_rarest & (count_per_row(is_rarest, word_offsets) == 1)[item]
    return ~is_distinguishing & (
        (total - word_weights) / (total + word_weights) >= threshold
    )
