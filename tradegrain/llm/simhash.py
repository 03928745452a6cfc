"""SimHash fingerprints of windows, and an index that finds every fingerprint within a Hamming radius.

If two fingerprints differ in at most r bits, at least one of their m blocks differs in at most r // m bits (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Each fingerprint is indexed under
all such variants of its blocks, so a search takes m exact lookups and has no false negatives within the radius.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from tradegrain.llm.arrays import slice_by_size, parent_indices, concat_ranges

_PAIRS_PER_BATCH = 2**20


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window of hashes by a strict weighted majority vote on each bit."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).view(np.int8)
    prefix_sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(
        (2 * bits - 1) * weights.astype(np.int32)[:, None], axis=0, out=prefix_sums[1:]
    )
    return np.packbits(prefix_sums[starts + sizes] > prefix_sums[starts]).view(
        np.uint64
    )


class HammingIndex:
    """A multi-index hash table of fingerprints. Searches only compare fingerprints of the same kind."""

    def __init__(
        self, fingerprints: np.ndarray, kinds: np.ndarray, radius: int, blocks: int
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._block_radius = radius // blocks
        self._blocks = list(
            pairwise(64 * block // blocks for block in range(blocks + 1))
        )
        self._tables = []
        for low, high in self._blocks:
            masks = _generate_bit_masks(high - low, self._block_radius)
            variants = (
                _block_keys(fingerprints, kinds, low, high)[:, None] ^ masks
            ).ravel()
            order = np.argsort(variants)
            self._tables.append(
                (variants[order], (order // len(masks)).astype(np.int32))
            )

    def search(
        self, fingerprints: np.ndarray, kinds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, indexed) positions, with each fingerprint pair within the radius appearing once."""
        for block_index, ((low, high), (variants, postings)) in enumerate(
            zip(self._blocks, self._tables)
        ):
            keys = _block_keys(fingerprints, kinds, low, high)
            starts = np.searchsorted(variants, keys)
            counts = np.searchsorted(variants, keys, "right") - starts
            for batch in slice_by_size(counts, _PAIRS_PER_BATCH):
                queries = batch.start + parent_indices(counts[batch])
                indexed = postings[concat_ranges(starts[batch], counts[batch])]
                diff_bits = fingerprints[queries] ^ self._fingerprints[indexed]
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
                for prev_block in self._blocks[:block_index]:
                    matches = matches[
                        np.bitwise_count(_extract_bits(diff_bits[matches], *prev_block))
                        > self._block_radius
                    ]
                yield queries[matches], indexed[matches]


def _extract_bits(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >> np.uint64(low)) & np.uint64(2 ** (high - low) - 1)


def _block_keys(
    fingerprints: np.ndarray, kinds: np.ndarray, low: int, high: int
) -> np.ndarray:
    return kinds.astype(np.uint64) << np.uint64(32) | _extract_bits(
        fingerprints, low, high
    )


def _generate_bit_masks(width: int, max_set_bits: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `max_set_bits` bits set."""
    bit_positions = (
        bits
        for count in range(max_set_bits + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )
