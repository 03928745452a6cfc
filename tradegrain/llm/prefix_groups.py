"""Executor-side steps of the grouped prefix join: ordering shingle sets and joining pairs of group tiles.

Sets of sizes a and b are linked when `(100 + percent) * overlap >= percent * (a + b)`, which is the Jaccard
similarity threshold in integer arithmetic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from tradegrain.llm.arrays import (
    count_per_row,
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
)
from tradegrain.llm.blocks import Block
from tradegrain.llm.text import hash_ngrams, find_ngram_starts

SHINGLE_SET_SCHEMA = """doc_id long, text_hash long, size long, set_id string, anchor long, typicality long,
    prefix array<long>, shared binary"""
LINK_SCHEMA = "set_id string, root string, links long"

_COLUMNS_PER_BATCH = 4096

RaggedRows = tuple[np.ndarray, np.ndarray]


def document_counts(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct shingles and their document frequencies within the block."""
    return np.unique(_build_postings(block, width)[0], return_counts=True)


def ordered_sets(
    block: Block, totals: list[np.ndarray], width: int, percent: int
) -> pa.Table:
    """Build one `SHINGLE_SET_SCHEMA` row per document. Columns after `size` are null if too few shingles are shared.

    shared: the shingles that also occur in other documents, rarest first. The rest can never match.
    prefix: the shared shingles in the set's prefix. Any linked set must have at least one of them in common.
    anchor: the minimum hash among mid-frequency shingles, which is usually the same for near-duplicates.
    typicality: the count of mid-frequency shingles minus all others, highest for a duplicate cluster's original.
    """
    shingles, doc_indices = _build_postings(block, width)
    frequencies = np.repeat(totals[0], np.unique(shingles, return_counts=True)[1])
    sizes = np.bincount(doc_indices, minlength=len(block.tags))
    n_shared = np.bincount(doc_indices[frequencies > 1], minlength=len(block.tags))
    can_link = (sizes > 0) & (100 * n_shared >= percent * sizes)

    posting_indices = np.flatnonzero(can_link[doc_indices])
    posting_indices = posting_indices[
        np.lexsort((frequencies[posting_indices], doc_indices[posting_indices]))
    ]
    shingles, frequencies = (
        shingles[posting_indices].view(np.int64),
        frequencies[posting_indices],
    )
    linkable_sizes = sizes[can_link]
    n_shared = n_shared[can_link]
    offsets = lengths_to_offsets(linkable_sizes)
    starts, ends = offsets[:-1], offsets[1:]
    prefix_sizes = n_shared - (percent * linkable_sizes + 99) // 100 + 1
    median_freq = np.repeat(frequencies[ends - (n_shared + 1) // 2], linkable_sizes)
    is_mid_freq = (2 * frequencies > median_freq) & (frequencies <= 2 * median_freq)
    linkable_columns = {
        "set_id": pa.array(
            [xxhash.xxh3_128_hexdigest(shingles[a:b]) for a, b in zip(starts, ends)],
            pa.string(),
        ),
        "anchor": pa.array(
            np.minimum.reduceat(
                np.where(is_mid_freq, shingles, np.iinfo(np.int64).max), starts
            )
        ),
        "typicality": pa.array(
            2 * count_per_row(is_mid_freq, offsets) - linkable_sizes
        ),
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_sizes),
            shingles[concat_ranges(ends - n_shared, prefix_sizes)],
        ),
        "shared": to_binary(shingles[frequencies > 1], lengths_to_offsets(n_shared)),
    }
    linkable_indices = pa.array(np.cumsum(can_link) - 1, mask=~can_link)
    base_columns = {"doc_id": block.doc_ids, "text_hash": block.tags, "size": sizes}
    return pa.table(
        base_columns
        | {
            name: values.take(linkable_indices)
            for name, values in linkable_columns.items()
        }
    )


def pairwise_overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the row-wise intersection size of the left and right `shared` shingle sets."""
    sides = (
        [np.frombuffer(shared.as_buffer(), np.int64) for shared in side]
        for side in (left, right)
    )
    return pa.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)],
        pa.int64(),
    )


def join_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Join each `left` tile with its `right` tile, or self-join it when `right` is null.

    Each linked set yields one `LINK_SCHEMA` row per tile pair, regardless of its match count. `links` counts its
    linked documents in the other tile, and `root` is the representative set of its connected component.
    """
    for tile_pairs in batches:
        link_batches = []
        for left, right in zip(tile_pairs["left"], tile_pairs["right"]):
            left_tile = _Tile.of(left.values)
            link_batches += _links(
                left_tile,
                _Tile.of(right.values) if right.is_valid else left_tile,
                percent,
            )
        if link_batches:
            yield pa.concat_batches(link_batches)


@dataclass(frozen=True)
class _Tile:
    """A batch of groups and their member sets. All sets in a group have the same size and prefix."""

    sizes: np.ndarray
    n_shared: np.ndarray
    prefixes: RaggedRows
    members: pa.StructArray
    group_of: np.ndarray

    @classmethod
    def of(cls, groups: pa.StructArray) -> "_Tile":
        sizes, n_shared, prefixes, members = groups.flatten()
        prefix_rows = prefixes.flatten().to_numpy(), prefixes.offsets.to_numpy()
        group_indices = parent_indices(np.diff(members.offsets.to_numpy()))
        return cls(
            sizes.to_numpy(),
            n_shared.to_numpy(),
            prefix_rows,
            members.flatten(),
            group_indices,
        )


def _links(left: _Tile, right: _Tile, percent: int) -> list[pa.RecordBatch]:
    min_overlap = -(-percent * (left.sizes[:, None] + right.sizes) // (100 + percent))
    is_candidate = np.minimum(left.n_shared[:, None], right.n_shared) >= min_overlap
    is_candidate &= _count_overlaps(left.prefixes, right.prefixes) > 0
    if not is_candidate.any():
        return []

    rows = np.flatnonzero(is_candidate.any(1)[left.group_of])
    cols = np.flatnonzero(is_candidate.any(0)[right.group_of])
    left_ids, left_copies, left_sets = left.members.take(rows).flatten()
    right_ids, right_copies, right_sets = right.members.take(cols).flatten()
    group_indices = np.ix_(left.group_of[rows], right.group_of[cols])
    overlaps = _count_overlaps(
        from_binary(left_sets, np.int64), from_binary(right_sets, np.int64)
    )
    adjacency = is_candidate[group_indices] & (overlaps >= min_overlap[group_indices])
    if left is right:
        np.fill_diagonal(adjacency, False)

    left_roots, right_roots = _label_bipartite_components(
        adjacency | np.eye(len(rows), dtype=bool) if left is right else adjacency
    )
    sides = [(left_ids, left_roots, adjacency @ right_copies.to_numpy())]
    if left is not right:
        sides.append((right_ids, right_roots, left_copies.to_numpy() @ adjacency))
    return [
        pa.record_batch(
            {
                "set_id": ids.filter(n > 0),
                "root": left_ids.take(roots[n > 0]),
                "links": n[n > 0],
            }
        )
        for ids, roots, n in sides
    ]


def _count_overlaps(left: RaggedRows, right: RaggedRows) -> np.ndarray:
    """Compute the intersection size of every pair of left and right rows by multiplying indicator matrices."""
    codes, uniques = pd.factorize(np.concatenate([left[0], right[0]]))
    left_codes = codes[: len(left[0])]
    right_codes = codes[len(left[0]) :]
    on_both_sides = np.zeros(len(uniques), bool)
    on_both_sides[right_codes[right_codes <= left_codes.max()]] = True
    code_to_column = np.where(on_both_sides, np.cumsum(on_both_sides) - 1, -1)
    n_columns = int(on_both_sides.sum())

    def build_indicators(
        side_codes: np.ndarray, offsets: np.ndarray, start: int
    ) -> np.ndarray:
        dense = np.zeros(
            (len(offsets) - 1, min(n_columns - start, _COLUMNS_PER_BATCH)), np.float32
        )
        columns = code_to_column[side_codes] - start
        in_batch = (columns >= 0) & (columns < _COLUMNS_PER_BATCH)
        dense[parent_indices(np.diff(offsets))[in_batch], columns[in_batch]] = 1
        return dense

    overlaps = np.zeros((len(left[1]) - 1, len(right[1]) - 1))
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        overlaps += (
            build_indicators(left_codes, left[1], start)
            @ build_indicators(right_codes, right[1], start).T
        )
    return overlaps


def _label_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of an adjacency matrix with the lowest row index in its connected component."""
    row_labels = np.arange(len(adjacency))
    sentinel = len(adjacency)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, sentinel).min(axis=1)
        )
        if (new_labels == row_labels).all():
            return row_labels, column_labels
        row_labels = new_labels[new_labels]


def _build_postings(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle, document index) pairs sorted by shingle. Short texts are padded to one shingle."""
    lengths = np.diff(block.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    words = np.insert(block.words, np.repeat(block.offsets[1:], padding), 0)
    starts, counts = find_ngram_starts(lengths_to_offsets(lengths + padding), width)
    shingles = hash_ngrams(words, width)[starts]
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = parent_indices(counts)[order]
    is_new = np.ones(len(order), bool)
    is_new[1:] = (shingles[1:] != shingles[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return shingles[is_new], doc_indices[is_new]
