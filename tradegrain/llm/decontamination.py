"""Benchmark decontamination: detect verbatim or lightly edited benchmark items in documents.

Each document window with the same length as a benchmark item is fingerprinted with a SimHash of its shingles.
Multi-index hashing retrieves all items of that length within a Hamming radius, and these candidates are verified
by exact weighted Jaccard similarity. Shingles shared by many items are down-weighted, so a common instruction
counts for less than the question that follows it.

The fraction of a window's shingles that occur anywhere in the benchmark is an upper bound on its similarity to any
item. Windows whose bound is below the threshold are pruned before fingerprinting, which skips nearly all of a clean
corpus without losing matches. If the benchmark is too large to index at once, a Bloom filter applies that bound in
a single pass, and only the remaining texts are searched against each benchmark partition. Per-shingle item counts
are computed over the whole benchmark and joined to each partition and text, so partitioning does not affect results.

With five-word shingles, replacing one word in the middle of n gives a similarity of (n - 9) / (n + 1), which is below
0.8 for fewer than 49 words. A word-level search therefore also finds passages one edit away from an item. It requires
items at least twice the shingle width, ten words by default. Shorter items, and copies with more edits, match on
similarity alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrain.errors import ConfigError
from tradegrain.llm.arrays import slice_by_size, parent_indices, concat_ranges
from tradegrain.llm.item_sieve import might_contain_item
from tradegrain.llm.simhash import HammingIndex, window_fingerprints
from tradegrain.llm.single_edits import Shingled, SingleEditIndex
from tradegrain.llm.text import (
    Batches,
    doc_id,
    map_texts,
    apply_text_udf_with_setup,
    slice_by_bytes,
    sanitized_text_column,
)
from tradegrain.operators.joins import broadcast_or_materialize
from tradegrain.operators.ordering import add_running_counts
from tradegrain.sources.scratch import materialize, scratch_scope

# Maximum bytes of benchmark text to broadcast and index at once. Larger benchmarks are searched one partition at a time.
PART_BYTES = 8 * 2**20

# Index memory overhead per item, expressed as the equivalent bytes of text.
_ITEM_BYTES = 400
_FULL_WEIGHT = 8
_BATCH_SIZE = 2**15
_MATCHES_TYPE = (
    "array<struct<item_id long, similarity double, first_word long, n_words long>>"
)

# Maps (text index, item index) to the best window's (negated similarity, first word, word count).
_BestMatches = dict[tuple[int, int], tuple[float, int, int]]


@dataclass(frozen=True)
class MatchRule:
    """Match criteria: a Hamming distance of at most `radius` out of 64 bits and a similarity of at least `threshold`.

    At a similarity of 0.8, fingerprints differ by 9.7 bits on average, and by more than 17 in under 1% of cases.
    Verbatim copies have identical fingerprints. `blocks` only controls the index's memory/speed trade-off.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.radius < 0
            or not 2 <= self.blocks <= 64
        ):
            raise ConfigError(
                "a match rule needs a shingle width, a threshold in (0, 1], a radius and 2 to 64 blocks"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and `matches`: the best window per `benchmark` item (`item_id`, `text`) it contains.

    Matching ignores case and ASCII punctuation. Each match has `item_id`, `similarity`, `first_word` and `n_words`,
    and ties go to the earliest window. A document slightly shorter than an item is compared in full. If no window
    matches, a copy of the item with one word substituted, inserted or deleted also counts, even with a `similarity`
    below the threshold, unless that word accounts for too much of what distinguishes the item from others.

    Null and empty texts never match, nor do items shorter than one shingle, which are too short to indicate
    contamination. Long texts are not truncated, duplicate rows get the same matches, and a duplicated item matches
    once per benchmark row. Other columns are ignored. An empty benchmark matches nothing, and empty input returns
    an empty DataFrame.
    """
    return _with_matches(docs, doc_id(), benchmark, rule, part_bytes).selectExpr(
        "row AS doc_id", "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    return (
        _with_matches(docs, F.struct("*"), benchmark, rule, part_bytes)
        .filter("size(matches) = 0")
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame,
    row_col: Column,
    benchmark: DataFrame,
    rule: MatchRule,
    part_bytes: int,
) -> DataFrame:
    """Return `row` and `matches` for each document.

    A benchmark that fits in one partition is searched without a shuffle. Otherwise, the matches from all partitions
    are joined back on the text digest.
    """
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text_column())
    sized_items = items.withColumn(
        "bytes", F.octet_length("text").cast("long") + _ITEM_BYTES
    )
    total_bytes = sized_items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= part_bytes:
        return docs.select(
            row_col.alias("row"), _matches_column(_broadcast_items(items), rule)
        )

    shingler = partial(shingles_of, width=rule.shingle_words)
    is_candidate = might_contain_item(
        items, total_bytes, shingler, rule.threshold, spoilt=rule.shingle_words
    )
    with scratch_scope(docs.sparkSession) as retain:
        candidates = materialize(
            docs.select(sanitized_text_column()).filter(is_candidate).distinct()
        )
        matches_by_digest = retain(
            _search_in_parts(candidates, sized_items, rule, part_bytes)
        )
    joined = docs.select(row_col.alias("row"), _text_digest()).join(
        broadcast_or_materialize(matches_by_digest), "digest", "left"
    )
    return joined.selectExpr("row", "coalesce(matches, array()) AS matches")


def _search_in_parts(
    texts: DataFrame, items: DataFrame, rule: MatchRule, part_bytes: int
) -> DataFrame:
    """Search distinct texts against each benchmark partition, returning `digest` and `matches` for those that match."""
    items_with_offsets, totals = add_running_counts(items, ["item_id"], ["bytes"])
    partitioned_items = materialize(
        items_with_offsets.selectExpr(
            "item_id", "text", f"bytes_before DIV {part_bytes} AS part"
        )
    )
    item_shingles = materialize(
        _distinct_shingles(partitioned_items, "part", rule.shingle_words)
    )
    shingle_counts = materialize(
        item_shingles.groupBy("shingle").agg(F.count("*").alias("n_items"))
    )
    shared_counts = materialize(
        item_shingles.distinct().join(
            broadcast_or_materialize(shingle_counts.filter("n_items > 1")), "shingle"
        )
    )
    texts = materialize(_with_shingle_counts(texts, shingle_counts, rule.shingle_words))
    part_matches = []
    for part in range(-(-totals["bytes"] // part_bytes)):
        items_bc, counts_bc = (
            _broadcast_items(df.filter(f"part = {part}").drop("part"))
            for df in (partitioned_items, shared_counts)
        )
        part_matches.append(
            materialize(
                _search_part(texts, items_bc, counts_bc, rule).filter(
                    "size(matches) > 0"
                )
            )
        )
        items_bc.destroy()
        counts_bc.destroy()
    all_matches = reduce(DataFrame.union, part_matches)
    return all_matches.groupBy("digest").agg(
        F.expr("sort_array(flatten(collect_list(matches))) AS matches")
    )


def _distinct_shingles(texts: DataFrame, key_col: str, width: int) -> DataFrame:
    """Explode each row into one row per distinct `shingle`, keeping `key_col`, which must be of type long."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                shingles, sizes = shingles_of(batch["text"][chunk], width)
                pairs = pa.table(
                    {"row": parent_indices(sizes), "shingle": shingles.view(np.int64)}
                )
                pairs = pairs.group_by(["row", "shingle"], use_threads=False).aggregate(
                    []
                )
                keys = batch[key_col][chunk].take(pairs["row"])
                yield from pa.table(
                    {key_col: keys, "shingle": pairs["shingle"]}
                ).to_batches()

    return map_texts(
        texts, explode_shingles, f"{key_col} long, shingle long", F.col(key_col)
    )


def _with_shingle_counts(
    texts: DataFrame, shingle_counts: DataFrame, width: int
) -> DataFrame:
    """Attach to each `text` the `shingle_counts` rows for its shingles. Texts with none cannot match and are dropped."""
    texts_with_id = materialize(
        texts.withColumn("text_id", F.monotonically_increasing_id())
    )
    matched_shingles = _distinct_shingles(texts_with_id, "text_id", width).join(
        broadcast_or_materialize(shingle_counts), "shingle"
    )
    counts_by_text = matched_shingles.groupBy("text_id").agg(
        F.expr("collect_list(struct(shingle, n_items)) AS counted")
    )
    return texts_with_id.join(counts_by_text, "text_id").drop("text_id")


def _search_part(
    texts: DataFrame, items_bc: Broadcast, counts_bc: Broadcast, rule: MatchRule
) -> DataFrame:
    """Search texts from `_with_shingle_counts` against one benchmark partition, returning `digest` and `matches`."""

    def search_batches(batches: Batches) -> Batches:
        index = EditTolerantIndex(items_bc.value, rule, counts_bc.value)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                shingle_counts = pa.Table.from_struct_array(
                    batch["counted"][chunk].flatten()
                )
                matches = index.search(batch["text"][chunk], shingle_counts)
                yield pa.record_batch(
                    {"digest": batch["digest"][chunk], "matches": matches}
                )

    return map_texts(
        texts,
        search_batches,
        f"digest string, matches {_MATCHES_TYPE}",
        _text_digest(),
        F.col("counted"),
    )


def _broadcast_items(items: DataFrame) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(items.toArrow())


def _text_digest() -> Column:
    return F.sha2(sanitized_text_column(), 256).alias("digest")


def _matches_column(items_bc: Broadcast, rule: MatchRule) -> Column:
    return apply_text_udf_with_setup(
        lambda: EditTolerantIndex(items_bc.value, rule).search, _MATCHES_TYPE
    ).alias("matches")


def shingles_of(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, ignoring case and punctuation, and the number of shingles per text."""
    shingled = Shingled.of(texts, width)
    return shingled.shingles, np.diff(shingled.offsets)


def _lookup_item_counts(shingles: np.ndarray, shingle_counts: pa.Table) -> np.ndarray:
    """Look up each shingle's `n_items` in `shingle_counts`, defaulting to 0."""
    indices = pc.index_in(
        shingles.view(np.int64), value_set=shingle_counts["shingle"].combine_chunks()
    )
    return (
        shingle_counts["n_items"].combine_chunks().take(indices).fill_null(0).to_numpy()
    )


def _weights(n_items: np.ndarray) -> np.ndarray:
    """Compute IDF-style weights, as integers so that window sums are exact. Unknown shingles get the maximum weight."""
    return np.ceil(_FULL_WEIGHT * np.log2(1 + 1 / np.maximum(n_items, 1))).astype(
        np.int8
    )


class BenchmarkIndex:
    """Task-local index of benchmark items. Each distinct shingle gets an id, and unknown shingles share one extra id.

    When indexing a single benchmark partition, `shingle_counts` provides the benchmark-wide `n_items` for each
    `shingle` in the partition that occurs in more than one item.
    """

    def __init__(
        self, items: pa.Table, rule: MatchRule, shingle_counts: pa.Table | None = None
    ) -> None:
        items = items.sort_by("item_id")
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._items = Shingled.of(items["text"].combine_chunks(), rule.shingle_words)
        shingles = self._items.shingles
        self._sizes = np.diff(self._items.offsets)
        self._starts, self._window_sizes = self._items.offsets[:-1], np.unique(
            self._sizes[self._sizes > 0]
        )
        self._known, self._numbers = np.unique(shingles, return_inverse=True)
        self._sieve = np.zeros(2 ** (len(self._known).bit_length() + 4), bool)
        self._sieve[self._sieve_slots(self._known)] = True

        if shingle_counts is None:
            n_items = np.bincount(
                np.unique(
                    np.stack([self._numbers, parent_indices(self._sizes)]), axis=1
                )[0]
            )
        else:
            n_items = _lookup_item_counts(self._known, shingle_counts)
        self._weights = _weights(np.append(n_items, 0))
        self._item_weights = self._weights[self._numbers]

        fingerprints = np.zeros(len(self._sizes), np.uint64)
        for chunk in slice_by_size(self._sizes, _BATCH_SIZE):
            fingerprints[chunk] = self._fingerprints(
                shingles, self._item_weights, self._starts[chunk], self._sizes[chunk]
            )
        self._index = HammingIndex(fingerprints, self._sizes, rule.radius, rule.blocks)

    def search(
        self, texts: pa.Array, shingle_counts: pa.Table | None = None
    ) -> pa.ListArray:
        """Return the matches for each text, sorted by item id.

        An index over a single benchmark partition requires `shingle_counts`: the `n_items` for each `shingle` of the
        texts that occurs in any partition.
        """
        shingled = Shingled.of(texts, self._rule.shingle_words)
        shingle_ids = self._number(shingled.shingles)
        if shingle_counts is None:
            hits = np.flatnonzero(shingle_ids < len(self._known))
            weights = self._weights[shingle_ids]
        else:
            n_items = _lookup_item_counts(shingled.shingles, shingle_counts)
            hits = np.flatnonzero(n_items)
            weights = _weights(n_items)
        best = self._best_windows(shingled, shingle_ids, weights, hits)
        text_indices, item_indices, neg_similarity, first_word, n_words = np.reshape(
            [key + best[key] for key in sorted(best)], (-1, 5)
        ).T
        matches = {
            "item_id": self._item_ids.take(item_indices.astype(np.int64)),
            "similarity": -neg_similarity,
            "first_word": first_word.astype(np.int64),
            "n_words": n_words.astype(np.int64),
        }
        match_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            match_offsets, pa.record_batch(matches).to_struct_array()
        )

    def _best_windows(
        self,
        texts: Shingled,
        shingle_ids: np.ndarray,
        weights: np.ndarray,
        hits: np.ndarray,
    ) -> _BestMatches:
        best: _BestMatches = {}
        for starts, sizes, item_sizes in self._windows(hits, texts.offsets):
            fingerprints = self._fingerprints(texts.shingles, weights, starts, sizes)
            for windows, item_indices in self._index.search(fingerprints, item_sizes):
                similarities = self._similarities(
                    shingle_ids, weights, starts[windows], sizes[windows], item_indices
                )
                for pair in np.flatnonzero(similarities >= self._rule.threshold):
                    window = windows[pair]
                    self._keep_better(
                        best,
                        texts,
                        starts[window],
                        sizes[window],
                        item_indices[pair],
                        similarities[pair],
                    )
        return best

    def _keep_better(
        self,
        best: _BestMatches,
        texts: Shingled,
        start: int,
        size: int,
        item_idx: int,
        similarity: float,
    ) -> None:
        text_idx = np.searchsorted(texts.offsets, start, "right") - 1
        match = (
            -similarity,
            start - texts.offsets[text_idx],
            size + self._rule.shingle_words - 1,
        )
        best[text_idx, item_idx] = min(match, best.get((text_idx, item_idx), match))

    def _sieve_slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._sieve) - 1)

    def _number(self, shingles: np.ndarray) -> np.ndarray:
        shingle_ids = np.full(len(shingles), len(self._known))
        candidates = np.flatnonzero(self._sieve[self._sieve_slots(shingles)])
        positions = np.minimum(
            np.searchsorted(self._known, shingles[candidates]), len(self._known) - 1
        )
        is_known = self._known[positions] == shingles[candidates]
        shingle_ids[candidates[is_known]] = positions[is_known]
        return shingle_ids

    def _windows(
        self, hits: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, sizes and item sizes of windows with enough `hits`, generating each from its first hit."""
        text_indices = np.searchsorted(offsets, hits, "right") - 1
        after_prev_hit = np.append(0, hits[:-1] + 1)
        for chunk in slice_by_size(
            np.full(len(hits), len(self._window_sizes)), _BATCH_SIZE
        ):
            first, size = (
                grid.ravel()
                for grid in np.meshgrid(
                    np.arange(chunk.start, chunk.stop), self._window_sizes
                )
            )
            last = (
                first
                + np.ceil(self._rule.threshold * size * (1 - 1e-12)).astype(np.int64)
                - 1
            )
            has_enough_hits = (last < len(hits)) & (
                text_indices.take(last, mode="clip") == text_indices[first]
            )
            first = first[has_enough_hits]
            last = last[has_enough_hits]
            size = size[has_enough_hits]
            text_start = offsets[text_indices[first]]
            text_end = offsets[text_indices[first] + 1]
            min_start = np.maximum.reduce(
                [text_start, after_prev_hit[first], hits[last] - size + 1]
            )
            max_start = np.minimum(hits[first], np.maximum(text_end - size, text_start))
            counts = np.maximum(max_start - min_start + 1, 0)
            if counts.any():
                yield concat_ranges(min_start, counts), np.minimum(
                    size, text_end - text_start
                ).repeat(counts), size.repeat(counts)

    def _fingerprints(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's SimHash, unpacking into bits only the shingles covered by a window."""
        min_start = starts.min()
        span = (starts + sizes).max() - starts.min() + 1
        coverage_deltas = np.bincount(starts - min_start, minlength=span) - np.bincount(
            starts + sizes - min_start, minlength=span
        )
        covered = min_start + np.flatnonzero(np.cumsum(coverage_deltas))
        return window_fingerprints(
            shingles[covered], weights[covered], np.searchsorted(covered, starts), sizes
        )

    def _similarities(
        self,
        shingle_ids: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        item_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity of each window-item pair, treating both as multisets of shingles."""
        vocab_size = len(self._weights)
        similarities = np.empty(len(item_indices))

        def build_multisets(
            ids: np.ndarray,
            shingle_weights: np.ndarray,
            span_starts: np.ndarray,
            span_sizes: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            positions = concat_ranges(span_starts, span_sizes)
            keys, inverse = np.unique(
                parent_indices(span_sizes) * vocab_size + ids[positions],
                return_inverse=True,
            )
            return keys, np.bincount(inverse, shingle_weights[positions])

        for chunk in slice_by_size(sizes, 8 * _BATCH_SIZE):
            chunk_items = item_indices[chunk]
            left, left_weights = build_multisets(
                shingle_ids, weights, starts[chunk], sizes[chunk]
            )
            right, right_weights = build_multisets(
                self._numbers,
                self._item_weights,
                self._starts[chunk_items],
                self._sizes[chunk_items],
            )
            common, left_idx, right_idx = np.intersect1d(
                left, right, assume_unique=True, return_indices=True
            )
            total = np.bincount(left // vocab_size, left_weights) + np.bincount(
                right // vocab_size, right_weights
            )
            intersection = np.bincount(
                common // vocab_size,
                np.minimum(left_weights[left_idx], right_weights[right_idx]),
                len(total),
            )
            similarities[chunk] = intersection / (total - intersection)
        return similarities


class EditTolerantIndex(BenchmarkIndex):
    """Benchmark index that also matches passages whose similarity falls below the threshold due to a single edit."""

    def __init__(
        self, items: pa.Table, rule: MatchRule, shingle_counts: pa.Table | None = None
    ) -> None:
        super().__init__(items, rule, shingle_counts)
        self._edits = SingleEditIndex(
            self._items, self._item_weights, rule.shingle_words, rule.threshold
        )

    def _best_windows(
        self,
        texts: Shingled,
        shingle_ids: np.ndarray,
        weights: np.ndarray,
        hits: np.ndarray,
    ) -> _BestMatches:
        edit_matches: _BestMatches = {}
        for starts, sizes, item_indices in self._edits.search(texts, hits):
            for passage in zip(
                starts,
                sizes,
                item_indices,
                self._similarities(shingle_ids, weights, starts, sizes, item_indices),
            ):
                self._keep_better(edit_matches, texts, *passage)
        return edit_matches | super()._best_windows(texts, shingle_ids, weights, hits)
