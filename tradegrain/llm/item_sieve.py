"""A size-bounded Bloom filter for finding texts that might contain an item from a benchmark of any size.

A window can only match an item if most of its shingles occur in the benchmark. The filter has no false negatives,
so a text without a dense run of hits is guaranteed to be clean. Items are bucketed by shingle count into
power-of-two size classes. Shingles of short items set more bits, keeping false positives rare in every class.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tradegrain.functions.sql import named
from tradegrain.llm.arrays import parent_indices
from tradegrain.llm.text import (
    Batches,
    TextFunction,
    extend,
    map_texts,
    apply_text_udf_with_setup,
    slice_by_bytes,
)
from tradegrain.sources.scratch import materialize, scratch_scope

# Maps texts to their shingle hashes and the number of shingles per text.
Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# 32 MB. A benchmark of about 400 MB sets a quarter of the bits. Higher fill ratios give more false positives.
MAX_BITS = 2**28

_BITS_PER_ITEM = 32


def might_contain_item(
    items: DataFrame,
    text_bytes: int,
    shingler: Shingler,
    threshold: float,
    spoilt: int = 0,
) -> Column:
    """Return a boolean column indicating whether `text` might contain one of `items`.

    It is false only if no item-length window has at least a `threshold` fraction of its shingles in `items`. A text
    also passes if it contains the remainder of an item after an edit that alters `spoilt` consecutive shingles.
    """
    bloom_filter = ItemSieve.of(items, min(4 * text_bytes, MAX_BITS), shingler)
    filter_bc = items.sparkSession.sparkContext.broadcast(vars(bloom_filter))

    def build_predicate() -> TextFunction:
        local_filter = ItemSieve(**filter_bc.value)
        return lambda texts: pa.array(
            local_filter.passes(*shingler(texts), threshold, spoilt)
        )

    return apply_text_udf_with_setup(build_predicate, "boolean")


@dataclass(frozen=True)
class ItemSieve:
    """Bloom filter stored as 64-bit `words`, with the lower bound of each non-empty size class in `classes`."""

    words: np.ndarray
    classes: tuple[int, ...]

    @classmethod
    def of(cls, items: DataFrame, n_bits: int, shingler: Shingler) -> "ItemSieve":
        words = np.zeros(n_bits // 64 + 1, np.int64)
        slot_count = 64 * len(words)

        def compute_slots(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in slice_by_bytes(batch["text"]):
                    shingles, sizes = shingler(batch["text"][chunk])
                    size_classes = 1 << np.log2(sizes.repeat(sizes)).astype(np.int64)
                    for min_size in np.unique(size_classes).tolist():
                        class_shingles = shingles[size_classes == min_size]
                        for probe in range(_num_probes(min_size)):
                            slots = np.unique(
                                _hash_to_slots(class_shingles, probe, slot_count)
                            )
                            yield pa.record_batch(
                                {"least": np.full(len(slots), min_size), "slot": slots}
                            )

        with scratch_scope(items.sparkSession):
            occupied_slots = materialize(
                map_texts(items, compute_slots, "least long, slot long")
            )
            bitmasks = (
                occupied_slots.groupBy(*named(word="slot >> 6"))
                .agg(*named(bits="bit_or(1L << int(slot & 63))"))
                .toArrow()
            )
            size_classes = (
                occupied_slots.select("least").distinct().toArrow()["least"].to_pylist()
            )
        words[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(words, tuple(size_classes))

    def passes(
        self, shingles: np.ndarray, sizes: np.ndarray, threshold: float, spoilt: int = 0
    ) -> np.ndarray:
        """Return a mask of the texts that contain a dense enough run of hits for any size class.

        The minimum hit count comes from the class's shortest item, and the maximum miss count from its longest.
        """
        is_candidate = np.zeros(len(sizes), bool)
        text_indices = parent_indices(sizes)
        hits, probes_done = np.arange(len(shingles)), 0
        for min_size in sorted(self.classes, reverse=True):
            for probe in range(probes_done, _num_probes(min_size)):
                slots = _hash_to_slots(shingles[hits], probe, 64 * len(self.words))
                hits = hits[(self.words[slots >> 6] >> (slots & 63)) & 1 == 1]
            probes_done = _num_probes(min_size)
            min_hits = math.ceil(threshold * min_size * (1 - 1e-12))
            max_misses = math.ceil((1 - threshold) * 2 * min_size)
            if 2 * min_size - 1 > spoilt:
                min_hits = min(min_hits, max(min_size - spoilt, 1))
                max_misses = max(max_misses, spoilt)
            ends = hits[min_hits - 1 :]
            starts = hits[: len(ends)]
            is_candidate[
                text_indices[
                    starts[
                        (ends - starts < min_hits + max_misses)
                        & (text_indices[starts] == text_indices[ends])
                    ]
                ]
            ] = True
        return is_candidate


def _num_probes(min_size: int) -> int:
    return max(_BITS_PER_ITEM // min_size, 1)


def _hash_to_slots(shingles: np.ndarray, probe: int, slot_count: int) -> np.ndarray:
    return (extend(shingles, np.uint64(probe)) % np.uint64(slot_count)).view(np.int64)
