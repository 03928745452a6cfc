"""Vectorized byte-pair encoding (BPE) merges for batches of short strings."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

# The cost per string is quadratic in its length, so this approach only pays off up to about this many bytes.
MAX_BYTES = 255


class BpeMerges:
    """BPE merge table.

    `byte_ids` maps each byte to its token id. `rules` has one (left, right, merged) row per merge, sorted by rank.
    """

    def __init__(self, byte_ids: np.ndarray, rules: np.ndarray) -> None:
        self._byte_ids = byte_ids
        self._merged = rules[:, 2]
        self._pairs = pd.Index(_pair_keys(rules[:, 0], rules[:, 1]))

    def apply(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges to spans of `data`, yielding batches of span indices and their tokens, one column per span.

        Spans with the same token count form a matrix. Each step applies every span's lowest-rank merge (leftmost on
        ties), moving it to the matrix that is one token shorter. A trailing sentinel row of -1 prevents a span's last
        token from pairing with its first.
        """
        max_length = int(lengths.max(initial=0))
        span_indices, tokens, ranks = np.empty(0, int), *np.empty(
            (2, max_length + 1, 0), np.int32
        )
        for length in range(max_length, 0, -1):
            positions = np.arange(length + 1, dtype=np.int32)[:, None]
            new_indices = np.flatnonzero(lengths == length)
            new_tokens = np.full((length + 1, len(new_indices)), -1, np.int32)
            new_tokens[:-1] = self._byte_ids[data[starts[new_indices] + positions[:-1]]]
            span_indices, tokens = np.append(span_indices, new_indices), np.hstack(
                [tokens, new_tokens]
            )
            ranks = np.hstack(
                [ranks, self._ranks(new_tokens, np.roll(new_tokens, -1, axis=0))]
            )

            best_rank, merge_pos = np.divmod(
                (ranks * (MAX_BYTES + 1) + positions).min(axis=0), MAX_BYTES + 1
            )
            can_merge = best_rank < len(self._pairs)
            yield span_indices[~can_merge], tokens[:-1].compress(~can_merge, axis=1)

            before_merge = positions[:-1] < merge_pos
            tokens, ranks = (
                np.where(before_merge, arr[:-1], arr[1:]).compress(can_merge, axis=1)
                for arr in (tokens, ranks)
            )
            span_indices = span_indices[can_merge]
            merge_pos = merge_pos[can_merge]
            columns = np.arange(tokens.shape[1])
            tokens[merge_pos, columns] = merged = self._merged[best_rank[can_merge]]
            ranks[merge_pos - 1, columns] = self._ranks(
                tokens[merge_pos - 1, columns], merged
            )
            ranks[merge_pos, columns] = self._ranks(
                merged, tokens[merge_pos + 1, columns]
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token pair. Pairs without a merge rule rank last."""
        rule_indices = self._pairs.get_indexer(_pair_keys(left, right).ravel()).astype(
            np.uint32
        )
        return (
            np.minimum(rule_indices, len(self._pairs))
            .view(np.int32)
            .reshape(left.shape)
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * 0x9E3779B1 + right
