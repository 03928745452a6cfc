"""A smoothed n-gram model as a weighted automaton with failure arcs.

A state is a word history. Its arcs are the words observed after it, weighted by their log10 probability. Any
other word follows the failure arc, which applies the backoff weight and drops the oldest word from the history
(Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models", 2003).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tradegrain.llm.text import extend

ROOT = 0

_LANE_TOKENS = 128


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton stored as per-state and per-arc arrays. An arc's key is its source state's key extended by its word.

    `ROOT` is the empty history. Its failure arc consumes an unknown word, weighted by that word's log10 probability.
    """

    order: int
    state_keys: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray
    arc_keys: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token in each state and return the next states and accumulated weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self.arc_keys.get_indexer(
                extend(self.state_keys[states[pending]], tokens[pending])
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            unmatched = pending[arcs < 0]
            weights[matched] += self.arc_weights[matched_arcs]
            states[matched] = self.arc_targets[matched_arcs]
            source_states = states[unmatched]
            weights[unmatched] += self.failure_weights[source_states]
            states[unmatched] = self.failure_targets[source_states]
            pending = unmatched[source_states != ROOT]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, reading left to right from the root.

        A state depends only on the last `order - 1` tokens, so the stream is split into lanes for vectorized
        processing. Each lane initializes its state by replaying that many tokens from the end of the previous lane.
        """
        lane_tokens = max(_LANE_TOKENS, self.order)
        starts = np.arange(0, len(tokens), lane_tokens)
        states = np.full(len(starts), ROOT)
        weights = np.empty(len(tokens))
        for lag in range(self.order - 1, 0, -1):
            states[1:], _ = self.step(states[1:], tokens[starts[1:] - lag])
        for position in range(min(lane_tokens, len(tokens))):
            step_tokens = tokens[position::lane_tokens]
            states, weights[position::lane_tokens] = self.step(
                states[: len(step_tokens)], step_tokens
            )
        return weights
