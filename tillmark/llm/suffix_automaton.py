"""A suffix automaton over a sample, used to split other text into its longest matching substrings."""

from dataclasses import dataclass
from math import isqrt

import numpy as np


def build_automaton_edges(sample: bytes) -> list[tuple[int, int, int]]:
    """Build the suffix automaton's (state, byte, next state) edges, at most three per byte. The start state is 0."""
    edges: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for byte in sample:
        state, last_state = last_state, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = edges[state][byte]
        if max_lengths[next_state] == max_lengths[state] + 1:
            suffix_links[last_state] = next_state
            continue
        clone = len(edges)
        edges.append(dict(edges[next_state]))
        suffix_links.append(suffix_links[next_state])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[next_state] = suffix_links[last_state] = clone
        while state >= 0 and edges[state].get(byte) == next_state:
            edges[state][byte] = clone
            state = suffix_links[state]
    return [
        (state, byte, target)
        for state, out_edges in enumerate(edges)
        for byte, target in out_edges.items()
    ]


def _run_automaton(transitions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the state after each symbol, starting from state 0.

    The input is split into chunks that run speculatively from state 0, with one vectorized lookup
    per step. Each chunk is then replayed from its true start state until the two runs converge, which
    usually takes a phrase or two. Either way, the result is exact and the running time is linear.
    """
    alphabet_size = transitions.shape[1]
    flat_transitions = transitions.ravel()
    chunk_size = isqrt(len(symbols)) | 1
    symbols_by_step = (
        np.pad(symbols, (0, -len(symbols) % chunk_size))
        .reshape(-1, chunk_size)
        .T.copy()
    )
    speculative_states = np.empty(symbols_by_step.shape, transitions.dtype)
    chunk_states = np.zeros(symbols_by_step.shape[1], transitions.dtype)
    for step, step_symbols in enumerate(symbols_by_step):
        speculative_states[step] = chunk_states = flat_transitions.take(
            chunk_states * alphabet_size + step_symbols
        )

    states = speculative_states.T.ravel()[: len(symbols)]
    states_view = memoryview(states)
    symbols_view = memoryview(symbols)
    transitions_view = memoryview(flat_transitions)
    for start in range(chunk_size, len(symbols), chunk_size):
        for pos in range(start, min(start + chunk_size, len(symbols))):
            state = transitions_view[
                states_view[pos - 1] * alphabet_size + symbols_view[pos]
            ]
            if state == states_view[pos]:
                break
            states_view[pos] = state
    return states


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton, stored as the sample size and the edges from `build_automaton_edges`."""

    sample_bytes: int
    edges: np.ndarray

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that start a phrase.

        A phrase is the longest substring from that position that occurs in the sample, or a single byte if none does.
        """
        sources, edge_bytes, targets = self.edges.T
        alphabet = np.flatnonzero(np.bincount(edge_bytes))
        byte_to_symbol = np.zeros(256, np.uint8)
        byte_to_symbol[alphabet] = np.arange(1, len(alphabet) + 1)
        alphabet_size = len(alphabet) + 1
        symbols = byte_to_symbol[edge_bytes]

        # Row s < alphabet_size means "symbol s just started a phrase". Every missing edge for s falls back to it.
        transitions = np.tile(
            np.arange(alphabet_size, dtype=np.int32),
            (alphabet_size + targets.max() + 1, 1),
        )
        transitions[alphabet_size + sources, symbols] = alphabet_size + targets
        transitions[symbols[sources == 0]] = transitions[
            alphabet_size + targets[sources == 0]
        ]
        return _run_automaton(transitions, byte_to_symbol[data]) < alphabet_size
