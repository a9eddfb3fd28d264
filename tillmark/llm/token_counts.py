"""Greedy WordPiece token counting in linear time (Song et al., 2021, "Fast WordPiece Tokenization").

Each word is matched against the vocabulary trie in a single pass. When the next byte has no edge,
the node's failure link gives the state where longest-match tokenization resumes after popping complete
pieces, and a count stored with the link gives how many. The pieces themselves are never built.
"""

from base64 import b64decode
from collections.abc import Iterable
from functools import partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillmark.llm.frames import map_text_batches

# The trie is sent to every task and has at most one node per byte of the vocabulary.
MAX_VOCABULARY_BYTES = 1 << 22

_WORD_START = b" "
_ROOT, _NO_LINK = 0, -1
# Below this many words, a vectorized step costs more than processing each word individually.
_MIN_LANES = 64


def read_vocabulary(path: str | PathLike) -> list[bytes]:
    """Read the pieces from a `.tiktoken` rank file or a WordPiece vocabulary in which `##` marks continuations.

    Word-initial pieces are returned with a leading space.
    """
    path = Path(path)
    entries = [
        line.split()[0] for line in path.read_bytes().splitlines() if line.strip()
    ]
    if path.suffix == ".tiktoken":
        return [b64decode(entry) for entry in entries]
    return [
        entry[2:] if entry.startswith(b"##") else _WORD_START + entry
        for entry in entries
    ]


class PieceCounter:
    """A vocabulary trie with a failure link and a count of popped pieces at each node."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        pieces = set(pieces)
        if sum(map(len, pieces)) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"the vocabulary is larger than {MAX_VOCABULARY_BYTES} bytes"
            )
        self._edges: dict[int, int] = {}
        self._links, self._popped = [_NO_LINK], [0]
        prefix_to_node = {b"": _ROOT}
        # Insert shorter prefixes first, because a failure link always points to a shallower node.
        for prefix in sorted(
            sorted({piece[: end + 1] for piece in pieces for end in range(len(piece))}),
            key=len,
        ):
            parent = prefix_to_node[prefix[:-1]]
            last_byte = prefix[-1:]
            if prefix in pieces:
                failure_link, pop_count = _ROOT, 1
            else:
                failure_link, pop_count = self._read(
                    self._links[parent], self._popped[parent], last_byte
                )
            prefix_to_node[prefix] = self._edges[parent << 8 | last_byte[0]] = len(
                self._links
            )
            self._links.append(failure_link)
            self._popped.append(pop_count)

        # Nodes are numbered in edge order, so the n-th set bit of this bitmap corresponds to node n.
        edge_keys = np.fromiter(self._edges, np.uint64)
        self._edge_bits = np.zeros(4 * len(self._links), np.uint64)
        np.bitwise_or.at(self._edge_bits, edge_keys >> 6, 1 << (edge_keys & 63))
        self._edges_before = np.cumsum(
            [0, *np.bitwise_count(self._edge_bits).tolist()], dtype=np.int32
        )
        self._failures = np.array([self._links, self._popped], np.int32)

    def _read(self, node: int, count: int, data: bytes) -> tuple[int, int]:
        """Consume `data` starting at `node`. Return the final node and `count` plus the number of pieces popped."""
        edges = self._edges
        failure_links = self._links
        pop_counts = self._popped
        for byte in data:
            while (child := edges.get(node << 8 | byte)) is None:
                if node == _NO_LINK:
                    return _NO_LINK, 0
                node, count = failure_links[node], count + pop_counts[node]
            node = child
        return node, count

    def count(self, word: bytes) -> int:
        """Return the number of pieces in `word`, or 0 if longest-match tokenization fails."""
        node, count = self._read(_ROOT, 0, _WORD_START + word)
        while node > _ROOT:
            node, count = self._links[node], count + self._popped[node]
        return count if node == _ROOT else 0

    def _children(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each node has an edge for its next byte, and the child node if it does."""
        bitmap_indices = nodes << 2 | next_bytes >> 6
        shifted_bits = self._edge_bits[bitmap_indices] << (63 - (next_bytes & 63))
        return shifted_bits >= 1 << 63, self._edges_before[
            bitmap_indices
        ] + np.bitwise_count(shifted_bits)

    def count_all(self, words: list[bytes]) -> np.ndarray:
        """Compute `count` for all words at once, advancing each by one edge or failure link per vectorized step."""
        data = np.frombuffer(_WORD_START.join([b"", *words, b""]), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64) + len(_WORD_START)
        word_indices, ends, counts = (
            np.arange(len(words)),
            np.cumsum(sizes),
            np.zeros(len(words), np.int64),
        )
        offsets = ends - sizes
        nodes = np.full(len(words), _ROOT, np.int32)
        failure_links, pop_counts = self._failures
        while len(word_indices) >= _MIN_LANES:
            has_edge, children = self._children(nodes, data[offsets])
            can_advance = has_edge & (offsets < ends)
            counts[word_indices] += pop_counts[nodes] * ~can_advance
            offsets = offsets + can_advance
            nodes = np.where(can_advance, children, failure_links[nodes])
            counts[word_indices[nodes == _NO_LINK]] = 0
            active = np.flatnonzero(
                (nodes > _ROOT) | ((nodes == _ROOT) & (offsets < ends))
            )
            word_indices, offsets, ends, nodes = (
                word_indices[active],
                offsets[active],
                ends[active],
                nodes[active],
            )
        counts[word_indices] = [
            self.count(words[word_idx]) for word_idx in word_indices
        ]
        return counts


def _count_batch_tokens(counter: PieceCounter, texts: pa.Array) -> tuple:
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    piece_counts = counter.count_all(words.dictionary.to_pylist())
    # Leading or trailing whitespace produces an empty string when split.
    is_word = pc.binary_length(words.dictionary).to_numpy() > 0

    def sum_per_text(distinct_word_values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate(
            [[0], np.cumsum(distinct_word_values[words.indices.to_numpy()])]
        )
        return np.diff(prefix_sums[word_lists.offsets.to_numpy()])

    return (
        sum_per_text(is_word),
        sum_per_text(is_word * np.maximum(piece_counts, 1)),
        sum_per_text(is_word & (piece_counts == 0)),
    )


def count_tokens(
    docs_df: DataFrame, vocabulary: Iterable[bytes], *, text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for the full text of each row, without a shuffle.

    Words are split on Unicode whitespace and may have any length. A word that cannot be tokenized
    counts as one unknown token. Null, empty and blank texts have counts of 0, and duplicate rows are
    each counted. Each distinct word is processed once per batch.
    """
    count_batch = partial(_count_batch_tokens, PieceCounter(vocabulary))
    return map_text_batches(
        docs_df,
        text_column,
        count_batch,
        "n_words long, n_tokens long, n_unknown long",
        1 << 22,
    )
