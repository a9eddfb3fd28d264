"""Benchmark decontamination using approximate word-level matching.

An item allowed k word edits is split into k + 1 n-grams. By the pigeonhole principle, any match
contains at least one of them unchanged, so edit distance is computed only around exact n-gram hits,
using Myers' bit-parallel algorithm (1999). Distance is measured in words rather than characters
because short word n-grams are rare in unrelated text, while short character n-grams are common.

A document may also contain only part of an item, for example after deduplication has removed the
other lines. Every sliding window of an item, with a stride of one word, is therefore matched the
same way.
"""

import sys
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    make_valid_utf8,
    octet_length,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from tillmark.llm.frames import restore_columns, stash_columns, map_text_batches
from tillmark.operators.joins import lookup_join, union_all
from tillmark.operators.sequences import with_window_measures, running_sum
from tillmark.workspace import materialize

# Code point ranges for kana and Han ideographs. These scripts use no spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = (slice(0x3040, 0x3100), slice(0x3400, 0xA000))
_SEPARATOR, _PART_OF_WORD, _WHOLE_WORD = range(3)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
# The shifts and multipliers of the SplitMix64 finalizer (Steele, Lea and Flood, 2014).
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
# Hashing allocates several 64-bit values per character; this chunk size keeps them in the CPU cache.
_CHUNK_BYTES = 1 << 16
_MAX_PREFIX_BITS = 25
_RESULT_COLUMNS = ("matches", "partial_matches")


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`.

    The current column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = diag_zero & horiz_pos << 1 & all_rows_mask
    return min_distance


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies each code point as a separator, part of a word or a whole word."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.where(
        np.strings.isalnum(characters), _PART_OF_WORD, _SEPARATOR
    ).astype(np.uint8)
    for script_range in _UNSPACED_SCRIPT_RANGES:
        char_classes[script_range] = _WHOLE_WORD
    return char_classes


def hash_words(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and the offsets that delimit each text in it.

    A word is a case-folded run of letters and digits. Its hash is the sum of one pseudo-random value
    per (character, position) pair, which avoids allocating a string for each word.
    """
    casefolded = [f" {text.casefold()}" for text in texts]
    code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), "<u4")
    char_classes = _build_char_class_table().take(code_points)
    char_indices = np.flatnonzero(char_classes != _SEPARATOR)
    is_word_part = char_classes == _PART_OF_WORD
    starts = np.flatnonzero(~(is_word_part & np.roll(is_word_part, 1))[char_indices])
    positions = np.arange(len(char_indices)) - np.repeat(
        starts, np.diff(starts, append=len(char_indices))
    )

    hashes = (positions << 21 | code_points[char_indices]).view(
        np.uint64
    ) * _ODD_MULTIPLIER
    for shift, multiplier in _MIXING_STEPS:
        hashes ^= hashes >> shift
        hashes *= multiplier
    return np.add.reduceat(hashes, starts), np.searchsorted(
        char_indices[starts], np.cumsum([0, *map(len, casefolded)])
    )


def _compute_ngram_hashes(
    words: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested n-gram length with the hashes of the n-grams starting at every position."""
    hashes = words
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * np.uint64(_ODD_MULTIPLIER) + words[length:]


def _merge_windows(starts: Iterable[int], length: int) -> list[list[int]]:
    windows: list[list[int]] = []
    for start in sorted(starts):
        if windows and start <= windows[-1][1]:
            windows[-1][1] = start + length
        else:
            windows.append([max(start, 0), start + length])
    return windows


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, and a parallel array of offsets from 0 to `counts[i] - 1`."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


class _NgramIndex:
    """An index of word hashes and sorted n-gram hashes for benchmark items, using about 40 bytes per word."""

    def __init__(
        self,
        items: pa.Table,
        error_rate: float,
        min_words: int,
        window_words: int,
        exact_words: int,
    ) -> None:
        def get_max_edits(size):
            return np.floor(np.round(size * error_rate, 9)).astype(np.int64)

        self.item_ids = items["item_id"].to_pylist()
        self.words, self.bounds = hash_words(items["text"].to_pylist())
        sizes = np.diff(self.bounds)
        self.budgets = get_max_edits(sizes)
        self.window_budgets = [
            (exact_words, 0),
            (window_words, int(get_max_edits(window_words))),
        ]
        # Use one n-gram length for all windows so overlapping windows share entries: one n-gram per word.
        self.window_piece = min(
            size // (max_edits + 1) for size, max_edits in self.window_budgets
        )

        counts = np.where(sizes >= min_words, self.budgets + 1, 0)
        item, ngram_idx = _expand_counts(counts)
        item_ngrams = [
            item,
            ngram_idx * sizes[item] // counts[item],
            (ngram_idx + 1) * sizes[item] // counts[item],
        ]
        has_windows = sizes >= max(min_words, min(window_words, exact_words))
        item, start = _expand_counts(
            np.where(has_windows, sizes - self.window_piece + 1, 0)
        )
        item, start, end = np.hstack(
            [item_ngrams, [item, start, start + self.window_piece]], dtype=np.int32
        )

        self.piece_lengths = set((end - start).tolist())
        hashes = np.empty(len(item), np.uint64)
        for length, ngrams in _compute_ngram_hashes(self.words, self.piece_lengths):
            length_mask = end - start == length
            hashes[length_mask] = ngrams[(self.bounds[item] + start)[length_mask]]
        order = np.argsort(hashes)
        self.piece_hashes = hashes[order]
        self.piece_owners = np.column_stack([item, start])[order]
        self.is_of_window = order >= counts.sum()
        # Prefilter on the leading hash bits so only about 1 in 16 n-grams needs a binary search.
        self.unread_bits = 64 - min(
            (16 * len(hashes) + 1).bit_length(), _MAX_PREFIX_BITS
        )
        self.is_piece_prefix = np.zeros(1 << (64 - self.unread_bits), bool)
        self.is_piece_prefix[hashes >> self.unread_bits] = True

    def matches(self, texts: pa.Array) -> list[list[list[tuple]]]:
        """Return two columns, full matches and partial matches, each with a list of (distance, item_id) per text."""
        words, bounds = hash_words(texts.to_pylist())
        hits = []
        for _, ngrams in _compute_ngram_hashes(words, self.piece_lengths):
            position = np.flatnonzero(self.is_piece_prefix[ngrams >> self.unread_bits])
            lo, hi = (
                np.searchsorted(self.piece_hashes, ngrams[position], side)
                for side in ("left", "right")
            )
            doc_idx = np.searchsorted(bounds, position, side="right") - 1
            hits += np.column_stack([doc_idx, position - bounds[doc_idx], lo, hi])[
                lo < hi
            ].tolist()

        full, partial = ([[] for _ in range(len(texts))] for _ in _RESULT_COLUMNS)
        for doc_idx, doc_hits in groupby(sorted(hits), key=lambda hit: hit[0]):
            alignments = defaultdict(set)
            window_hits = defaultdict(list)
            for _, position, lo, hi in doc_hits:
                postings = zip(
                    self.piece_owners[lo:hi].tolist(), self.is_of_window[lo:hi].tolist()
                )
                for (item, offset), is_window_ngram in postings:
                    if is_window_ngram:
                        window_hits[item].append((position, offset))
                    else:
                        alignments[item].add(position - offset)
            doc_words = words[bounds[doc_idx] : bounds[doc_idx + 1]]
            for distance, item in self._verified(doc_words, alignments):
                full[doc_idx].append((distance, self.item_ids[item]))
                window_hits.pop(item, None)
            for item, hit_positions in window_hits.items():
                pattern = self._pattern(item)
                if self._holds_window(doc_words, pattern, hit_positions):
                    partial[doc_idx].append(
                        (
                            substring_edit_distance(pattern, doc_words.tolist()),
                            self.item_ids[item],
                        )
                    )
        return [full, partial]

    def _pattern(self, item: int) -> list[int]:
        return self.words[self.bounds[item] : self.bounds[item + 1]].tolist()

    def _verified(
        self, words: np.ndarray, alignments: dict[int, set[int]]
    ) -> Iterator[tuple[int, int]]:
        for item, starts in alignments.items():
            pattern, max_edits = self._pattern(item), int(self.budgets[item])
            windows = _merge_windows(
                (start - max_edits for start in starts), len(pattern) + 2 * max_edits
            )
            distance = min(
                substring_edit_distance(pattern, words[start:end].tolist())
                for start, end in windows
            )
            if distance <= max_edits:
                yield distance, item

    def _holds_window(
        self,
        words: np.ndarray,
        pattern: list[int],
        hit_positions: list[tuple[int, int]],
    ) -> bool:
        """Check whether any window of `pattern` matches within its edit limit around an n-gram hit.

        Each hit is a (text position, pattern offset) pair.
        """
        for (size, max_edits), (position, offset) in product(
            self.window_budgets, hit_positions
        ):
            for shift in range(
                0, min(max_edits * self.window_piece, offset) + 1, self.window_piece
            ):
                window = pattern[offset - shift : offset - shift + size]
                context = words[
                    max(position - shift - max_edits, 0) : position
                    - shift
                    + size
                    + max_edits
                ].tolist()
                # Each missing word costs an edit, so this cheap check rejects most false positives.
                is_candidate = (
                    len(window) == size
                    and sum(map(set(context).__contains__, window)) >= size - max_edits
                )
                if (
                    is_candidate
                    and substring_edit_distance(window, context) <= max_edits
                ):
                    return True
        return False


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    min_words: int = 4,
    window_words: int = 13,
    exact_words: int = 8,
    block_bytes: int = 1 << 24,
    text_column: str = "text",
) -> DataFrame:
    """Add a `matches` column with the (distance, item_id) of every benchmark item in the text, sorted by distance.

    `benchmark` must have `item_id` and `text` columns. An item of n words matches if some span of the
    text is within floor(n * `error_rate`) word edits of it, ignoring case, whitespace and punctuation.

    `partial_matches` has the same format and lists the remaining items that match only in part: any
    `window_words` consecutive words within the same `error_rate`, or any `exact_words` consecutive
    words exactly. The reported distance is still that of the full item.

    A benchmark of up to `block_bytes` is sent to every task, avoiding a shuffle. A larger one is
    searched in blocks of that size, with one pass over `docs` per block and the same result.

    Null and empty texts match nothing, long texts are not truncated, and duplicate rows are preserved.
    Items are deduplicated by text, keeping the lowest ID. Null items are ignored, as are items shorter
    than `min_words` words, which would match clean text by chance.
    """
    if not 0 <= error_rate < 1 or min(min_words, window_words, exact_words) < 1:
        raise ValueError(
            "error_rate must lie in [0, 1) and min_words, window_words and exact_words must be positive"
        )
    items = (
        benchmark.filter(col("text") != "")
        .groupBy(make_valid_utf8("text").alias("text"))
        .agg(F.min("item_id").alias("item_id"))
    )
    matches_type = f"array<struct<distance: int, item_id: {items.schema['item_id'].dataType.simpleString()}>>"

    def search_block(df: DataFrame, block: DataFrame) -> DataFrame:
        index = _NgramIndex(
            block.toArrow(), error_rate, min_words, window_words, exact_words
        )
        schema = ", ".join(f"{name} {matches_type}" for name in _RESULT_COLUMNS)
        return map_text_batches(df, "text", index.matches, schema, _CHUNK_BYTES)

    text_df = stash_columns(docs, text=col(text_column))
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    if total_bytes <= block_bytes:
        return restore_columns(
            search_block(text_df, items),
            docs,
            **{name: sort_array(name) for name in _RESULT_COLUMNS},
        )

    sort_keys = [xxhash64("text"), "item_id"]
    items = materialize(
        with_window_measures(
            materialize(items), [], sort_keys, end=running_sum(octet_length("text"))
        )
    )
    blocks = (
        items.filter(col("end").between(offset + 1, offset + block_bytes))
        for offset in range(0, total_bytes, block_bytes)
    )
    text_df = text_df.withColumn("digest", unhex(sha2("text", 256)))
    has_match = F.size(all_matches()) > 0
    hits_df = union_all(
        materialize(
            search_block(text_df, block)
            .filter(has_match)
            .select("digest", *_RESULT_COLUMNS)
        )
        for block in blocks
    )
    agg_exprs = (
        array_distinct(flatten(collect_set(name))).alias(name)
        for name in _RESULT_COLUMNS
    )
    joined_df = lookup_join(
        text_df, hits_df.groupBy("digest").agg(*agg_exprs), "digest", "left"
    )
    empty_array = array().cast(matches_type)
    return restore_columns(
        joined_df,
        docs,
        **{name: sort_array(coalesce(name, empty_array)) for name in _RESULT_COLUMNS},
    )


def all_matches() -> Column:
    """Concatenate the full and partial matches from a `find_benchmark_items` result, in that order."""
    return concat(*_RESULT_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Drop documents with a full or partial benchmark match, leaving the remaining rows unchanged.

    `options` are forwarded to `find_benchmark_items`.
    """
    annotated_df = find_benchmark_items(
        stash_columns(docs, text=col(text_column)), benchmark, **options
    )
    return restore_columns(annotated_df.filter(F.size(all_matches()) == 0), docs)
