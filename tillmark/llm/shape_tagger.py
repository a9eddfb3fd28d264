"""Span tagging with a conditional random field (CRF) over word-shape features.

A word shape uses "A" for an uppercase letter, "a" for any other letter and "9" for a digit, as in "Aaaa"
or "999-9999". The CRF uses the shape, next character and cue-word category of each token and of the
two tokens on either side. Tokens that match on all three share a type, whose features are looked up once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.crf import OUTSIDE, compute_marginals, find_true_runs, viterbi

Span = tuple[str, int, int]

# Words that often appear in or next to PII, grouped by category.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra",
    "naming": "name dear signed regards sincerely",
    "street": "street road avenue lane drive boulevard",
    "secret": "password passwd pwd token secret key apikey api_key bearer",
    "calling": "tel phone call fax mobile",
    "at": "[at] (at)",
    "dot": "[dot] (dot)",
    "account": "iban ssn",
}
CONTEXT_WORDS = 2

_SEPARATORS = "\"'=:;,!?<>"
_CUE_OF_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
_OFFSETS = range(-CONTEXT_WORDS, CONTEXT_WORDS + 1)


def _get_char_shape(char: str) -> str:
    if char.isspace() or char in _SEPARATORS:
        return " "
    if char.isalpha():
        return "A" if char.isupper() else "a"
    return "9" if char.isdigit() else char if char.isascii() else "#"


# Code points beyond the Basic Multilingual Plane map to the last entry, which has the symbol shape.
_SHAPES = np.frombuffer(
    "".join(_get_char_shape(chr(code)) for code in range(1 << 16)).encode(), np.uint8
)


def _extract_features(shape: str, cue: str, next_char: str) -> list[str]:
    short_shape = "".join(symbol for symbol, _ in groupby(shape))
    return [
        f"shape {shape if len(shape) <= 12 else 'long'}",
        f"outline {short_shape[:6]}",
        f"makeup {''.join(sorted(set(shape)))} {len(shape).bit_length()}",
        f"changes {len(short_shape).bit_length()}",
        f"cue {cue}",
        f"next {next_char}",
    ]


def _extract_slices(
    data: np.ndarray | bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    offsets = np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
    with_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


class _TokenSequence:
    """A batch of texts as one token sequence, with `CONTEXT_WORDS` padding tokens of type 0 around each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        joined_text = "\n".join([*texts, ""])
        char_shapes = _SHAPES.take(
            np.frombuffer(joined_text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        lower_ascii = joined_text.encode("ascii", "replace").lower()
        # Exclude a trailing period from its token.
        periods = np.flatnonzero(char_shapes == ord("."))
        char_shapes[periods[char_shapes[periods + 1] == ord(" ")]] = ord(" ")
        starts, ends = find_true_runs(char_shapes != ord(" "))

        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        self.start, self.end = (
            starts - text_starts[self.text],
            ends - text_starts[self.text],
        )
        self.place = np.arange(len(starts)) + CONTEXT_WORDS * (self.text + 1)

        word_shapes = _extract_slices(char_shapes, starts, ends).dictionary_encode()
        cues = [*_CUE_OF_WORD.values(), "none"]
        cue_ids = pc.index_in(
            _extract_slices(lower_ascii, starts, ends),
            pa.array(list(_CUE_OF_WORD), pa.large_binary()),
        )
        dims = (max(len(word_shapes.dictionary), 1), len(cues), 128)
        token_coords = (
            word_shapes.indices,
            cue_ids.fill_null(len(cues) - 1),
            np.frombuffer(lower_ascii, np.uint8)[ends],
        )
        token_types = pa.array(
            np.ravel_multi_index(token_coords, dims)
        ).dictionary_encode()
        self.types = np.zeros(len(starts) + CONTEXT_WORDS * (len(texts) + 1), np.intp)
        self.types[self.place] = token_types.indices.to_numpy() + 1

        shape_names = word_shapes.dictionary.cast(pa.large_string()).to_pylist()
        type_coords = zip(*np.unravel_index(token_types.dictionary.to_numpy(), dims))
        self.features = [
            _extract_features("", "", ""),
            *(
                _extract_features(shape_names[s], cues[c], chr(n))
                for s, c, n in type_coords
            ),
        ]


def _compute_emissions(
    weights: np.ndarray, features_by_type: np.ndarray, token_types: np.ndarray
) -> np.ndarray:
    """Compute the emission score of every label at every position from `weights[offset, feature, label]`."""
    emissions = np.zeros((len(token_types), weights.shape[2]), weights.dtype)
    for offset, offset_weights in zip(_OFFSETS, weights):
        type_scores = sum(offset_weights[features] for features in features_by_type.T)
        emissions += type_scores.take(np.roll(token_types, -offset), axis=0)
    return emissions


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T]
    )


@dataclass(frozen=True)
class ShapeTagger:
    """A trained CRF. Label 2i + 1 begins a span of kind i and 2i + 2 continues it. Unseen features map to id 0."""

    kinds: list[str]
    feature_numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Tag each text independently and return its spans as (kind, start, end), with offsets in code points."""
        tokens = _TokenSequence(texts)
        features = np.array(
            [
                [self.feature_numbers.get(name, 0) for name in names]
                for names in tokens.features
            ]
        )
        labels = viterbi(
            _compute_emissions(self.weights, features, tokens.types),
            self.transitions,
            tokens.types > 0,
        )
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for token_idx in np.flatnonzero(labels[tokens.place] != OUTSIDE):
            prev_label, label = labels[
                tokens.place[token_idx] - 1 : tokens.place[token_idx] + 1
            ]
            text_spans = spans_by_text[tokens.text[token_idx]]
            is_continuation = label % 2 == 0 and prev_label in (label - 1, label)
            start = (
                text_spans.pop()[1] if is_continuation else int(tokens.start[token_idx])
            )
            text_spans.append(
                (self.kinds[(label - 1) // 2], start, int(tokens.end[token_idx]))
            )
        return spans_by_text


def fit_tagger(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    *,
    steps: int = 50,
    penalty: float = 0.3,
) -> ShapeTagger:
    """Train a tagger with resilient propagation (Rprop), maximising the spans' log-likelihood with an L2 `penalty`.

    In each of the `steps` iterations, a weight's step size grows if its gradient keeps its sign and halves if it flips.
    """
    tokens = _TokenSequence(texts)
    kinds = sorted({kind for text_spans in spans for kind, _, _ in text_spans})
    labels = np.full(len(tokens.types), OUTSIDE)
    for text_idx, text_spans in enumerate(spans):
        first, last = np.searchsorted(tokens.text, [text_idx, text_idx + 1])
        for kind, start, end in text_spans:
            positions = tokens.place[first:last][
                (tokens.start[first:last] < end) & (tokens.end[first:last] > start)
            ]
            labels[positions] = 2 * kinds.index(kind) + 2
            labels[positions[:1]] -= 1
    observed = np.eye(2 * len(kinds) + 1)[labels]

    feature_ids = {
        name: feature_id
        for feature_id, name in enumerate(sorted(set().union(*tokens.features)), 1)
    }
    features = np.array(
        [[feature_ids[name] for name in names] for names in tokens.features]
    )
    weights = np.zeros((len(_OFFSETS), len(feature_ids) + 1, observed.shape[1]))
    transitions = np.zeros((observed.shape[1],) * 2)
    step_sizes = [np.full_like(params, 0.1) for params in (weights, transitions)]
    directions = [np.zeros_like(params) for params in (weights, transitions)]
    for _ in range(steps):
        expected, expected_transitions = compute_marginals(
            _compute_emissions(weights, features, tokens.types),
            transitions,
            tokens.types > 0,
        )
        residuals = np.asfortranarray(observed - expected)
        type_grads = (
            _sum_by_group(np.roll(tokens.types, -offset), residuals, len(features))
            for offset in _OFFSETS
        )
        feature_grads = [
            _sum_by_group(
                features.ravel(),
                type_grad.repeat(features.shape[1], axis=0),
                len(feature_ids) + 1,
            )
            for type_grad in type_grads
        ]
        grads = (
            np.array(feature_grads),
            observed[:-1].T @ observed[1:] - expected_transitions,
        )
        for params, grad, step_size, direction in zip(
            (weights, transitions), grads, step_sizes, directions
        ):
            grad_sign = np.sign(grad - penalty * params)
            step_size *= np.select(
                [grad_sign * direction > 0, grad_sign * direction < 0], [1.2, 0.5], 1
            )
            direction[:] = np.where(grad_sign * direction < 0, 0, grad_sign)
            params += step_size * direction
    return ShapeTagger(
        kinds, feature_ids, weights.astype(np.float32), transitions.astype(np.float32)
    )
