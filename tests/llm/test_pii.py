"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    make_texts_df,
    with_conflicting_columns,
)
from tillmark.llm import plans
from tillmark.llm.crf import compute_marginals, viterbi
from tillmark.llm.pii import (
    PATTERN_KINDS,
    find_personal_data,
    mask_personal_data,
    find_pattern_spans,
    train_tagger,
)
from tillmark.llm.pii_examples import generate_synthetic_examples

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
FRAGMENTS = [*"a@.+- (é1", "@b.c", "0255.", "256", "1.2.3", "+1 555", "4111", "1" * 12]


def _reference_pattern_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, matched_text: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
        if kind == "card":
            doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
            return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        return kind == "email" or 10 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    matches = [
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_linear_time_patterns_match_reference(fragments):
    assert find_pattern_spans("".join(fragments)) == _reference_pattern_spans(
        "".join(fragments)
    )


def test_patterns_avoid_catastrophic_backtracking():
    for fragment in ("a", "1", "1 ", "a@", "+1(", "@a-", "999."):
        assert find_pattern_spans(fragment * 200_000) == []


@pytest.mark.parametrize("lean", [0, 3])
def test_viterbi_and_marginals_match_brute_force(lean):
    rng = np.random.default_rng(lean)
    taggable_mask = np.array([0, 1, 1, 1, 1, 0, 1, 0, 0, 1, 1, 0], bool)
    paths = np.array(
        list(
            product(
                *(range(3) if is_taggable else [0] for is_taggable in taggable_mask)
            )
        )
    )
    for _ in range(30):
        emissions = rng.normal(0, 3, (12, 3)) + [lean, 0, 0]
        transitions = rng.normal(0, 1, (3, 3))
        scores = emissions[np.arange(12), paths].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        assert (
            viterbi(emissions, transitions, taggable_mask).tolist()
            == paths[scores.argmax()].tolist()
        )
        path_probs = np.exp(scores) / np.exp(scores).sum()
        labels = np.eye(3)[paths]
        token_marginals, transition_marginals = compute_marginals(
            emissions, transitions, taggable_mask
        )
        assert token_marginals == pytest.approx(
            np.einsum("p,ptl->tl", path_probs, labels)
        )
        assert transition_marginals == pytest.approx(
            np.einsum("p,pta,ptb->ab", path_probs, labels[:, :-1], labels[:, 1:])
        )


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = collect_records(generate_synthetic_examples(spark, per_template=20, seed=99))
    expected = {
        (idx, *span.values()) for idx, row in enumerate(rows) for span in row["spans"]
    }
    predicted = {
        (idx, *span)
        for idx, spans in enumerate(tagger.spans([row["text"] for row in rows]))
        for span in spans
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_masks_pii_in_handwritten_sentences(spark, tagger):
    cases = {
        "😀 Ask Dr. Ada Example, or write to ada@mail.example.": "😀 Ask Dr. [NAME], or write to [EMAIL].",
        "we moved to 12 Sample Street and use (555) 010-0199 now": "we moved to [ADDRESS] and use [TEL] now",
        "set password=0a1b2c3d4e5f6a7b8c on 192.0.2.1 today": "set password=[SECRET] on [IP] today",
        "call +1 (555) 010-0199 about 4111 1111 1111 1111": "call [PHONE] about [CARD]",
        "mail 192.0.2.1@mail.example soon": "mail [EMAIL] soon",
        "The Grand Canal opened in 1804. Version 2.1 costs $19.99.": None,
    }
    masked = values(
        mask_personal_data(make_texts_df(spark, cases), tagger), "masked_text"
    )
    assert masked == [expected or text for text, expected in cases.items()]


def test_handles_edge_case_rows(spark, tagger):
    long_text = generate_text(Random(1), 300_000)
    texts = [
        None,
        "",
        " . ",
        "see Dr.",
        "Example words",
        "a@b.example",
        "a@b.example",
        f"{long_text} 000-00-0000",
    ]
    records = collect_records(
        find_personal_data(
            with_conflicting_columns(make_texts_df(spark, texts), "spans"), tagger
        ).drop("text")
    )
    email_spans = [("email", 0, 11, True)]
    ssn_spans = [("ssn", len(long_text) + 1, len(long_text) + 12, False)]
    assert [[tuple(span.values()) for span in row["spans"]] for row in records] == [
        []
    ] * 5 + [email_spans, email_spans, ssn_spans]
    assert_conflicting_columns_preserved(records[0])
    assert (
        tagger.spans([""]) == [[]]
        and values(find_personal_data(make_texts_df(spark, []), tagger)) == []
    )


def test_tagger_learns_custom_entity_type_from_labelled_data(spark):
    rows = [
        (f"my badge is ZX-{number} ok", [("badge", 12, 18)])
        for number in range(100, 130)
    ]
    rows += [
        (None, []),
        ("", []),
        ("no badge is here ok", None),
        ("plain words", [None, (None, 0, 5)]),
        rows[0],
    ]
    assert train_tagger(table(spark, LABELLED_SCHEMA, rows), max_rows=30).spans(
        ["it is QP-707"]
    ) == [[("badge", 6, 12)]]
    assert train_tagger(table(spark, LABELLED_SCHEMA, [])).spans(["it is QP-707"]) == [
        []
    ]


def test_sample_spans_match_reference_and_clean_documents_are_not_flagged(
    spark, data_dir
):
    sf_dir = str(data_dir / "sf0.01")
    texts = dict(values(plans.read_table(spark, sf_dir, "documents"), "doc_id", "text"))
    records = collect_records(plans.personal_data(spark, sf_dir))
    assert len(records) == len(texts)
    for row in records:
        text = texts[row["doc_id"]]
        spans = _reference_pattern_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in PATTERN_KINDS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert not row["spans"] or re.search("[0-9]|[A-Z]{20}", text)
