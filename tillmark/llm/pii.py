"""Detect and mask personally identifiable information (PII).

Email addresses, IP addresses, card numbers and international phone numbers are matched by regex. A
conditional random field (CRF) over word shapes detects what regexes cannot, such as names after a
title, street addresses, local phone numbers and credentials. It is trained on a labelled DataFrame.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from tillmark.llm.frames import map_text_batches
from tillmark.llm.shape_tagger import ShapeTagger, Span, fit_tagger

PATTERN_KINDS = ("email", "ip", "card", "phone")

# These patterns are written to avoid excessive backtracking and rescanning on any input.
_MAILBOX_CHARS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _is_ip_address(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(candidate: str) -> bool:
    reversed_digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for its local part without overlapping an earlier address."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, min_start


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start and then PATTERN_KINDS order."""
    spans = list(_find_emails(text))
    rules = (
        ("ip", _DOTTED_QUAD, _is_ip_address),
        ("card", _DIGIT_GROUPS, _is_card_number),
        ("phone", _INTERNATIONAL, _is_phone_number),
    )
    if any(digit in text for digit in digits):
        for kind, pattern, is_valid in rules:
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span[1])


def _find_all_spans(
    tagger: ShapeTagger, texts: list[str]
) -> Iterator[list[tuple[str, int, int, bool]]]:
    for text, tagger_spans in zip(texts, tagger.spans(texts), strict=True):
        pattern_spans = find_pattern_spans(text)
        starts, max_ends = [start for _, start, _ in pattern_spans], [
            0,
            *accumulate((end for _, _, end in pattern_spans), max),
        ]
        extra_spans = [
            (kind, start, end, False)
            for kind, start, end in tagger_spans
            if max_ends[bisect_left(starts, end)] <= start
        ]
        yield sorted(
            [*((*span, True) for span in pattern_spans), *extra_spans],
            key=lambda span: span[1],
        )


def train_tagger(
    labelled_df: DataFrame, *, max_rows: int = 2000, max_chars: int = 2000
) -> ShapeTagger:
    """Train the CRF tagger on a DataFrame of `text` and `spans`, each a (kind, start, end) in code points.

    Training uses a bounded sample: the `max_rows` rows with the lowest hashes among texts of at most
    `max_chars` characters, so label sentences or paragraphs. Null texts and spans with a null field are
    skipped. Null `spans` are treated as empty, and an empty DataFrame yields a tagger that tags nothing.
    """
    examples = labelled_df.select("text", "spans").filter(length("text") <= max_chars)
    rows = examples.orderBy(xxhash64("text", "spans")).take(max_rows)
    valid_spans = (
        [span for span in row.spans or [] if span and None not in span] for row in rows
    )
    spans = [
        [(span.kind, span.start, span.end) for span in row_spans]
        for row_spans in valid_spans
    ]
    return fit_tagger([row.text for row in rows], spans)


def find_personal_data(
    docs: DataFrame, tagger: ShapeTagger, *, text_column: str = "text"
) -> DataFrame:
    """Add PII `spans` as (kind, start, end, by_pattern), with end-exclusive code point offsets, sorted by start.

    All regex matches are kept, even when different kinds overlap; tagger spans are added only if they
    overlap no regex match. Each text is scanned in full, without a shuffle. Null and empty texts have
    no spans, and duplicate rows are preserved.
    """
    schema = (
        "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    return map_text_batches(
        docs,
        text_column,
        lambda texts: [list(_find_all_spans(tagger, texts.to_pylist()))],
        schema,
    )


def mask_personal_data(
    docs: DataFrame, tagger: ShapeTagger, *, text_column: str = "text"
) -> DataFrame:
    """Add `masked_text`, replacing each span from `find_personal_data` with a placeholder such as [EMAIL].

    Overlapping spans are merged and use the first span's placeholder. Null texts yield empty strings.
    """

    def mask_text(text: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def mask_batch(batch: pa.Array) -> list[list[str]]:
        texts = batch.to_pylist()
        return [list(map(mask_text, texts, _find_all_spans(tagger, texts)))]

    return map_text_batches(docs, text_column, mask_batch, "masked_text string")
