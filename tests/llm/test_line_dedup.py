from collections import Counter
from itertools import pairwise, takewhile
from os.path import commonprefix
from random import Random

from pyspark.sql.functions import col

from tests.helpers import collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    make_texts_df,
    with_conflicting_columns,
)
from tillmark.llm import plans
from tillmark.llm import suffix_array as suffix_arrays
from tillmark.llm.line_dedup import delete_repeated_lines
from tillmark.llm.suffix_array import (
    find_repeated_runs,
    build_suffix_array,
    with_common_prefixes,
)


def _find_maximal_repeats(sequences: list[list]) -> list[tuple[int, int, int]]:
    suffixes_by_symbol, repeats = {}, []
    for doc, sequence in enumerate(sequences):
        covered_end = 0
        for pos, symbol in enumerate(sequence):
            prior_suffixes = suffixes_by_symbol.setdefault(symbol, [])
            length = max(
                (
                    len(commonprefix([sequence[pos:], suffix]))
                    for suffix in prior_suffixes
                ),
                default=0,
            )
            if length and pos + length > covered_end:
                covered_end = pos + length
                repeats.append((doc, pos, length))
            prior_suffixes.append(sequence[pos:])
    return repeats


def test_suffix_order_lcp_and_repeats_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_arrays, "BLOCK_SUFFIXES", 16)
    monkeypatch.setattr(suffix_arrays, "BLOCKS_PER_MERGE", 9)
    rng = Random(1)
    sequences = [rng.choices([0, 0, 0, 1, 2], k=rng.randint(1, 14)) for _ in range(60)]
    sequences += [sequences[3]] * 30 + [
        [0] * 13,
        [1, 2] * 7,
        [1, 0, 77, 1, 0, 2, 78],
        [79],
    ]
    rng.shuffle(sequences)
    rows = [
        (doc, pos, symbol)
        for doc, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    suffixes = build_suffix_array(table(spark, "doc long, pos int, symbol long", rows))

    def truncate_at_unique_symbol(sequence):
        return list(takewhile(lambda symbol: symbol < 3, sequence))

    sorted_suffixes = sorted(
        (truncate_at_unique_symbol(sequences[doc][pos:]), doc, pos)
        for doc, pos, symbol in rows
        if symbol < 3
    )
    expected = [
        (*curr[1:], len(commonprefix([prev[0], curr[0]])))
        for prev, curr in pairwise([([],), *sorted_suffixes])
    ]
    assert (
        values(with_common_prefixes(suffixes).orderBy("rank"), "doc", "pos", "lcp")
        == expected
    )
    assert sorted(values(find_repeated_runs(suffixes))) == _find_maximal_repeats(
        sequences
    )


def test_deduplicates_known_examples_and_edge_cases(spark):
    long_text = "\n".join(f"line {line_idx}" for line_idx in range(30_000))
    cases = [
        (1, "a long first line\nab\ncd\nef\n}", "a long first line\nab\ncd\nef\n}", []),
        (2, "new\n  a long first line\r\n}", "new\n}", [(1, 2)]),
        (2, "new\n  a long first line\r\n}", "new\n}", [(1, 2)]),
        (3, "ab\ncd\nother\nab\ncd\nef", "ab\ncd\nother", [(3, 6)]),
        (4, "a long first line\nab\ncd\nef\n}", "", [(0, 5)]),
        (5, "refrain\nrefrain\nrefrain\n", "refrain\n", [(1, 3)]),
        (6, None, None, []),
        (7, "", "", []),
        (8, f"{long_text}\nline 0", long_text, [(30_000, 30_001)]),
        (None, "refrain\nno id", "no id", [(0, 1)]),
    ]
    docs = with_conflicting_columns(
        table(
            spark, "doc_id long, text string", [case[:2] for case in reversed(cases)]
        ),
        "n_deleted",
    )
    records = sorted(
        collect_records(delete_repeated_lines(docs, min_chars=6)),
        key=lambda row: row["doc_id"] or 99,
    )
    runs = [[tuple(run.values()) for run in row["deleted_runs"]] for row in records]
    assert [(row["text"], doc_runs) for row, doc_runs in zip(records, runs)] == [
        case[2:] for case in cases
    ]
    assert [row["n_deleted"] for row in records] == [0, 1, 1, 3, 5, 2, 0, 0, 1, 1]
    assert_conflicting_columns_preserved(records[0])


def test_removes_short_multiword_lines_with_high_document_frequency(spark):
    cases = [
        (
            1,
            "Read more\na line that is long enough\nRead more",
            "Read more\na line that is long enough",
            [(2, 3)],
        ),
        (2, "b\nRead more\n\nYes\nOf the", "b\n\nYes\nOf the", [(1, 2)]),
        *[
            (
                3,
                "c\nRead more\n\nYes\nOf the\nOf the",
                "c\n\nYes\nOf the\nOf the",
                [(1, 2)],
            )
        ]
        * 4,
        (
            4,
            " Read more\r\nYes\nd\nRead more\na line that is long enough\n",
            "Yes\nd\n",
            [(0, 1), (3, 5)],
        ),
        *[(id, "Yes\n", "Yes\n", []) for id in (5, 6, 7)],
        (None, "Read more", "", [(0, 1)]),
    ]
    docs = table(
        spark, "doc_id long, text string", [case[:2] for case in reversed(cases)]
    )
    records = sorted(
        collect_records(delete_repeated_lines(docs)),
        key=lambda row: row["doc_id"] or 99,
    )
    runs = [[tuple(run.values()) for run in row["deleted_runs"]] for row in records]
    assert [(row["text"], doc_runs) for row, doc_runs in zip(records, runs)] == [
        case[2:] for case in cases
    ]
    assert [row["n_deleted"] for row in records] == [1, 1, 1, 1, 1, 1, 3, 0, 0, 0, 1]


def test_removes_overlapping_multiline_runs_with_string_ids(spark):
    docs = table(
        spark,
        "url string, body string",
        [("a", "p\nq"), ("b", "q\nr"), ("c", "p\nq\nr\ns\np")],
    )
    deduped_df = delete_repeated_lines(
        docs, min_lines=2, min_chars=0, id_column="url", text_column="body"
    )
    assert sorted(values(deduped_df, "url", "body", "n_deleted")) == [
        ("a", "p\nq", 0),
        ("b", "q\nr", 0),
        ("c", "s\np", 3),
    ]


def test_compares_and_preserves_invalid_utf8_bytes(spark):
    # Synthetic text with deliberately invalid UTF-8.
    raw_df = table(
        spark,
        "doc_id int, text binary",
        [(1, b"caf\xe9\n\xff end"), (2, b"caf\xe8\n\xff end\n\xc3")],
    )
    deduped_df = delete_repeated_lines(
        raw_df.withColumn("text", col("text").cast("string")), min_chars=4
    )
    actual = values(deduped_df.select("doc_id", col("text").cast("binary")))
    assert sorted(actual) == [(1, b"caf\xe9\n\xff end"), (2, b"caf\xe8\n\xc3")]


def test_handles_empty_input(spark):
    assert values(delete_repeated_lines(make_texts_df(spark, []))) == []


def test_sample_document_deduplication_matches_brute_force(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    ids, texts = zip(
        *sorted(values(plans.read_table(spark, sf_dir, "documents"), "doc_id", "text"))
    )
    lines = [[line.strip(" \t\r") for line in text.split("\n")] for text in texts]
    deleted = {
        (doc, line_idx)
        for doc, pos, length in _find_maximal_repeats(lines)
        if sum(map(len, lines[doc][pos : pos + length])) >= 20
        for line_idx in range(pos, pos + length)
    }
    doc_frequency = Counter(line for doc_lines in lines for line in set(doc_lines))
    seen = set()
    for doc, doc_lines in enumerate(lines):
        for line_idx, line in enumerate(doc_lines):
            if line in seen and len(line.split()) > 1 and doc_frequency[line] >= 5:
                deleted.add((doc, line_idx))
            seen.add(line)
    expected = {
        id: "\n".join(
            line
            for line_idx, line in enumerate(text.split("\n"))
            if (doc, line_idx) not in deleted
        )
        for doc, (id, text) in enumerate(zip(ids, texts))
    }
    assert (
        deleted
        and dict(values(plans.deduplicated_lines(spark, sf_dir), "doc_id", "text"))
        == expected
    )
