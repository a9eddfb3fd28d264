import re
from itertools import accumulate, chain, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    table,
    make_texts_df,
    with_conflicting_columns,
)
from tillmark.llm import plans
from tillmark.llm.decontamination import (
    substring_edit_distance,
    drop_contaminated,
    find_benchmark_items,
    hash_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
BENCHMARK_ITEM = "Which river runs through the old town of Example City?"


def _reference_edit_distance(pattern, text) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (symbol != pattern_symbol),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def _collect_matches(df, column: str = "matches") -> list[list[tuple]]:
    return [
        [tuple(match.values()) for match in doc_matches]
        for doc_matches in values(df.orderBy("doc_id"), column)
    ]


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=30),
    st.text("abcd", max_size=60),
    st.integers(1, 5),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text, repeats):
    assert substring_edit_distance(
        pattern * repeats, text * repeats
    ) == _reference_edit_distance(pattern * repeats, text * repeats)


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("abAß S_1-\0İ今の・")))
def test_hash_words_tokenizes_alphanumeric_runs_and_hashes_without_collisions(texts):
    cjk_ranges = "\u3040-\u30ff\u3400-\u9fff"
    words = [
        re.findall(rf"[^\W_{cjk_ranges}]+|[{cjk_ranges}]", text.casefold())
        for text in texts
    ]
    hashes, offsets = hash_words(texts)
    assert offsets.tolist() == list(accumulate(map(len, words), initial=0))
    assert (
        len(set(zip(chain(*words), hashes, strict=True)))
        == len(set(chain(*words)))
        == len(set(hashes))
    )


def test_hash_words_has_no_collisions_on_small_alphabet():
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in product("abcd", repeat=length)
    ]
    assert len(set(hash_words(words)[0].tolist())) == len(words)


@pytest.mark.parametrize(
    "error_rate, block_bytes", [(0.2, 1 << 20), (0.35, 100), (0.0, 1 << 20)]
)
def test_finds_all_matches_within_error_rate_across_block_sizes(
    spark, error_rate, block_bytes
):
    rng = Random(1)
    items = [rng.choices("abcd", k=size) for size in range(4, 16)]
    texts = [rng.choices("abcd", k=rng.randrange(80)) for _ in range(120)]
    texts += [*items, texts[0]]
    expected = [
        sorted(
            (distance, id)
            for id, item in enumerate(items)
            if (distance := _reference_edit_distance(item, text))
            <= len(item) * error_rate
        )
        for text in texts
    ]
    docs = make_texts_df(spark, [*map(" ".join, texts), None])
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_items(
        docs, benchmark, error_rate=error_rate, block_bytes=block_bytes
    )
    assert _collect_matches(matches_df) == [*expected, []]


@pytest.mark.parametrize(
    "error_rate, block_bytes", [(0.2, 1 << 20), (0.25, 100), (0.0, 1 << 20)]
)
def test_finds_all_partial_matches_within_error_rate_across_block_sizes(
    spark, error_rate, block_bytes
):
    rng = Random(3)
    items = [rng.choices("abcd", k=size) for size in (7, 8, 12, 13, 14, 25, 40)]
    texts = [rng.choices("abcd", k=rng.randrange(80)) for _ in range(60)]
    texts += [
        items[-1][start : start + size] for start in (0, 9, 32) for size in (7, 8)
    ]
    texts += [
        [*ngram[:3], "x", *ngram[3:6], *ngram[7:]]
        for ngram in (items[-1][:13], items[-1][-13:])
    ]

    def has_partial_match(item, text) -> bool:
        return any(
            _reference_edit_distance(item[start : start + size], text) <= max_edits
            for size, max_edits in ((8, 0), (13, 13 * error_rate))
            for start in range(len(item) - size + 1)
        )

    expected = [
        sorted(
            (distance, id)
            for id, item in enumerate(items)
            if (distance := _reference_edit_distance(item, text))
            > len(item) * error_rate
            and has_partial_match(item, text)
        )
        for text in texts
    ]
    docs = make_texts_df(spark, [*map(" ".join, texts), None])
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_items(
        docs, benchmark, error_rate=error_rate, block_bytes=block_bytes
    )
    assert any(expected) and _collect_matches(matches_df, "partial_matches") == [
        *expected,
        [],
    ]


def test_decontaminates_known_examples_and_edge_cases(spark):
    cases = [
        (f"Quiz: {BENCHMARK_ITEM.upper().replace(' ', ' ,  ')} Answer", [(0, 1)]),
        ("which stream runs through the town of example city", [(2, 1)]),
        ("which stream runs through a town of example city", []),
        ("Which river runs through the", []),
        ("old town of Example City?", []),
        (f"{generate_text(Random(2), 300_000)} {BENCHMARK_ITEM}", [(0, 1)]),
        ("問題：今日の天気はどうでしか", [(1, 6)]),
        ("Yes or no", []),
        ("", []),
        (None, []),
    ]
    items = [
        (2, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (3, None),
        (4, "?!"),
        (5, "yes or no"),
        (6, "今日の天気はどうですか"),
        (None, ""),
    ]
    docs = with_conflicting_columns(
        make_texts_df(spark, [text for text, _ in cases]), "matches"
    )
    benchmark = with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))
    assert _collect_matches(find_benchmark_items(docs, benchmark)) == [
        expected for _, expected in cases
    ]

    clean_df = drop_contaminated(docs, benchmark)
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    records = collect_records(clean_df)
    assert [row["doc_id"] for row in records] == [2, 3, 4, 7, 8, 9] and records[0][
        "matches"
    ] == "theirs"
    assert_conflicting_columns_preserved(records[0])


def test_handles_empty_inputs_and_null_item_id(spark):
    docs = make_texts_df(spark, [BENCHMARK_ITEM])
    benchmark = table(spark, BENCHMARK_SCHEMA, [(None, BENCHMARK_ITEM)])
    assert _collect_matches(find_benchmark_items(docs, benchmark)) == [[(0, None)]]
    assert _collect_matches(
        find_benchmark_items(docs, table(spark, BENCHMARK_SCHEMA, []))
    ) == [[]]
    assert (
        _collect_matches(find_benchmark_items(make_texts_df(spark, []), benchmark))
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    items = values(plans.read_table(spark, sf_dir, "benchmark"), "text")
    docs = values(plans.read_table(spark, sf_dir, "documents"), "doc_id", "text")
    exact_match_ids = {id for id, text in docs if any(item in text for item in items)}
    flagged_ids = set(
        values(
            plans.benchmark_contamination(spark, sf_dir).filter("contaminated"),
            "doc_id",
        )
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(exact_match_ids)
    )
