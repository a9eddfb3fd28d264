from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.helpers import collect_records, values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillmark.llm.plans import load_default_vocabulary
from tillmark.llm.token_counts import PieceCounter
from tillmark.workspace import materialize

BENCHMARK_ITEM = generate_text(Random(0), 20)


@pytest.fixture
def folder(spark, tmp_path):
    table(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (2, None)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rng = Random(1)
    footer, body, long_line, other_body = (
        generate_text(rng, word_count) for word_count in (12, 60, 30_000, 40)
    )
    texts = [
        (1, f"{body}\n{footer}"),
        (2, f"{other_body}\n{footer}"),
        (3, f"{body}\n{footer}"),
        (4, long_line),
        (5, f"{long_line} more"),
        (6, f"{generate_text(rng, 30)} {BENCHMARK_ITEM} {generate_text(rng, 30)}"),
        (7, None),
        (8, ""),
        (None, generate_text(rng, 25)),
    ]
    rows = [(id, text, "ka", "web", text and len(text) or 0) for id, text in texts]
    rows += [
        rows[0],
        (9, "".join(rng.choices("qxjvp#%7", k=300)), None, "web", 300),
        (10, "kari", None, None, None),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "n_deleted",
        "matches",
        "n_tokens",
        "cluster",
    )
    schema, doc_ids_per_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == schema
        doc_ids_per_stage.append(sorted(id or 0 for id in values(docs, "doc_id")))
    assert doc_ids_per_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, 10],
        [0, 1, 1, 2, 4, 5, 6, 10],
        [0, 1, 2, 4, 6, 10],
        [0, 1, 2, 4, 10],
    ]

    docs_by_id = {row["doc_id"]: row for row in collect_records(docs)}
    assert (
        docs_by_id[2]["text"],
        docs_by_id[2]["n_chars"],
        docs_by_id[10]["n_chars"],
    ) == (other_body, len(other_body), None)
    assert (
        docs_by_id[2]["n_deleted"]
        == docs_by_id[2]["score"]
        == docs_by_id[2]["matches"]
        == "theirs"
    )
    assert_conflicting_columns_preserved(docs_by_id[2])

    packed_token_counts = Counter()
    piece_counter = PieceCounter(load_default_vocabulary())
    for id, token_count in values(
        corpus_pipeline.packing(spark, docs, folder), "doc_id", "n_tokens"
    ):
        packed_token_counts[id] += token_count
    assert packed_token_counts == {
        id: 1 + sum(map(piece_counter.count, row["text"].encode().split()))
        for id, row in docs_by_id.items()
    }


def test_downstream_stages_handle_null_and_empty_text(spark, folder):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, None, None, None, None), (2, "", "ka", "web", 0), (None,) * 5],
    )
    row_counts = {
        name: stage(spark, docs, folder).count()
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert row_counts == {
        "line_dedup": 3,
        "near_dedup": 1,
        "decontamination": 3,
        "packing": 3,
    }


def test_pipeline_handles_empty_corpus(spark, folder):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert values(corpus_pipeline.run(spark, folder)) == []


@pytest.mark.parametrize("first_line_words", [30, 8])
def test_decontamination_detects_benchmark_fragments_after_line_dedup(
    spark, tmp_path, first_line_words
):
    rng, folder = Random(2), str(tmp_path)
    benchmark_item = "\n".join(
        generate_text(rng, word_count) for word_count in (first_line_words, 12, 12, 4)
    )
    table(spark, "item_id long, text string", [(1, benchmark_item)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    texts = [
        f"{generate_text(rng, 40)} {inserted_text} {generate_text(rng, 40)}"
        for inserted_text in (benchmark_item, benchmark_item, "")
    ]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(id, text, "ka", "web", len(text)) for id, text in enumerate(texts)],
    )
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_dedup):
        docs = materialize(stage(spark, docs, folder))
    assert [text.count("\n") for text in values(docs.orderBy("doc_id"), "text")] == [
        3,
        1,
        0,
    ]
    assert values(corpus_pipeline.decontamination(spark, docs, folder), "doc_id") == [2]
