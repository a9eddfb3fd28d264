from tests.helpers import values
from tests.llm.corpus import table
from tillmark.llm.frames import materialize_text_summaries

ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
PARQUET_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


def test_summarizes_all_rows_including_texts_larger_than_batch(spark):
    rows = [("a", "é" * 1_500_000), ("b", None), (None, ""), ("c", "xy"), ("c", "xy")]
    summaries_df = materialize_text_summaries(
        table(spark, "doc string, text string", rows),
        lambda text: (len(text),),
        "size long",
    )
    assert sorted(values(summaries_df), key=str) == [
        ("a", 3_000_000),
        ("b", 0),
        ("c", 2),
        ("c", 2),
        (None, 0),
    ]


def test_summaries_preserve_session_config(spark, settings):
    settings({PARQUET_ROWS: "77"})
    assert (
        values(
            materialize_text_summaries(
                table(spark, "doc long, text string", []),
                lambda text: (0,),
                "size long",
            )
        )
        == []
    )
    assert [spark.conf.get(name, None) for name in (ARROW_BYTES, PARQUET_ROWS)] == [
        None,
        "77",
    ]
