"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve the columns of `docs`, including any extra columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillmark.llm.decontamination import drop_contaminated
from tillmark.llm.frames import get_stashed_column, restore_columns, stash_columns
from tillmark.llm.language import filter_by_language, train_language_models
from tillmark.llm.line_dedup import delete_repeated_lines
from tillmark.llm.plans import pack_texts, read_table
from tillmark.llm.simhash import drop_near_duplicates
from tillmark.workspace import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a corpus language, using models trained on the rows with a `lang` label.

    Drops null, empty and noisy texts and texts with no letters. Duplicates and nulls in other columns are allowed.
    """
    return filter_by_language(docs, train_language_models(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Update `n_chars` and drop documents left blank.

    Documents with no deletions, including null and empty ones, are kept as is. Duplicate rows get the same result.
    """
    deduped_df = delete_repeated_lines(
        stash_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_changed = col("n_deleted") > 0
    n_chars = when(is_changed, length("text")).otherwise(
        get_stashed_column(docs, "n_chars")
    )
    return restore_columns(
        deduped_df.filter(~is_changed | col("text").rlike(r"\S")),
        docs,
        text=col("text"),
        n_chars=n_chars,
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each SimHash group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing all or part of a `benchmark` item. Null, empty and duplicate clean rows are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences, splitting long texts. A null or empty text counts as one token."""
    return pack_texts(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
