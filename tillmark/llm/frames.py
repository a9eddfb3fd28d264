"""Helpers for avoiding name collisions with input columns and processing text in Python in small batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tillmark.session import using_settings
from tillmark.workspace import materialize

# Spark's default batch sizes assume short rows. Text batches reach tens of megabytes, too large for allocators to reuse.
_TEXT_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def _passthrough_name(index: int) -> str:
    return f"_carried_{index}"


def stash_columns(df: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Give the columns of `df` temporary names and add `working_columns`. Use `restore_columns` to undo this."""
    return df.select("*", *working_columns.values()).toDF(
        *map(_passthrough_name, range(len(df.columns))), *working_columns
    )


def get_stashed_column(original_df: DataFrame, name: str) -> Column:
    """Return a stashed column by its original name. This avoids shuffling a second, working copy of it."""
    return col(
        _passthrough_name(
            [column.lower() for column in original_df.columns].index(name.lower())
        )
    )


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, /, **results: Column
) -> DataFrame:
    """Restore the original columns from `stashed_df`. Each of `results` replaces a same-named column or is appended."""
    pending = {name.lower(): value.alias(name) for name, value in results.items()}
    result_names = set(pending)
    columns = []
    for index, name in enumerate(original_df.columns):
        if name.lower() not in result_names:
            columns.append(col(_passthrough_name(index)).alias(name))
        elif name.lower() in pending:
            columns.append(pending.pop(name.lower()))
    return stashed_df.select(*columns, *pending.values())


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so the optimizer cannot inline it into downstream filters and lambdas."""
    return explode(array(value))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a null-safe join key that sorts by id, nulls last, and distinguishes different texts with the same id."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def _iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each exceeding `chunk_bytes` by at most one text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end]


def map_text_batches(
    docs: DataFrame,
    text_column: str,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply `batch_fn` to chunks of texts and add the columns it returns, in `schema` order, without a shuffle.

    Only the text column is sent to Python, with nulls as empty strings and invalid UTF-8 replaced.
    Chunking bounds the memory usage of `batch_fn` regardless of Spark's batch size.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(batch_fn(chunk))
                for chunk in _iter_chunks(texts, chunk_bytes)
            ]
        )

    text = make_valid_utf8(coalesce(col(text_column), lit("")))
    stashed_df = stash_columns(docs, result=prevent_inlining(process_texts(text)))
    return restore_columns(
        stashed_df, docs, **{name: col("result")[name] for name in result_type.names}
    )


def materialize_text_summaries(
    texts: DataFrame, summary_fn: Callable[[bytes], tuple], schema: str
) -> DataFrame:
    """Apply `summary_fn` to each text in a (doc, text) DataFrame and materialize `doc` with the `schema` columns.

    `summary_fn` receives the raw bytes of one text, or empty bytes for null. There is no shuffle, and
    unlike in `map_text_batches`, the JVM does not buffer the texts while Python processes them.
    """
    result_type = StructType([texts.schema["doc"], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(result_type)

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = [
                summary_fn(text or b"")
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield pa.record_batch(
                [batch["doc"], *map(list, zip(*rows))], schema=arrow_schema
            )

    with using_settings(texts.sparkSession, {}, _TEXT_BATCH_CONFIG):
        return materialize(
            texts.select("doc", "text").mapInArrow(summarise_batches, result_type)
        )
