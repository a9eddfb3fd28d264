"""Near-duplicate detection using SimHash (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the
similarity search, so any number of exact duplicates costs only one entry.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    make_valid_utf8,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillmark.llm.frames import (
    restore_columns,
    document_key,
    stash_columns,
    materialize_text_summaries,
    map_text_batches,
)
from tillmark.llm.hamming import BITS, find_near_pairs
from tillmark.operators.components import label_components
from tillmark.operators.joins import lookup_join
from tillmark.operators.top import get_top_n_per_group
from tillmark.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Matches the seed of Spark's `xxhash64` so that shingle hashes can be reproduced in SQL.
_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def _check_shingle_length(shingle_words: int) -> None:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def with_fingerprints(
    docs_df: DataFrame, *, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add `fingerprint`, a signed long holding the bits that are set in more than half of a text's shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words` words joined
    by spaces and hashed with XXH64; every shingle in the text counts, including duplicates. A text with
    fewer words forms a single shingle. Null, empty and blank texts have fingerprint 0.
    """
    _check_shingle_length(shingle_words)

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return map_text_batches(docs_df, text_column, fingerprint_batch, "fingerprint long")


def _label_components(
    docs_df: DataFrame,
    doc_key: Column,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return (doc, fingerprint, label) per row, with one label per connected component of similar fingerprints."""
    _check_shingle_length(shingle_words)
    texts_df = docs_df.select(
        doc_key.alias("doc"), make_valid_utf8(text_column).alias("text")
    )
    fingerprints_df = materialize_text_summaries(
        texts_df,
        lambda text: (_compute_fingerprint(text, shingle_words),),
        "fingerprint long",
    )
    edges_df = find_near_pairs(
        materialize(fingerprints_df.select("fingerprint").distinct()), max_distance
    )
    labels_df = label_components(edges_df).toDF("fingerprint", "label")
    return fingerprints_df.join(labels_df, "fingerprint", "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates and return (doc_id, fingerprint, component_id, component_size) for every row.

    Rows are connected if their fingerprints differ in at most `max_distance` bits, and `component_id` is
    the minimum id in the connected component. Texts without words all have fingerprint 0 and share a component.
    Duplicate rows and null ids are included; `component_id` is null if every id in the component is null.
    """
    labelled_df = _label_components(
        docs_df, col(id_column), text_column, shingle_words, max_distance
    )
    components_df = labelled_df.groupBy("label").agg(
        F.min("doc").alias("component_id"), count("*").alias("component_size")
    )
    members_df = lookup_join(labelled_df, components_df, "label")
    return members_df.select(
        col("doc").alias("doc_id"), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicate_groups` component, choosing the smallest id (nulls last).

    Ties on id are broken by a hash of the text and then of the whole row, so exact duplicate rows are dropped too.
    """
    doc_key = document_key(id_column, text_column)
    labelled_df = _label_components(
        docs_df, doc_key, text_column, shingle_words, max_distance
    )
    canonical_df = labelled_df.groupBy("label").agg(F.min("doc").alias("doc"))
    # Match the key types exactly so that the join reuses the window's shuffle of the texts.
    join_key = doc_key.cast(canonical_df.schema["doc"].dataType)
    keyed_df = stash_columns(
        docs_df, doc=join_key, row_hash=xxhash64(struct("*").cast("string"))
    )
    return restore_columns(
        get_top_n_per_group(keyed_df, ["doc"], ["row_hash"], 1).join(
            canonical_df, "doc", "left_semi"
        ),
        docs_df,
    )
