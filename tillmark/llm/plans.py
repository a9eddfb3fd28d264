"""Ready-to-run jobs that apply each operator to a directory of Parquet tables with production settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text),
`embeddings` (vec_id, embedding) and `pages` (page_id, url).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from tillmark.llm.decontamination import all_matches, find_benchmark_items
from tillmark.llm.language import identify_language, train_language_models
from tillmark.llm.line_dedup import delete_repeated_lines
from tillmark.llm.packing import pack_documents
from tillmark.llm.pii import PATTERN_KINDS, find_personal_data, train_tagger
from tillmark.llm.pii_examples import generate_synthetic_examples
from tillmark.llm.sharding import assign_shards, compute_shard_id
from tillmark.llm.simhash import find_near_duplicate_groups
from tillmark.llm.token_counts import count_tokens, read_vocabulary
from tillmark.llm.top_k_search import quantize, find_top_inner_products
from tillmark.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df

SEQUENCE_TOKENS = 2048
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16
NEIGHBOURS, QUERY_EVERY, VECTOR_SCALE = 5, 50, 256
# Crawl policy rules, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, which may be on any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> list[bytes]:
    """Load VOCABULARY_FILE from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return read_vocabulary(Path(vocabulary_dir, VOCABULARY_FILE))


def pack_texts(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack each document's tokens plus an end-of-document token, treating identical texts as a duplicate cluster."""
    counts_df = count_tokens(
        docs_df.select("doc_id", "source", "text"),
        load_default_vocabulary(tokenizer_dir),
    )
    sized_df = counts_df.withColumns(
        {"n_tokens": col("n_tokens") + 1, "cluster": F.hex(xxhash64("text"))}
    )
    return pack_documents(sized_df, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_texts(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents with full or partial benchmark items, reporting the count, closest item and its edit distance."""
    matches_df = find_benchmark_items(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    closest_match = get(all_matches(), 0)
    return matches_df.select(
        "doc_id",
        (size(all_matches()) > 0).alias("contaminated"),
        size(all_matches()).alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("edit_distance"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    counts_df = count_tokens(
        read_table(spark, sf_dir, "documents"), load_default_vocabulary()
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and a digest of each document's PII pattern matches, plus all its spans as kind:start:end."""
    pii_df = find_personal_data(
        read_table(spark, sf_dir, "documents"),
        train_tagger(generate_synthetic_examples(spark)),
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top-k neighbours by inner product for each vector whose id is a multiple of QUERY_EVERY."""
    vectors_df = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("embedding")
    )
    return find_top_inner_products(
        vectors_df.filter(col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0) AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, matching crawl rule and verdict. URLs that match no rule are allowed."""
    verdicts_df = apply_url_rules(
        read_table(spark, sf_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT u.page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY u.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint, with the minimum id and size of its connected component."""
    groups_df = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    deduplicated_df = delete_repeated_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "n_deleted", "deleted_runs")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a manifest of each document's stored size, checksum, shard and slot, plus its shard after one is added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        compute_shard_id("doc_id", SHARDS + 1).alias("grown_shard"),
    )
    sharded_df = assign_shards(manifest_df, SHARDS)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs_df = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions_df = identify_language(
        docs_df, train_language_models(docs_df.filter(~col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")
