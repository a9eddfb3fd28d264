"""Deduplicate runs of lines within and across documents, keeping the first occurrence.

Each document is encoded as a sequence of line ids. A suffix array over the distinct sequences finds
the maximal runs that occurred earlier, so any number of duplicate documents is indexed only once.
Only ids are sorted: each text is split once and joined once with the byte ranges to keep.
"""

from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from tillmark.llm.frames import (
    get_stashed_column,
    restore_columns,
    prevent_inlining,
    document_key,
    stash_columns,
    materialize_text_summaries,
)
from tillmark.llm.suffix_array import find_repeated_runs, build_suffix_array
from tillmark.operators.joins import lookup_join
from tillmark.operators.top import get_top_n_per_group
from tillmark.workspace import materialize

_LINE_SUMMARY_SCHEMA = (
    "sequence binary, digests array<binary>, bytes_before array<int>, chars_before array<int>, "
    "phrases array<struct<pos: int, digest: binary>>"
)


def _summarise_lines(
    text: bytes, min_chars: int
) -> tuple[bytes, list[bytes], list[int], list[int], list[tuple]]:
    """Return a text's sequence digest, line digests, byte offsets, cumulative trimmed character counts and phrases.

    Phrases are multi-word lines with fewer than `min_chars` characters.
    Digests are 128-bit because 64-bit hashes would collide across the lines of a large corpus.
    """
    lines = text.split(b"\n")
    trimmed = [line.strip(b" \t\r") for line in lines]
    digests = list(map(xxh3_128_digest, trimmed))
    bytes_before = [0, *accumulate(len(line) + 1 for line in lines)]
    char_counts = [len(line.decode("utf-8", "replace")) for line in trimmed]
    phrases = [
        (i, digests[i])
        for i, line in enumerate(trimmed)
        if char_counts[i] < min_chars and len(line.split()) > 1
    ]
    return (
        xxh3_128_digest(b"".join(digests)),
        digests,
        bytes_before,
        [0, *accumulate(char_counts)],
        phrases,
    )


def _make_range(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _find_repeated_runs(summaries: DataFrame) -> DataFrame:
    """Return each distinct `sequence` with its `first_doc` and that document's maximal `runs` of previously seen lines."""
    first_docs = get_top_n_per_group(
        summaries.select("sequence", "doc", "digests"), ["sequence"], ["doc"], 1
    ).drop("place")
    # Order-preserving surrogate ids are cheaper to sort than the document keys.
    sorted_df = first_docs.withColumnRenamed("doc", "first_doc").orderBy("first_doc")
    indexed_df = materialize(sorted_df.withColumn("doc", monotonically_increasing_id()))

    repeats = find_repeated_runs(
        build_suffix_array(
            indexed_df.select("doc", posexplode("digests").alias("pos", "symbol"))
        )
    )
    run = _make_range(col("pos"), col("pos") + col("length"))
    runs = repeats.groupBy("doc").agg(sort_array(collect_list(run)).alias("runs"))
    return indexed_df.join(runs, "doc", "left").select("sequence", "first_doc", "runs")


def _find_boilerplate(summaries: DataFrame, min_documents: int) -> DataFrame:
    """Return `boilerplate` line numbers per `doc`: later occurrences of phrases in at least `min_documents` documents."""
    phrases = summaries.select("doc", inline("phrases"))
    location = struct("doc", "pos")
    frequent_phrases = (
        phrases.groupBy("digest", "doc")
        .agg(F.min("pos").alias("pos"))
        .groupBy("digest")
        .agg(count("*").alias("documents"), F.min(location).alias("first_place"))
        .filter(col("documents") >= min_documents)
    )
    duplicates = lookup_join(phrases, frequent_phrases, "digest").filter(
        location != col("first_place")
    )
    return materialize(
        duplicates.groupBy("doc").agg(collect_set("pos").alias("boilerplate"))
    )


def _compute_line_deletions(
    texts: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the `runs` to delete, the `n_deleted` line count and the `kept` byte ranges for each affected `doc`."""
    summary_fn = partial(_summarise_lines, min_chars=min_chars)
    summaries = materialize_text_summaries(
        texts.filter(col("text").isNotNull()), summary_fn, _LINE_SUMMARY_SCHEMA
    )
    runs, gaps, bytes_before, chars_before = map(
        col, ("runs", "gaps", "bytes_before", "chars_before")
    )
    line_count = size(bytes_before) - 1

    def is_long_enough(run: Column) -> Column:
        return (run.end - run.start >= min_lines) & (
            chars_before[run.end] - chars_before[run.start] >= min_chars
        )

    doc_runs = when(col("doc") == col("first_doc"), runs).otherwise(
        array(_make_range(lit(0), line_count))
    )
    between_runs = zip_with(
        array_prepend(runs.end, 0), array_append(runs.start, line_count), _make_range
    )
    nonempty_gaps = F.filter(between_runs, lambda gap: gap.start < gap.end)
    runs_df = lookup_join(summaries, _find_repeated_runs(summaries), "sequence")
    runs_df = runs_df.withColumn(
        "runs", prevent_inlining(coalesce(F.filter(doc_runs, is_long_enough), array()))
    )
    if min_lines <= 1:
        remaining_lines = flatten(
            transform(nonempty_gaps, lambda gap: sequence(gap.start, gap.end - 1))
        )
        boilerplate_runs = transform(
            array_intersect("boilerplate", remaining_lines),
            lambda pos: _make_range(pos, pos + 1),
        )
        runs_df = runs_df.join(
            _find_boilerplate(summaries, min_documents), "doc", "left"
        )
        runs_df = runs_df.withColumn(
            "runs",
            prevent_inlining(
                coalesce(sort_array(concat(runs, boilerplate_runs)), runs)
            ),
        )
    return materialize(
        runs_df.filter(size(runs) > 0)
        .withColumn("gaps", nonempty_gaps)
        .select(
            "doc",
            "runs",
            aggregate(
                gaps, line_count, lambda acc, gap: acc - (gap.end - gap.start)
            ).alias("n_deleted"),
            transform(
                gaps,
                lambda gap: _make_range(
                    bytes_before[gap.start], bytes_before[gap.end] - 1
                ),
            ).alias("kept"),
        )
        .distinct()
    )


def _concat_byte_ranges(text: Column, ranges: Column) -> Column:
    def concat_slices(data: Column) -> Column:
        slices = transform(
            ranges,
            lambda span: substring(data, span.start + 1, span.end - span.start).cast(
                "string"
            ),
        )
        return array_join(slices, "\n")

    # Bind the text to a lambda argument so it is cast to binary once instead of once per range.
    return transform(array(text.cast("binary")), concat_slices)[0]


def delete_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 1,
    min_chars: int = 20,
    min_documents: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Delete every sufficiently long run of lines that also starts earlier in the corpus.

    A run must have at least `min_lines` lines and `min_chars` characters, so a blank line or a single
    "}" is only deleted as part of a longer duplicate. Leading and trailing spaces, tabs and carriage
    returns are ignored when comparing and measuring lines. Occurrences are ordered by id (nulls last),
    then by line number, so the first occurrence of every line is kept.

    Multi-word lines in at least `min_documents` documents count as boilerplate, and `min_chars` does not apply.

    Adds `deleted_runs`, the zero-based, end-exclusive (start, end) line ranges, which may overlap, and
    `n_deleted`, the number of deleted lines. No rows are dropped: null texts stay null and fully
    deleted texts become empty. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. There is no limit on lines per text,
    and invalid UTF-8 bytes are compared and preserved as is.
    """
    stashed_df = stash_columns(docs, doc=document_key(id_column, text_column))
    text = get_stashed_column(docs, text_column)
    deletions = _compute_line_deletions(
        stashed_df.select("doc", text.alias("text")),
        min_lines,
        min_chars,
        min_documents,
    )
    results = {
        text_column: when(col("kept").isNull(), text).otherwise(
            _concat_byte_ranges(text, col("kept"))
        ),
        "deleted_runs": coalesce("runs", array()),
        "n_deleted": coalesce("n_deleted", lit(0)).cast("long"),
    }
    # Each partition's deletions are far smaller than its texts, so use a shuffle hash join to avoid sorting the texts.
    return restore_columns(
        stashed_df.join(deletions.hint("shuffle_hash"), "doc", "left"), docs, **results
    )
