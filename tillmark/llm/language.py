"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's training sample.
A phrase costs the bits needed to encode a sample offset or a literal byte, which makes samples of
different sizes comparable. The language that needs the fewest bits is the prediction.
"""

from collections.abc import Collection, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    xxhash64,
)

from tillmark.functions.bands import first_match
from tillmark.llm.frames import (
    restore_columns,
    prevent_inlining,
    stash_columns,
    map_text_batches,
)
from tillmark.llm.suffix_automaton import SuffixAutomaton, build_automaton_edges
from tillmark.operators.top import get_top_n_per_group

UNDETERMINED = "und"
PASSAGE_CHARS = 200

_LETTER = r"\p{L}"
# These delimiters never occur in valid UTF-8, so no phrase can cross a passage or text boundary.
_PASSAGE_END, _TEXT_END = b"\xfe", b"\xff"


def _to_lowercase_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _build_automaton(passages: pa.Table) -> pa.Table:
    sample = _PASSAGE_END.join(sorted(_to_lowercase_bytes(passages["passage"])))
    edges = np.array(build_automaton_edges(sample), "<i4").tobytes()
    return pa.table(
        {"lang": passages["lang"][:1], "sample_bytes": [len(sample)], "edges": [edges]}
    )


def train_language_models(
    labelled_df: DataFrame,
    *,
    sample_passages: int = 256,
    max_languages: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> dict[str, SuffixAutomaton]:
    """Build one suffix automaton per label on the executors and return them by descending label frequency.

    Each language is trained on at most `sample_passages` distinct passages of `PASSAGE_CHARS`
    characters, sampled from any position in about twice as many rows. This bounds its automaton at
    36 bytes per sample byte. More than `max_languages` labels raise a ValueError. The id is only
    used to seed the sampling. Rows with a null label or no letters are excluded from training.
    """
    training_df = labelled_df.select(
        col(label_column).cast("string").alias("lang"),
        make_valid_utf8(text_column).alias("text"),
        pmod(xxhash64(id_column, text_column), lit(1 << 62)).alias("draw"),
    ).filter(col("lang").isNotNull())
    counts = (
        training_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"{label_column} holds more than {max_languages} languages")

    sample_modulus = first_match(
        [
            (col("lang") == lang, max(1, count // (2 * sample_passages)))
            for lang, count in counts
        ],
        1,
    )
    passage_array = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    # Sample passages round-robin across rows so that long texts do not dominate.
    passages = (
        training_df.filter(
            (col("draw") % sample_modulus == 0) & col("text").rlike(_LETTER)
        )
        .select(
            "lang",
            F.hash("draw").cast("long").alias("first"),
            prevent_inlining(passage_array).alias("passages"),
        )
        .select(
            "lang",
            "first",
            size("passages").alias("turns"),
            posexplode("passages").alias("number", "passage"),
        )
        .groupBy("lang", "passage")
        .agg(F.min(pmod(col("number") - col("first"), col("turns"))).alias("turn"))
    )
    sample_df = get_top_n_per_group(
        passages, ["lang"], ["turn", xxhash64("passage")], sample_passages
    )
    automata_df = sample_df.groupBy("lang").applyInArrow(
        _build_automaton, "lang string, sample_bytes long, edges binary"
    )
    automata = {
        lang: SuffixAutomaton(sample_bytes, np.frombuffer(edges, "<i4").reshape(-1, 3))
        for lang, sample_bytes, edges in automata_df.collect()
    }
    return {lang: automata[lang] for lang, _ in counts if lang in automata}


def _predict_languages(
    automata: Mapping[str, SuffixAutomaton], texts: pa.Array
) -> tuple:
    if not automata:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
    encoded = _to_lowercase_bytes(texts)
    sizes = np.array([len(text) for text in encoded])
    data = np.frombuffer(_TEXT_END.join([*encoded, b""]), np.uint8)
    offsets = np.cumsum(sizes + 1) - sizes - 1

    # The end-of-text delimiter is parsed as its own phrase, so exclude it from the count.
    phrase_counts = np.array(
        [
            np.add.reduceat(model.phrase_starts(data), offsets) - 1
            for model in automata.values()
        ]
    )
    bits_per_phrase = np.log2(
        [[model.sample_bytes + 256] for model in automata.values()]
    )
    entropy = phrase_counts * bits_per_phrase / np.maximum(sizes, 1)
    min_entropy = entropy.min(axis=0)
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    return (
        np.where(
            has_letter,
            np.array(list(automata), object)[entropy.argmin(axis=0)],
            UNDETERMINED,
        ),
        np.where(has_letter, 1 / np.exp2(min_entropy - entropy).sum(axis=0), 0.0),
        np.ma.masked_array(min_entropy, ~has_letter),
    )


def identify_language(
    docs: DataFrame,
    automata: Mapping[str, SuffixAutomaton],
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, classifying each full text independently and ignoring case.

    The score, from 0 to 1, is the predicted language's per-byte likelihood normalized over all languages.
    Ties go to the language listed first, and identical texts get identical results. If a text is null,
    empty or has no letters, or if `automata` is empty, the result is `und` with score 0 and null bits.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return map_text_batches(
        docs,
        text_column,
        partial(_predict_languages, automata),
        schema,
        chunk_bytes=1 << 21,
    )


def filter_by_language(
    docs: DataFrame,
    automata: Mapping[str, SuffixAutomaton],
    *,
    unwanted: Collection[str] = (),
    max_bits_per_byte: float = 8.0,
    min_chars_to_judge: int = 40,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that match a trained language, unchanged and including duplicates.

    Drops null texts, texts with no letters, texts in an `unwanted` language, and texts that exceed
    `max_bits_per_byte` even in their best-matching language. At 8 bits per byte, no model compresses
    the text below its raw size. This last check is skipped for texts shorter than `min_chars_to_judge`,
    where it is unreliable, and for all texts if `automata` is empty.
    """
    scored_df = identify_language(stash_columns(docs, text=col(text_column)), automata)
    is_noise = (col("bits_per_byte") > max_bits_per_byte) & (
        length("text") >= min_chars_to_judge
    )
    is_allowed = col("text").rlike(_LETTER) & ~col("lang_pred").isin(*unwanted)
    return restore_columns(
        scored_df.filter(is_allowed & ~is_noise.eqNullSafe(True)), docs
    )
