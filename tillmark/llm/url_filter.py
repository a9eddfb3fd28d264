"""URL allowlists and blocklists, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into every expression that a rule could match. These are semi-joined to the four-byte
prefixes of the rules' SHA-256 digests, a table that stays small even for large rule sets. The few remaining
candidates are verified against the full digest, and the longest matching rule applies. Everything runs in the JVM.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    inline,
    left,
    lit,
    max_by,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from tillmark.llm.frames import restore_columns, prevent_inlining, stash_columns
from tillmark.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Longer rules raise an error. This bounds the lists of host depths and path lengths embedded in the query plan.
MAX_RULE_CHARS = 4096

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `apply_url_rules` from a short list of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _with_hashes(df: DataFrame, expression: Column) -> DataFrame:
    hashed_df = df.withColumn("digest", prevent_inlining(unhex(sha2(expression, 256))))
    return hashed_df.withColumn(
        "hash_prefix", conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    is_well_formed = host.rlike(r"\A[^/?#]+\z") & ((path == "") | path.startswith("/"))
    valid_rules = rules.filter(
        is_well_formed & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        concat(host, path).alias("rule"),
        "verdict",
        size(split(host, r"\.")).alias("host_depth"),
        F.length(path).alias("path_length"),
    )
    return materialize(_with_hashes(valid_rules.distinct(), col("rule")))


def _collect_rule_lengths(hashed_rules: DataFrame) -> tuple[list[int], list[int]]:
    """Collect the rules' distinct host label counts and path lengths. Only expressions of these sizes can match."""
    within_limit = F.length("rule") <= MAX_RULE_CHARS
    oversized_count, depths, lengths = hashed_rules.agg(
        count_if(~within_limit),
        *(
            collect_set(when(within_limit, col(name)))
            for name in ("host_depth", "path_length")
        ),
    ).first()
    if oversized_count:
        raise ValueError(
            f"{oversized_count} rules are longer than {MAX_RULE_CHARS} characters"
        )
    return sorted(depths) or [1], sorted(lengths) or [0]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` (if any) and `verdict`.

    `rules` has the columns `verdict` (allow or block), `host` and `path`. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then
    the one with more host labels, then block over allow. Unmatched URLs get the `default` verdict.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased; the path continues up
    to `?` or `#`. Both are empty for a null URL or one without `://`. URLs may have any length, and
    duplicate rows are preserved. A null rule path is treated as empty. Rules without a host or a known
    verdict, or with a non-empty path that does not start with `/`, are ignored.
    """
    hashed_rules = _hash_rules(rules)
    depths, lengths = _collect_rule_lengths(hashed_rules)
    url = coalesce(col(url_column), lit(""))
    # Truncate to the rules' maximum host depth and path length, so URLs that share this scope are evaluated once.
    parsed_urls = stash_columns(
        pages,
        host=_lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)),
        path=regexp_extract(url, _HOST_AND_PATH, 2),
    ).withColumns(
        {
            "scope_host": substring_index("host", ".", -depths[-1]),
            "scope_path": substring("path", 1, lengths[-1]),
        }
    )
    scope_keys = ["scope_host", "scope_path"]

    suffixes = array(*(substring_index("scope_host", ".", -depth) for depth in depths))
    prefixes = transform(lit(lengths), lambda length: left("scope_path", length))
    expressions = (
        parsed_urls.select(*scope_keys)
        .distinct()
        .withColumn("host_suffix", explode(array_distinct(suffixes)))
        .withColumn("path_prefix", explode(array_distinct(prefixes)))
    )
    precedence = struct(F.length("rule"), "host_depth", col("verdict") == BLOCK)
    best_matches = (
        _with_hashes(expressions, concat("host_suffix", "path_prefix"))
        .join(hashed_rules.select("hash_prefix"), "hash_prefix", "left_semi")
        .join(hashed_rules.drop("hash_prefix"), "digest")
        .groupBy(*scope_keys)
        .agg(max_by(struct("rule", "verdict"), precedence).alias("winner"))
    )
    return restore_columns(
        parsed_urls.join(materialize(best_matches), scope_keys, "left"),
        pages,
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )
