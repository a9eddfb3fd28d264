"""Email and name normalization functions for matching related accounts."""

from string import ascii_lowercase, ascii_uppercase
from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    call_function,
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

# Maps lowercase accented Latin letters to their ASCII base letters.
_ACCENT_TO_ASCII = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if (plain := normalize("NFD", letter)[0]) in ascii_lowercase
}


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def normalize_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if the result is empty."""
    return _null_if_empty(translate(trim(email), ascii_uppercase, ascii_lowercase))


def normalize_email_local_part(email: Column | str) -> Column:
    """Return the lowercase local part (before the `@`) without its `+tag`, or null if the result is empty.

    Dots, hyphens and underscores are also removed because people use them inconsistently.
    """
    local_part = substring_index(lower(trim(email)), "@", 1)
    return _null_if_empty(regexp_replace(local_part, r"\+.*|[._-]", ""))


def extract_email_domain(email: Column | str) -> Column:
    """Return the lowercase domain (after the last `@`), or null if there is none."""
    return _null_if_empty(regexp_extract(lower(trim(email)), "@([^@]*)$", 1))


def chars_not_in_name(local_part: Column, name: Column) -> Column:
    """Return the characters of an email local part that do not appear in `name`.

    The result is empty or short when the local part matches the name, even with a typo.
    """
    return call_function("translate", local_part, name, lit(""))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents and punctuation, and sort its tokens. Return null if there are no tokens."""
    unaccented = translate(
        lower(name), "".join(_ACCENT_TO_ASCII), "".join(_ACCENT_TO_ASCII.values())
    )
    tokens = regexp_extract_all(
        regexp_replace(unaccented, r"\p{M}", ""), lit(r"[\p{L}\p{N}]+"), 0
    )
    return _null_if_empty(array_join(sort_array(tokens), " "))


def generate_deletion_variants(text: Column) -> Column:
    """Return an array of the text and its distinct single-character deletion variants, for fuzzy matching.

    Two strings share a variant if they differ by one letter substitution, deletion or adjacent transposition.
    Digits are never deleted because they distinguish values such as `kim1` and `kim2`.
    """

    def delete_char_at(index: Column) -> Column:
        variant = concat(left(text, index - 1), substr(text, index + 1))
        return when(substr(text, index, lit(1)).between("0", "9"), text).otherwise(
            variant
        )

    return array_distinct(transform(sequence(lit(1), length(text) + 1), delete_char_at))
