"""Strict parser for point-of-sale JSON Lines exports. Invalid lines get a rejection reason and do not fail the job.

Spark's JSON reader is too permissive for monetary data: it reads two concatenated objects as one,
`"12,50"` as 1250 and `1.005` as 1.01. Instead, the raw literals of the five fields are extracted from
each line and validated before casting. One regex parses flat objects in the JVM, regardless of field
order or whitespace. Only lines that may contain nested or escaped values use a Python JSON parser.
"""

import json
import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    get,
    length,
    lit,
    regexp_replace,
    split,
    substring,
    try_validate_utf8,
    when,
)

from tillmark.functions.bands import first_match
from tillmark.sources.schemas import SCHEMAS

ORDER_SCHEMA = SCHEMAS["shop_orders"]

# Validation patterns for each field's raw literal. String literals include their quotes.
_AMOUNT_PATTERN = r"-?[0-9]{1,8}(\.[0-9]{1,2})?"
_VALID_VALUE_PATTERNS = {
    "id": r"-?[0-9]+",
    "customer_id": r"-?[0-9]+",
    "order_date": r'"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"',
    "status": r'(?s)".*"',
    "total_amount": rf'{_AMOUNT_PATTERN}|"{_AMOUNT_PATTERN}"',
}

# Match a flat JSON object without escapes. Group n captures the last value of the nth order field.
_SPACE = r"[ \t\r\n]*+"
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_SCALAR_PATTERN = rf"null|true|false|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|{_PLAIN_STRING}"
_ORDER_FIELD_PATTERN = "|".join(
    f'"{name}"{_SPACE}:{_SPACE}({_SCALAR_PATTERN})' for name in ORDER_SCHEMA.names
)
_FIELD_PATTERN = rf'(?:{_ORDER_FIELD_PATTERN}|{_PLAIN_STRING}{_SPACE}:{_SPACE}(?:{_SCALAR_PATTERN})){_SPACE}(?:,{_SPACE}(?=")|(?=\}}))'
_FLAT_OBJECT_PATTERN = rf"\A{_SPACE}\{{{_SPACE}(?:{_FIELD_PATTERN})*+\}}{_SPACE}\z"
# Any other object contains an escape or a second opening bracket.
_NESTED_OR_ESCAPED_PATTERN = rf"\A{_SPACE}\{{[^\\\[{{]*+."

_STRING_OR_BRACKET_PATTERN = re.compile(r'("(?:[^"\\]|\\.)*+"?|[\[\]{}])', re.DOTALL)


def _literals_of_any_object(line: Column) -> Column:
    """Extract the five field literals with strings decoded, or null if the line is not exactly one JSON object."""
    field_names = ORDER_SCHEMA.names

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def to_literal(value: object) -> bytes:
        if isinstance(value, bytes):
            return value
        if isinstance(value, str):
            return f'"{value}"'.encode(errors="replace")
        return b"null" if value is None else b"other"

    def collapse_nested_values(text: str, decoder: json.JSONDecoder) -> str:
        """Validate nested values innermost first and replace each with `[]` to avoid deep parser recursion."""
        stack: list[list[str]] = [[]]
        for token in _STRING_OR_BRACKET_PATTERN.split(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                decoder.decode("".join(stack.pop()))
                stack[-1].append("[]")
        if len(stack) > 2:
            raise ValueError("a nested value is never closed")
        return "".join(chain(*stack))

    def extract_literals(
        text: str | None, decoder: json.JSONDecoder
    ) -> list[bytes] | None:
        try:
            fields = text and decoder.decode(collapse_nested_values(text, decoder))
        except ValueError:
            return None
        return (
            [to_literal(fields.get(name)) for name in field_names]
            if isinstance(fields, dict)
            else None
        )

    @arrow_udf("array<string>")
    def extract_literals_udf(lines: pa.Array) -> pa.Array:
        # Keep numbers as their original bytes, which also distinguishes them from strings.
        decoder = json.JSONDecoder(
            parse_int=str.encode, parse_float=str.encode, parse_constant=reject_constant
        )
        return pa.array(
            [extract_literals(text, decoder) for text in lines.to_pylist()],
            pa.list_(pa.string()),
        )

    return extract_literals_udf(line)


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line`, adding the five order columns and a rejection `reason` that is null for valid lines.

    `id` is required; the other fields may be missing or null. All five columns are null for rejected lines.
    """
    raw_line = col("raw_line")
    is_flat = col("_is_flat")
    flat_literals = split(
        regexp_replace(raw_line, _FLAT_OBJECT_PATTERN, "$1\t$2\t$3\t$4\t$5"), "\t"
    )
    fallback_literals = _literals_of_any_object(
        when(~is_flat & raw_line.rlike(_NESTED_OR_ESCAPED_PATTERN), raw_line)
    )
    # `_is_flat` is null for invalid UTF-8, so those lines skip both parsers.
    extracted_df = lines.withColumn(
        "_is_flat", try_validate_utf8(raw_line).rlike(_FLAT_OBJECT_PATTERN)
    ).withColumn("_literals", when(is_flat, flat_literals).otherwise(fallback_literals))

    parsed_columns = {}
    rejection_rules = [(col("_literals").isNull(), "not_one_json_object")]
    for index, field in enumerate(ORDER_SCHEMA):
        literal = get("_literals", index)
        unquoted = when(
            literal.startswith('"'), substring(literal, 2, length(literal) - 2)
        ).otherwise(literal)
        is_well_formed = literal.rlike(rf"\A(?:{_VALID_VALUE_PATTERNS[field.name]})\z")
        parsed_columns[field.name] = when(
            is_well_formed, unquoted.try_cast(field.dataType)
        )
        must_have_value = lit(field.name == "id") | ~literal.isin("null", "")
        rejection_rules.append(
            (must_have_value & col(field.name).isNull(), f"bad_{field.name}")
        )

    validated_df = extracted_df.withColumns(parsed_columns).withColumn(
        "reason", first_match(rejection_rules)
    )
    is_valid = col("reason").isNull()
    return validated_df.select(
        *lines.columns,
        *(when(is_valid, col(name)).alias(name) for name in parsed_columns),
        "reason",
    )


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of raw files as (file_name, raw_line) rows for `parse_order_lines`."""
    return spark.read.text(path).select(
        "_metadata.file_name", col("value").alias("raw_line")
    )
