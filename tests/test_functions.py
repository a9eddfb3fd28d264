from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, sort_array

from tests.helpers import values
from tillmark.functions.bands import ntile_from_rank
from tillmark.functions.dates import Period
from tillmark.functions.money import percent
from tillmark.functions.text import (
    normalize_email_local_part,
    normalize_email,
    normalize_name,
    generate_deletion_variants,
)


def _exact_percent(numerator: Decimal, denominator: Decimal) -> float | None:
    if not denominator:
        return None
    basis_points = Fraction(numerator) / Fraction(denominator) * 10_000
    return (
        floor(abs(basis_points) + Fraction(1, 2))
        * (-1 if basis_points < 0 else 1)
        / 100
    )


def test_percent_rounds_once_and_half_away_from_zero(spark):
    rng = Random(1)
    cents = [
        (123_449_600, 10**9),
        (1, 20_000),
        (-1, 20_000),
        (1, -20_000),
        (1, 20_001),
        (5, 0),
        (0, -3),
        (10**19, 1),
    ]
    cents += [
        (rng.randint(-(10**9), 10**9), rng.choice([800, -1_600, rng.randint(1, 10**9)]))
        for _ in range(500)
    ]
    cases = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    df = spark.createDataFrame(cases, "part decimal(38,2), whole decimal(38,2)")
    percentages = values(df.withColumn("pct", percent("part", "whole")), "pct")
    assert percentages == [_exact_percent(*case) for case in cases]


def test_ntile_from_rank_matches_spark_ntile(spark):
    df = (
        spark.range(1, 30)
        .toDF("total")
        .withColumn("place", explode(sequence(lit(1), "total")))
    )
    ntile = F.ntile(5).over(Window.partitionBy("total").orderBy("place"))
    comparison_df = df.select(
        (ntile_from_rank(col("place"), col("total"), 5) == ntile).alias("agree")
    )
    assert set(values(comparison_df, "agree")) == {True}


def test_period_is_inclusive_and_rejects_reversed_bounds():
    assert Period.ending(date(2025, 3, 31), 90) == Period.following(
        date(2024, 12, 31), 90
    )
    assert Period.year(2024).days == 366
    with pytest.raises(ValueError, match="reversed"):
        Period(date(2025, 1, 2), date(2025, 1, 1))


def test_email_and_name_normalization(spark):
    # The email addresses and names are synthetic test data.
    normalized_df = spark.range(1).select(
        normalize_email(
            lit(" \N{LATIN CAPITAL LETTER E WITH ACUTE}Va@Shop.Example\t ")
        ).alias("email"),
        normalize_email(lit("  ")).alias("blank"),
        normalize_email_local_part(lit("Ana.Lu-Vek+sale@post.example")).alias(
            "mailbox"
        ),
        normalize_name(
            lit("V\N{LATIN CAPITAL LETTER E WITH ACUTE}K,  Ana\N{COMBINING TILDE}")
        ).alias("name"),
        normalize_name(lit("?!")).alias("no_words"),
        sort_array(generate_deletion_variants(lit("ab1"))).alias("variants"),
    )
    email_with_accent = "\N{LATIN CAPITAL LETTER E WITH ACUTE}va@shop.example\t"
    assert values(normalized_df) == [
        (email_with_accent, None, "analuvek", "ana vek", None, ["a1", "ab1", "b1"])
    ]
