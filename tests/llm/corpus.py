"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "ka": "ka ri to mu sen na shi".split(),
    "öl": "öl berg sch ung ach zw ei".split(),
    "ру": "ра ко ни ст ве мо да".split(),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "_carried_0 _slice _sort_key _group result doc pos rank place lines runs kept label draw pool total id vector "
    "block digest key_hash tie_break row_hash scope_host winner count both"
).split()


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(3)


def make_texts_df(spark: SparkSession, texts) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with the operators' internal and output names, plus a dotted name and a map column."""
    conflicting_columns = [
        lit("theirs").alias(name)
        for name in (*INTERNAL_COLUMN_NAMES, *output_columns, "a.b")
    ]
    return df.select(
        "*", *conflicting_columns, create_map(lit(1), lit(2)).alias("meta")
    )


def assert_conflicting_columns_preserved(record: dict) -> None:
    assert {record[name] for name in (*INTERNAL_COLUMN_NAMES, "a.b")} == {"theirs"}
    assert record["meta"] == [(1, 2)]


def generate_text(rng: Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(input_dir, table_name: str, sql: str) -> list[dict]:
    """Run a DuckDB query against one Parquet table in `input_dir` and return the rows."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{input_dir}/{table_name}.parquet'"
        )
        return conn.sql(sql).to_arrow_table().to_pylist()
