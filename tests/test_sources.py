import json
import logging
import re
from datetime import date, datetime
from decimal import Decimal
from random import Random
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.functions import current_timestamp, lit, raise_error, when

from tests.helpers import at, make_dataframe, order, values
from tillmark import Shop
from tillmark.sources import order_dump
from tillmark.sources.order_dump import parse_order_lines, read_order_files
from tillmark.sources.schemas import SCHEMAS, SchemaError
from tillmark.workspace import materialize_in_order, get_shared_folder


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.drop("status"), "table shop_orders has no column status"),
        (
            lambda df: df.withColumn("total_amount", lit(1.5)),
            "total_amount of table shop_orders is double",
        ),
        (
            lambda df: df.withColumn("total_amount", lit(1).cast("decimal(10,3)")),
            "total_amount of table",
        ),
        (
            lambda df: df.withColumn("order_date", current_timestamp()),
            "order_date of table shop_orders",
        ),
    ],
)
def test_schema_mismatch_raises_descriptive_error(spark, tmp_path, damage, message):
    damage(make_dataframe(spark, "shop_orders", [order(1, 1, None)])).write.parquet(
        str(tmp_path / "shop_orders.parquet")
    )
    with pytest.raises(SchemaError, match=message):
        Shop.from_folder(spark, str(tmp_path)).table("shop_orders")


def test_narrower_types_are_widened_and_extra_columns_dropped(spark, tmp_path):
    overrides = {
        "id": lit(7),
        "total_amount": lit(Decimal("1.5")),
        "note": lit("extra"),
    }
    source_df = make_dataframe(spark, "shop_orders", [order(1, 1, None)]).withColumns(
        overrides
    )
    source_df.write.parquet(str(tmp_path / "shop_orders.parquet"))
    orders = Shop.from_folder(spark, str(tmp_path)).orders
    assert orders.schema == SCHEMAS["shop_orders"]
    assert values(orders) == [order(7, 1, None, 1.5)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"


def test_local_fallback_folder_is_stable_and_leaves_config_unchanged():
    local_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert (
        get_shared_folder(local_session) == get_shared_folder(local_session)
        and local_session.conf == {}
    )


@pytest.mark.parametrize("own_folder", [None, "hdfs:///shared"])
def test_materialize_in_order_defaults_checkpoint_dir_to_shared_folder(own_folder):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: own_folder,
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    materialize_in_order(
        SimpleNamespace(sparkSession=local_session, checkpoint=lambda: None)
    )
    assert checkpoint_dirs == ([] if own_folder else [get_shared_folder(local_session)])


def _make_order_json(
    id="1",
    customer_id="2",
    order_date='"2024-02-29T23:59:59.5"',
    status='" ok"',
    total_amount="-3.1",
) -> str:
    return (
        f'{{"id":{id},"customer_id":{customer_id},"order_date":{order_date},'
        f'"status":{status},"total_amount":{total_amount}}}'
    )


# Synthetic test data; most lines are intentionally malformed.
DEFAULT_ORDER = (
    1,
    2,
    datetime(2024, 2, 29, 23, 59, 59, 500_000),
    " ok",
    Decimal("-3.10"),
)
ACCEPTED_LINES = {
    _make_order_json(): DEFAULT_ORDER,
    _make_order_json(total_amount='"-3.10"'): DEFAULT_ORDER,
    _make_order_json("-9223372036854775808", "null", "null", '"null"', '"00000007"'): (
        -(2**63),
        None,
        None,
        "null",
        7,
    ),
    _make_order_json("-0", "null", "null", '""', "99999999.99"): (
        0,
        None,
        None,
        "",
        Decimal("99999999.99"),
    ),
    _make_order_json("1", "null", "null", r'"a\"b\t\\ $1"', "null"): (
        1,
        None,
        None,
        'a"b\t\\ $1',
        None,
    ),
    ' \t{ "extra": [{"id": "x"}, 1e999], "id": 5 }\r\n': (5, None, None, None, None),
    '{"id":"first","id":6,"Status":7}': (6, None, None, None, None),
    '{"id":8,"note":"' + "x" * 100_000 + '"}': (8, None, None, None, None),
    '{"deep":'
    + '[{"a]":' * 10_000
    + '"\\"}"'
    + "}]" * 10_000
    + ',"id":9}': (9, None, None, None, None),
    '{"\\u0069d":10' + ',"wide":true' * 20_000 + "}": (10, None, None, None, None),
}
REJECTED_LINES = {
    "not_one_json_object": [
        *["", " ", "null", "[]", "7", '"text"', "[" * 50_000],
        *["{'id':1}", '{"id":1,}', '{"id":1} x', '{"id":1,"x":NaN}'],
        *[
            '{"id":1,"x":' + "[" * 20_000 + end
            for end in ("1,," + "]" * 20_000 + "}", "]" * 19_999 + "}", "}")
        ],
        *[
            _make_order_json()[:-1],
            _make_order_json() * 2,
            _make_order_json(id="01"),
            _make_order_json(status='"raw\ttab"'),
            _make_order_json(total_amount="1."),
        ],
    ],
    "bad_id": [
        "{}",
        '{"ID":1}',
        *(
            _make_order_json(id=text)
            for text in ("null", '"1"', "1.0", "1e2", "9223372036854775808")
        ),
    ],
    "bad_customer_id": [
        _make_order_json(customer_id=text) for text in ("true", '"2"', "{}", "2.5")
    ],
    "bad_order_date": [
        _make_order_json(order_date=f'"{text}"')
        for text in (
            *(
                "",
                "2023-02-29T00:00:00",
                "2024-01-01T24:00:00",
                "2024-01-01T00:00:60",
                "2024-01-01 00:00:00",
            ),
            *(
                "2024-01-01",
                "2024-01-01T00:00:00Z",
                "2024-01-01T00:00:00.1234567",
                r"2024-01-01T00:00:00\n",
            ),
        )
    ],
    "bad_status": [
        _make_order_json(status=text) for text in ("1", "false", '["completed"]')
    ],
    "bad_total_amount": [
        _make_order_json(total_amount=text)
        for text in (
            "1.005",
            "1.500",
            "1e2",
            "100000000",
            '"12,50"',
            '"NaN"',
            '" 1"',
            '""',
        )
    ],
}


@pytest.mark.parametrize("padding", ["", " "], ids=["as written", "padded"])
def test_raw_lines_are_parsed_strictly(spark, padding):
    expected = [(*fields, None) for fields in ACCEPTED_LINES.values()]
    expected += [
        (*[None] * 5, reason) for reason, texts in REJECTED_LINES.items() for _ in texts
    ]
    texts = [
        *ACCEPTED_LINES,
        *(text for texts in REJECTED_LINES.values() for text in texts),
    ]
    lines = make_dataframe(
        spark,
        "order_dump_lines",
        [(id, "till", padding + text) for id, text in enumerate(texts)],
    )
    assert (
        values(parse_order_lines(lines).orderBy("line_id").drop(*lines.columns))
        == expected
    )


def test_flat_json_in_any_layout_is_parsed_without_python_udf(spark, monkeypatch):
    monkeypatch.setattr(
        order_dump,
        "_literals_of_any_object",
        lambda line: when(line.isNotNull(), raise_error(line)).cast("array<string>"),
    )
    expected_ids = {
        '{ "status" : "ok" ,\t"id": 1 }\r': 1,
        '{"total_amount": 2.5, "till": "a,[b]", "paid": true, "rate": 1e-3, "id": 2}': 2,
        '{"id": 0' + ', "id": 3, "x": null' * 20_000 + "}": 3,
        '{"id": 4, "status": "cut sho': None,
        "not a record": None,
    }
    lines = make_dataframe(
        spark,
        "order_dump_lines",
        [(id, "till", text) for id, text in enumerate(expected_ids)],
    )
    assert dict(values(parse_order_lines(lines), "raw_line", "id")) == expected_ids


def _reference_parse_order(text: str) -> tuple:
    """Parse a line into an order tuple, or five nulls if invalid. JSON numbers load as bytes to keep their literal text."""

    def parse_field(value, expected_type, pattern, convert):
        if value is None:
            return None
        literal = value.decode() if isinstance(value, bytes) else value
        if not isinstance(value, expected_type) or not re.fullmatch(
            pattern, literal, re.ASCII | re.DOTALL
        ):
            raise ValueError
        return convert(literal)

    try:
        fields = json.loads(
            text, parse_int=str.encode, parse_float=str.encode, parse_constant=int
        )
        if not isinstance(fields, dict) or fields.get("id") is None:
            raise ValueError
        return (
            parse_field(fields["id"], bytes, r"-?\d+", int),
            parse_field(fields.get("customer_id"), bytes, r"-?\d+", int),
            parse_field(
                fields.get("order_date"),
                str,
                r"\d{4}(-\d\d){2}T\d\d(:\d\d){2}(\.\d{1,6})?",
                at,
            ),
            parse_field(fields.get("status"), str, ".*", str),
            parse_field(
                fields.get("total_amount"),
                (str, bytes),
                r"-?\d{1,8}(\.\d\d?)?",
                Decimal,
            ),
        )
    except ValueError:
        return (None,) * 5


def test_fuzzed_lines_match_reference_parser(spark):
    rng = Random(7)

    # The lines are synthetic and intentionally corrupted.
    def corrupt(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            token = rng.choice(
                [
                    *'0123456789"\\{}[],:.-+eE \t\n\x7f',
                    "",
                    "null",
                    "\N{ARABIC-INDIC DIGIT ONE}",
                ]
            )
            text = text[:position] + token + text[position + rng.randint(0, 1) :]
        return text

    seed_lines = [
        _make_order_json(),
        _make_order_json(customer_id="null", total_amount='"10.5"'),
    ]
    seed_lines += [
        '{ "status": "a", "id": 1, "x": false, "id": 23 }',
        '{"id":4,"x":[{"y":["]"]},{}],"status":"\\t"}',
    ]
    texts = [corrupt(rng.choice(seed_lines)) for _ in range(60_000)]
    lines = make_dataframe(
        spark, "order_dump_lines", [(id, "till", text) for id, text in enumerate(texts)]
    )
    parsed = values(parse_order_lines(lines), "raw_line", *SCHEMAS["shop_orders"].names)
    assert [row for row in parsed if row[1:] != _reference_parse_order(row[0])] == []
    assert 0.1 < sum(row[1] is not None for row in parsed) / len(texts) < 0.9


def test_raw_files_with_invalid_utf8_are_read_in_full(spark, tmp_path):
    # The second line is intentionally corrupted.
    (tmp_path / "may.jsonl").write_bytes(b'{"id":1}\n\xff\xfe{"id"\n{"id":3}\n')
    parsed = parse_order_lines(read_order_files(spark, str(tmp_path)))
    assert values(parsed, "file_name", "id") == [
        ("may.jsonl", 1),
        ("may.jsonl", None),
        ("may.jsonl", 3),
    ]


@pytest.fixture(scope="module")
def database_orders(spark):
    """Create an in-memory Derby database in the Spark JVM with widely spaced ID ranges; return its URL and rows."""
    ids = [-(2**63), *range(-20, 300), *range(10**15, 10**15 + 79), 2**63 - 1]
    url = f"jdbc:derby:memory:{uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()
    statement.execute(
        "CREATE TABLE orders (id BIGINT PRIMARY KEY, customer_id INT, order_date TIMESTAMP, "
        "status VARCHAR(50), total_amount DECIMAL(10, 2))"
    )
    for id in ids:
        sql_values = (
            "NULL, NULL, NULL, NULL"
            if id % 2
            else "7, '2024-09-08 00:30:00.000001', 'Completed ', -0.01"
        )
        statement.execute(f"INSERT INTO orders VALUES ({id}, {sql_values})")
    connection.close()
    non_null_fields = (7, "2024-09-08 00:30:00.000001", "-0.01", "Completed ")
    return url, [
        order(id, None, None, None, None) if id % 2 else order(id, *non_null_fields)
        for id in ids
    ]
