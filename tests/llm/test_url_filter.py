import re
from hashlib import sha256
from itertools import count
from random import Random

import pytest

from tests.helpers import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    run_sql,
    table,
    with_conflicting_columns,
)
from tillmark.llm import plans, url_filter
from tillmark.llm.url_filter import apply_url_rules, create_rules_df
from tillmark.workspace import materialize

RULES_SCHEMA = "verdict string, host string, path string"


def _make_pages_df(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def test_url_parsing_and_rule_matching_edge_cases(spark):
    long_host = "a." * 20_000 + "example.org"
    long_path = "/es/" + "x/" * 100_000
    cases = [
        (
            "https://WWW.Example.ORG/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21#top", "example.org", "/en/21", "org/", "allow"),
        ("http://example.org/en/21#top", "example.org", "/en/21", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("x://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        (
            f"http://{long_host}{long_path}",
            long_host,
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        _make_pages_df(spark, [case[0] for case in cases]), "host", "Rule"
    )
    records = collect_records(
        apply_url_rules(pages_df, create_rules_df(spark, plans.URL_RULES)).orderBy(
            "page_id"
        )
    )
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in records
    ] == cases
    assert_conflicting_columns_preserved(records[0])


def test_random_rules_match_brute_force_with_auto_broadcast_disabled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(1)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("ab/", k=max_length))
        return (
            ".".join(rng.choices("abc", k=rng.randint(1, max_length))),
            path[: rng.randint(0, max_length + 1)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(60)
    ]
    host_path_pairs = [generate_host_and_path(4) for _ in range(500)]

    def get_expected_match(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        return (
            (longest_match[1] + longest_match[2], longest_match[0])
            if longest_match
            else (None, "block")
        )

    invalid_rules = [
        (None, "a", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "a", "/"),
        ("block", "a", ".b"),
    ]
    pages_df = _make_pages_df(
        spark, [f"http://{host}{path}" for host, path in host_path_pairs]
    )
    verdicts_df = apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, rules + invalid_rules), default="block"
    )
    assert values(verdicts_df.orderBy("page_id"), "rule", "verdict") == [
        get_expected_match(*pair) for pair in host_path_pairs
    ]


def test_hash_prefix_collision_does_not_match_rule(spark):
    hosts_by_prefix = {}
    for host in (f"h{number}.example" for number in count()):
        if (
            colliding_host := hosts_by_prefix.setdefault(
                sha256(host.encode()).digest()[:4], host
            )
        ) != host:
            break
    pages_df = _make_pages_df(spark, [f"http://{host}/", f"http://{colliding_host}/"])
    verdicts_df = apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, [("block", host, None)])
    )
    assert values(verdicts_df.orderBy("page_id"), "verdict") == ["block", "allow"]


def test_handles_empty_inputs_and_rejects_overlong_rules(spark):
    assert (
        values(
            apply_url_rules(
                _make_pages_df(spark, []), create_rules_df(spark, plans.URL_RULES)
            )
        )
        == []
    )
    assert values(
        apply_url_rules(
            _make_pages_df(spark, ["http://a.org/"]), create_rules_df(spark, [])
        ),
        "rule",
    ) == [None]
    with pytest.raises(ValueError, match="longer"):
        apply_url_rules(
            _make_pages_df(spark, []),
            create_rules_df(spark, [("block", "org", "/" * 5000)]),
        )


def test_sample_verdicts_match_reference_sql_without_python_udfs(
    spark, data_dir, monkeypatch
):
    physical_plans = []
    monkeypatch.setattr(
        url_filter,
        "materialize",
        lambda df: physical_plans.append(get_physical_plan(df)) or materialize(df),
    )
    verdicts_df = plans.url_verdicts(spark, str(data_dir / "sf0.01"))
    assert_same_rows(
        collect_records(verdicts_df),
        run_sql(data_dir / "sf0.01", "pages", plans.URL_VERDICTS_SQL),
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD|NestedLoop|Cartesian|html",
        "".join([*physical_plans, get_physical_plan(verdicts_df)]),
    )
