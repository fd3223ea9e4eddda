"""Column expressions: catalog text parsing, hidden paths, day keys and national id checks."""

from __future__ import annotations

import datetime as dt

import pytest

from assetlens.functions.dates import parse_snapshot_date, snapshot_date_key
from assetlens.functions.idcard import id_key_problem
from assetlens.functions.text import integer_or_null, is_hidden_path, millis_to_seconds, top_level_field_count
from assetlens.operators.metadata import line_problems, pivot_properties, split_lines


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_field_count_ignores_nested_commas(spark):
    df = one_column(
        spark,
        [
            "struct columns { string id, decimal(18,2) amt, map<string,string> tags}",
            "struct columns { struct<a:int,b:map<string,array<int>>> s, int x}",
            "struct partition_columns { string statis_date}",
            "struct columns { }",
            "",
            None,
        ],
    )
    assert [r[0] for r in df.select(top_level_field_count("v")).collect()] == [3, 2, 1, 0, 0, None]


def test_integer_text(spark):
    df = one_column(spark, ["12", "-5", "+5", " 7", "7\n", "unknown", "", None, "99999999999999999999"])
    assert [r[0] for r in df.select(integer_or_null("v")).collect()] == [12, -5, None, None, None, None, None, None, None]


def test_millis_floor_to_seconds(spark):
    df = one_column(spark, ["1798622080775", "0", "-1", "1999", "x"])
    assert [r[0] for r in df.select(millis_to_seconds("v")).collect()] == [1798622080, 0, -1, 1, None]


def test_hidden_paths(spark):
    rows = [
        ("hdfs://nn:8020/w/p.db/t_d/statis_date=2026-12-01/part-0.parquet", "t_d", False),
        ("hdfs://nn:8020/w/p.db/t_d/statis_date=2026-12-01/_SUCCESS", "t_d", True),
        ("hdfs://nn:8020/w/p.db/t_d/.hive-staging_1/-ext-10000/000000_0", "t_d", True),
        ("hdfs://nn:8020/w/p.db/t_d/_committed_123", "t_d", True),
        ("hdfs://nn:8020/w/_tmp/p.db/t_d/part-0", "t_d", False),
    ]
    df = spark.createDataFrame(rows, "path string, t string, hidden boolean")
    got = [(r[0], r[1]) for r in df.select(is_hidden_path("path", "t"), "hidden").collect()]
    assert all(a == b for a, b in got)


def test_lines_split_at_first_colon(spark):
    # Made-up description lines.
    df = spark.createDataFrame(
        [
            (1, 1, "p", "location:hdfs://nn:8020/w/t"),
            (1, 2, "p", "owner:"),
            (1, 3, "p", "   "),
            (1, 4, "p", "no colon here"),
            (1, 5, "p", "owner:zed"),
            (1, 6, "p", "comment:x"),
            (1, 7, "p", "lastAccessTime:unknown"),
            (2, 1, "q", ""),
        ],
        "table_seq bigint, line_no int, project_name string, line string",
    )
    kv = {(r["line_no"]): (r["key"], r["value"]) for r in split_lines(df).where("table_seq = 1").collect()}
    assert kv[1] == ("location", "hdfs://nn:8020/w/t")
    assert kv[3] == (None, None) and kv[4] == (None, None)
    wide = {r["table_seq"]: r for r in pivot_properties(df, ("owner", "location")).collect()}
    assert wide[1]["owner"] == "zed" and wide[2]["owner"] is None
    reasons = {r["line_no"]: r["reason"] for r in line_problems(df).where("table_seq = 1").collect()}
    assert reasons == {1: None, 2: None, 3: "blank", 4: "no_key", 5: "repeated_key", 6: "unknown_key", 7: "not_integer"}


def test_day_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 30, 23, 59),), (None,)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(snapshot_date_key("ts")).collect()] == ["2024-01-30", None]
    keys = one_column(spark, ["2026-12-31", "2026-02-30", "2026-1-05", " 2026-01-05", "2027-01-03", None])
    assert [r[0] for r in keys.select(parse_snapshot_date("v")).collect()] == [
        dt.date(2026, 12, 31), None, None, None, dt.date(2027, 1, 3), None,
    ]


@pytest.mark.parametrize(
    "key, reason",
    [
        (None, "null"),
        ("", "empty"),
        ("11010119900307867x", "format"),
        (" 110101199003078670", "format"),
        ("１10101199003078670", "format"),
        ("000000000000000000", "placeholder"),
        ("111111111111111111", "placeholder"),
        ("110101199003078671", "check"),
        ("11010519491231002X", None),
    ],
)
def test_national_id_checks(spark, key, reason):
    # Made-up id numbers for the test; the valid one satisfies the check character rule.
    assert one_column(spark, [key]).select(id_key_problem("v")).first()[0] == reason


def test_live_namespace_description(spark):
    from assetlens.operators.metadata import catalog_line_quarantine, table_schema_info
    from assetlens.sources.catalog_description import describe_namespace

    spark.sql("CREATE DATABASE IF NOT EXISTS described_ns")
    spark.sql(
        "CREATE TABLE IF NOT EXISTS described_ns.sales_d (id BIGINT, amt DECIMAL(18,2), tags MAP<STRING,STRING>, "
        "statis_date STRING) USING parquet PARTITIONED BY (statis_date)"
    )
    spark.sql("CREATE TABLE IF NOT EXISTS described_ns.dim_geo (code STRING) USING parquet")
    lines = describe_namespace(spark, "described_ns")
    info = {r["table_name"]: r for r in table_schema_info(lines).collect()}
    assert info["sales_d"]["cols_cnt"] == 4 and info["sales_d"]["partitioned"] == "true"
    assert info["dim_geo"]["cols_cnt"] == 1 and info["dim_geo"]["partitioned"] == "false"
    missing = {r["line"] for r in catalog_line_quarantine(lines).where("reason <> 'missing_key'").collect()}
    assert missing == set()
