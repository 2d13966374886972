import datetime as dt

import pytest

from tidemark.functions.text import join_names
from tidemark.operators import loader, quality
from tidemark.operators.quality import Rule
from tidemark.sources import schemas

T = dt.datetime
DAY = dt.date(2026, 4, 15)

TRUTH_TABLE = [
    ("08:00", "09:00", None, "T"),
    ("08:00", "11:00", "10:00", "T"),
    ("12:00", "09:00", None, "T"),
    ("08:00", "09:00", "09:00", "N"),
    ("12:00", "09:00", "10:00", "N"),
    (None, "09:00", None, "N"),
    ("08:00", None, None, "N"),
    (None, None, None, "N"),
]


def _at(hhmm):
    h, m = map(int, hhmm.split(":"))
    return T(2026, 4, 15, h, m)


def test_join_names_keeps_spaces_and_nulls(spark):
    # Made-up names; the last one carries padding and a zero-width space on purpose.
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None), (None, None), (" x ", "y\u200b")], "n string, s string")
    got = [r[0] for r in df.select(join_names(df.n, df.s)).collect()]
    assert got == ["Ann Lee", "Ann ", " ", " x  y\u200b"]


def test_constraint_violations_count_each_rule(spark):
    rows = [
        ("P", 1, 1, T(2026, 1, 1), "COMPLETED", 0, None, T(2026, 1, 1), "u"),
        ("P", 1, 1, T(2026, 1, 1), "COMPLETED", 0, None, T(2026, 1, 1), "u"),
        ("Q", 2, 1, None, "DONE", -2, None, T(2026, 1, 1), "u"),
    ]
    schema = schemas.CONTROL
    nullable = schema.fromJson({**schema.jsonValue(), "fields": [{**f, "nullable": True} for f in schema.jsonValue()["fields"]]})
    df = spark.createDataFrame(rows, nullable)
    rules = [
        Rule.key("process_name", "run_id", "seq"),
        Rule.not_null("last_success_run"),
        Rule.values("process_status", schemas.CONTROL_STATUSES),
        Rule.range("chunk_days", low=-1),
        Rule.length("process_name", 30),
    ]
    got = {(r["rule_kind"], r["column_list"]): r["violations"] for r in quality.constraint_violations(df, "c", rules).collect()}
    assert got == {
        ("key", "process_name,run_id,seq"): 1,
        ("not_null", "last_success_run"): 1,
        ("values", "process_status"): 1,
        ("range", "chunk_days"): 1,
        ("length", "process_name"): 0,
    }


def test_column_report_index_positions(spark):
    df = spark.createDataFrame([(1, "a", None)], "a long, b string, c string")
    other = spark.createDataFrame([(1,)], "a long")
    catalog = quality.union_catalogs(
        [
            quality.catalog_of(spark, df, "t", ["a"], {"IDX_A": ["c", "b"], "IDX_B": ["b"]}, ["a"]),
            quality.catalog_of(spark, other, "u", [], {"IDX_U": ["a"]}),
        ]
    )
    stats = quality.profile_columns(df, "t").unionByName(quality.profile_columns(other, "u"))
    rows = quality.column_report(catalog, stats).collect()
    got = {(r["table_name"], r["column_name"]): r for r in rows}
    assert [(r["table_name"], r["column_name"]) for r in rows] == [("t", "a"), ("t", "b"), ("t", "c"), ("u", "a")]
    assert got[("t", "b")]["index_pos"] == "2, 1"
    assert got[("t", "a")]["index_pos"] is None and got[("t", "a")]["pk"] == 1 and got[("t", "a")]["nullable"] == "N"
    assert got[("t", "c")]["histogram"] == "NONE" and got[("t", "c")]["density"] is None
    assert got[("u", "a")]["index_pos"] == "1" and got[("u", "a")]["pk"] is None


def test_approximate_profile_within_five_percent(spark):
    df = spark.range(0, 20000).selectExpr("id", "id % 3000 AS m", "CAST(NULL AS STRING) AS n", "CAST(id % 7 AS STRING) AS s")
    exact = {r["column_name"]: r for r in quality.profile_columns(df, "t").collect()}
    approx = {r["column_name"]: r for r in quality.profile_columns(df, "t", exact=False).collect()}
    for c, e in exact.items():
        a = approx[c]
        assert a["num_rows"] == e["num_rows"] and a["num_nulls"] == e["num_nulls"]
        if e["num_distinct"] == 0:
            assert a["num_distinct"] == 0
        else:
            assert abs(a["num_distinct"] - e["num_distinct"]) <= 0.05 * e["num_distinct"]


def test_loader_failure_is_logged_and_others_continue(spark, tmp_path):
    good = spark.createDataFrame([(1, "x")], "id long, name string")
    from pyspark.sql import functions as F

    def broken():
        raise RuntimeError("source unavailable " * 400)

    loads = [
        loader.TableLoad("TARGET_CUSTOMERS", lambda: good, {"customer_id": F.col("id")}, str(tmp_path / "c")),
        loader.TableLoad("TARGET_PRODUCTS", broken, {"product_sku": F.col("id")}, str(tmp_path / "p")),
        loader.TableLoad("TARGET_ORDERS", lambda: good, {"order_id": F.col("id")}, str(tmp_path / "o")),
    ]
    log = loader.LoadLog(spark, str(tmp_path / "log"))
    now = T(2026, 4, 16, 1)
    rows = sorted(loader.load_tables(spark, loads, log, now).collect(), key=lambda r: r["seq"])
    assert [(r["target_table"], r["status"]) for r in rows] == [
        ("N/A", "INFO"),
        ("TARGET_CUSTOMERS", "SUCCESS"),
        ("TARGET_PRODUCTS", "FAILURE"),
        ("TARGET_ORDERS", "SUCCESS"),
        ("N/A", "INFO"),
    ]
    assert str(rows[0]["run_id"]) == "20260416010000000000"
    assert rows[2]["error_message"] == "RuntimeError: " + "source unavailable " * 400
    unknown = sorted(loader.load_tables(spark, loads, log, now, only="nope").collect(), key=lambda r: r["seq"])
    assert [(r["seq"], r["target_table"], r["status"], r["rows_affected"]) for r in unknown] == [
        (6, "N/A", "INFO", None),
        (7, "nope", "FAILURE", None),
        (8, "N/A", "INFO", None),
    ]
    blocked = loader.load_tables(spark, loads, log, now, precondition=lambda: False).collect()
    assert sorted(r["status"] for r in blocked) == ["FAILURE", "INFO"]
    assert spark.read.parquet(str(tmp_path / "c")).count() == 1
    loader.load_tables(spark, loads, log, now, only="target_customers")
    assert spark.read.parquet(str(tmp_path / "c")).count() == 2


@pytest.mark.parametrize("now,expected", [(T(2026, 4, 16, 1, 0, 0, 123456), "20260416010000123456")])
def test_run_id_digits(now, expected):
    assert str(loader.run_id_for(now)) == expected
