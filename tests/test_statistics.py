"""Column statistics continued from night to night, against exact counts."""

import datetime as dt
import os

from expected_sql import duckdb_rows
from tidemark.operators.statistics import estimates, statistics_by_night
from tidemark.plans.quality import column_statistics_across_nights


def test_statistics_of_every_night_are_near_exact_counts(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = column_statistics_across_nights(spark, base).collect()
    days = [r[0] for r in duckdb_rows(base, "SELECT DISTINCT CAST(ingested_at AS DATE) FROM policy_changes")[1]]
    assert len(got) == len(days) * 9 == len({(r["stat_date"], r["column_name"]) for r in got})
    for day in [*sorted(days)[::300], *sorted(days)[-4:]]:
        for r in (r for r in got if r["stat_date"] == day):
            counts = f"SELECT count(*), count({r['column_name']}), count(DISTINCT {r['column_name']}) FROM policy_changes"
            rows, filled, distinct = duckdb_rows(base, f"{counts} WHERE ingested_at < DATE '{day}' + 1")[1][0]
            assert (r["num_rows"], r["num_nulls"]) == (rows, rows - filled)
            assert abs(r["num_distinct"] - distinct) <= 0.05 * distinct


def test_a_load_given_again_counts_once(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(None, day), ("a", day), ("a", day + dt.timedelta(1)), ("b", day + dt.timedelta(1)), (None, day + dt.timedelta(3))]
    table = spark.createDataFrame(rows, "v string, at timestamp_ntz")
    whole = statistics_by_night(table, "at", ["v"])
    expected = [(1, 2, 1, 1), (2, 4, 1, 2), (4, 5, 2, 2)]

    def shown(found):
        return sorted((r["stat_date"].day, r["num_rows"], r["num_nulls"], r["num_distinct"]) for r in estimates(found).collect())

    assert shown(whole) == expected
    again = statistics_by_night(table.where("at >= '2026-01-02'"), "at", ["v"], whole)
    assert shown(again) == expected[1:]
