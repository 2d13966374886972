import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark import errors
from tidemark.operators import changes, windows
from tidemark.sources import schemas

NOW = dt.datetime(2026, 4, 16, 1, 0, 0)
OVERLAP = dt.timedelta(minutes=15)


def state_rows(spark, rows):
    """Control state rows (process, mark, chunk_days, status)."""
    data = [
        (name, 1, 1, last, status, chunk, None, NOW, "u")
        for name, last, chunk, status in rows
    ]
    return spark.createDataFrame(data, schemas.CONTROL)


CASES = [
    ("nightly", dt.datetime(2026, 4, 15, 22), 0, dt.datetime(2026, 4, 15, 21, 45), NOW),
    ("chunk", dt.datetime(2020, 1, 1), 7, dt.datetime(2019, 12, 31, 23, 45), dt.datetime(2020, 1, 8)),
    ("capped", dt.datetime(2026, 4, 10), 180, dt.datetime(2026, 4, 9, 23, 45), NOW),
    ("seeded", dt.datetime(2026, 4, 15, 22), -1, dt.datetime(2026, 4, 15, 21, 45), dt.datetime(2026, 4, 15, 22, 0, 1)),
    ("same_second", NOW, 0, None, None),
    ("clock_back", dt.datetime(2026, 4, 16, 2), 7, None, None),
]


def test_extraction_windows_cases(spark):
    state = state_rows(spark, [(n, last, chunk, "COMPLETED") for n, last, chunk, _, _ in CASES])
    got = {r["process_name"]: r for r in windows.extraction_windows(state, NOW, OVERLAP).collect()}
    for name, _last, _chunk, lo, hi in CASES:
        row = got[name]
        assert row["extract_from"] == lo, name
        assert row["extract_to"] == hi, name
        assert row["error_code"] == (None if lo else errors.WINDOW_NOT_FORWARD), name


def test_resolve_window_matches_and_rejects():
    for name, last, chunk, lo, hi in CASES:
        row = {"process_name": name, "last_success_run": last, "chunk_days": chunk}
        if lo is None:
            with pytest.raises(errors.LoadError) as e:
                windows.resolve_window(row, NOW, OVERLAP)
            assert e.value.code == errors.WINDOW_NOT_FORWARD
        else:
            assert windows.resolve_window(row, NOW, OVERLAP) == windows.ExtractWindow(lo, hi)


@settings(max_examples=25, deadline=None)
@given(
    minutes=st.integers(min_value=-3000, max_value=400 * 24 * 60),
    chunk=st.sampled_from([-1, 0, 1, 7, 30, 180]),
)
def test_python_and_spark_window_rules_agree(spark, minutes, chunk):
    last = NOW - dt.timedelta(minutes=minutes)
    state = state_rows(spark, [("p", last, chunk, "COMPLETED")])
    row = windows.extraction_windows(state, NOW, OVERLAP).first()
    try:
        w = windows.resolve_window({"process_name": "p", "last_success_run": last, "chunk_days": chunk}, NOW, OVERLAP)
    except errors.LoadError:
        assert row["error_code"] == errors.WINDOW_NOT_FORWARD
    else:
        assert (row["extract_from"], row["extract_to"]) == (w.lo, w.hi)


def test_backfill_windows_stop_at_now_without_empty_chunk(spark):
    now = dt.datetime(2020, 1, 15)
    state = state_rows(
        spark,
        [("bf", dt.datetime(2020, 1, 1), 7, "COMPLETED"), ("done", now, 7, "COMPLETED"), ("nightly", now, 0, "COMPLETED")],
    )
    rows = windows.backfill_windows(state, now, OVERLAP).orderBy("process_name", "chunk_no").collect()
    assert [(r["process_name"], r["chunk_no"], r["extract_from"], r["extract_to"]) for r in rows] == [
        ("bf", 1, dt.datetime(2019, 12, 31, 23, 45), dt.datetime(2020, 1, 8)),
        ("bf", 2, dt.datetime(2020, 1, 7, 23, 45), dt.datetime(2020, 1, 15)),
    ]


def test_backfill_keys_row_in_overlap_falls_in_both_chunks(spark):
    src = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 7, 23, 50)), (2, dt.datetime(2020, 1, 3)), (3, dt.datetime(2020, 1, 15)), (4, None)],
        "id long, ts timestamp_ntz",
    )
    got = changes.backfill_keys(src, "id", "ts", dt.datetime(2020, 1, 1), 7, dt.datetime(2020, 1, 15), OVERLAP)
    assert sorted((r["chunk_no"], r["id"], r["extracted_at"]) for r in got.collect()) == [
        (1, 1, dt.datetime(2020, 1, 8)),
        (1, 2, dt.datetime(2020, 1, 8)),
        (2, 1, dt.datetime(2020, 1, 15)),
    ]


@settings(max_examples=15, deadline=None)
@given(
    offsets=st.lists(st.integers(min_value=-30, max_value=40 * 24 * 60), min_size=1, max_size=30),
    chunk=st.sampled_from([1, 3, 7]),
)
def test_backfill_keys_equal_one_window_per_chunk(spark, offsets, chunk):
    """All chunks in one pass give what one filter per chunk gives."""
    mark = dt.datetime(2020, 1, 1)
    now = dt.datetime(2020, 1, 20, 6)
    rows = [(i, mark + dt.timedelta(minutes=m)) for i, m in enumerate(offsets)]
    src = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    got = sorted((r[0], r[1]) for r in changes.backfill_keys(src, "id", "ts", mark, chunk, now, OVERLAP).select("chunk_no", "id").collect())
    expected = set()
    k, m = 1, mark
    while m < now:
        hi = min(m + dt.timedelta(days=chunk), now)
        for i, ts in rows:
            if m - OVERLAP <= ts < hi:
                expected.add((k, i))
        k, m = k + 1, hi
    assert got == sorted(expected)
