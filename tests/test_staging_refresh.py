import datetime as dt

import pytest

from tidemark import errors
from tidemark.operators import refresh, staging
from tidemark.sources.schemas import QUEUE

T = dt.datetime
KEYS = "record_id long, extracted_at timestamp_ntz"


def test_stage_replace_with_empty_delta_leaves_staging_empty(spark, tmp_path):
    root = str(tmp_path / "staging")
    staging.stage_replace(spark, {"A": spark.createDataFrame([(1, T(2026, 1, 1))], KEYS)}, root)
    out = staging.stage_replace(spark, {"A": spark.createDataFrame([], KEYS)}, root)
    assert out["A"].count() == 0


def test_stage_upsert_restamps_known_and_keeps_rest(spark):
    t0, t1 = T(2026, 1, 1), T(2026, 1, 2)
    staged = spark.createDataFrame([(1, t0), (2, t0)], KEYS)
    new = spark.createDataFrame([(2, t1), (3, t1)], KEYS)
    got = sorted(tuple(r) for r in staging.stage_upsert(staged, new, ["record_id"]).collect())
    assert got == [(1, t0), (2, t1), (3, t1)]


def test_stage_seed_counts_repeats_once(spark):
    t0, t1 = T(2026, 1, 1), T(2026, 1, 2)
    staged = spark.createDataFrame([(1, t0)], KEYS)
    seeds = spark.createDataFrame([(1,), (1,), (5,), (5,), (None,)], "record_id long")
    got = sorted(tuple(r) for r in staging.stage_seed(staged, seeds, "record_id", t1).collect())
    assert got == [(1, t0), (5, t1)]


def test_reset_empties_every_source_of_every_process_but_open_ones(spark, tmp_path):
    roots = {name: str(tmp_path / name) for name in ("OPEN", "DONE", "FAILED", "UNUSED")}
    for name in ("OPEN", "DONE", "FAILED"):
        for source in ("POLICIES", "POLICY_COVERS", "shared"):
            staging.write_staging(spark.createDataFrame([(1, T(2026, 1, 1))], KEYS), roots[name], source)
    states = [("OPEN", "IN_PROGRESS"), ("DONE", "COMPLETED"), ("FAILED", None), ("UNUSED", "COMPLETED")]
    state = spark.createDataFrame(states, "process_name string, process_status string")
    got = {tuple(r) for r in staging.reset_staging(spark, state, roots.get).collect()}
    assert got == {("OPEN", "REFUSED", errors.RESET_DURING_RUN)} | {(n, "RESET", None) for n in ("DONE", "FAILED", "UNUSED")}
    schema = spark.createDataFrame([], KEYS).schema
    for name, kept in (("OPEN", 1), ("DONE", 0), ("FAILED", 0)):
        for source in ("POLICIES", "POLICY_COVERS", "shared"):
            assert staging.read_staging(spark, roots[name], source, schema).count() == kept


def test_enqueue_adds_keeps_pending_and_reopens(spark):
    now = T(2026, 4, 16, 1)
    queue = spark.createDataFrame(
        [
            ("B1", "POLICIES", 2, "PENDING", "old", T(2026, 1, 1)),
            ("B1", "POLICIES", 3, "COMPLETED", "old", T(2026, 1, 1)),
        ],
        QUEUE,
    )
    requests = spark.createDataFrame(
        [
            (10, "B1", " policies\t", 1, None, None, "new key"),
            (11, "B2", "POLICIES", 2, "x", T(2026, 2, 1), "already pending"),
            (12, "B2", "Policies", 3, "y", T(2026, 2, 1), "reopen"),
            (13, "B3", "POLICIES", 3, "z", T(2026, 3, 1), "later request, ignored"),
            (14, None, "POLICIES", 4, "z", T(2026, 3, 1), "no batch"),
        ],
        "request_id long, batch_name string, table_source string, record_id long, requested_by string, requested_at timestamp_ntz, reason string",
    )
    got = {r["record_id"]: tuple(r) for r in refresh.enqueue_requests(queue, requests, "svc", now).collect()}
    assert got[1] == ("B1", "POLICIES", 1, "PENDING", "svc", now)
    assert got[2] == ("B1", "POLICIES", 2, "PENDING", "old", T(2026, 1, 1))
    assert got[3] == ("B2", "POLICIES", 3, "PENDING", "y", T(2026, 2, 1))
    assert 4 not in got
    rejected = refresh.rejected_requests(requests).collect()
    assert [(r["request_id"], r["reason"]) for r in rejected] == [(14, "batch_name")]


def test_close_with_seen_keeps_later_arrivals_pending(spark):
    queue = spark.createDataFrame(
        [("B1", "POLICIES", 1, "PENDING", "u", T(2026, 1, 1)), ("B1", "POLICIES", 2, "PENDING", "u", T(2026, 4, 16, 2))],
        QUEUE,
    )
    seen = spark.createDataFrame([("POLICIES", 1)], "table_source string, record_id long")
    without = {r["record_id"]: r["status"] for r in refresh.close_requests(queue, ["B1"]).collect()}
    assert without == {1: "COMPLETED", 2: "COMPLETED"}
    with_seen = {r["record_id"]: r["status"] for r in refresh.close_requests(queue, ["B1"], seen).collect()}
    assert with_seen == {1: "COMPLETED", 2: "PENDING"}
