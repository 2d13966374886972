"""The streaming jobs on small feeds built here, one file per micro-batch."""

import datetime as dt
import decimal

from tidemark.streaming.changes import CHANGE_COLUMNS, LatestVersions, start_dedup
from tidemark.streaming.upsert import APPLIED_ID, StreamUpsert, run_available
from tidemark.streaming.versions import BatchTable

T = dt.datetime
D = decimal.Decimal
SCHEMA = (
    "change_id long, policy_id long, premium decimal(18,2), contract_date timestamp_ntz, agent_id long, "
    "product_code string, status string, changed_at timestamp_ntz, ingested_at timestamp_ntz"
)
FACT = (
    "policy_id long, premium decimal(18,2), contract_date timestamp_ntz, agent_id long, product_code string, "
    "status string, inserted_at timestamp_ntz, updated_at timestamp_ntz"
)


def change(cid, pid, premium, changed, ingested, status="ACTIVE"):
    return (cid, pid, D(premium), T(2025, 1, 1), 7, "P", status, changed, ingested)


# Three deliveries: the second repeats change 1 and brings an older version of
# policy 1; the third brings a version without changed_at.
FILES = [
    [change(1, 1, "10.00", T(2026, 1, 2), T(2026, 1, 2, 0, 1)), change(2, 2, "20.00", T(2026, 1, 2), T(2026, 1, 2, 0, 1))],
    [change(1, 1, "10.00", T(2026, 1, 2), T(2026, 1, 2, 0, 1)), change(3, 1, "9.00", T(2026, 1, 1), T(2026, 1, 3))],
    [change(4, 2, "21.00", None, T(2026, 1, 4)), change(5, 2, "22.00", T(2026, 1, 3), T(2026, 1, 4))],
]


def write_files(spark, folder, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/f{i}")


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_stream_upsert_newer_wins_and_restart_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    fact = spark.createDataFrame([(1, D("1.00"), T(2024, 1, 1), 1, "OLD", "ACTIVE", T(2024, 1, 1), None)], FACT)
    job = StreamUpsert(spark, f"{root}/fact", "policy_id", ["policy_id", "premium", "contract_date", "agent_id", "product_code", "status"], ["premium", "status", "agent_id"])
    job.initialize(fact)
    write_files(spark, f"{root}/feed", FILES[:2])
    assert run_available(job, stream(spark, f"{root}/feed"), f"{root}/ck") == 2
    write_files(spark, f"{root}/feed", FILES[2:])
    assert run_available(job, stream(spark, f"{root}/feed"), f"{root}/ck") == 1
    assert run_available(job, stream(spark, f"{root}/feed"), f"{root}/ck") == 0
    got = {r["policy_id"]: r for r in job.current().collect()}
    assert got[1]["premium"] == D("10.00") and got[1]["product_code"] == "OLD"
    assert got[1]["inserted_at"] == T(2024, 1, 1) and got[1]["updated_at"] == T(2026, 1, 2, 0, 1)
    assert got[1][APPLIED_ID] == 1
    assert got[2]["premium"] == D("22.00") and got[2]["source_changed_at"] == T(2026, 1, 3)
    assert got[2]["inserted_at"] == T(2026, 1, 2, 0, 1) and got[2]["updated_at"] == T(2026, 1, 4)


def test_stream_dedup_and_latest_versions(spark, tmp_path):
    root = str(tmp_path)
    write_files(spark, f"{root}/feed", FILES)
    q = start_dedup(stream(spark, f"{root}/feed"), f"{root}/dedup", f"{root}/ck1")
    q.awaitTermination()
    assert sorted(r["change_id"] for r in spark.read.parquet(f"{root}/dedup").collect()) == [1, 2, 3, 4, 5]
    latest = LatestVersions(spark, f"{root}/latest")
    latest.start(stream(spark, f"{root}/feed"), f"{root}/ck2").awaitTermination()
    got = {r["policy_id"]: r for r in latest.current().collect()}
    assert (got[1]["change_id"], got[1]["versions"]) == (1, 2)
    assert (got[2]["change_id"], got[2]["versions"]) == (5, 3)
    assert list(latest.current().columns) == [*CHANGE_COLUMNS, "versions"]


def test_replayed_batch_and_compaction_change_no_row(spark, tmp_path):
    fact = spark.createDataFrame([(1, D("1.00"), T(2024, 1, 1), 1, "OLD", "ACTIVE", T(2024, 1, 1), None)], FACT)
    columns = ["policy_id", "premium", "contract_date", "agent_id", "product_code", "status"]
    job = StreamUpsert(spark, f"{tmp_path}/fact", "policy_id", columns, ["premium", "status", "agent_id"])
    job.initialize(fact)
    for n, rows in enumerate(FILES):
        job.apply_batch(spark.createDataFrame(rows, SCHEMA), n)
    now, log = sorted(job.current().collect()), sorted(job.change_log().collect())
    assert [(r["batch_id"], r["policy_id"], r["merge_action"]) for r in sorted(log, key=lambda r: (r["batch_id"], r[0]))] == [
        (0, 1, "UPDATE"), (0, 2, "INSERT"), (2, 2, "UPDATE"),
    ]
    job.fact.compact()
    job.apply_batch(spark.createDataFrame(FILES[2], SCHEMA), 2)  # as after a failure before the checkpoint was written
    assert sorted(job.current().collect()) == now and sorted(job.change_log().collect()) == log


def test_no_micro_batch_is_broadcast(spark, tmp_path, monkeypatch):
    # A broadcast goes through the driver, and a stream makes one after the other.
    plans = []

    def write(table, rows, batch_id):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        original(table, rows, batch_id)

    original = BatchTable.write
    monkeypatch.setattr(BatchTable, "write", write)
    fact = spark.createDataFrame([(1, D("1.00"), T(2024, 1, 1), 1, "OLD", "ACTIVE", T(2024, 1, 1), None)], FACT)
    columns = ["policy_id", "premium", "contract_date", "agent_id", "product_code", "status"]
    job = StreamUpsert(spark, f"{tmp_path}/fact", "policy_id", columns, ["premium", "status", "agent_id"])
    job.initialize(fact)
    for n, rows in enumerate(FILES):
        job.apply_batch(spark.createDataFrame(rows, SCHEMA), n)
    plans.append(job.current()._jdf.queryExecution().executedPlan().toString())
    assert len(plans) == 4 and not [p for p in plans if "Broadcast" in p]
