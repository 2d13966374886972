"""Schemas of the tables the library owns and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

NTZ = TimestampNTZType()

# Append-only history of the per-process high-water mark; the latest row per
# process (by updated_at, run_id, seq) is its state.
CONTROL = StructType(
    [
        StructField("process_name", StringType(), False),
        StructField("run_id", LongType(), False),
        StructField("seq", IntegerType(), False),
        StructField("last_success_run", NTZ, True),
        StructField("process_status", StringType(), False),
        StructField("chunk_days", IntegerType(), False),
        StructField("target_run", NTZ, True),
        StructField("updated_at", NTZ, False),
        StructField("updated_by", StringType(), False),
    ]
)

# Manual refresh requests, one per (table_source, record_id).
QUEUE = StructType(
    [
        StructField("batch_name", StringType(), True),
        StructField("table_source", StringType(), True),
        StructField("record_id", LongType(), True),
        StructField("status", StringType(), True),
        StructField("requested_by", StringType(), True),
        StructField("requested_at", NTZ, True),
    ]
)

# What was written for each stored table: the whole table (with its key, and the versions of the
# changes it holds already), or rows changed since. Outputs of a run count once the run has a
# COMPLETED control row.
OUTPUTS = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", LongType(), False),
        StructField("run_id", LongType(), True),
        StructField("kind", StringType(), False),
        StructField("path", StringType(), False),
        StructField("key_columns", ArrayType(StringType(), False), False),
        StructField("folded", ArrayType(LongType(), False), False),
    ]
)

# One row per step of a run; written on its own so that it survives failures.
AUDIT = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("seq", IntegerType(), False),
        StructField("run_timestamp", NTZ, False),
        StructField("process_name", StringType(), False),
        StructField("step_name", StringType(), False),
        StructField("rows_processed", LongType(), True),
        StructField("status", StringType(), False),
        StructField("error_message", StringType(), True),
        StructField("extract_from", NTZ, True),
        StructField("extract_to", NTZ, True),
    ]
)

# One row per entry of the plain loader's log.
LOAD_LOG = StructType(
    [
        StructField("seq", IntegerType(), False),
        StructField("run_id", DecimalType(20, 0), False),
        StructField("target_table", StringType(), False),
        StructField("status", StringType(), False),
        StructField("rows_affected", LongType(), True),
        StructField("error_message", StringType(), True),
        StructField("log_timestamp", NTZ, False),
    ]
)

# The policy fact.
POLICY_FACT = StructType(
    [
        StructField("policy_id", LongType(), False),
        StructField("premium", DecimalType(18, 2), True),
        StructField("contract_date", NTZ, True),
        StructField("agent_id", LongType(), True),
        StructField("product_code", StringType(), True),
        StructField("status", StringType(), True),
        StructField("inserted_at", NTZ, True),
        StructField("updated_at", NTZ, True),
    ]
)

# Allowed status words.
CONTROL_STATUSES = ("COMPLETED", "IN_PROGRESS", "FAILED")
QUEUE_STATUSES = ("PENDING", "COMPLETED", "ERROR")
AUDIT_STATUSES = ("IN_PROGRESS", "SUCCESS", "COMPLETED", "FAILED", "WARNING")
