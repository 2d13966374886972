"""Bindings of the insurance warehouse: its sources, fact and run settings.

The given tables describe the warehouse as of `AS_OF`, the moment the nightly
run starts; jobs over those tables run with that clock so that their results
are reproducible. Production callers pass their own clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.time import DEFAULT_OVERLAP
from tidemark.operators.refresh import QUEUE_KEY
from tidemark.plans.incremental import REFRESH_QUEUE, FactLoad, IncrementalLoad
from tidemark.plans.stored import StoredTable
from tidemark.plans.warehouse import Warehouse, new_workspace
from tidemark.sources.spec import ChildSource, Source
from tidemark.sources.tables import read_table, table_path

# The moment the given tables describe: the start of the nightly run.
AS_OF = dt.datetime(2026, 4, 16, 1, 0, 0)
OVERLAP = DEFAULT_OVERLAP

# Service users that write control rows and queue entries.
LOADER_USER = "svc_loader"
REFRESH_USER = "svc_refresh"

# Process names in the control history.
NIGHTLY_PROCESS = "POLICY_DELTA"
HISTORY_PROCESS = "POLICY_HISTORY_LOAD"
SEEDED_PROCESS = "SEEDED_RELOAD"
COLD_START_PROCESS = "POLICY_FULL"
COVER_BACKFILL_PROCESS = "COVERS_BACKFILL"

# Batches and the table each one owns in the refresh queue.
POLICY_BATCH = "BATCH_POL"
COVER_BATCH = "BATCH_COV"
MISC_BATCH = "BATCH_MISC"
POLICY_TABLE = "POLICIES"
COVER_TABLE = "POLICY_COVERS"
PRODUCT_TABLE = "PRODUCTS"
FX_TABLE = "FX_RATES"

# The fact's columns, filled from the policy source under the same names.
FACT_COLUMNS = ("policy_id", "premium", "contract_date", "agent_id", "product_code", "status")
# Columns a match overwrites; contract_date and product_code are insert-only.
FACT_UPDATE_COLUMNS = ("premium", "status", "agent_id")

POLICY_FACT = "POLICY_FACT"
POLICY_FACT_LOAD = FactLoad(
    source=POLICY_TABLE,
    key="policy_id",
    mapping={c: c for c in FACT_COLUMNS},
    update_cols=FACT_UPDATE_COLUMNS,
    process="LOAD_FACT",
    table=POLICY_FACT,
)

# The cover fact: every cover as stored at its source, whether its policy is known or not.
COVER_FACT = "COVER_FACT"
COVER_COLUMNS = ("cover_id", "policy_id", "cover_code", "sum_insured")
COVER_FACT_LOAD = FactLoad(
    source=COVER_TABLE,
    key="cover_id",
    mapping={c: c for c in COVER_COLUMNS},
    update_cols=COVER_COLUMNS[1:],
    process="LOAD_FACT",
    table=COVER_FACT,
)


@dataclass
class PolicyTables:
    """The tables of one warehouse snapshot, read lazily from `base_dir`."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def policies_source(self, manual: bool = True, with_covers: bool = False) -> Source:
        children = ()
        if with_covers:
            children = (ChildSource(COVER_TABLE, self.policy_covers, "policy_id", "changed_at"),)
        return Source(
            POLICY_TABLE,
            self.policies,
            "policy_id",
            "changed_at",
            batch=POLICY_BATCH,
            children=children,
            unique_key=True,
            manual=manual,
        )

    def covers_source(self, manual: bool = True) -> Source:
        return Source(
            COVER_TABLE,
            self.policy_covers,
            "cover_id",
            "changed_at",
            batch=COVER_BATCH,
            unique_key=True,
            manual=manual,
        )

    def products_source(self) -> Source:
        return Source(PRODUCT_TABLE, self.products, "sku", "changed_at", batch=MISC_BATCH, unique_key=True, manual=False)

    def fx_source(self) -> Source:
        return Source(FX_TABLE, self.fx_rates, "rate_day", "changed_at", batch=MISC_BATCH, unique_key=True, manual=False)


def start_warehouse(wh: Warehouse, tables: PolicyTables) -> None:
    """Fill a new warehouse: the control history as it stands, and the fact and the queue
    where they lie. Later runs write what they change beside them."""
    wh.append_control(tables.hwm_control)
    StoredTable(wh, POLICY_FACT).register(table_path(tables.base_dir, "policy_fact"), ["policy_id"])
    StoredTable(wh, REFRESH_QUEUE).register(table_path(tables.base_dir, "refresh_queue"), QUEUE_KEY)


def warehouse_from(spark: SparkSession, base_dir: str, label: str) -> tuple[Warehouse, PolicyTables]:
    """A new warehouse in a folder of its own that starts from the given tables."""
    tables = PolicyTables(spark, base_dir)
    wh = Warehouse(spark, new_workspace(spark, label))
    start_warehouse(wh, tables)
    return wh, tables


def policy_fact(wh: Warehouse) -> DataFrame:
    """The policy fact as the completed runs left it."""
    return StoredTable(wh, POLICY_FACT).read()


def nightly_job(wh: Warehouse, tables: PolicyTables, process: str = NIGHTLY_PROCESS, **kw) -> IncrementalLoad:
    """The nightly policy load: POLICIES by update time and BATCH_POL requests into the fact."""
    return IncrementalLoad(
        wh,
        process,
        [tables.policies_source(manual=kw.pop("manual", True), with_covers=kw.pop("with_covers", False))],
        facts=[POLICY_FACT_LOAD],
        overlap=OVERLAP,
        user=LOADER_USER,
        **kw,
    )
