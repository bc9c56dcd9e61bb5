"""The whole batch refresh: raw tables to cleaned tables, enriched revenue,
audits, reconciliation, delivery checks and the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.operators.aggregates import with_scalars
from ordercraft.plans.cleaning import CleanTables, order_revenue_enriched
from ordercraft.plans.delivery import delivery_status, late_deliveries
from ordercraft.plans.quality import audit_cleaned
from ordercraft.plans.reconciliation import revenue_match_rate
from ordercraft.plans.warehouse import STAGING, Warehouse
from ordercraft.schema import RAW_TYPES
from ordercraft.session import new_run_folder
from ordercraft.sources.store import TableStore
from ordercraft.sources.tables import table_path

CLEAN_NAMES = ["customers", "orders", "products", "items", "payments", "reviews", "sellers"]


def input_state(spark: SparkSession, source: str) -> str:
    """A digest of the names, sizes and times of all files of the raw tables."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True) \
        .load([table_path(source, t) for t in RAW_TYPES]).select("path", "length", "modificationTime")
    seen = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{seen[0]}:{seen[1]}"


def refresh_all(spark: SparkSession, source: str, root: str, resume: bool = True) -> DataFrame:
    """Run every step into ``root`` and return the headline figures.

    Each step replaces its own table with one deterministic write and then
    notes the run that wrote it.  With ``resume`` a run that was stopped
    part-way over the same input files is continued: its finished steps are
    read back.  After a finished run, or over other input, all steps run anew.
    """
    store = TableStore(spark, root)
    c = CleanTables.load(spark, source)

    def noted(name: str) -> tuple | None:
        return tuple(store.read(f"run/{name}").first()) if store.exists(f"run/{name}") else None

    def note(name: str, *values: str) -> None:
        store.replace(f"run/{name}", spark.createDataFrame([values], [f"v{i}" for i in range(len(values))]))

    state, started = input_state(spark, source), noted("started")
    if resume and started and started[1] == state and noted("finished") != (started[0],):
        run = started[0]
    else:
        run = uuid.uuid4().hex
        note("started", run, state)

    def step(name: str, compute) -> DataFrame:
        if noted(f"steps/{name}") != (run,):
            store.replace(name, compute())
            note(f"steps/{name}", run)
        return store.read(name)

    clean = {n: step(f"clean/{n}", lambda n=n: getattr(c, n)) for n in CLEAN_NAMES}
    clean["revenue"] = step("clean/revenue", lambda: order_revenue_enriched(clean["items"], clean["payments"]))
    step("reports/audit", lambda: audit_cleaned(
        {k: clean[k] for k in ["customers", "orders", "products", "items", "revenue", "payments",
                               "reviews", "sellers"]}))
    match = step("reports/match_rate", lambda: revenue_match_rate(clean["items"], clean["payments"]))
    status = step("reports/delivery_status", lambda: delivery_status(clean["orders"]))
    late = step("reports/late_deliveries", lambda: late_deliveries(clean["orders"]))
    wh = Warehouse(spark, store.path("warehouse"))
    if noted("steps/warehouse") != (run,):
        wh.build({name: clean[name] for name in STAGING.values()})
        note("steps/warehouse", run)
    validation = wh.current().read("validation")
    note("finished", run)
    headline = match.select("matching_orders", "total_orders")
    for part in (status.select("delivered", "not_delivered"), late.select("late_deliveries"),
                 validation.select("staging_revenue", "warehouse_revenue", "order_count")):
        headline = with_scalars(headline, part)
    return headline


def refresh_all_job(spark: SparkSession, source: str) -> DataFrame:
    return refresh_all(spark, source, new_run_folder(spark, "refresh_all"))
