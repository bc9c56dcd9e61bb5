"""Staging tables that keep everything about an order in one place.

Orders, lines, payments and reviews are all joined by order.  Staged in buckets
of ``order_id`` they are shuffled once, when they are written, and not again by
each report.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from ordercraft.plans.cleaning import CleanTables
from ordercraft.plans.reconciliation import revenue_comparison
from ordercraft.session import new_run_folder
from ordercraft.sources.bucketed import BucketedTables

# Staged table -> cleaned table it holds.
BY_ORDER = {"stg_orders": "orders", "stg_order_items": "items", "stg_payments": "payments", "stg_reviews": "reviews"}


def stage_by_order(cleaned: CleanTables, tables: BucketedTables) -> SimpleNamespace:
    """Store the four tables; returns them under their cleaned names, ready for
    any report that takes cleaned tables."""
    return SimpleNamespace(**{name: tables.replace(staged, getattr(cleaned, name), "order_id")
                              for staged, name in BY_ORDER.items()})


def revenue_comparison_bucketed_job(spark: SparkSession, source: str) -> DataFrame:
    """Line and payment totals of each order, from tables staged by order."""
    location = new_run_folder(spark, "order_staging")
    database = location.rsplit("/", 1)[-1].replace("-", "_")
    staged = stage_by_order(CleanTables.load(spark, source), BucketedTables(spark, database, location))
    return revenue_comparison(staged.items, staged.payments)
