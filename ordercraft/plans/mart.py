"""A wide table with one row per order, for reports that would otherwise
repeat the same joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.money import money_sum
from ordercraft.plans.cleaning import CleanTables
from ordercraft.session import new_run_folder
from ordercraft.sources.store import TableStore


def _listed(column: str) -> Column:
    """The distinct values of a group, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.collect_set(column)), ",")


def order_mart(c: CleanTables) -> DataFrame:
    """Each order with its buyer, delay, lines, categories, payments and reviews.

    Every side is reduced to one row per order before it is joined, so several
    payments or reviews never multiply an order's lines.  Where nothing
    matches, counts and totals are 0, lists are empty and the score is null.
    """
    buyers = c.customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"),
                                                    F.min("customer_state").alias("customer_state"))
    lines = c.items.groupBy("order_id").agg(
        F.count("*").alias("items"), F.count_distinct("seller_id").alias("sellers"),
        money_sum("total_price", zero_if_empty=True).alias("items_total"))
    names = c.products.select("product_id", "product_category_name").distinct()
    categories = c.items.select("order_id", "product_id").distinct().join(names, "product_id") \
        .groupBy("order_id").agg(_listed("product_category_name").alias("categories"))
    payments = c.payments.groupBy("order_id").agg(
        money_sum("payment_value", zero_if_empty=True).alias("payments_total"),
        _listed("payment_type").alias("payment_types"))
    reviews = c.reviews.select("review_id", "order_id", "review_score").distinct().groupBy("order_id") \
        .agg(F.count("*").alias("reviews"), F.avg("review_score").alias("mean_score"))
    wide = c.orders.join(buyers, "customer_id", "left")
    for side in (lines, categories, payments, reviews):
        wide = wide.join(side, "order_id", "left")

    def filled(name: str, empty: object) -> Column:
        return F.coalesce(name, F.lit(empty).cast(wide.schema[name].dataType)).alias(name)

    return wide.select("order_id", "customer_unique_id", "customer_state", "order_status", "order_purchase_timestamp",
                       "delivery_delay_days", filled("items", 0), filled("sellers", 0), filled("items_total", 0),
                       filled("categories", ""), filled("payments_total", 0), filled("payment_types", ""),
                       filled("reviews", 0), "mean_score")


def order_mart_job(spark: SparkSession, source: str) -> DataFrame:
    """Store the order table, replacing an earlier one of the same run folder."""
    store = TableStore(spark, new_run_folder(spark, "order_mart"))
    return store.replace("order_mart", order_mart(CleanTables.load(spark, source)))
