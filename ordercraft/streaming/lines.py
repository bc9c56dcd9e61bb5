"""Streams of order lines and payments: daily revenue, fact appends and
payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.money import MONEY_TOTAL, line_total
from ordercraft.functions.text import normalize_lower
from ordercraft.functions.time import date_key, parse_timestamp
from ordercraft.streaming.common import BYTES_PER_BATCH, append_results, file_stream


def daily_revenue(spark: SparkSession, landing: str, schema, clean_orders: DataFrame, sink: str,
                  checkpoint: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Running revenue per purchase day from a stream of raw lines.

    A line that arrived before is dropped, and none is lost for arriving late.
    Each batch adds one row per (day, order), which makes the distinct-order
    count exact; the final per-day result rolls those rows up.
    """
    purchases = clean_orders.where(F.col("order_purchase_timestamp").isNotNull()) \
        .select("order_id", F.col("order_purchase_timestamp").cast("date").alias("day")).distinct()
    lines = file_stream(spark, landing, schema, bytes_per_batch)

    def per_order(new: DataFrame) -> DataFrame:
        return new.join(purchases, "order_id").groupBy("day", "order_id") \
            .agg(F.count(F.lit(1)).alias("items"), F.coalesce(F.sum(line_total()), F.lit(0)).alias("revenue"))

    added = append_results(lines, per_order, ["order_id", "price", "freight_value"], sink, checkpoint)
    final = added.groupBy("day", "order_id").agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    return final.groupBy("day").agg(F.count(F.lit(1)).cast("long").alias("orders"),
                                    F.sum("items").cast("long").alias("items"),
                                    F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))


def clean_line_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("shipping_limit_date", parse_timestamp("shipping_limit_date")) \
        .withColumn("total_price", line_total())


def fact_orders_append(spark: SparkSession, landing: str, schema, stored_orders: DataFrame,
                       dim_customers: DataFrame, dim_products: DataFrame, sink: str, checkpoint: str,
                       bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Append fact rows for new lines, joined to the stored orders and the
    stored dimensions (inner joins, keys from the stored dimensions).  Cleaned
    lines that arrive again are dropped first."""
    o = stored_orders.select("order_id", "customer_id", "order_purchase_timestamp")

    def facts(new: DataFrame) -> DataFrame:
        return (new.join(o, "order_id")
                .join(dim_customers.select("customer_id", "customer_key"), "customer_id")
                .join(dim_products.select("product_id", "product_key"), "product_id")
                .select("order_id", "customer_key", "product_key",
                        date_key("order_purchase_timestamp").alias("date_key"),
                        "price", "freight_value", line_total().alias("total_revenue")))

    lines = clean_line_rows(file_stream(spark, landing, schema, bytes_per_batch))
    return append_results(lines, facts, ["order_id", "product_id", "price", "freight_value"], sink, checkpoint)


def payment_reconciliation(spark: SparkSession, lines_landing: str, lines_schema, payments_landing: str,
                           payments_schema, sink: str, checkpoint: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Reconcile two streams per order once both sides have been seen.

    Both streams share their batches, in which each side drops its own repeated
    rows and is summed per order.  The result has one row per order seen on
    both sides, with both totals, the difference and a flag.
    """
    lines = clean_line_rows(file_stream(spark, lines_landing, lines_schema, bytes_per_batch)).withColumn("is_line", F.lit(True))
    pays = file_stream(spark, payments_landing, payments_schema, bytes_per_batch) \
        .withColumns({"payment_type": normalize_lower("payment_type"), "is_line": F.lit(False)})

    def per_order(new: DataFrame) -> DataFrame:
        items = F.when(F.col("is_line"), F.coalesce("total_price", F.lit(0))).cast(MONEY_TOTAL)
        return new.groupBy("order_id").agg(
            F.sum(items).alias("items"), F.sum(F.col("payment_value").cast(MONEY_TOTAL)).alias("paid"),
            F.count(items).alias("line_rows"), F.count("payment_value").alias("payment_rows"))

    both_sides = lines.unionByName(pays, allowMissingColumns=True)
    used = ["order_id", "is_line", "total_price", "payment_value"]
    final = append_results(both_sides, per_order, used, sink, checkpoint).groupBy("order_id").agg(
        F.sum("items").cast(MONEY_TOTAL).alias("items_total"), F.sum("paid").cast(MONEY_TOTAL).alias("payment_total"),
        F.sum("line_rows").alias("line_rows"), F.sum("payment_rows").alias("payment_rows"))
    both = final.where((F.col("line_rows") > 0) & (F.col("payment_rows") > 0))
    return both.select("order_id", "items_total", "payment_total",
                       F.abs(F.col("payment_total") - F.col("items_total")).cast(MONEY_TOTAL).alias("difference"),
                       (F.col("payment_total") != F.col("items_total")).alias("mismatch"))
