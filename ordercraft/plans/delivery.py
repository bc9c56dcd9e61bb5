"""Delivery checks over cleaned orders: status, lateness, durations and
lifecycle order."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.functions.money import percent
from ordercraft.functions.time import floor_days, hours_between, month_text, parse_timestamp
from ordercraft.plans.cleaning import CleanTables, clean_orders
from ordercraft.schema import LIFECYCLE_COLUMNS
from ordercraft.sources.tables import read_table

DELIVERED = "order_delivered_customer_date"
PURCHASED = "order_purchase_timestamp"


def delivery_status(orders: DataFrame) -> DataFrame:
    """Orders, delivered (a parsed delivery time) and not delivered."""
    return orders.agg(F.count(F.lit(1)).cast("long").alias("total_orders"),
                      F.count(DELIVERED).cast("long").alias("delivered")) \
        .withColumn("not_delivered", F.col("total_orders") - F.col("delivered"))


def late_deliveries(orders: DataFrame) -> DataFrame:
    """Orders delivered a full day or more after the estimate (floored delay > 0)."""
    return orders.agg(F.count_if(F.col("delivery_delay_days") > 0).cast("long").alias("late_deliveries"))


def delivery_days(orders: DataFrame) -> DataFrame:
    """Adds ``delivery_days``: floored days from purchase to delivery."""
    return orders.withColumn("delivery_days", floor_days(DELIVERED, PURCHASED))


def delivery_time_stats(orders: DataFrame) -> DataFrame:
    d = delivery_days(orders).where(F.col("delivery_days").isNotNull())
    return d.agg(F.count(F.lit(1)).cast("long").alias("orders"),
                 F.avg("delivery_days").alias("mean_days"),
                 F.min("delivery_days").alias("min_days"),
                 F.max("delivery_days").alias("max_days"))


def on_time_performance(orders: DataFrame) -> DataFrame:
    late = F.col("delivery_delay_days") > 0
    base = orders.agg(F.count(F.lit(1)).cast("long").alias("total_orders"),
                      F.count(DELIVERED).cast("long").alias("delivered"),
                      F.count_if(late).cast("long").alias("late"),
                      F.avg(F.when(late, F.col("delivery_delay_days"))).alias("mean_days_late"))
    return base.select(
        "total_orders", "delivered", (F.col("delivered") - F.col("late")).alias("on_time"), "late",
        percent("delivered", "total_orders").alias("delivered_percentage"),
        percent(F.col("delivered") - F.col("late"), "delivered").alias("on_time_percentage"),
        percent("late", "delivered").alias("late_percentage"),
        "mean_days_late")


def check_date_order(orders: DataFrame, ordered: list[str] | None = None) -> DataFrame:
    """Violations for every earlier/later pair of lifecycle times.

    All pairs are counted in one aggregation, so a null in between hides
    nothing and the table is scanned once.
    """
    ordered = ordered or LIFECYCLE_COLUMNS
    pairs = list(combinations(ordered, 2))
    wide = orders.agg(*[F.count_if(F.col(b) < F.col(a)).cast("long").alias(f"p{i}")
                        for i, (a, b) in enumerate(pairs)])
    stack = ", ".join(f"'{a}', '{b}', p{i}" for i, (a, b) in enumerate(pairs))
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (earlier_column, later_column, violations)")


def orders_with_state(orders: DataFrame, customer_states: DataFrame) -> DataFrame:
    return orders.join(customer_states, "customer_id", "left")


def delivery_performance_by_state(orders: DataFrame, customer_states: DataFrame) -> DataFrame:
    d = delivery_days(orders_with_state(orders, customer_states))
    per = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count(DELIVERED).cast("long").alias("delivered"),
        F.count_if(F.col("delivery_delay_days") > 0).cast("long").alias("late"),
        F.avg("delivery_days").alias("mean_delivery_days"))
    return per.select("customer_state", "orders", "delivered", "late",
                      percent("late", "delivered").alias("late_percentage"), "mean_delivery_days")


def approx_delivery_day_quantiles(orders: DataFrame, customer_states: DataFrame,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of delivery days per state from quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot state never gathers its values in one place.
    """
    d = delivery_days(orders_with_state(orders, customer_states)).where(F.col("delivery_days").isNotNull())
    per = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return per.select("customer_state", "orders", *[F.col("q")[i].cast("long").alias(n)
                                                    for i, n in enumerate(["p50", "p90", "p99"])])


def fulfillment_stage_times(orders: DataFrame) -> DataFrame:
    """Mean hours of approval, carrier hand-off and transit per purchase month."""
    stages = {
        "approval": hours_between("order_approved_at", PURCHASED),
        "handoff": hours_between("order_delivered_carrier_date", "order_approved_at"),
        "transit": hours_between(DELIVERED, "order_delivered_carrier_date"),
    }
    d = orders.where(F.col(PURCHASED).isNotNull()).withColumn("month", month_text(PURCHASED)) \
        .withColumns({f"__{k}": v for k, v in stages.items()})
    aggs = [F.count(F.lit(1)).cast("long").alias("orders")]
    for k in stages:
        aggs += [F.count(f"__{k}").cast("long").alias(f"{k}_n"), F.avg(f"__{k}").alias(f"{k}_hours")]
    return d.groupBy("month").agg(*aggs)


def shipping_limit_compliance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: lines checked and lines handed to the carrier after their limit."""
    carrier = orders.where(F.col("order_delivered_carrier_date").isNotNull()) \
        .select("order_id", "order_delivered_carrier_date")
    lines = items.where(F.col("shipping_limit_date").isNotNull()).select("order_id", "seller_id",
                                                                          "shipping_limit_date")
    j = lines.join(carrier, "order_id")
    per = j.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("long").alias("checked_lines"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).cast("long")
        .alias("late_handoffs"))
    return per.withColumn("late_share", F.col("late_handoffs") / F.col("checked_lines"))


def category_delivery_lateness(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: orders containing it, how many were delivered,
    how many arrived a full day or more late, the late share of delivered
    orders and the mean days late.  An order with lines in several categories
    counts once in each.

    Orders and lines are reduced to distinct (order, category) pairs before
    the join, and the per-category aggregation runs partially before its
    shuffle, so a category holding a large share of orders stays spread.
    """
    cats = products.select("product_id", F.col("product_category_name").alias("category")).distinct()
    order_cats = order_items.select("order_id", "product_id").distinct().join(cats, "product_id") \
        .select("order_id", "category").distinct()
    o = orders.select("order_id", DELIVERED, "delivery_delay_days").distinct()
    late = F.col("delivery_delay_days") > 0
    per = order_cats.join(o, "order_id").groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count(DELIVERED).cast("long").alias("delivered"),
        F.count_if(late).cast("long").alias("late"),
        F.avg(F.when(late, F.col("delivery_delay_days"))).alias("mean_days_late"))
    return per.select("category", "orders", "delivered", "late",
                      percent("late", "delivered").alias("late_percentage"), "mean_days_late")


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Orders waiting for the carrier, in transit and overdue at the end of
    each day from the first to the last purchase.

    Orders whose status says they are closed but that have no delivery time
    are left out.  Each order adds one where it enters a state and takes one
    away where it leaves; running sums over the days give the counts, so the
    work does not grow with the time orders stay open.
    """
    def day(column: str) -> Column:
        return F.coalesce(F.col(column).cast("date"), F.lit("9999-12-31").cast("date"))

    bought, delivered = day("order_purchase_timestamp"), day("order_delivered_customer_date")
    carried, due = day("order_delivered_carrier_date"), F.col("order_estimated_delivery_date")
    after_midnight = F.coalesce((due > due.cast("date").cast("timestamp_ntz")).cast("int"), F.lit(0))
    overdue = F.date_add(day("order_estimated_delivery_date"), after_midnight)
    states = {"awaiting_carrier": (bought, F.least(delivered, carried)),
              "in_transit": (F.greatest(bought, carried), delivered), "overdue": (F.greatest(bought, overdue), delivered)}
    unknown_end = F.col("order_delivered_customer_date").isNull() \
        & F.coalesce(F.col("order_status").isin("delivered", "canceled", "unavailable"), F.lit(False))
    kept = orders.where(F.col("order_purchase_timestamp").isNotNull() & ~unknown_end)

    def change(at: Column, state: str, by: Column) -> Column:
        return F.struct(at.alias("day"), *[(by if s == state else F.lit(0)).alias(s) for s in states])

    changes = [change(at, state, F.when(start < end, sign).otherwise(0))
               for state, (start, end) in states.items() for at, sign in ((start, 1), (end, -1))]
    per_day = kept.select(F.inline(F.array(*changes))).groupBy("day").agg(*[F.sum(s).alias(s) for s in states])
    calendar = kept.agg(F.min(bought).alias("first"), F.max(bought).alias("last")) \
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day, however many orders there are.
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(s).over(until), F.lit(0)).cast("long").alias(s) for s in states])


def _order_times(spark: SparkSession, source: str, *more: str) -> DataFrame:
    """Cleaned orders with only the times a report needs.  Rows that share an
    ``order_id`` are copies, so repeats still fall together."""
    return clean_orders(read_table(spark, source, "shop_orders").select(
        "order_id", "order_delivered_customer_date", "order_estimated_delivery_date", *more))


def delivery_status_job(spark: SparkSession, source: str) -> DataFrame:
    return delivery_status(_order_times(spark, source))


def late_deliveries_job(spark: SparkSession, source: str) -> DataFrame:
    return late_deliveries(_order_times(spark, source))


def delivery_time_stats_job(spark: SparkSession, source: str) -> DataFrame:
    return delivery_time_stats(_order_times(spark, source, "order_purchase_timestamp"))


def on_time_performance_job(spark: SparkSession, source: str) -> DataFrame:
    return on_time_performance(_order_times(spark, source))


def check_date_order_job(spark: SparkSession, source: str) -> DataFrame:
    return check_date_order(_order_times(spark, source, "order_purchase_timestamp", "order_approved_at",
                                         "order_delivered_carrier_date"))


def delivery_performance_by_state_job(spark: SparkSession, source: str) -> DataFrame:
    c = CleanTables.load(spark, source)
    return delivery_performance_by_state(c.orders, c.customer_states)


def approx_delivery_day_quantiles_job(spark: SparkSession, source: str) -> DataFrame:
    c = CleanTables.load(spark, source)
    return approx_delivery_day_quantiles(c.orders, c.customer_states)


def fulfillment_stage_times_job(spark: SparkSession, source: str) -> DataFrame:
    return fulfillment_stage_times(CleanTables.load(spark, source).orders)


def shipping_limit_compliance_job(spark: SparkSession, source: str) -> DataFrame:
    c = CleanTables.load(spark, source)
    lines = c.lines().withColumn("shipping_limit_date", parse_timestamp("shipping_limit_date"))
    return shipping_limit_compliance(lines, c.orders)


def open_orders_by_day_job(spark: SparkSession, source: str) -> DataFrame:
    return open_orders_by_day(CleanTables.load(spark, source).orders)


def category_delivery_lateness_job(spark: SparkSession, source: str) -> DataFrame:
    c = CleanTables.load(spark, source)
    return category_delivery_lateness(c.orders, c.raw.order_items, c.products)
