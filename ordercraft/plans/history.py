"""History of persons: which address each one ordered from, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.operators.sequence import previous_in_group, running_sums_in_group
from ordercraft.plans.cleaning import CleanTables
from ordercraft.session import new_run_folder
from ordercraft.sources.store import TableStore

ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def customer_addresses(customers: DataFrame) -> DataFrame:
    """One cleaned row per ``customer_id``: the smallest by person, then
    address, nulls last."""
    columns = ["customer_unique_id", *ADDRESS]
    ordered = F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    return customers.groupBy("customer_id").agg(F.min(ordered).alias("row")) \
        .select("customer_id", *[f"row.{c}" for c in columns])


def person_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person and period in which all orders came from one address.

    ``orders`` and ``customers`` are cleaned tables.  A person's orders are
    taken by purchase time, then order id; each change of address, a return to
    an earlier one included, starts a new period.  ``valid_to`` is the start of
    the next period.  Orders without a purchase time or a known customer do
    not count.

    Orders are compared within slices of a person's days, so a person with a
    large share of all orders spreads over tasks.
    """
    address = F.struct(*ADDRESS).alias("address")
    placed = orders.where("order_purchase_timestamp IS NOT NULL") \
        .select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at")) \
        .join(customer_addresses(customers), "customer_id").select("customer_unique_id", "at", "order_id", address)
    ordered = previous_in_group(placed, "customer_unique_id", "at", "order_id", also=["address"])
    moved = F.col("prev_order_id").isNull() | ~F.col("address").eqNullSafe(F.col("prev_address"))
    numbered = running_sums_in_group(ordered, "customer_unique_id", "at", "order_id", {"period": moved.cast("long")})
    periods = numbered.groupBy("customer_unique_id", "period") \
        .agg(F.min("address").alias("address"), F.min("at").alias("valid_from"), F.count("*").alias("orders"))
    following = periods.select("customer_unique_id", (F.col("period") - 1).alias("period"),
                               F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["customer_unique_id", "period"], "left") \
        .select("customer_unique_id", "period", "address.*", "valid_from", "valid_to", "orders")


def person_address_history_job(spark: SparkSession, source: str) -> DataFrame:
    """Write the history dimension and return it."""
    c = CleanTables.load(spark, source)
    return TableStore(spark, new_run_folder(spark, "person_address_history")) \
        .replace("dim_person_addresses", person_address_history(c.orders, c.customers))
