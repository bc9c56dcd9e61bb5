"""Cleaning and enrichment of the raw marketplace tables.

Every cleaner transforms first and removes identical rows last, so rows that
become equal through cleaning collapse.  Input columns keep their order and
derived columns are appended; columns a cleaner does not know pass through.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.money import line_total
from ordercraft.functions.text import normalize_lower, normalize_upper
from ordercraft.functions.time import floor_days, parse_timestamp
from ordercraft.operators.aggregates import fill_with_medians, sum_by_key
from ordercraft.schema import ORDER_TIME_COLUMNS, PRODUCT_MEASURES
from ordercraft.session import new_run_folder
from ordercraft.sources.store import TableStore
from ordercraft.sources.tables import RawTables


def clean_customers(raw: DataFrame) -> DataFrame:
    """City lower-cased, state upper-cased, both stripped of outer white space."""
    return raw.withColumns({
        "customer_city": normalize_lower("customer_city"),
        "customer_state": normalize_upper("customer_state"),
    }).dropDuplicates()


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Seller city lower-cased and state upper-cased, both stripped."""
    return raw.withColumns({
        "seller_city": normalize_lower("seller_city"),
        "seller_state": normalize_upper("seller_state"),
    }).dropDuplicates()


def clean_products(raw: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Missing category becomes 'unknown'; missing measurements (null or NaN)
    take the column's exact median over the raw rows, repeats included."""
    measures = [c for c in (measures or PRODUCT_MEASURES) if c in raw.columns]
    filled = raw.fillna({"product_category_name": "unknown"})
    return fill_with_medians(filled, measures).dropDuplicates()


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse the five time columns and add the floored ``delivery_delay_days``
    (delivered minus estimated; negative is early, null if either is null)."""
    parsed = raw.withColumns({c: parse_timestamp(c) for c in ORDER_TIME_COLUMNS if c in raw.columns})
    return parsed.withColumn(
        "delivery_delay_days",
        floor_days("order_delivered_customer_date", "order_estimated_delivery_date"),
    ).dropDuplicates()


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Parse the shipping limit and add ``total_price = price + freight_value``."""
    return raw.withColumns({
        "shipping_limit_date": parse_timestamp("shipping_limit_date"),
    }).withColumn("total_price", line_total()).dropDuplicates()


def clean_payments(raw: DataFrame) -> DataFrame:
    """Payment type lower-cased and stripped of outer white space."""
    return raw.withColumn("payment_type", normalize_lower("payment_type")).dropDuplicates()


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Placeholders for missing title and message; both times parsed."""
    filled = raw.fillna({"review_comment_title": "no_title", "review_comment_message": "no_comment"})
    return filled.withColumns({
        "review_creation_date": parse_timestamp("review_creation_date"),
        "review_answer_timestamp": parse_timestamp("review_answer_timestamp"),
    }).dropDuplicates()


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """Remove exactly repeated geolocation rows; values are unchanged."""
    return raw.dropDuplicates()


def order_revenue_enriched(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue per order (sum of line totals) joined to each of its payments.

    One row per payment of an order with lines; an unpaid order gets one row
    with null payment columns; orders without lines are absent.  The revenue
    is aggregated before the join, so the join is one-to-many.
    """
    revenue = sum_by_key(items, "order_id", "total_price", "order_revenue")
    return revenue.join(payments, "order_id", "left")


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Append the English category name (exact match; null when absent).

    The translation table has one row per category, so it is small next to
    the products; Spark broadcasts it when its measured size allows.
    """
    return products.join(translation.select("product_category_name", "product_category_name_english"),
                         "product_category_name", "left").select(*products.columns,
                                                                 "product_category_name_english")


def person_of_customer(customers: DataFrame) -> DataFrame:
    """``customer_id`` -> its person (smallest ``customer_unique_id``)."""
    return customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))


def state_of_customer(clean_cust: DataFrame) -> DataFrame:
    """``customer_id`` -> smallest cleaned state."""
    return clean_cust.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))


class CleanTables:
    """The cleaned layer computed lazily from raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def load(cls, spark: SparkSession, source: str) -> "CleanTables":
        return cls(RawTables(spark, source))

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.raw.customers)

    @cached_property
    def orders(self) -> DataFrame:
        return clean_orders(self.raw.shop_orders)

    @cached_property
    def products(self) -> DataFrame:
        return clean_products(self.raw.products)

    @cached_property
    def items(self) -> DataFrame:
        return clean_order_items(self.raw.order_items)

    @cached_property
    def payments(self) -> DataFrame:
        return clean_payments(self.raw.payments)

    @cached_property
    def reviews(self) -> DataFrame:
        return clean_reviews(self.raw.reviews)

    @cached_property
    def sellers(self) -> DataFrame:
        return clean_sellers(self.raw.sellers)

    @cached_property
    def geolocation(self) -> DataFrame:
        return clean_geolocation(self.raw.geolocation)

    @cached_property
    def revenue(self) -> DataFrame:
        return order_revenue_enriched(self.items, self.payments)

    @cached_property
    def persons(self) -> DataFrame:
        return person_of_customer(self.raw.customers)

    @cached_property
    def customer_states(self) -> DataFrame:
        return state_of_customer(self.customers)

    def lines(self) -> DataFrame:
        """Distinct raw order lines (the unit most revenue reports count)."""
        return self.raw.order_items.dropDuplicates()


# Cleaned table name -> attribute of CleanTables, in the order jobs write them.
CLEANED_TABLES = {
    "customers": "customers", "orders": "orders", "products": "products", "items": "items",
    "payments": "payments", "reviews": "reviews", "sellers": "sellers",
}


def _write_one(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    store = TableStore(spark, new_run_folder(spark, job))
    return store.replace(job, df)


def clean_customers_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_one(spark, "clean_customers", CleanTables.load(spark, source).customers)


def clean_products_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_one(spark, "clean_products", CleanTables.load(spark, source).products)


def clean_orders_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_one(spark, "clean_orders", CleanTables.load(spark, source).orders)


def clean_order_items_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_one(spark, "clean_order_items", CleanTables.load(spark, source).items)


def clean_payments_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_one(spark, "clean_payments", CleanTables.load(spark, source).payments)


def clean_reviews_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_one(spark, "clean_reviews", CleanTables.load(spark, source).reviews)


def clean_sellers_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_one(spark, "clean_sellers", CleanTables.load(spark, source).sellers)


def clean_geolocation_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_one(spark, "clean_geolocation", CleanTables.load(spark, source).geolocation)


def order_revenue_enriched_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_one(spark, "order_revenue_enriched", CleanTables.load(spark, source).revenue)


def translate_categories_job(spark: SparkSession, source: str) -> DataFrame:
    c = CleanTables.load(spark, source)
    return translate_categories(c.products, c.raw.category_translation)
