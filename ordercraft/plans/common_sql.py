"""Shared pieces of the DuckDB reference SQL that tests compare jobs with.

The reference SQL states each result independently of the Spark code: the
raw tables are views under their own names, and these common table
expressions define the cleaned layer the same way the cleaners do.
"""

from __future__ import annotations

from ordercraft.functions.text import duckdb_whitespace_literal

WS = duckdb_whitespace_literal()


def ts(x: str) -> str:
    """Text to TIMESTAMP for 'YYYY-MM-DD[ HH:MM:SS]' real calendar times, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')"
            f" THEN try_cast({x} AS TIMESTAMP) END)")


def days(end: str, start: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


def hours(end: str, start: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600000000.0)"


def lower_strip(x: str) -> str:
    return f"trim(lower({x}), {WS})"


def upper_strip(x: str) -> str:
    return f"trim(upper({x}), {WS})"


def pct(part: str, whole: str) -> str:
    """100 * part / whole rounded half up to two places, NULL on zero."""
    return (f"(CASE WHEN ({whole}) > 0 THEN CAST(((({part}) * 20000 + ({whole})) // (2 * ({whole}))) AS DOUBLE) / 100"
            f" END)")


def money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(28,2))"


MEASURES = ["product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
            "product_length_cm", "product_height_cm", "product_width_cm"]


def _nan(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


CLEAN_ORDERS = f"""clean_orders AS (
  SELECT DISTINCT order_id, customer_id, order_status,
    {ts('order_purchase_timestamp')} AS order_purchase_timestamp,
    {ts('order_approved_at')} AS order_approved_at,
    {ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {ts('order_delivered_customer_date')} AS order_delivered_customer_date,
    {ts('order_estimated_delivery_date')} AS order_estimated_delivery_date,
    {days(ts('order_delivered_customer_date'), ts('order_estimated_delivery_date'))} AS delivery_delay_days
  FROM shop_orders)"""

CLEAN_ITEMS = f"""clean_items AS (
  SELECT DISTINCT order_id, order_item_id, product_id, seller_id,
    {ts('shipping_limit_date')} AS shipping_limit_date, price, freight_value,
    price + freight_value AS total_price
  FROM order_items)"""

CLEAN_PAYMENTS = f"""clean_payments AS (
  SELECT DISTINCT order_id, payment_sequential, {lower_strip('payment_type')} AS payment_type,
    payment_installments, payment_value
  FROM payments)"""

CLEAN_CUSTOMERS = f"""clean_customers AS (
  SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix,
    {lower_strip('customer_city')} AS customer_city, {upper_strip('customer_state')} AS customer_state
  FROM customers)"""

CLEAN_SELLERS = f"""clean_sellers AS (
  SELECT DISTINCT seller_id, seller_zip_code_prefix,
    {lower_strip('seller_city')} AS seller_city, {upper_strip('seller_state')} AS seller_state
  FROM sellers)"""

CLEAN_REVIEWS = f"""clean_reviews AS (
  SELECT DISTINCT review_id, order_id, review_score,
    coalesce(review_comment_title, 'no_title') AS review_comment_title,
    coalesce(review_comment_message, 'no_comment') AS review_comment_message,
    {ts('review_creation_date')} AS review_creation_date,
    {ts('review_answer_timestamp')} AS review_answer_timestamp
  FROM reviews)"""

_MED = ", ".join(f"median({_nan(c)}) AS m_{c}" for c in MEASURES)
_FILL = ",\n    ".join(f"CAST(coalesce({_nan(c)}, m_{c}) AS DOUBLE) AS {c}" for c in MEASURES)
CLEAN_PRODUCTS = f"""product_medians AS (SELECT {_MED} FROM products),
clean_products AS (
  SELECT DISTINCT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
    {_FILL}
  FROM products, product_medians)"""

LINES = "lines AS (SELECT DISTINCT * FROM order_items)"

PERSONS = "persons AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM customers GROUP BY customer_id)"

CUSTOMER_STATES = ("customer_states AS (SELECT customer_id, min(customer_state) AS customer_state "
                   "FROM clean_customers GROUP BY customer_id)")

PURCHASES = ("purchases AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM clean_orders "
             "WHERE order_purchase_timestamp IS NOT NULL)")

PERSON_ORDERS = ("person_orders AS (SELECT p.customer_unique_id, o.order_id, max(o.order_purchase_timestamp) "
                 "AS order_purchase_timestamp FROM clean_orders o JOIN persons p USING (customer_id) "
                 "WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)")


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
