"""DuckDB reference SQL for the cleaners (raw tables are views by name)."""

from ordercraft.plans.common_sql import (CLEAN_CUSTOMERS, CLEAN_ITEMS, CLEAN_ORDERS, CLEAN_PAYMENTS, CLEAN_PRODUCTS,
                                         CLEAN_REVIEWS, CLEAN_SELLERS, with_ctes)

CLEAN_CUSTOMERS_SQL = with_ctes(CLEAN_CUSTOMERS) + "SELECT * FROM clean_customers"
CLEAN_PRODUCTS_SQL = with_ctes(CLEAN_PRODUCTS) + "SELECT * FROM clean_products"
CLEAN_ORDERS_SQL = with_ctes(CLEAN_ORDERS) + "SELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS_SQL = with_ctes(CLEAN_ITEMS) + "SELECT * FROM clean_items"
CLEAN_PAYMENTS_SQL = with_ctes(CLEAN_PAYMENTS) + "SELECT * FROM clean_payments"
CLEAN_REVIEWS_SQL = with_ctes(CLEAN_REVIEWS) + "SELECT * FROM clean_reviews"
CLEAN_SELLERS_SQL = with_ctes(CLEAN_SELLERS) + "SELECT * FROM clean_sellers"
CLEAN_GEOLOCATION_SQL = "SELECT DISTINCT * FROM geolocation"

ORDER_REVENUE_ENRICHED_SQL = with_ctes(CLEAN_ITEMS, CLEAN_PAYMENTS, """rev AS (
  SELECT order_id, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS order_revenue
  FROM clean_items WHERE order_id IS NOT NULL GROUP BY order_id)""") + """
SELECT r.order_id, r.order_revenue, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value
FROM rev r LEFT JOIN clean_payments p ON p.order_id = r.order_id"""

TRANSLATE_CATEGORIES_SQL = with_ctes(CLEAN_PRODUCTS) + """
SELECT p.*, t.product_category_name_english
FROM clean_products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name"""

# A merge of later batches keyed by order id ends with one cleaned row per order.
UPSERT_CLEAN_ORDERS_SQL = with_ctes(CLEAN_ORDERS) + """
SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS r FROM clean_orders) WHERE r = 1"""

EXPORT_CLEAN_CSV_SQL = with_ctes(CLEAN_CUSTOMERS, CLEAN_ORDERS, CLEAN_PRODUCTS, CLEAN_ITEMS, CLEAN_PAYMENTS,
                                 CLEAN_REVIEWS, CLEAN_SELLERS) + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {cte}"
    for name, cte in [("customers", "clean_customers"), ("orders", "clean_orders"), ("products", "clean_products"),
                      ("order_items", "clean_items"), ("payments", "clean_payments"), ("reviews", "clean_reviews"),
                      ("sellers", "clean_sellers")])
