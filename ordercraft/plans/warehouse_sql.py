"""DuckDB reference SQL for the warehouse tables that do not carry surrogate
keys (key assignment is open, so dimension keys are checked by properties)."""

from ordercraft.plans.common_sql import (CLEAN_CUSTOMERS, CLEAN_ITEMS, CLEAN_ORDERS, CLEAN_PAYMENTS, CLEAN_PRODUCTS,
                                         CLEAN_REVIEWS, CLEAN_SELLERS, money, with_ctes)

_ALL = with_ctes(CLEAN_CUSTOMERS, CLEAN_ORDERS, CLEAN_PRODUCTS, CLEAN_ITEMS, CLEAN_PAYMENTS, CLEAN_REVIEWS,
                 CLEAN_SELLERS)

STAGE_TABLES_SQL = _ALL + "\nUNION ALL\n".join(
    f"SELECT '{stg}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {cte}"
    for stg, cte in [("stg_customers", "clean_customers"), ("stg_orders", "clean_orders"),
                     ("stg_products", "clean_products"), ("stg_order_items", "clean_items"),
                     ("stg_payments", "clean_payments"), ("stg_reviews", "clean_reviews"),
                     ("stg_sellers", "clean_sellers")])

DIM_DATE_SQL = with_ctes(CLEAN_ORDERS) + """
SELECT DISTINCT strftime(CAST(order_purchase_timestamp AS DATE), '%Y%m%d') AS date_key,
  CAST(order_purchase_timestamp AS DATE) AS full_date, strftime(CAST(order_purchase_timestamp AS DATE), '%Y') AS year,
  strftime(CAST(order_purchase_timestamp AS DATE), '%m') AS month,
  strftime(CAST(order_purchase_timestamp AS DATE), '%d') AS day
FROM clean_orders"""

FACT_NATURAL = """fact AS (
  SELECT i.order_id, i.price + i.freight_value AS total_revenue
  FROM clean_items i JOIN clean_orders o ON o.order_id = i.order_id
    JOIN clean_customers c ON c.customer_id = o.customer_id
    JOIN clean_products p ON p.product_id = i.product_id)"""

VALIDATE_WAREHOUSE_SQL = with_ctes(CLEAN_CUSTOMERS, CLEAN_ORDERS, CLEAN_PRODUCTS, CLEAN_ITEMS, FACT_NATURAL) + f"""
SELECT (SELECT {money('sum(price + freight_value)')} FROM clean_items) AS staging_revenue,
  {money('sum(total_revenue)')} AS warehouse_revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM fact"""

BUILD_WAREHOUSE_SQL = VALIDATE_WAREHOUSE_SQL
