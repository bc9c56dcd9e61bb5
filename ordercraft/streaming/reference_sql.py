"""DuckDB reference SQL for the final results of the stream jobs (over the
whole input: a stream that has seen every row must equal these)."""

from ordercraft.plans.common_sql import CLEAN_ITEMS, CLEAN_ORDERS, CLEAN_PAYMENTS, LINES, PURCHASES, money, with_ctes

STREAM_INGEST_ORDERS_SQL = with_ctes(CLEAN_ORDERS) + """
SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS r FROM clean_orders) WHERE r = 1"""

STREAM_LATE_DELIVERY_ALERTS_SQL = with_ctes(CLEAN_ORDERS) + """
SELECT DISTINCT order_id, customer_id, order_estimated_delivery_date AS estimated_at,
  order_delivered_customer_date AS delivered_at, delivery_delay_days AS delay_days
FROM clean_orders WHERE delivery_delay_days > 0"""

STREAM_HOURLY_ORDER_COUNTS_SQL = with_ctes(CLEAN_ORDERS) + """
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""

STREAM_DAILY_REVENUE_SQL = with_ctes(CLEAN_ORDERS, LINES, PURCHASES) + f"""
SELECT CAST(p.order_purchase_timestamp AS DATE) AS day, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
  CAST(count(*) AS BIGINT) AS items, {money('coalesce(sum(l.price + l.freight_value), 0)')} AS revenue
FROM lines l JOIN purchases p ON p.order_id = l.order_id GROUP BY 1"""

STREAM_PAYMENT_RECONCILIATION_SQL = with_ctes(CLEAN_ITEMS, CLEAN_PAYMENTS, """it AS (
  SELECT order_id, CAST(sum(coalesce(total_price, 0)) AS DECIMAL(28,2)) AS items_total FROM clean_items GROUP BY 1),
pt AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28,2)) AS payment_total FROM clean_payments GROUP BY 1)""") + """
SELECT it.order_id, it.items_total, pt.payment_total,
  CAST(abs(pt.payment_total - it.items_total) AS DECIMAL(28,2)) AS difference,
  pt.payment_total <> it.items_total AS mismatch
FROM it JOIN pt ON pt.order_id = it.order_id"""
