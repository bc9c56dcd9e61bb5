"""DuckDB reference SQL for the delivery checks."""

from itertools import combinations

from ordercraft.plans.common_sql import (CLEAN_CUSTOMERS, CLEAN_ORDERS, CLEAN_PRODUCTS, CUSTOMER_STATES, LINES, days,
                                         hours, pct, ts, with_ctes)

_DELIVERED = "order_delivered_customer_date"
_PURCHASE = "order_purchase_timestamp"

DELIVERY_STATUS_SQL = with_ctes(CLEAN_ORDERS) + f"""
SELECT CAST(count(*) AS BIGINT) AS total_orders, CAST(count({_DELIVERED}) AS BIGINT) AS delivered,
  CAST(count(*) - count({_DELIVERED}) AS BIGINT) AS not_delivered
FROM clean_orders"""

LATE_DELIVERIES_SQL = with_ctes(CLEAN_ORDERS) + """
SELECT CAST(count(*) FILTER (WHERE delivery_delay_days > 0) AS BIGINT) AS late_deliveries FROM clean_orders"""

DELIVERY_TIME_STATS_SQL = with_ctes(CLEAN_ORDERS, f"""d AS (
  SELECT {days(_DELIVERED, _PURCHASE)} AS dd FROM clean_orders
  WHERE {_DELIVERED} IS NOT NULL AND {_PURCHASE} IS NOT NULL)""") + """
SELECT CAST(count(*) AS BIGINT) AS orders, avg(dd) AS mean_days, min(dd) AS min_days, max(dd) AS max_days FROM d"""

ON_TIME_PERFORMANCE_SQL = with_ctes(CLEAN_ORDERS, f"""b AS (
  SELECT count(*) AS total_orders, count({_DELIVERED}) AS delivered,
    count(*) FILTER (WHERE delivery_delay_days > 0) AS late,
    avg(CASE WHEN delivery_delay_days > 0 THEN delivery_delay_days END) AS mean_days_late
  FROM clean_orders)""") + f"""
SELECT CAST(total_orders AS BIGINT) AS total_orders, CAST(delivered AS BIGINT) AS delivered,
  CAST(delivered - late AS BIGINT) AS on_time, CAST(late AS BIGINT) AS late,
  {pct('delivered', 'total_orders')} AS delivered_percentage,
  {pct('delivered - late', 'delivered')} AS on_time_percentage,
  {pct('late', 'delivered')} AS late_percentage, mean_days_late
FROM b"""

_LIFECYCLE = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date"]
CHECK_DATE_ORDER_SQL = with_ctes(CLEAN_ORDERS) + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS earlier_column, '{b}' AS later_column, "
    f"CAST(count(*) FILTER (WHERE {b} < {a}) AS BIGINT) AS violations FROM clean_orders"
    for a, b in combinations(_LIFECYCLE, 2))

DELIVERY_PERFORMANCE_BY_STATE_SQL = with_ctes(CLEAN_ORDERS, CLEAN_CUSTOMERS, CUSTOMER_STATES, f"""d AS (
  SELECT s.customer_state, o.{_DELIVERED}, o.delivery_delay_days,
    {days('o.' + _DELIVERED, 'o.' + _PURCHASE)} AS dd
  FROM clean_orders o LEFT JOIN customer_states s ON s.customer_id = o.customer_id),
g AS (
  SELECT customer_state, count(*) AS orders, count({_DELIVERED}) AS delivered,
    count(*) FILTER (WHERE delivery_delay_days > 0) AS late, avg(dd) AS mean_delivery_days
  FROM d GROUP BY customer_state)""") + f"""
SELECT customer_state, CAST(orders AS BIGINT) AS orders, CAST(delivered AS BIGINT) AS delivered,
  CAST(late AS BIGINT) AS late, {pct('late', 'delivered')} AS late_percentage, mean_delivery_days
FROM g"""

_STAGES = {
    "approval": ("order_approved_at", _PURCHASE),
    "handoff": ("order_delivered_carrier_date", "order_approved_at"),
    "transit": (_DELIVERED, "order_delivered_carrier_date"),
}
FULFILLMENT_STAGE_TIMES_SQL = with_ctes(CLEAN_ORDERS) + "SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, " \
    "CAST(count(*) AS BIGINT) AS orders, " + ", ".join(
        f"CAST(count({hours(e, s)}) AS BIGINT) AS {k}_n, avg({hours(e, s)}) AS {k}_hours"
        for k, (e, s) in _STAGES.items()) + \
    " FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"

SHIPPING_LIMIT_COMPLIANCE_SQL = with_ctes(CLEAN_ORDERS, LINES, f"""l AS (
  SELECT order_id, seller_id, {ts('shipping_limit_date')} AS lim FROM lines),
j AS (
  SELECT l.seller_id, l.lim, o.order_delivered_carrier_date AS carrier
  FROM l JOIN clean_orders o ON o.order_id = l.order_id
  WHERE l.lim IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL)""") + """
SELECT seller_id, CAST(count(*) AS BIGINT) AS checked_lines,
  CAST(count(*) FILTER (WHERE carrier > lim) AS BIGINT) AS late_handoffs,
  CAST(count(*) FILTER (WHERE carrier > lim) AS DOUBLE) / count(*) AS late_share
FROM j GROUP BY seller_id"""

CATEGORY_DELIVERY_LATENESS_SQL = with_ctes(CLEAN_ORDERS, CLEAN_PRODUCTS, f"""cats AS (
  SELECT DISTINCT product_id, product_category_name AS category FROM clean_products),
oc AS (
  SELECT DISTINCT i.order_id, c.category
  FROM (SELECT DISTINCT order_id, product_id FROM order_items) i JOIN cats c ON c.product_id = i.product_id),
o AS (SELECT DISTINCT order_id, {_DELIVERED} AS delivered, delivery_delay_days AS delay FROM clean_orders),
b AS (
  SELECT oc.category, count(*) AS orders, count(o.delivered) AS delivered,
    count(*) FILTER (WHERE o.delay > 0) AS late, avg(CASE WHEN o.delay > 0 THEN o.delay END) AS mean_days_late
  FROM oc JOIN o ON o.order_id = oc.order_id GROUP BY oc.category)""") + f"""
SELECT category, CAST(orders AS BIGINT) AS orders, CAST(delivered AS BIGINT) AS delivered, CAST(late AS BIGINT) AS late,
  {pct('late', 'delivered')} AS late_percentage, mean_days_late
FROM b"""

OPEN_ORDERS_BY_DAY_SQL = with_ctes(CLEAN_ORDERS, f"""o AS (
  SELECT {_PURCHASE} AS bought, {_DELIVERED} AS done, order_delivered_carrier_date AS carried,
    order_estimated_delivery_date AS due
  FROM clean_orders WHERE {_PURCHASE} IS NOT NULL AND NOT ({_DELIVERED} IS NULL
    AND coalesce(order_status IN ('delivered', 'canceled', 'unavailable'), false)))""",
    "d AS (SELECT unnest(generate_series(date_trunc('day', min(bought)), max(bought), INTERVAL 1 DAY)) AS t FROM o)",
    "e AS (SELECT CAST(t AS DATE) AS day, t + INTERVAL 1 DAY AS midnight FROM d)") + """
SELECT day, count(bought) FILTER (WHERE carried IS NULL OR carried >= midnight) AS awaiting_carrier,
  count(bought) FILTER (WHERE carried < midnight) AS in_transit,
  count(bought) FILTER (WHERE due + INTERVAL 1 DAY <= midnight) AS overdue
FROM e LEFT JOIN o ON bought < midnight AND (done IS NULL OR done >= midnight)
GROUP BY day"""
