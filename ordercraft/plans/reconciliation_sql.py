"""DuckDB reference SQL for the revenue reconciliation reports."""

from ordercraft.plans.common_sql import CLEAN_ITEMS, CLEAN_PAYMENTS, money, pct, with_ctes

ITEM_TOTALS = """item_totals AS (
  SELECT order_id, CAST(coalesce(sum(price + freight_value), 0) AS DECIMAL(28,2)) AS items_total
  FROM clean_items WHERE order_id IS NOT NULL GROUP BY order_id)"""
PAY_TOTALS = """pay_totals AS (
  SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS payment_value
  FROM clean_payments WHERE order_id IS NOT NULL GROUP BY order_id)"""
CMP = """cmp AS (
  SELECT i.order_id, i.items_total, p.payment_value,
    CAST(abs(i.items_total - p.payment_value) AS DECIMAL(28,2)) AS difference
  FROM item_totals i JOIN pay_totals p ON p.order_id = i.order_id)"""
_BASE = with_ctes(CLEAN_ITEMS, CLEAN_PAYMENTS, ITEM_TOTALS, PAY_TOTALS, CMP)

REVENUE_COMPARISON_SQL = _BASE + "SELECT * FROM cmp"

REVENUE_MATCH_RATE_SQL = _BASE + f"""
SELECT CAST(count(*) FILTER (WHERE difference < 0.01) AS BIGINT) AS matching_orders,
  CAST(count(*) AS BIGINT) AS total_orders,
  {pct('count(*) FILTER (WHERE difference < 0.01)', 'count(*)')} AS match_percentage
FROM cmp"""

REVENUE_TOTALS_SQL = _BASE + f"""
SELECT (SELECT {money('sum(price + freight_value)')} FROM clean_items) AS items_total,
  (SELECT {money('sum(payment_value)')} FROM clean_payments) AS payments_total,
  CAST(count(*) FILTER (WHERE difference = 0) AS BIGINT) AS exact_orders,
  CAST(count(*) FILTER (WHERE difference > 0 AND difference < 0.01) AS BIGINT) AS near_orders,
  CAST(count(*) FILTER (WHERE difference >= 0.01) AS BIGINT) AS mismatched_orders
FROM cmp"""

RECONCILIATION_BY_PAYMENT_TYPE_SQL = _BASE + f"""
SELECT t.payment_type, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(*) FILTER (WHERE c.difference = 0) AS BIGINT) AS matching_orders,
  {pct('count(*) FILTER (WHERE c.difference = 0)', 'count(*)')} AS match_percentage,
  {money('coalesce(sum(CASE WHEN c.payment_value > c.items_total THEN c.payment_value - c.items_total END), 0)')}
    AS excess_value
FROM cmp c JOIN (SELECT DISTINCT order_id, payment_type FROM clean_payments) t ON t.order_id = c.order_id
GROUP BY t.payment_type"""

ONE_SIDED = """one_sided AS (
  SELECT i.order_id, 'items_only' AS side, i.items_total AS amount
  FROM item_totals i LEFT JOIN pay_totals p ON p.order_id = i.order_id WHERE p.order_id IS NULL
  UNION ALL
  SELECT p.order_id, 'payments_only' AS side, p.payment_value AS amount
  FROM pay_totals p LEFT JOIN item_totals i ON i.order_id = p.order_id WHERE i.order_id IS NULL)"""

UNMATCHED_ORDERS_SQL = with_ctes(CLEAN_ITEMS, CLEAN_PAYMENTS, ITEM_TOTALS, PAY_TOTALS, ONE_SIDED) + """
SELECT order_id, side, CAST(amount AS DECIMAL(28,2)) AS amount,
  order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS known_order
FROM one_sided"""

MULTI_PAYMENT_ORDERS_SQL = with_ctes(CLEAN_PAYMENTS) + f"""
SELECT order_id, CAST(count(DISTINCT payment_type) AS BIGINT) AS payment_types,
  CAST(count(*) AS BIGINT) AS payment_rows,
  array_to_string(list_sort(list_distinct(list(payment_type))), ',') AS type_list,
  {money('sum(payment_value)')} AS total_value
FROM clean_payments GROUP BY order_id HAVING count(DISTINCT payment_type) >= 2"""
