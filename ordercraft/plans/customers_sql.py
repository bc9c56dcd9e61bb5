"""DuckDB reference SQL for the person-level reports."""

from ordercraft.plans.common_sql import CLEAN_ORDERS, LINES, PERSON_ORDERS, PERSONS, days, money, with_ctes

CUSTOMER_RFM_SQL = with_ctes(CLEAN_ORDERS, PERSONS, PERSON_ORDERS, LINES, """as_of AS (
  SELECT max(order_purchase_timestamp) AS a FROM clean_orders),
rev AS (SELECT order_id, sum(price + freight_value) AS r FROM lines GROUP BY order_id)""") + f"""
SELECT po.customer_unique_id, max(po.order_purchase_timestamp) AS last_purchase,
  {days('as_of.a', 'max(po.order_purchase_timestamp)')} AS recency_days, CAST(count(*) AS BIGINT) AS frequency,
  {money('coalesce(sum(rev.r), 0)')} AS monetary
FROM person_orders po LEFT JOIN rev ON rev.order_id = po.order_id, as_of
GROUP BY po.customer_unique_id, as_of.a"""

MONTHLY_COHORT_RETENTION_SQL = with_ctes(CLEAN_ORDERS, PERSONS, PERSON_ORDERS, """pm AS (
  SELECT DISTINCT customer_unique_id,
    year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m FROM person_orders),
first_m AS (SELECT customer_unique_id, min(m) AS c FROM pm GROUP BY 1),
sizes AS (SELECT c, count(*) AS cohort_size FROM first_m GROUP BY 1),
act AS (
  SELECT f.c, pm.m - f.c AS month_offset, count(*) AS active
  FROM pm JOIN first_m f ON f.customer_unique_id = pm.customer_unique_id GROUP BY 1, 2)""") + """
SELECT printf('%04d-%02d', act.c // 12, act.c % 12 + 1) AS cohort_month, CAST(month_offset AS BIGINT) AS month_offset,
  CAST(cohort_size AS BIGINT) AS cohort_size, CAST(active AS BIGINT) AS active_persons,
  CAST(active AS DOUBLE) / cohort_size AS retention
FROM act JOIN sizes ON sizes.c = act.c"""

REPEAT_CUSTOMERS_SQL = """
SELECT l.customer_unique_id, CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customer_ids,
  CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) o
  JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) l ON l.customer_id = o.customer_id
GROUP BY l.customer_unique_id HAVING count(DISTINCT o.order_id) >= 2"""

REPEAT_PURCHASE_GAPS_SQL = with_ctes(CLEAN_ORDERS, PERSONS, PERSON_ORDERS) + f"""
SELECT order_id, customer_unique_id, prev_order_id, {days('order_purchase_timestamp', 'prev_ts')} AS gap_days
FROM (
  SELECT *, lag(order_id) OVER w AS prev_order_id, lag(order_purchase_timestamp) OVER w AS prev_ts
  FROM person_orders
  WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id))
WHERE prev_order_id IS NOT NULL"""
