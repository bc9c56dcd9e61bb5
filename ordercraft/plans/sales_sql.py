"""DuckDB reference SQL for the revenue, payment and product reports."""

from ordercraft.plans.common_sql import (CLEAN_CUSTOMERS, CLEAN_ORDERS, CLEAN_PAYMENTS, CLEAN_PRODUCTS, CUSTOMER_STATES,
                                         LINES, PERSONS, PURCHASES, money, with_ctes)

CATS = "cats AS (SELECT DISTINCT product_id, product_category_name AS category FROM clean_products)"
MONTHLY = f"""monthly AS (
  SELECT strftime(p.order_purchase_timestamp, '%Y-%m') AS month, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
    CAST(count(*) AS BIGINT) AS items, {money('coalesce(sum(l.price + l.freight_value), 0)')} AS revenue,
    {money('coalesce(sum(l.freight_value), 0)')} AS freight
  FROM lines l JOIN purchases p ON p.order_id = l.order_id GROUP BY 1)"""

REVENUE_BY_MONTH_SQL = with_ctes(CLEAN_ORDERS, LINES, PURCHASES, MONTHLY) + "SELECT * FROM monthly"

REVENUE_BY_CATEGORY_SQL = with_ctes(CLEAN_PRODUCTS, LINES, CATS, """eng AS (
  SELECT product_category_name AS category, min(product_category_name_english) AS category_english
  FROM category_translation GROUP BY 1)""") + f"""
SELECT c.category, e.category_english, CAST(count(*) AS BIGINT) AS items,
  CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders, CAST(count(DISTINCT l.product_id) AS BIGINT) AS products,
  {money('coalesce(sum(l.price + l.freight_value), 0)')} AS revenue
FROM lines l LEFT JOIN cats c ON c.product_id = l.product_id LEFT JOIN eng e ON e.category = c.category
GROUP BY c.category, e.category_english"""

REVENUE_BY_CUSTOMER_STATE_SQL = with_ctes(CLEAN_ORDERS, CLEAN_CUSTOMERS, CUSTOMER_STATES, PERSONS, LINES, """po AS (
  SELECT order_id, count(*) AS items, coalesce(sum(price + freight_value), 0) AS revenue FROM lines GROUP BY order_id),
o AS (SELECT DISTINCT order_id, customer_id FROM clean_orders)""") + f"""
SELECT s.customer_state, CAST(count(DISTINCT po.order_id) AS BIGINT) AS orders,
  CAST(count(DISTINCT p.customer_unique_id) AS BIGINT) AS buyers, CAST(sum(po.items) AS BIGINT) AS items,
  {money('coalesce(sum(po.revenue), 0)')} AS revenue
FROM po JOIN o ON o.order_id = po.order_id LEFT JOIN customer_states s ON s.customer_id = o.customer_id
  LEFT JOIN persons p ON p.customer_id = o.customer_id
GROUP BY s.customer_state"""

SELLER_SCORECARD_SQL = with_ctes(CLEAN_ORDERS, LINES, f"""ls AS (
  SELECT seller_id, count(*) AS items, {money('coalesce(sum(price + freight_value), 0)')} AS revenue
  FROM lines GROUP BY seller_id),
so AS (SELECT DISTINCT seller_id, order_id FROM lines),
ofa AS (
  SELECT order_id, max(CASE WHEN order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END) AS d,
    max(CASE WHEN delivery_delay_days > 0 THEN 1 ELSE 0 END) AS lt
  FROM clean_orders GROUP BY order_id),
rv AS (
  SELECT order_id, count(*) AS n, sum(review_score) AS s
  FROM (SELECT DISTINCT review_id, order_id, review_score FROM reviews) GROUP BY order_id),
os AS (
  SELECT so.seller_id, count(*) AS orders, coalesce(sum(ofa.d), 0) AS delivered_orders,
    coalesce(sum(ofa.lt), 0) AS late_orders, coalesce(sum(rv.n), 0) AS review_count, sum(rv.s) AS score
  FROM so LEFT JOIN ofa ON ofa.order_id = so.order_id LEFT JOIN rv ON rv.order_id = so.order_id
  GROUP BY so.seller_id)""") + """
SELECT ls.seller_id, CAST(ls.items AS BIGINT) AS items, CAST(os.orders AS BIGINT) AS orders, ls.revenue,
  CAST(os.delivered_orders AS BIGINT) AS delivered_orders, CAST(os.late_orders AS BIGINT) AS late_orders,
  CASE WHEN os.delivered_orders <> 0 THEN CAST(os.late_orders AS DOUBLE) / os.delivered_orders END AS late_rate,
  CAST(os.review_count AS BIGINT) AS review_count,
  CASE WHEN os.review_count <> 0 THEN CAST(os.score AS DOUBLE) / os.review_count END AS mean_score
FROM ls JOIN os ON os.seller_id = ls.seller_id"""

FREIGHT_SHARE_BY_CATEGORY_SQL = with_ctes(CLEAN_PRODUCTS, LINES, CATS) + f"""
SELECT c.category, CAST(count(*) AS BIGINT) AS lines, {money('coalesce(sum(l.price), 0)')} AS price_total,
  {money('coalesce(sum(l.freight_value), 0)')} AS freight_total,
  CASE WHEN coalesce(sum(l.price), 0) + coalesce(sum(l.freight_value), 0) <> 0
    THEN CAST(coalesce(sum(l.freight_value), 0) AS DOUBLE)
      / CAST(coalesce(sum(l.price), 0) + coalesce(sum(l.freight_value), 0) AS DOUBLE) END AS freight_share,
  CAST(count(*) FILTER (WHERE l.freight_value = 0) AS BIGINT) AS zero_freight_lines
FROM lines l LEFT JOIN cats c ON c.product_id = l.product_id
WHERE l.price IS NOT NULL AND l.freight_value IS NOT NULL GROUP BY c.category"""

PAYMENT_MIX_BY_MONTH_SQL = with_ctes(CLEAN_ORDERS, CLEAN_PAYMENTS, PURCHASES, f"""g AS (
  SELECT strftime(p.order_purchase_timestamp, '%Y-%m') AS month, c.payment_type,
    CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT c.order_id) AS BIGINT) AS orders,
    {money('coalesce(sum(c.payment_value), 0)')} AS value
  FROM clean_payments c JOIN purchases p ON p.order_id = c.order_id GROUP BY 1, 2)""") + """
SELECT *, CASE WHEN sum(value) OVER (PARTITION BY month) <> 0
  THEN CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY month) AS DOUBLE) END AS value_share
FROM g"""

INSTALLMENTS_PROFILE_SQL = with_ctes(CLEAN_PAYMENTS) + f"""
SELECT payment_installments, CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  {money('coalesce(sum(payment_value), 0)')} AS total_value,
  CAST(coalesce(sum(payment_value), 0) AS DOUBLE) / count(*) AS mean_value
FROM clean_payments WHERE payment_type = 'credit_card' GROUP BY payment_installments"""

TOP_PRODUCTS_PER_CATEGORY_SQL = with_ctes(CLEAN_PRODUCTS, LINES, CATS, f"""pr AS (
  SELECT c.category, l.product_id, {money('coalesce(sum(l.price + l.freight_value), 0)')} AS revenue,
    CAST(count(*) AS BIGINT) AS items
  FROM lines l JOIN cats c ON c.product_id = l.product_id GROUP BY 1, 2)""") + """
SELECT category, CAST(rnk AS BIGINT) AS rank, product_id, revenue, items
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC) AS rnk FROM pr)
WHERE rnk <= 5"""

PRODUCT_PAIR_AFFINITY_SQL = """WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
pc AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS a, y.product_id AS z, count(*) AS t
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT a AS product_a, z AS product_b, CAST(t AS BIGINT) AS orders_together, CAST(pa.c AS BIGINT) AS orders_a,
  CAST(pb.c AS BIGINT) AS orders_b, CAST(t AS DOUBLE) / pa.c AS confidence_a_b,
  CAST(t AS DOUBLE) * n.n / (CAST(pa.c AS DOUBLE) * pb.c) AS lift
FROM pairs JOIN pc pa ON pa.product_id = a JOIN pc pb ON pb.product_id = z, n"""

DAILY_REVENUE_RUNNING_SQL = with_ctes(CLEAN_ORDERS, LINES, PURCHASES, """daily AS (
  SELECT CAST(p.order_purchase_timestamp AS DATE) AS day, coalesce(sum(l.price + l.freight_value), 0) AS revenue
  FROM lines l JOIN purchases p ON p.order_id = l.order_id GROUP BY 1),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM daily),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
  AS day FROM span),
filled AS (
  SELECT d.day, CAST(coalesce(x.revenue, 0) AS DECIMAL(28,2)) AS revenue
  FROM days d LEFT JOIN daily x ON x.day = d.day)""") + """
SELECT day, revenue,
  CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
    AS cumulative_revenue,
  avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_7d_mean
FROM filled"""

MONTHLY_GROWTH_YOY_SQL = with_ctes(CLEAN_ORDERS, LINES, PURCHASES, MONTHLY) + """
SELECT m.month, m.revenue, p.revenue AS prev_year_revenue,
  CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')"""

ORDER_STATUS_SUMMARY_SQL = with_ctes(CLEAN_ORDERS, LINES, """lo AS (
  SELECT order_id, coalesce(sum(price + freight_value), 0) AS r FROM lines GROUP BY order_id),
po AS (SELECT DISTINCT order_id FROM payments)""") + f"""
SELECT o.order_status, CAST(count(*) AS BIGINT) AS orders, CAST(count(lo.order_id) AS BIGINT) AS with_lines,
  CAST(count(po.order_id) AS BIGINT) AS with_payments,
  CAST(count(o.order_delivered_customer_date) AS BIGINT) AS delivered, {money('coalesce(sum(lo.r), 0)')} AS revenue
FROM clean_orders o LEFT JOIN lo ON lo.order_id = o.order_id LEFT JOIN po ON po.order_id = o.order_id
GROUP BY o.order_status"""

MONTHLY_SELLER_REVENUE_RANK_SQL = with_ctes(CLEAN_ORDERS, LINES, PURCHASES, """ms AS (
  SELECT strftime(p.order_purchase_timestamp, '%Y-%m') AS month, l.seller_id, count(*) AS items,
    coalesce(sum(l.price + l.freight_value), 0) AS revenue
  FROM lines l JOIN purchases p ON p.order_id = l.order_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, seller_id) AS rk FROM ms)""") + f"""
SELECT r.month, r.seller_id, CAST(r.items AS BIGINT) AS items, {money('r.revenue')} AS revenue,
  CAST(r.rk AS BIGINT) AS revenue_rank, CAST(q.rk AS BIGINT) AS previous_rank, CAST(q.rk - r.rk AS BIGINT) AS rank_change
FROM r LEFT JOIN r q
  ON q.seller_id = r.seller_id AND strftime(CAST(q.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = r.month"""

SELLER_COHORT_ACTIVITY_SQL = with_ctes(CLEAN_ORDERS, """a AS (
  SELECT DISTINCT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
  FROM order_items JOIN clean_orders USING (order_id)
  WHERE seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL)""",
    "f AS (SELECT seller_id, min(m) AS c FROM a GROUP BY 1)",
    "s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY 1)",
    "g AS (SELECT c, cohort_size, unnest(range(0, date_diff('month', c, (SELECT max(m) FROM a)) + 1)) AS k FROM s)") + """
SELECT strftime(c, '%Y-%m') AS cohort_month, k AS month_offset, cohort_size, count(a.seller_id) AS active_sellers,
  count(a.seller_id) / cohort_size AS active_share
FROM g JOIN f USING (c) LEFT JOIN a ON a.seller_id = f.seller_id AND date_diff('month', c, a.m) = k
GROUP BY c, k, cohort_size"""
