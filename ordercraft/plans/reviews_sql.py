"""DuckDB reference SQL for the review reports."""

from ordercraft.plans.common_sql import (CLEAN_CUSTOMERS, CLEAN_ORDERS, CLEAN_PRODUCTS, CUSTOMER_STATES, hours, pct,
                                         ts, with_ctes)

TRIPLES = "t AS (SELECT DISTINCT review_id, order_id, review_score FROM reviews)"
_STATS = """CAST(count(*) AS BIGINT) AS reviews, avg(review_score) AS mean_score,
  CAST(count(*) FILTER (WHERE review_score <= 2) AS DOUBLE) / count(*) AS low_share"""

REVIEW_SCORE_BY_DELAY_SQL = with_ctes(CLEAN_ORDERS, TRIPLES, """d AS (
  SELECT DISTINCT order_id, delivery_delay_days FROM clean_orders),
b AS (
  SELECT t.review_score, CASE WHEN d.delivery_delay_days IS NULL THEN 'no_delivery'
    WHEN d.delivery_delay_days <= -7 THEN 'early_7_plus' WHEN d.delivery_delay_days <= 0 THEN 'on_time'
    WHEN d.delivery_delay_days <= 7 THEN 'late_1_7' ELSE 'late_8_plus' END AS delay_bucket
  FROM t JOIN d ON d.order_id = t.order_id)""") + f"SELECT delay_bucket, {_STATS} FROM b GROUP BY delay_bucket"

REVIEW_RESPONSE_TIMES_SQL = with_ctes(f"""r AS (
  SELECT DISTINCT review_id, review_score, {ts('review_creation_date')} AS c, {ts('review_answer_timestamp')} AS a
  FROM reviews),
h AS (SELECT review_score, {hours('a', 'c')} AS h FROM r WHERE c IS NOT NULL AND a IS NOT NULL)""") + """
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews, avg(h) AS mean_hours, median(h) AS median_hours,
  max(h) AS max_hours
FROM h GROUP BY review_score"""

CATEGORY_REVIEW_SCORES_SQL = with_ctes(CLEAN_PRODUCTS, TRIPLES, """cats AS (
  SELECT DISTINCT product_id, product_category_name AS category FROM clean_products),
oc AS (
  SELECT DISTINCT i.order_id, c.category
  FROM (SELECT DISTINCT order_id, product_id FROM order_items) i JOIN cats c ON c.product_id = i.product_id)""") + \
    f"SELECT oc.category, {_STATS} FROM t JOIN oc ON oc.order_id = t.order_id GROUP BY oc.category"

REVIEW_ANSWER_SLA_BY_STATE_SQL = with_ctes(CLEAN_ORDERS, CLEAN_CUSTOMERS, CUSTOMER_STATES, f"""r AS (
  SELECT DISTINCT review_id, order_id, {ts('review_creation_date')} AS c, {ts('review_answer_timestamp')} AS a
  FROM reviews),
h AS (SELECT order_id, {hours('a', 'c')} AS h FROM r WHERE c IS NOT NULL AND a IS NOT NULL),
os AS (
  SELECT o.order_id, min(s.customer_state) AS customer_state
  FROM (SELECT DISTINCT order_id, customer_id FROM clean_orders) o
  JOIN customer_states s ON s.customer_id = o.customer_id GROUP BY o.order_id),
b AS (
  SELECT os.customer_state, count(*) AS n, count(*) FILTER (WHERE h.h <= 48) AS w, avg(h.h) AS mean_answer_hours
  FROM h JOIN os ON os.order_id = h.order_id GROUP BY os.customer_state)""") + f"""
SELECT customer_state, CAST(n AS BIGINT) AS answered_reviews, CAST(w AS BIGINT) AS within_sla,
  {pct('w', 'n')} AS within_sla_percentage, mean_answer_hours
FROM b"""

REVIEW_COMPLAINT_WORDS_SQL = """WITH texts AS (
  SELECT review_id, review_score, unnest([review_comment_title, review_comment_message]) AS t FROM reviews),
used AS (
  SELECT DISTINCT review_id, review_score, unnest(regexp_extract_all(strip_accents(lower(t)), '\\p{L}+')) AS word FROM texts),
usual AS (
  SELECT avg(CAST(review_score <= 2 AS INT)) AS share FROM (SELECT DISTINCT review_id, review_score FROM used))
SELECT word, CAST(count(*) AS BIGINT) AS reviews, CAST(count(*) FILTER (review_score <= 2) AS BIGINT) AS low_reviews,
  avg(CAST(review_score <= 2 AS INT)) AS low_share, avg(CAST(review_score <= 2 AS INT)) / nullif(any_value(share), 0) AS lift
FROM used, usual GROUP BY word"""
