"""DuckDB reference SQL for the address history of persons."""

from ordercraft.plans.common_sql import CLEAN_CUSTOMERS, CLEAN_ORDERS, with_ctes

_ADDRESS = "customer_zip_code_prefix, customer_city, customer_state"

PERSON_ADDRESS_HISTORY_SQL = with_ctes(
    CLEAN_CUSTOMERS, CLEAN_ORDERS,
    f"""addresses AS (
  SELECT customer_id, customer_unique_id, {_ADDRESS}, row({_ADDRESS}) AS address FROM clean_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST,
    customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST) = 1)""",
    """marked AS (
  SELECT a.*, order_id, order_purchase_timestamp AS placed_at,
    row_number() OVER person = 1 OR address IS DISTINCT FROM lag(address) OVER person AS moved
  FROM clean_orders JOIN addresses a USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
  WINDOW person AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id))""",
    """numbered AS (
  SELECT *, sum(CAST(moved AS INT)) OVER (PARTITION BY customer_unique_id ORDER BY placed_at, order_id
    ROWS UNBOUNDED PRECEDING) AS period FROM marked)""",
    f"""periods AS (
  SELECT customer_unique_id, CAST(period AS BIGINT) AS period, {_ADDRESS}, min(placed_at) AS valid_from,
    CAST(count(*) AS BIGINT) AS orders
  FROM numbered GROUP BY customer_unique_id, period, {_ADDRESS})""") + f"""
SELECT customer_unique_id, period, {_ADDRESS}, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY period) AS valid_to, orders
FROM periods"""
