"""DuckDB reference SQL for the order table."""

from ordercraft.plans.common_sql import (CLEAN_CUSTOMERS, CLEAN_ITEMS, CLEAN_ORDERS, CLEAN_PAYMENTS, CLEAN_PRODUCTS,
                                         CLEAN_REVIEWS, money, with_ctes)


def _listed(column: str) -> str:
    return f"array_to_string(list_sort(list(DISTINCT {column}) FILTER (WHERE {column} IS NOT NULL)), ',')"


ORDER_MART_SQL = with_ctes(
    CLEAN_CUSTOMERS, CLEAN_ITEMS, CLEAN_ORDERS, CLEAN_PAYMENTS, CLEAN_PRODUCTS, CLEAN_REVIEWS,
    "b AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(customer_state) AS customer_state "
    "FROM clean_customers GROUP BY 1)",
    "l AS (SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers, sum(total_price) AS total "
    "FROM clean_items GROUP BY 1)",
    f"k AS (SELECT order_id, {_listed('product_category_name')} AS categories FROM clean_items "
    "JOIN clean_products USING (product_id) GROUP BY 1)",
    f"p AS (SELECT order_id, sum(payment_value) AS total, {_listed('payment_type')} AS types "
    "FROM clean_payments GROUP BY 1)",
    "r AS (SELECT order_id, count(*) AS reviews, avg(review_score) AS mean_score FROM "
    "(SELECT DISTINCT review_id, order_id, review_score FROM clean_reviews) GROUP BY 1)") + f"""
SELECT o.order_id, customer_unique_id, customer_state, order_status, order_purchase_timestamp, delivery_delay_days,
  coalesce(items, 0) AS items, coalesce(sellers, 0) AS sellers, {money('coalesce(l.total, 0)')} AS items_total,
  coalesce(categories, '') AS categories, {money('coalesce(p.total, 0)')} AS payments_total,
  coalesce(types, '') AS payment_types, coalesce(reviews, 0) AS reviews, mean_score
FROM clean_orders o LEFT JOIN b USING (customer_id) LEFT JOIN l ON l.order_id = o.order_id
LEFT JOIN k ON k.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id"""
