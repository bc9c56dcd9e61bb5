"""DuckDB reference SQL for the data-quality reports, generated from the
declared raw schemas so that every column is covered."""


from ordercraft.plans.common_sql import (CLEAN_CUSTOMERS, CLEAN_ITEMS, CLEAN_ORDERS, CLEAN_PAYMENTS, CLEAN_PRODUCTS,
                                         CLEAN_REVIEWS, CLEAN_SELLERS, pct, ts, with_ctes)
from ordercraft.schema import KEYS, RAW_TIME_COLUMNS, RAW_TYPES, RELATIONSHIPS


def _missing(col: str, dtype: str) -> str:
    return f'("{col}" IS NULL OR isnan("{col}"))' if dtype == "double" else f'"{col}" IS NULL'


def _table_columns(table: str, types: dict[str, str]) -> str:
    dup = f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
    parts = []
    for pos, (col, dtype) in enumerate(types.items(), start=1):
        parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, {pos} AS column_position, "
                     f"'{dtype}' AS data_type, (SELECT count(*) FROM {table}) AS row_count, "
                     f"{len(types)} AS column_count, "
                     f"(SELECT count(*) FILTER (WHERE {_missing(col, dtype)}) FROM {table}) AS null_count, "
                     f"{dup} AS duplicate_rows")
    return "\nUNION ALL\n".join(parts)


_ALL_COLUMNS = "\nUNION ALL\n".join(_table_columns(t, types) for t, types in RAW_TYPES.items())

PROFILE_RAW_TABLES_SQL = f"""WITH cols AS (
{_ALL_COLUMNS})
SELECT table_name, column_name, CAST(column_position AS BIGINT) AS column_position, data_type,
  CAST(row_count AS BIGINT) AS row_count, CAST(column_count AS BIGINT) AS column_count,
  CAST(null_count AS BIGINT) AS null_count,
  CAST(row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_position) AS BIGINT) AS null_rank,
  CAST(duplicate_rows AS BIGINT) AS duplicate_rows
FROM cols"""

QUALITY_RATES_SQL = f"""WITH cols AS (
{_ALL_COLUMNS})
SELECT table_name, column_name, {pct('null_count', 'row_count')} AS null_percentage,
  {pct('duplicate_rows', 'row_count')} AS duplicate_percentage
FROM cols"""


def _patterns(table: str, types: dict[str, str]) -> str:
    flags = ", ".join(f"CASE WHEN {_missing(c, d)} THEN '{c}' END" for c, d in types.items())
    count = " + ".join(f"CASE WHEN {_missing(c, d)} THEN 1 ELSE 0 END" for c, d in types.items())
    return (f"SELECT '{table}' AS table_name, concat_ws(',', {flags}) AS null_columns, "
            f"CAST({count} AS BIGINT) AS null_columns_count, count(*) AS row_count FROM {table} GROUP BY 1, 2, 3")


NULL_PATTERNS_SQL = "SELECT table_name, null_columns, null_columns_count, CAST(row_count AS BIGINT) AS row_count " \
    "FROM (" + "\nUNION ALL\n".join(_patterns(t, ty) for t, ty in RAW_TYPES.items()) + ")"


def _key(table: str, cols: list[str]) -> str:
    nul = " OR ".join(f"{c} IS NULL" for c in cols)
    keys = ", ".join(cols)
    return f"""SELECT '{table}' AS table_name, '{",".join(cols)}' AS key_columns,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
  CAST(coalesce(sum(n) FILTER (WHERE nul), 0) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE NOT nul) AS BIGINT) AS distinct_keys,
  CAST(count(*) FILTER (WHERE NOT nul AND n > 1) AS BIGINT) AS repeated_keys,
  CAST(coalesce(sum(n) FILTER (WHERE NOT nul), 0) - count(*) FILTER (WHERE NOT nul) AS BIGINT) AS surplus_rows
FROM (SELECT {keys}, ({nul}) AS nul, count(*) AS n FROM {table} GROUP BY ALL)"""


CHECK_KEYS_SQL = "\nUNION ALL\n".join(_key(t, c) for t, c in KEYS)


def _edge(child: str, ccol: str, parent: str, pcol: str) -> str:
    orphan = f"{ccol} IS NOT NULL AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
    return f"""SELECT '{child}' AS child_table, '{ccol}' AS child_column, '{parent}' AS parent_table,
  '{pcol}' AS parent_column, CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE {ccol} IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE {orphan}) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT {ccol}) FILTER (WHERE {orphan}) AS BIGINT) AS orphan_values
FROM {child}"""


CHECK_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(_edge(*e) for e in RELATIONSHIPS)

TIMESTAMP_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {ts(c)} IS NULL) AS BIGINT) AS unparsable_rows,
  CAST(count({ts(c)}) AS BIGINT) AS parsed_rows
FROM {t}""" for t, c in RAW_TIME_COLUMNS)

_ORPHANS = [("shop_orders", "customer_id", "customers", "customer_id", "unknown_customer"),
            ("order_items", "order_id", "shop_orders", "order_id", "unknown_order"),
            ("order_items", "product_id", "products", "product_id", "unknown_product"),
            ("order_items", "seller_id", "sellers", "seller_id", "unknown_seller"),
            ("payments", "order_id", "shop_orders", "order_id", "unknown_order"),
            ("reviews", "order_id", "shop_orders", "order_id", "unknown_order")]
QUARANTINE_ORPHANS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{r}' AS reason, CAST(count(*) AS BIGINT) AS row_count FROM {t}
WHERE {c} IS NULL OR {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for t, c, p, pc, r in _ORPHANS) + ") WHERE row_count > 0"

_CLEANED_COLUMNS = {
    "customers": ("clean_customers", list(RAW_TYPES["customers"].items())),
    "orders": ("clean_orders", [(c, "x") for c in RAW_TYPES["shop_orders"]] + [("delivery_delay_days", "x")]),
    "products": ("clean_products", list(RAW_TYPES["products"].items())),
    "items": ("clean_items", [(c, "x") for c in RAW_TYPES["order_items"]] + [("total_price", "x")]),
    "revenue": ("revenue", [(c, "x") for c in ["order_id", "order_revenue", "payment_sequential", "payment_type",
                                                "payment_installments", "payment_value"]]),
    "payments": ("clean_payments", list(RAW_TYPES["payments"].items())),
    "reviews": ("clean_reviews", [(c, "x") for c in RAW_TYPES["reviews"]]),
    "sellers": ("clean_sellers", list(RAW_TYPES["sellers"].items())),
}
_REVENUE = """revenue AS (
  SELECT r.order_id, r.order_revenue, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value
  FROM (SELECT order_id, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS order_revenue
        FROM clean_items WHERE order_id IS NOT NULL GROUP BY order_id) r
  LEFT JOIN clean_payments p ON p.order_id = r.order_id)"""
AUDIT_CLEANED_TABLES_SQL = with_ctes(CLEAN_CUSTOMERS, CLEAN_ORDERS, CLEAN_PRODUCTS, CLEAN_ITEMS, CLEAN_PAYMENTS,
                                     CLEAN_REVIEWS, CLEAN_SELLERS, _REVENUE) + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
    f"CAST((SELECT count(*) FILTER (WHERE {_missing(c, d)}) FROM {cte}) AS BIGINT) AS null_count, "
    f"CAST((SELECT count(*) FROM {cte}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {cte})) AS BIGINT) "
    f"AS duplicate_rows"
    for name, (cte, cols) in _CLEANED_COLUMNS.items() for c, d in cols)


def _preview(table: str, columns: dict[str, str]) -> str:
    """The first three rows of a table, one row per value."""
    rows = f"(SELECT *, row_number() OVER () AS n FROM (SELECT * FROM {table} LIMIT 3))"
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, n AS row_position, '{c}' AS column_name, CAST({i} AS BIGINT) AS column_position, "
        + (f"{c} AS text_value, CAST(NULL AS DOUBLE) AS number_value" if kind == "string" else
           f"CAST(NULL AS VARCHAR) AS text_value, nullif(CAST({c} AS DOUBLE), 'nan'::DOUBLE) AS number_value")
        + f" FROM {rows}" for i, (c, kind) in enumerate(columns.items(), start=1))


PREVIEW_RAW_TABLES_SQL = "\nUNION ALL ".join(_preview(t, columns) for t, columns in RAW_TYPES.items())
