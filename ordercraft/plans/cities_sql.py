"""DuckDB reference SQL for the common spelling of cities."""

from ordercraft.plans.common_sql import CLEAN_CUSTOMERS, CLEAN_SELLERS, lower_strip, upper_strip, with_ctes

CONFORM_CITY_NAMES_SQL = with_ctes(
    CLEAN_CUSTOMERS, CLEAN_SELLERS, "points AS (SELECT DISTINCT * FROM geolocation)",
    f"""places AS (
  SELECT 'c' AS t, customer_state AS state, customer_city AS spelling FROM clean_customers
  UNION ALL SELECT 's', seller_state, seller_city FROM clean_sellers
  UNION ALL SELECT 'g', {upper_strip('geolocation_state')}, {lower_strip('geolocation_city')} FROM points)""",
    """spellings AS (
  SELECT state, trim(regexp_replace(strip_accents(spelling), '[^\\p{L}\\p{Nd}]+', ' ', 'g')) AS city_key, spelling,
    count(*) AS n, count(*) FILTER (t = 'c') AS c, count(*) FILTER (t = 's') AS s, count(*) FILTER (t = 'g') AS g
  FROM places WHERE spelling IS NOT NULL GROUP BY ALL)""") + """
SELECT state, city_key, first(spelling ORDER BY n DESC, spelling) AS city_name, CAST(count(*) AS BIGINT) AS spellings,
  CAST(sum(c) AS BIGINT) AS customer_rows, CAST(sum(s) AS BIGINT) AS seller_rows, CAST(sum(g) AS BIGINT) AS geolocation_rows
FROM spellings GROUP BY state, city_key"""
