"""DuckDB reference SQL for the zip-prefix geography reports."""

from ordercraft.plans.common_sql import CLEAN_CUSTOMERS, CLEAN_ORDERS, CLEAN_SELLERS, LINES, with_ctes

CENTROIDS = """pts AS (SELECT DISTINCT * FROM geolocation),
cen AS (
  SELECT geolocation_zip_code_prefix AS z, count(*) AS points, avg(geolocation_lat) AS lat,
    avg(geolocation_lng) AS lng
  FROM pts GROUP BY 1),
sc AS (
  SELECT z, s, row_number() OVER (PARTITION BY z ORDER BY n DESC, s ASC) AS rn
  FROM (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS s, count(*) AS n FROM pts GROUP BY 1, 2)),
centroids AS (
  SELECT cen.z AS zip_code_prefix, CAST(points AS BIGINT) AS points, lat, lng, sc.s AS state
  FROM cen JOIN sc ON sc.z = cen.z AND sc.rn = 1)"""

ZIP_CENTROIDS_SQL = with_ctes(CENTROIDS) + "SELECT * FROM centroids"

ZIP_COORDINATE_CONFLICTS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT {'a': geolocation_lat, 'b': geolocation_lng}) AS BIGINT) AS distinct_points,
  CAST(count(DISTINCT geolocation_city) AS BIGINT) AS distinct_cities,
  max(geolocation_lat) - min(geolocation_lat) AS lat_span, max(geolocation_lng) - min(geolocation_lng) AS lng_span
FROM geolocation GROUP BY 1
HAVING count(DISTINCT {'a': geolocation_lat, 'b': geolocation_lng}) >= 2"""

SELLER_CUSTOMER_DISTANCE_SQL = with_ctes(CLEAN_ORDERS, CLEAN_CUSTOMERS, CLEAN_SELLERS, LINES, CENTROIDS, """cust AS (
  SELECT customer_id, min(customer_zip_code_prefix) AS c_zip, min(customer_state) AS customer_state
  FROM clean_customers GROUP BY 1),
sell AS (
  SELECT seller_id, min(seller_zip_code_prefix) AS s_zip, min(seller_state) AS seller_state
  FROM clean_sellers GROUP BY 1),
d AS (
  SELECT sell.seller_state, cust.customer_state,
    2 * 6371.0 * asin(sqrt(pow(sin((radians(cc.lat) - radians(sc2.lat)) / 2), 2)
      + cos(radians(sc2.lat)) * cos(radians(cc.lat)) * pow(sin((radians(cc.lng) - radians(sc2.lng)) / 2), 2))) AS km
  FROM lines l
    JOIN (SELECT DISTINCT order_id, customer_id FROM clean_orders) o ON o.order_id = l.order_id
    JOIN cust ON cust.customer_id = o.customer_id
    JOIN sell ON sell.seller_id = l.seller_id
    JOIN centroids cc ON cc.zip_code_prefix = cust.c_zip
    JOIN centroids sc2 ON sc2.zip_code_prefix = sell.s_zip)""") + """
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS lines, avg(km) AS mean_distance_km,
  max(km) AS max_distance_km
FROM d GROUP BY 1, 2"""
