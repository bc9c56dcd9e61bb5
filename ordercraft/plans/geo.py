"""Zip-prefix geography: centroids, coordinate conflicts, shipping distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.plans.cleaning import CleanTables

EARTH_RADIUS_KM = 6371.0
ZIP = "geolocation_zip_code_prefix"


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinate of the distinct points of each zip prefix, and its most
    frequent state (ties to the smallest)."""
    pts = geolocation.dropDuplicates()
    centre = pts.groupBy(ZIP).agg(F.count(F.lit(1)).cast("long").alias("points"),
                                  F.avg("geolocation_lat").alias("lat"),
                                  F.avg("geolocation_lng").alias("lng"))
    state_counts = pts.groupBy(ZIP, "geolocation_state").agg(F.count(F.lit(1)).alias("n"))
    mode = state_counts.groupBy(ZIP).agg(
        F.min(F.struct(F.negative("n").alias("k"), F.col("geolocation_state").alias("s"))).alias("m"))
    return centre.join(mode, ZIP).select(F.col(ZIP).alias("zip_code_prefix"), "points", "lat", "lng",
                                         F.col("m.s").alias("state"))


def zip_coordinate_conflicts(geolocation: DataFrame) -> DataFrame:
    per = geolocation.groupBy(ZIP).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(F.struct("geolocation_lat", "geolocation_lng")).cast("long").alias("distinct_points"),
        F.count_distinct("geolocation_city").cast("long").alias("distinct_cities"),
        (F.max("geolocation_lat") - F.min("geolocation_lat")).alias("lat_span"),
        (F.max("geolocation_lng") - F.min("geolocation_lng")).alias("lng_span"))
    return per.where(F.col("distinct_points") >= 2).withColumnRenamed(ZIP, "zip_code_prefix")


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def seller_customer_distance(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                             sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Distance between seller and customer zip centroids per state pair.

    Centroids are attached to customers and sellers first, and lines are
    counted per (order, seller), since every line of that pair has the same
    distance: line-sized data passes through as few joins as possible.
    """
    cent = zip_centroids(geolocation)
    cust = customers.groupBy("customer_id").agg(F.min("customer_zip_code_prefix").alias("zip_code_prefix"),
                                                F.min("customer_state").alias("customer_state")) \
        .join(cent, "zip_code_prefix") \
        .select("customer_id", "customer_state", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    sell = sellers.groupBy("seller_id").agg(F.min("seller_zip_code_prefix").alias("zip_code_prefix"),
                                            F.min("seller_state").alias("seller_state")) \
        .join(cent, "zip_code_prefix") \
        .select("seller_id", "seller_state", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    buyers = orders.select("order_id", "customer_id").distinct().join(cust, "customer_id")
    pairs = lines.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n"))
    d = pairs.join(sell, "seller_id").join(buyers, "order_id") \
        .withColumn("km", haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")))
    return d.groupBy("seller_state", "customer_state").agg(
        F.sum("n").cast("long").alias("lines"),
        (F.sum(F.col("km") * F.col("n")) / F.sum("n")).alias("mean_distance_km"),
        F.max("km").alias("max_distance_km"))


def zip_centroids_job(spark: SparkSession, source: str) -> DataFrame:
    return zip_centroids(CleanTables.load(spark, source).raw.geolocation)


def zip_coordinate_conflicts_job(spark: SparkSession, source: str) -> DataFrame:
    return zip_coordinate_conflicts(CleanTables.load(spark, source).raw.geolocation)


def seller_customer_distance_job(spark: SparkSession, source: str) -> DataFrame:
    c = CleanTables.load(spark, source)
    return seller_customer_distance(c.lines(), c.orders, c.customers, c.sellers, c.raw.geolocation)
