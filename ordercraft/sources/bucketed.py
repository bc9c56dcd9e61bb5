"""Catalog tables cut into buckets by a key.

Tables with the same key and number of buckets are joined and grouped by that
key without a shuffle, however often.  This pays off for large tables that many
jobs join in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class BucketedTables:
    """Tables of ``database``, which is created at ``location`` when missing.

    ``buckets`` should grow with the tables: a task reads one bucket of each
    table, so aim at a few hundred megabytes per bucket.  The default is the
    session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, database: str, location: str, buckets: int | None = None):
        self.spark, self.database = spark, database
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :location", args={"location": location})

    def replace(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Overwrite table ``name``, one sorted file per bucket of ``key``."""
        (df.repartition(self.buckets, key).write.format("parquet").mode("overwrite")
         .bucketBy(self.buckets, key).sortBy(key).saveAsTable(f"`{self.database}`.`{name}`"))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")
