"""A path-based table store: each table is a Parquet folder under one root.

The root should be on storage every executor can reach (HDFS, S3, a shared
mount).  Writes replace a table in one Spark write action and return the
stored table read back, which also cuts the lineage of what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Ids of random digits take about half the space that Spark's default leaves them.
COMPRESSION = "zstd"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the stored rows."""
        df.write.mode("overwrite").parquet(self.path(name), compression=COMPRESSION)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("append").parquet(self.path(name), compression=COMPRESSION)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """True when the last write of ``name`` was completed: Spark leaves
        ``_SUCCESS`` behind only then."""
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_SUCCESS")
        return marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(marker)

    def child(self, name: str) -> "TableStore":
        return TableStore(self.spark, self.path(name))
