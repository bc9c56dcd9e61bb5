"""Loading the raw tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source>/<name>.parquet``."""
    return spark.read.parquet(table_path(source, name))


def table_files(table: DataFrame) -> list[str]:
    """The files behind ``table``, sorted, written as in ``_metadata.file_path``
    (a file system without a host has one slash there, not three)."""
    return sorted(f.replace(":///", ":/", 1) for f in table.inputFiles())


class RawTables:
    """Lazy access to the raw tables of a folder: ``raw.shop_orders`` etc.

    Reading is lazy, so a job only scans the tables (and, thanks to column
    pruning, the columns) it uses.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def as_dict(self, names) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}
