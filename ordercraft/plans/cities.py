"""One spelling per city across customers, sellers and geolocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.text import comparison_key, normalize_lower, normalize_upper
from ordercraft.operators.profiling import stack_tables
from ordercraft.plans.cleaning import CleanTables
from ordercraft.session import new_run_folder
from ordercraft.sources.store import TableStore

# Cleaned table -> prefix of its city and state columns.
CITY_TABLES = {"customers": "customer", "sellers": "seller", "geolocation": "geolocation"}


def _places(df: DataFrame, prefix: str) -> DataFrame:
    """The rows with ``spelling``, ``state`` and ``city_key`` of their city."""
    spelled = df.withColumns({"spelling": normalize_lower(f"{prefix}_city"), "state": normalize_upper(f"{prefix}_state")})
    return spelled.withColumn("city_key", comparison_key("spelling"))


def city_names(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per city, which is a state and a name without accents and
    punctuation: the spelling that most rows of all tables use (of equals the
    smallest), the number of spellings, and the city's rows in each table."""
    counted = [_places(tables[name], prefix).where("spelling IS NOT NULL").groupBy("state", "city_key", "spelling")
               .agg(F.count("*").alias("n")).withColumn("table", F.lit(name)) for name, prefix in CITY_TABLES.items()]
    rows = [F.sum(F.when(F.col("table") == name, F.col("n")).otherwise(0)).alias(f"{prefix}_rows") for name, prefix in CITY_TABLES.items()]
    spellings = stack_tables(counted).groupBy("state", "city_key", "spelling").agg(F.sum("n").alias("n"), *rows)
    return spellings.groupBy("state", "city_key").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "spelling"))["spelling"].alias("city_name"), F.count("*").alias("spellings"),
        *[F.sum(f"{prefix}_rows").alias(f"{prefix}_rows") for prefix in CITY_TABLES.values()])


def conform_city_names(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Store the three tables with the common spelling as their city; returns
    the :func:`city_names`.  Rows without a city stay as they are."""
    names = store.replace("city_names", city_names(tables))
    for name, prefix in CITY_TABLES.items():
        placed = _places(tables[name], prefix)
        same = placed["state"].eqNullSafe(names["state"]) & (placed["city_key"] == names["city_key"])
        city = F.col("city_name").alias(f"{prefix}_city")
        store.replace(name, placed.join(names, same, "left").select(*[city if c == f"{prefix}_city" else placed[c]
                                                                      for c in tables[name].columns]))
    return names


def conform_city_names_job(spark: SparkSession, source: str) -> DataFrame:
    c = CleanTables.load(spark, source)
    return conform_city_names({"customers": c.customers, "sellers": c.sellers, "geolocation": c.geolocation},
                              TableStore(spark, new_run_folder(spark, "conform_city_names")))
