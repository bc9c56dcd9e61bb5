"""Moving tables in and out: CSV ingest (plain files and ZIP archives), CSV
export of the cleaned layer, and keyed upserts of later batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.operators.changes import changes
from ordercraft.operators.profiling import stack_tables, value_counts
from ordercraft.plans.cleaning import CleanTables, clean_orders
from ordercraft.schema import KEYS, RAW_TYPES
from ordercraft.session import new_run_folder
from ordercraft.sources.archive import read_archive
from ordercraft.sources.csv_files import apply_types, column_facts, read_csv, write_csv
from ordercraft.sources.store import TableStore
from ordercraft.sources.zipped import read_zipped_csv


def _has_files(spark: SparkSession, folder: str, glob: str) -> bool:
    try:
        return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder) \
            .select("path").limit(1).count() > 0
    except AnalysisException:
        return False


def read_raw_table(spark: SparkSession, folder: str, types: dict[str, str] | None = None) -> DataFrame:
    """All ``*.csv`` files and the CSV members of all ``*.zip`` archives of one
    table folder, typed by the declared schema; other columns are kept as text."""
    parts = []
    if _has_files(spark, folder, "*.csv"):
        parts.append(read_csv(spark, folder, types, glob="*.csv"))
    if _has_files(spark, folder, "*.zip"):
        parts.append(read_zipped_csv(spark, folder, "*.csv", types))
    if not parts:
        raise FileNotFoundError(f"no CSV files or ZIP archives in {folder}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def ingest_raw_csv(spark: SparkSession, landing: str, store: TableStore,
                   types: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Load ``landing/<table>/`` for every declared table into a typed raw
    table of the store; return table_name, row_count, column_count."""
    types = types or RAW_TYPES
    counts = []
    for table, cols in types.items():
        stored = store.replace(table, read_raw_table(spark, f"{landing.rstrip('/')}/{table}", cols))
        counts.append(stored.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count",
            F.lit(len(stored.columns)).cast("long").alias("column_count")))
    return stack_tables(counts)


def ingest_untyped_csv(spark: SparkSession, landing: str, store: TableStore, tables: list[str]) -> DataFrame:
    """Load ``landing/<table>/`` for tables whose types nobody declared.

    Each column gets the narrowest of bigint, double and string that holds all
    its values, and the typed table is stored.  Returns one row per column:
    table_name, column_name, column_position, missing_values, inferred_type.
    """
    found = []
    for table in tables:
        text = store.replace(f"_text/{table}", read_raw_table(spark, f"{landing.rstrip('/')}/{table}"))
        facts = store.replace(f"_columns/{table}", column_facts(text))
        types = {r["column_name"]: r["inferred_type"] for r in facts.collect()}
        store.replace(table, apply_types(text, types, []))
        found.append(facts.select(F.lit(table).alias("table_name"), "*"))
    return stack_tables(found)


def ingest_dataset_archive(spark: SparkSession, archive: str, store: TableStore,
                           types: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Load every CSV file of one ZIP archive into a typed table of the store.

    The whole archive is unpacked and checked before the first table is
    replaced, so a damaged one changes nothing.  Returns one row per column:
    table_name, column_name, row_count, missing_values, distinct_values.
    """
    scratch = TableStore(spark, new_run_folder(spark, "unpacked_archive"))
    tables = read_archive(spark, archive, scratch, types or RAW_TYPES)
    return stack_tables([value_counts(store.replace(name, rows)).select(F.lit(name).alias("table_name"), "*")
                         for name, rows in sorted(tables.items())])


def diff_raw_exports(earlier: dict[str, DataFrame], later: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Compare two full exports of the raw tables by their stated keys and
    store the differences as ``change_log``; returns it: table_name, key_value,
    change, changed_columns."""
    return store.replace("change_log", stack_tables([
        changes(earlier[name], later[name], key).select(F.lit(name).alias("table_name"), "*") for name, key in KEYS]))


def export_csv(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table to ``root/<name>`` (replacing it) and count what reads back."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        write_csv(df, path)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        back = read_csv(spark, path, types, null_tokens=[""])
        counts.append(back.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return stack_tables(counts)


class KeyedTable:
    """A table kept one row per key, updated by upserts into new versions.

    Each merge writes a complete new version folder and then adds its number to
    the small ``_version`` log, so readers see either the old or the new
    table, and an interrupted merge leaves the current version intact.
    """

    def __init__(self, store: TableStore, name: str, key: str):
        self.store, self.name, self.key = store, name, key

    def version(self) -> int:
        if not self.store.exists(f"{self.name}/_version"):
            return 0
        return self.store.read(f"{self.name}/_version").agg(F.max("version")).first()[0]

    def read(self) -> DataFrame:
        return self.store.read(f"{self.name}/v{self.version()}")

    def _publish(self, df: DataFrame) -> DataFrame:
        v = self.version() + 1
        self.store.replace(f"{self.name}/v{v}", df)
        pointer = self.store.spark.createDataFrame([(v,)], "version int")
        self.store.append(f"{self.name}/_version", pointer)
        return self.read()

    def create(self, batch: DataFrame) -> DataFrame:
        return self._publish(batch.dropDuplicates([self.key]))

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Insert new keys and replace existing ones by the batch's row.

        Rows of one batch that share a key must be copies of each other.
        Merging the same batch twice leaves the table unchanged.
        """
        incoming = batch.dropDuplicates([self.key])
        kept = self.read().join(incoming.select(self.key), self.key, "left_anti")
        return self._publish(kept.unionByName(incoming))


def upsert_clean_orders(first_batch: DataFrame, later_batch: DataFrame, store: TableStore) -> DataFrame:
    """Store the cleaned first batch keyed by ``order_id``, then merge the
    cleaned later batch into it; returns the final table."""
    table = KeyedTable(store, "clean_orders", "order_id")
    table.create(clean_orders(first_batch))
    return table.upsert(clean_orders(later_batch))


def export_clean_csv_job(spark: SparkSession, source: str) -> DataFrame:
    c = CleanTables.load(spark, source)
    tables = {"customers": c.customers, "orders": c.orders, "products": c.products, "order_items": c.items,
              "payments": c.payments, "reviews": c.reviews, "sellers": c.sellers}
    return export_csv(tables, new_run_folder(spark, "export_clean_csv"))
