"""Table profiles that are kept up to date file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.operators.aggregates import with_scalars
from ordercraft.operators.profiling import null_counts, row_digest
from ordercraft.sources.store import TableStore
from ordercraft.sources.tables import table_files


class StoredProfile:
    """Row, null and duplicate counts of one table of Parquet files.

    :meth:`update` reads only files it has not seen; earlier ones may be gone.
    The store holds a digest of every distinct row, to recognise repeated rows
    across files, and a log with one row per update.  An update that is
    interrupted leaves no trace in the log and is done again as a whole.
    """

    def __init__(self, store: TableStore, name: str):
        self.store = store.child(name)

    def _log(self) -> DataFrame | None:
        return self.store.read("log") if self.store.exists("log") else None

    def update(self, table: DataFrame) -> None:
        """Take in the files of ``table`` whose paths are new."""
        log = self._log()
        known, number, columns = set(), 0, table.columns
        if log is not None:
            known = {r[0] for r in log.select(F.explode("files")).collect()}
            number, columns = log.agg(F.max("number"), F.min_by("columns", "number")).first()
        files = sorted(set(table_files(table)) - known)
        if not files:
            return
        rows = table.where(F.col("_metadata.file_path").isin(files)).select(*[f"`{c}`" for c in columns])
        digests = rows.select(row_digest(rows).alias("row")).distinct()
        if log is not None:
            digests = digests.join(self._digests(number), "row", "left_anti")
        added = self.store.replace(f"digests/update={number + 1}", digests)
        entry = with_scalars(with_scalars(
            null_counts(rows).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "null_count"))).alias("nulls")),
            rows.agg(F.count("*").alias("row_count"))), added.agg(F.count("*").alias("distinct_rows")))
        self.store.append("log", entry.select(
            F.lit(number + 1).alias("number"), F.array(*map(F.lit, columns)).alias("columns"),
            F.array(*map(F.lit, files)).alias("files"), "row_count", "distinct_rows", "nulls"))

    def _digests(self, number: int) -> DataFrame:
        return self.store.read("digests").where(F.col("update") <= number).select("row")

    def read(self, updates: int | None = None) -> DataFrame:
        """One row per column: ``column_name``, ``row_count``, ``null_count``
        and the table's ``duplicate_rows``, from the log alone; with
        ``updates``, as they were after that many."""
        log = self.store.read("log")
        if updates is not None:
            log = log.where(F.col("number") <= updates)
        total = log.agg(F.sum("row_count").alias("row_count"),
                        F.sum(F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"))
        return with_scalars(log.select(F.explode("nulls").alias("column_name", "nulls"))
                            .groupBy("column_name").agg(F.sum("nulls").alias("null_count")), total) \
            .select("column_name", "row_count", "null_count", "duplicate_rows")
