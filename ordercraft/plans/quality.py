"""Data-quality reports over the raw and cleaned tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.functions.money import percent
from ordercraft.functions.time import is_unparsable
from ordercraft.operators.aggregates import approx_column_medians, with_scalars
from ordercraft.operators.profiling import (check_key, check_relationship, null_patterns, nulls_and_duplicates,
                                            stack_tables, table_profile)
from ordercraft.plans.cleaning import CleanTables
from ordercraft.schema import KEYS, PRODUCT_MEASURES, RAW_TABLES, RAW_TIME_COLUMNS, RELATIONSHIPS
from ordercraft.session import new_run_folder
from ordercraft.sources.store import TableStore
from ordercraft.sources.tables import RawTables, table_files


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Shape, types, ranked null counts and duplicates for every table."""
    return stack_tables([table_profile(name, df) for name, df in tables.items()])


def _first_files(df: DataFrame, n: int) -> list[str]:
    """The first files by name that hold ``n`` rows together, mostly one."""
    chosen, missing = [], n
    for file in table_files(df):
        if missing <= 0:
            break
        chosen.append(file)
        missing -= df.where(F.col("_metadata.file_path") == file).limit(missing).count()
    return chosen


def previews(tables: dict[str, DataFrame], n: int = 3) -> DataFrame:
    """The first ``n`` stored rows of each table (files by name), one row per
    value: text as stored in ``text_value``, numbers in ``number_value``, and
    null in both for a missing value.  The tables must be read from files."""
    frames = []
    for name, df in tables.items():
        early = F.col("_metadata.file_path").isin(_first_files(df, n)) & (F.col("_metadata.row_index") < n)
        first = df.where(early) \
            .select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row")) \
            .orderBy("__file", "__row").limit(n)
        values = []
        for at, field in enumerate(df.schema.fields, start=1):
            value, text = F.col(f"`{field.name}`"), field.dataType.typeName() == "string"
            number = F.lit(None).cast("double") if text else F.nullif(value.cast("double"), F.lit(float("nan")))
            values.append(F.struct(F.lit(field.name).alias("column_name"), F.lit(at).cast("long").alias("column_position"),
                                   (value if text else F.lit(None).cast("string")).alias("text_value"),
                                   number.alias("number_value")))
        numbered = first.withColumn("row_position", F.row_number().over(Window.orderBy("__file", "__row")).cast("long"))
        frames.append(numbered.select(F.lit(name).alias("table_name"), "row_position", F.inline(F.array(*values))))
    return stack_tables(frames)


def quality_rates(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name, df in tables.items():
        frames.append(nulls_and_duplicates(df).select(
            F.lit(name).alias("table_name"), "column_name",
            percent("null_count", "row_count").alias("null_percentage"),
            percent("duplicate_rows", "row_count").alias("duplicate_percentage")))
    return stack_tables(frames)


def null_pattern_report(tables: dict[str, DataFrame]) -> DataFrame:
    return stack_tables([null_patterns(name, df) for name, df in tables.items()])


def check_keys(tables: dict[str, DataFrame], keys=None) -> DataFrame:
    keys = keys or KEYS
    return stack_tables([check_key(t, tables[t], cols) for t, cols in keys])


def check_relationships(tables: dict[str, DataFrame], edges=None) -> DataFrame:
    edges = edges or RELATIONSHIPS
    return stack_tables([check_relationship(ct, tables[ct], cc, pt, tables[pt], pc) for ct, cc, pt, pc in edges])


def timestamp_parse_failures(tables: dict[str, DataFrame], columns=None) -> DataFrame:
    """Per raw time column: rows, nulls, present-but-unparsable and parsed values."""
    columns = columns or RAW_TIME_COLUMNS
    frames = []
    by_table: dict[str, list[str]] = {}
    for t, c in columns:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        df = tables[t]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(cols):
            aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.count_if(is_unparsable(c)).alias(f"u{i}")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', n{i}, u{i}" for i, c in enumerate(cols))
        frames.append(wide.selectExpr("rows", f"stack({len(cols)}, {stack}) as (column_name, null_rows, unparsable_rows)")
                      .select(F.lit(t).alias("table_name"), "column_name", F.col("rows").cast("long"),
                              F.col("null_rows").cast("long"), F.col("unparsable_rows").cast("long"))
                      .withColumn("parsed_rows", F.col("rows") - F.col("null_rows") - F.col("unparsable_rows")))
    return stack_tables(frames)


# Reference checks of each child table: (column, parent table, parent column, reason).
ORPHAN_CHECKS: dict[str, list[tuple[str, str, str, str]]] = {
    "shop_orders": [("customer_id", "customers", "customer_id", "unknown_customer")],
    "order_items": [("order_id", "shop_orders", "order_id", "unknown_order"),
                    ("product_id", "products", "product_id", "unknown_product"),
                    ("seller_id", "sellers", "seller_id", "unknown_seller")],
    "payments": [("order_id", "shop_orders", "order_id", "unknown_order")],
    "reviews": [("order_id", "shop_orders", "order_id", "unknown_order")],
}


def flag_orphans(child: DataFrame, checks, tables: dict[str, DataFrame]) -> DataFrame:
    """Add ``reasons``: the failed reference checks of each row (empty if none)."""
    d = child
    flags = []
    for i, (col, parent, pcol, reason) in enumerate(checks):
        keys = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct() \
            .withColumn(f"__ok{i}", F.lit(True))
        d = d.join(keys, col, "left")
        flags.append(F.when(F.col(f"__ok{i}").isNull(), F.lit(reason)))
    d = d.withColumn("reasons", F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return d.select(*child.columns, "reasons")


def quarantine_orphans(tables: dict[str, DataFrame], store: TableStore | None = None,
                       checks=None) -> DataFrame:
    """Split child rows into accepted rows and a quarantine of failed checks.

    With a store, writes ``accepted/<table>`` and ``quarantine/<table>``
    (the row plus ``table_name`` and ``reason``, once per failed check).
    Returns the failure counts per (table, reason).
    """
    checks = checks or ORPHAN_CHECKS
    counts = []
    for t, chk in checks.items():
        flagged = flag_orphans(tables[t], chk, tables).persist(StorageLevel.MEMORY_AND_DISK)
        failed = flagged.select(*tables[t].columns, F.explode("reasons").alias("reason")) \
            .withColumn("table_name", F.lit(t))
        if store is not None:
            store.replace(f"accepted/{t}", flagged.where(F.size("reasons") == 0).drop("reasons"))
            store.replace(f"quarantine/{t}", failed)
        counts.append(failed.groupBy("table_name", "reason").agg(F.count(F.lit(1)).cast("long").alias("row_count")))
    return stack_tables(counts)


def audit_cleaned(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column and surplus duplicate rows of each cleaned table."""
    frames = []
    for name, df in cleaned.items():
        frames.append(nulls_and_duplicates(df).select(
            F.lit(name).alias("table_name"), "column_name", "null_count", "duplicate_rows"))
    return stack_tables(frames)


def approx_heavy_sellers(lines: DataFrame, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Sellers holding at least ``share`` of all lines.

    ``freqItems`` runs the bounded-memory frequent-items counter and returns
    every seller above ``share * slack`` (plus possibly a few more), at most
    ``1 / (share * slack)`` candidates.  The candidates are then counted in
    one pass against a broadcast of that bounded list, which gives their
    line counts and drops false positives.
    """
    support = share * slack
    cands = lines.stat.freqItems(["seller_id"], support).select(
        F.explode(F.col("seller_id_freqItems")).alias("seller_id"))
    total = lines.agg(F.count(F.lit(1)).alias("__m"))
    counted = lines.join(F.broadcast(cands), "seller_id").groupBy("seller_id") \
        .agg(F.count(F.lit(1)).cast("long").alias("approx_lines"))
    return with_scalars(counted, total).where(F.col("approx_lines") >= F.col("__m") * share) \
        .select("seller_id", "approx_lines")


def _raw(spark: SparkSession, source: str, names=None) -> dict[str, DataFrame]:
    return RawTables(spark, source).as_dict(names or RAW_TABLES)


def profile_raw_tables_job(spark: SparkSession, source: str) -> DataFrame:
    tables = _raw(spark, source)
    store = TableStore(spark, new_run_folder(spark, "profile_raw_tables"))
    store.replace("previews", previews(tables))
    return store.replace("profile", profile_tables(tables))


def preview_raw_tables_job(spark: SparkSession, source: str) -> DataFrame:
    return previews(_raw(spark, source))


def quality_rates_job(spark: SparkSession, source: str) -> DataFrame:
    return quality_rates(_raw(spark, source))


def null_patterns_job(spark: SparkSession, source: str) -> DataFrame:
    return null_pattern_report(_raw(spark, source))


def check_keys_job(spark: SparkSession, source: str) -> DataFrame:
    return check_keys(_raw(spark, source))


def check_relationships_job(spark: SparkSession, source: str) -> DataFrame:
    return check_relationships(_raw(spark, source))


def timestamp_parse_failures_job(spark: SparkSession, source: str) -> DataFrame:
    return timestamp_parse_failures(_raw(spark, source))


def quarantine_orphans_job(spark: SparkSession, source: str) -> DataFrame:
    store = TableStore(spark, new_run_folder(spark, "quarantine_orphans"))
    counts = quarantine_orphans(_raw(spark, source), store)
    return store.replace("failure_counts", counts)


def cleaned_tables(c: CleanTables) -> dict[str, DataFrame]:
    return {"customers": c.customers, "orders": c.orders, "products": c.products, "items": c.items,
            "revenue": c.revenue, "payments": c.payments, "reviews": c.reviews, "sellers": c.sellers}


def audit_cleaned_tables_job(spark: SparkSession, source: str) -> DataFrame:
    return audit_cleaned(cleaned_tables(CleanTables.load(spark, source)))


def approx_heavy_sellers_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_heavy_sellers(CleanTables.load(spark, source).lines())


def approx_product_medians_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_column_medians(RawTables(spark, source).products, PRODUCT_MEASURES)
