"""Profiling: shapes, null counts, duplicate counts, null patterns, key and
relationship checks.  Every function scans its table a fixed number of times,
however many columns it has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.operators.aggregates import with_scalars


def _missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    dtype = df.schema[name].dataType.typeName()
    c = F.col(f"`{name}`")
    return (c.isNull() | F.isnan(c)) if dtype in ("double", "float") else c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``column_position``, ``null_count``."""
    cols = df.columns
    wide = df.agg(*[F.count_if(_missing(df, c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', {i + 1}L, c{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, column_position, null_count)") \
        .select("column_name", F.col("column_position").cast("long"), F.col("null_count").cast("long"))


def value_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``row_count``, ``missing_values``
    and ``distinct_values``, the exact number of different values present."""
    counts = [c for i, name in enumerate(df.columns) for c in (
        F.count_if(_missing(df, name)).alias(f"m{i}"),
        F.count_distinct(F.when(~_missing(df, name), F.col(f"`{name}`"))).alias(f"d{i}"))]
    rows = [F.struct(F.lit(name).alias("column_name"), "row_count", F.col(f"m{i}").alias("missing_values"),
                     F.col(f"d{i}").alias("distinct_values")) for i, name in enumerate(df.columns)]
    return df.agg(F.count("*").alias("row_count"), *counts).select(F.inline(F.array(*rows)))


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """128 bits that stand for a whole row; rows get the same digest only if
    they are equal, nulls included.  Far cheaper to shuffle than the row."""
    cols = [F.col(f"`{c}`") for c in columns or df.columns]
    # Hash functions skip nulls, so the places of nulls are hashed as well.
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols])
    return F.struct(F.xxhash64(nulls, *cols).alias("a"), F.xxhash64(*reversed(cols), nulls).alias("b"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``duplicate_rows`` (rows minus distinct rows, nulls equal)."""
    digest = row_digest(df)
    groups = df.groupBy(digest["a"].alias("__a"), digest["b"].alias("__b")).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
                      F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def nulls_and_duplicates(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``column_position``, ``null_count``,
    plus the table's ``row_count`` and ``duplicate_rows``.

    Nulls are counted in a plain scan; only row digests are shuffled, to count
    duplicates.
    """
    return with_scalars(null_counts(df), duplicate_count(df))


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: position, type, table rows and columns, nulls, null rank and
    the table's surplus duplicate rows."""
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, data_type string")
    rank = Window.orderBy(F.desc("null_count"), F.asc("column_position"))
    return (nulls_and_duplicates(df).join(F.broadcast(types), "column_name")
            .select(F.lit(name).alias("table_name"), "column_name", "column_position", "data_type",
                    "row_count", F.lit(len(df.columns)).cast("long").alias("column_count"),
                    "null_count", F.row_number().over(rank).cast("long").alias("null_rank"),
                    "duplicate_rows"))


def null_patterns(name: str, df: DataFrame) -> DataFrame:
    """Which columns are missing together, and in how many rows."""
    cols = df.columns
    flags = [F.when(_missing(df, c), F.lit(c)) for c in cols]
    pattern = F.concat_ws(",", *flags)
    counts = F.size(F.filter(F.array(*[_missing(df, c) for c in cols]), lambda x: x))
    return (df.select(pattern.alias("null_columns"), counts.cast("long").alias("null_columns_count"))
            .groupBy("null_columns", "null_columns_count")
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "null_columns", "null_columns_count", "row_count"))


def check_key(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows, rows with a null key part, distinct keys, repeated keys, surplus rows."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    per_key = (df.select(*cols, any_null.alias("__null"))
               .groupBy("__null", *cols).agg(F.count(F.lit(1)).alias("__n")))
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.count_if(~F.col("__null")).cast("long").alias("distinct_keys"),
        F.count_if(~F.col("__null") & (F.col("__n") > 1)).cast("long").alias("repeated_keys"),
    ).select(F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "row_count",
             "null_key_rows", "distinct_keys", "repeated_keys",
             (F.col("row_count") - F.col("null_key_rows") - F.col("distinct_keys")).alias("surplus_rows"))


def check_relationship(child_name: str, child: DataFrame, child_col: str,
                       parent_name: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows, null references, orphan rows and distinct orphan values.

    The child is first reduced to (reference, rows) so the anti join shuffles
    one row per distinct reference; the parent side is a distinct key list.
    """
    refs = child.groupBy(F.col(child_col).alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
    keys = parent.select(F.col(parent_col).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    orphans = refs.where(F.col("__ref").isNotNull()).join(keys, "__ref", "left_anti")
    totals = refs.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("child_rows"),
                      F.coalesce(F.sum(F.when(F.col("__ref").isNull(), F.col("__n"))), F.lit(0))
                      .cast("long").alias("null_rows"))
    orphan_totals = orphans.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("orphan_rows"),
                                F.count(F.lit(1)).cast("long").alias("orphan_values"))
    return with_scalars(totals, orphan_totals).select(
        F.lit(child_name).alias("child_table"), F.lit(child_col).alias("child_column"),
        F.lit(parent_name).alias("parent_table"), F.lit(parent_col).alias("parent_column"),
        "child_rows", "null_rows", "orphan_rows", "orphan_values")


def stack_tables(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
