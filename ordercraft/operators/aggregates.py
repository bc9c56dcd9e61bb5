"""Grouped and global aggregates with explicit null semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.money import MONEY_TOTAL


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of ``one_row`` (a global aggregate, so exactly one
    row) to each row of ``df``.

    The values come from one scalar subquery that runs once and reaches every
    task as a constant, so no rows are joined or paired.
    """
    s = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("__s")).scalar()
    return df.withColumn("__s", s).withColumns({c: F.col("__s").getField(c) for c in one_row.columns}).drop("__s")


def sum_by_key(df: DataFrame, key: str, value: Column | str, alias: str) -> DataFrame:
    """Exact sum per key: null keys are dropped and an all-null group gives 0.

    The grouped sum runs with partial (map-side) aggregation, so a hot key
    costs one row per input partition in the shuffle.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.coalesce(F.sum(v).cast(MONEY_TOTAL), F.lit(0).cast(MONEY_TOTAL)).alias(alias)))


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in double/float columns, so NaN counts as missing."""
    float_cols = [f.name for f in df.schema.fields
                  if f.dataType.typeName() in ("double", "float") and (cols is None or f.name in cols)]
    if not float_cols:
        return df
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in float_cols})


def column_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact medians of ``cols``, nulls and NaN ignored.

    For an even count the median is the mean of the two middle values.  The
    result is a single row with one double column per input column.  No task
    holds a whole column's values (see ``grouped_median``).
    """
    clean = nan_to_null(df.select(*cols)).select(*[F.col(c).cast("double").alias(c) for c in cols])
    medians = grouped_median(clean.unpivot([], cols, "__column", "__value"), ["__column"], "__value", few_groups=True)
    return medians.agg(*[F.max(F.when(F.col("__column") == c, F.col("median"))).alias(c) for c in cols])


def approx_column_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate medians from one pass of quantile sketches.

    Each returned value is a data value whose rank is within ``n / accuracy``
    of the middle rank, and memory per task is bounded by the accuracy.
    """
    clean = nan_to_null(df.select(*cols))
    aggs = []
    for c in cols:
        aggs.append(F.count(c).alias(f"n__{c}"))
        aggs.append(F.percentile_approx(F.col(c), 0.5, accuracy).alias(f"m__{c}"))
    wide = clean.agg(*aggs)
    stack = ", ".join(f"'{c}', `n__{c}`, `m__{c}`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, n, approx_median)") \
        .select("column_name", F.col("n").cast("long").alias("n"),
                F.col("approx_median").cast("double").alias("approx_median"))


def fill_with_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace null and NaN in ``cols`` by each column's exact median.

    The medians are a one-row table added as constants; an all-missing
    column stays null.
    """
    medians = column_medians(df, cols).select([F.col(c).alias(f"__median_{c}") for c in cols])
    joined = with_scalars(df, medians)
    filled = {c: F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c).cast("double")), F.col(f"__median_{c}"))
              for c in cols}
    return joined.withColumns(filled).select(*df.columns)


def grouped_median(df: DataFrame, keys: list[str], value: str, buckets: int = 64,
                   accuracy: int = 10000, few_groups: bool = False) -> DataFrame:
    """Exact median of ``value`` per group without holding a group in one place.

    1. A quantile sketch per group gives ``buckets - 1`` cut points.
    2. Each value is assigned a bucket; bucket counts and their running sums
       locate the one or two buckets that hold the middle ranks.
    3. Only the values of those buckets are counted by value, and running
       counts over the distinct values find the middle value(s).

    With an even count the median is the mean of the two middle values.
    Memory per task is bounded by the sketch and by one bucket's distinct
    values, never by a whole group.  Set ``few_groups`` where the number of
    groups is known to be small: the cut points then go to every task, and
    the values are not shuffled by a handful of keys.
    """
    v = df.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    bounds = v.groupBy(*keys).agg(F.percentile_approx("__v", probs, accuracy).alias("__bounds"),
                                  F.count(F.lit(1)).alias("__n"))
    if few_groups:
        bounds = F.broadcast(bounds)
    vb = v.join(bounds, keys).withColumn("__b", F.size(F.filter("__bounds", lambda b: b < F.col("__v"))))
    counts = vb.groupBy(*keys, "__b", "__n").agg(F.count(F.lit(1)).alias("__c"))
    by_bucket = Window.partitionBy(*keys).orderBy("__b")
    cum = counts.withColumn("__hi", F.sum("__c").over(by_bucket)).withColumn("__lo", F.col("__hi") - F.col("__c"))
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.floor(F.col("__n") / 2) + 1
    lo, hi = F.col("__lo"), F.col("__hi")
    need = cum.where(((k1 > lo) & (k1 <= hi)) | ((k2 > lo) & (k2 <= hi))).select(*keys, "__b", "__lo", "__n")
    if few_groups:
        need = F.broadcast(need)
    per_value = vb.select(*keys, "__b", "__v").join(need, keys + ["__b"]) \
        .groupBy(*keys, "__b", "__lo", "__n", "__v").agg(F.count(F.lit(1)).alias("__c"))
    by_value = Window.partitionBy(*keys, "__b").orderBy("__v")
    ranked = per_value.withColumn("__hi", F.col("__lo") + F.sum("__c").over(by_value)) \
        .withColumn("__start", F.col("__hi") - F.col("__c"))
    start, end = F.col("__start"), F.col("__hi")
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when((k1 > start) & (k1 <= end), F.col("__v"))).alias("__a"),
        F.max(F.when((k2 > start) & (k2 <= end), F.col("__v"))).alias("__z"))
    return picked.select(*keys, ((F.col("__a") + F.col("__z")) / 2).alias("median"))
