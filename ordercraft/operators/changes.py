"""What changed between two states of a keyed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.operators.profiling import row_digest


def _sides() -> list[Column]:
    """Which of the two states hold a value."""
    return [F.bool_or(~F.col("__later")).alias("__in_earlier"), F.bool_or("__later").alias("__in_later")]


def changes(earlier: DataFrame, later: DataFrame, key: list[str]) -> DataFrame:
    """One row per key whose rows differ: ``key_value``, ``change`` and
    ``changed_columns``.

    A key stands for the set of its distinct rows, so repeated rows and row
    order do not matter; nulls are equal, and so are NaNs.  ``change`` is
    ``added``, ``removed`` or ``changed``.  For changed keys
    ``changed_columns`` lists, in table order, the columns whose sets of values
    differ; it is empty where only their combination does.  A column that one
    state lacks counts as null there.

    Rows are compared by digest.  Whole rows are read again for changed keys
    alone, and no task has to hold all rows of a key.
    """
    both = earlier.withColumn("__later", F.lit(False)).unionByName(
        later.withColumn("__later", F.lit(True)), allowMissingColumns=True)
    columns = [c for c in both.columns if c != "__later"]
    rows = both.groupBy(*key, row_digest(both, columns).alias("__row")).agg(*_sides())
    keys = rows.groupBy(*key).agg(
        F.bool_or("__in_earlier").alias("__in_earlier"), F.bool_or("__in_later").alias("__in_later"),
        F.bool_or(F.col("__in_earlier") != F.col("__in_later")).alias("__differs")).where("__differs")

    def same_key(a: DataFrame, b: DataFrame) -> Column:
        return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in key])

    changed = keys.where("__in_earlier AND __in_later").select(*key)
    values = F.explode(F.array(*[F.struct(F.lit(at).alias("at"), row_digest(both, [c]).alias("value"))
                                 for at, c in enumerate(columns)]))
    differing = (both.join(changed, same_key(both, changed), "left_semi").select(*key, "__later", values.alias("__v"))
                 .groupBy(*key, "__v").agg(*_sides()).where("__in_earlier != __in_later")
                 .groupBy(*key).agg(F.array_sort(F.collect_set("__v.at")).alias("__at")))
    names = F.array(*[F.lit(c) for c in columns])
    listed = F.concat_ws(",", F.transform(F.coalesce("__at", F.array().cast("array<int>")), lambda at: F.get(names, at)))
    change = F.when(~F.col("__in_earlier"), "added").when(~F.col("__in_later"), "removed").otherwise("changed")
    return keys.join(differing, same_key(keys, differing), "left").select(
        F.concat_ws(",", *[keys[k].cast("string") for k in key]).alias("key_value"), change.alias("change"),
        F.when(change == "changed", listed).alias("changed_columns"))
