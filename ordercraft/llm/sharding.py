"""Shards that all hold the same mixture of sources.

Rows are shuffled inside each source by a seeded hash and get a fractional
rank between 0 and 1.  Sorting all rows by that rank interleaves the sources
in proportion to their sizes, so any contiguous cut holds the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.llm.text import group_key
from ordercraft.sources.tables import read_table

SHARDS = 40
# Slices that a source, and the whole table, are numbered in.
SLICES = 4096


def interleaved_shards(rows: DataFrame, stratum: str = "source", shards: int = SHARDS, seed: int = 0,
                       slices: int = SLICES) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in
    each shard) so that shards differ by at most one row and hold every
    stratum in proportion.

    No sort or window ever sees a whole stratum: hashes put its rows into
    ``slices`` slices, a row's rank is its number inside its slice plus the
    rows of earlier slices, and the final order is numbered the same way.
    The offsets of the final slices follow from the stratum sizes alone.

    A null stratum is a stratum of its own.  Repeated rows are spread like
    any others.  Existing columns named ``shard`` or ``slot`` are replaced;
    all other columns stay.  An empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(F.struct(*kept).alias("row"), group_key(F.col(stratum)).alias("s"),
                        F.xxhash64(F.lit(seed), *kept).alias("h")) \
        .withColumn("slice", F.pmod("h", F.lit(slices)))

    counts = keyed.groupBy("s", "slice").agg(F.count("*").alias("n"))
    by_slice = Window.partitionBy("s").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select("s", "slice", (F.sum("n").over(by_slice) - F.col("n")).alias("start"),
                           F.sum("n").over(Window.partitionBy("s")).alias("size"))
    in_slice = F.row_number().over(Window.partitionBy("s", "slice").orderBy("h"))
    ranked = keyed.join(starts, ["s", "slice"]) \
        .select("row", "s", "h", "size", (2 * (F.col("start") + in_slice) - 1).alias("odd")) \
        .withColumn("cut", F.expr(f"odd * {slices} div (2 * size)"))

    # Rows whose fractional rank odd / (2 * size) lies before each cut.
    sizes = counts.groupBy("s").agg(F.sum("n").alias("size")).groupBy("size").agg(F.count("*").alias("strata"))
    cuts = sizes.withColumn("cut", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))) \
        .groupBy("cut").agg(F.expr(f"sum(strata * ((2 * size * cut + {slices - 1}) div {2 * slices}))").alias("before"),
                            F.expr("sum(strata * size)").alias("total"))
    in_cut = Window.partitionBy("cut").orderBy(F.col("odd") / (2 * F.col("size")), "s", "h")
    return ranked.join(F.broadcast(cuts), "cut") \
        .select("row", "total", (F.col("before") + F.row_number().over(in_cut) - 1).alias("at")) \
        .withColumn("shard", F.expr(f"cast(at * {shards} div total as int)")) \
        .select("row.*", "shard", F.expr(f"at - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def shard_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's shard and slot, with its stored size and checksum."""
    rows = read_table(spark, source, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"))
    return interleaved_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
