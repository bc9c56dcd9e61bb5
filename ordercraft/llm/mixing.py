"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of copies in the mix.  Among
all rates that give each source its target number of words, the chosen ones
are the closest to 1 in relative entropy; they have the form
``min(max_copies, exp(lambda * size))`` with one ``lambda`` per source, which
Newton's method finds on the convex dual.  Rates are then rounded to copies,
and what a source still lacks or has too much is made up by a few documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.llm.text import group_key, stored
from ordercraft.session import ensure_checkpoint_dir
from ordercraft.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
# Largest relative gap between a source's expected words and its target.
TOLERANCE = 1e-9
# Rates are rounded to this many parts before copies are dealt out.
PARTS = 1_000_000
# Starting points tried for each source's rounding; the closest one is taken.
PHASES = 32
# Documents per source whose copies may be changed after rounding.
ADJUSTED = 8
# Slices that documents of one source and size are numbered in.
SLICES = 64


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``s``, ``source_size``).

    Sources in code point order, null last, take the ``weights`` in turn and
    split ``share`` times all words by them.  A target stops at
    ``max_copies`` times its source; the excess is shared again by weight
    until no source is above.  Each round brings two sums to the driver.
    """
    turn = F.row_number().over(Window.orderBy(F.col("s") == "", "s")) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                        (turn % len(weights) + 1).cast("int"))).checkpoint()
    most = max_copies * F.col("source_size")
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = most <= level * F.col("weight")
        used, open_weight = weighed.agg(F.sum(F.when(full, most).otherwise(0)),
                                        F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not open_weight or (budget - used) / open_weight <= level:
            return weighed.withColumn("target", F.least(most.cast("double"),
                                                        F.col("weight") * (level if open_weight else math.inf)))
        level = (budget - used) / open_weight


def balanced_rates(classes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add each source's dual ``lambda`` to ``targets``.

    ``classes`` counts the documents (``n``) of each source and size.  One
    Newton step for all sources is one aggregation over it.  The solution is
    bracketed from the start by what it would be if all documents had the
    source's smallest or its word-weighted mean size, and a step that leaves
    the bracket is replaced by its middle.
    """
    goal = F.log(F.col("target") / F.col("source_size"))
    shortest, usual = F.col("least_size") / F.col("mean_size"), F.col("square_size") / F.col("source_size") / F.col("mean_size")
    full, most = F.col("target") >= max_copies * F.col("source_size"), F.lit(math.log(max_copies)) / shortest
    state = targets.where("source_size > 0 and target > 0") \
        .withColumns({"lambda": F.when(full, most).otherwise(goal / usual), "low": F.when(goal < 0, goal / shortest).otherwise(0.0),
                      "high": F.when(goal < 0, goal / usual).otherwise(most), "gap": F.lit(1.0)})
    rate = F.exp(F.col("lambda") * tilt())
    words = F.col("n") * F.col("size")
    while True:
        moved = classes.join(state, "s").groupBy("s").agg(
            F.sum(words * F.least(rate, F.lit(float(max_copies)))).alias("got"),
            F.sum(F.when(rate < max_copies, words * tilt() * rate).otherwise(0.0)).alias("slope"))
        under = F.col("got") < F.col("target")
        state = state.join(moved, "s").withColumns({
            "gap": F.abs(F.col("got") / F.col("target") - 1),
            "low": F.when(under, F.col("lambda")).otherwise(F.col("low")),
            "high": F.when(under, F.col("high")).otherwise(F.col("lambda"))})
        newton = F.when(F.col("slope") > 0, F.col("lambda") - (F.col("got") - F.col("target")) / F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        settled = (F.col("gap") <= TOLERANCE) | (F.col("high") - F.col("low") < 1e-15 * F.greatest(F.lit(1.0), F.abs("high")))
        state = state.withColumn("lambda", F.when(settled, F.col("lambda")).when(inside, newton)
                                 .otherwise((F.col("low") + F.col("high")) / 2)) \
            .withColumn("settled", settled).drop("got", "slope").checkpoint()
        if state.where(~F.col("settled")).isEmpty():
            return targets.join(state.select("s", "lambda"), "s", "left")
        state = state.drop("settled")


def tilt():
    """A document's size in units of its source's mean, which keeps lambdas near 1."""
    return F.col("size") / F.col("mean_size")


def adjustments(lined: DataFrame, gaps: DataFrame, max_copies: int = MAX_COPIES, adjusted: int = ADJUSTED) -> DataFrame:
    """``s``, ``size`` and ``change``: copies to add to one document of that
    size, so that each source comes as near its target as a few documents allow.

    ``lined`` holds each source's sizes with the ``copies`` of their first
    document and ``gaps`` the words (``rest``) each source lacks.  Up to
    ``adjusted`` sizes take part, those around a third of the gap first.  All
    combinations of changes are tried one document at a time; of those with
    equal sums, one goes on, so their number stays small.
    """
    near = F.abs(F.col("size") - F.abs("rest") / 3)
    picked = lined.where("size > 0").join(gaps, "s") \
        .withColumn("k", F.row_number().over(Window.partitionBy("s").orderBy(near, "size"))) \
        .where(F.col("k") <= adjusted).select("s", "k", "size", "copies")
    tried = gaps.where("rest <> 0").select("s", "rest", F.array().cast("array<struct<size: long, change: int>>").alias("changes"))
    for k in range(1, adjusted + 1):
        one = picked.where(F.col("k") == k).select("s", "size", "copies")
        steps = F.explode(F.coalesce(F.sequence(-F.col("copies"), max_copies - F.col("copies")), F.array(F.lit(0))))
        change = F.when(F.col("change") != 0, F.array(F.struct("size", "change"))).otherwise(F.array())
        tried = tried.join(one, "s", "left").withColumn("change", steps) \
            .select("s", (F.col("rest") - F.coalesce(F.col("size") * F.col("change"), F.lit(0))).alias("rest"),
                    F.concat("changes", change).alias("changes")) \
            .groupBy("s", "rest").agg(F.min(F.struct(F.size("changes").alias("n"), "changes"))["changes"].alias("changes"))
    best = F.min(F.struct(F.abs("rest").alias("gap"), F.size("changes").alias("n"), "changes"))["changes"]
    return tried.groupBy("s").agg(best.alias("changes")).select("s", F.inline("changes"))


def mix_copies(documents: DataFrame, size: str, source: str = "source", weights: tuple[int, ...] = WEIGHTS,
               share: float = SHARE, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0 to ``max_copies``).

    Copies are rounded systematically: documents of a source stand in order
    of size, fractions of a copy add up along that line, and a document gets
    one more whenever the sum passes a whole number.  Of several starting points
    for the sum, the one that ends closest is taken, and :func:`adjustments`
    close what gap is left.  Reruns agree.  The line is
    summed over counts per size first; documents of one size are numbered in
    slices, so no task holds a whole source or size.

    A null source is a source of its own.  Documents of size 0 add no words.
    Repeated rows are documents like any others.  Existing columns of the
    added names are replaced, and an empty table stays empty.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    kept = [c for c in documents.columns if c not in ("source_size", "target", "copies")]
    keyed = documents.select(F.struct(*kept).alias("row"), group_key(F.col(source)).alias("s"),
                             F.col(size).cast("long").alias("size"), F.xxhash64(F.lit(seed), *kept).alias("h")) \
        .withColumn("slice", F.pmod("h", F.lit(SLICES)))
    slices = stored(keyed.groupBy("s", "size", "slice").agg(F.count("*").alias("n")), "mix-sizes")
    classes = slices.groupBy("s", "size").agg(F.sum("n").alias("n"))
    sources = classes.groupBy("s").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"),
                                       F.sum("n").alias("documents"),
                                       F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least_size"),
                                       F.sum(F.col("n") * F.pow("size", F.lit(2))).alias("square_size")) \
        .withColumn("mean_size", F.col("source_size") / F.col("documents"))
    duals = balanced_rates(classes, source_targets(sources, weights, share, max_copies), max_copies)

    parts = F.round(PARTS * F.least(F.exp(F.col("lambda") * tilt()), F.lit(float(max_copies)))).cast("long")
    line = Window.partitionBy("s").orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lined = classes.join(duals, "s") \
        .withColumn("parts", F.coalesce(parts, F.lit(0))) \
        .withColumn("start", F.sum(F.col("n") * F.col("parts")).over(line) - F.col("n") * F.col("parts")) \
        .select("s", "size", "n", "source_size", "target", "parts", "start")
    phased = lined.withColumn("phase", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"),
                                                            F.lit(PARTS // PHASES).cast("long"))))
    taken = F.expr(f"sum(size * ((start + n * parts + phase) div {PARTS} - (start + phase) div {PARTS}))")
    phases = phased.groupBy("s", "phase").agg((F.round(F.first("target")).cast("long") - taken).alias("rest")) \
        .groupBy("s").agg(F.min(F.struct(F.abs("rest"), "phase", "rest")).alias("best")).select("s", "best.phase", "best.rest")
    lined = stored(lined.join(phases, "s").withColumn("start", F.col("start") + F.col("phase")).drop("n", "phase"), "mix-line")
    first_copies = F.expr(f"cast((start + parts) div {PARTS} - start div {PARTS} as int)")
    changes = adjustments(lined.select("s", "size", first_copies.alias("copies")), lined.select("s", "rest").distinct(), max_copies)
    lined = lined.drop("rest").join(changes, ["s", "size"], "left")
    in_class = Window.partitionBy("s", "size").orderBy("slice") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sliced = slices.withColumn("ahead", F.sum("n").over(in_class) - F.col("n")).drop("n").join(lined, ["s", "size"])

    number = F.row_number().over(Window.partitionBy("s", "size", "slice").orderBy("h"))
    adjusted = F.when(F.col("place") == 1, F.col("change"))
    return keyed.join(sliced, ["s", "size", "slice"]).withColumn("place", F.col("ahead") + number) \
        .withColumn("end", F.col("start") + F.col("place") * F.col("parts")) \
        .select("row.*", "source_size", "target",
                (F.expr(f"cast(end div {PARTS} - (end - parts) div {PARTS} as int)") + F.coalesce(adjusted, F.lit(0))).alias("copies"))


def word_count(text: str):
    """Words between white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources_job(spark: SparkSession, source: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's target."""
    documents = read_table(spark, source, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_copies(documents, "size") \
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                "copies", "source")
