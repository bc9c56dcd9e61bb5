"""Turn a folder's ``documents`` into a training set.

Every stage takes the documents that its predecessor kept and returns what it
keeps, with the same columns; the last one adds each document's place.  A
stage's result is written to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.decontamination import remove_leaks
from ordercraft.llm.language import fit_language_model, language_column
from ordercraft.llm.mixing import mix_copies, word_count
from ordercraft.llm.sharding import interleaved_shards
from ordercraft.llm.simhash import keep_first_of_groups
from ordercraft.llm.text import hand_over_in_small_batches, stored
from ordercraft.sources.tables import read_table

# Texts with a lower language score count as undetermined and keep their label.
# Above it, about one in 3,000 held-out texts got another language than its label.
CERTAIN_SCORE = 0.9


def identify_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents without any letter; label the others with the language
    found.  Where that is uncertain, it only fills in missing labels.  Without
    any label to learn from, all languages stay undetermined."""
    hand_over_in_small_batches(spark)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    found = lettered.withColumn("__found", language_column(F.col("text"), fit_language_model(docs)))
    certain = F.when(F.col("__found.score") >= CERTAIN_SCORE, F.col("__found.lang"))
    return found.withColumn("lang", F.coalesce(certain, "lang", "__found.lang")).drop("__found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    hand_over_in_small_batches(spark)
    return keep_first_of_groups(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut benchmark passages out of the documents."""
    hand_over_in_small_batches(spark)
    return remove_leaks(docs, read_table(spark, source, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat or leave out documents until sources reach their target weights."""
    # Whole rows travel as one column, so that no name can clash with the mix's own.
    rows = docs.select(F.struct("*").alias("row"), "source", word_count("text").alias("words"))
    copies = F.explode(F.array_repeat("row", F.col("copies"))).alias("row")
    return mix_copies(rows, "words").where("copies > 0").select(copies).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Deal the mix out to shards that all hold it in proportion."""
    return interleaved_shards(docs)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("mixing sources to target weights", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), "corpus-" + name.lower().replace(" ", "-"))
    return docs
