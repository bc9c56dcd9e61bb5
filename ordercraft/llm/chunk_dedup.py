"""Passages repeated across documents, by content-defined chunking.

A gear rolling hash over the last bytes decides where a chunk ends, so text
that is inserted or deleted shifts no other chunk: copies of a passage are cut
alike wherever they stand.  A single chunk is only a few words long and may be
a stock phrase, so documents are compared by runs of chunks that are long enough
to be a passage: a run with the same digest in several documents is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.llm.text import utf8_values
from ordercraft.sources.tables import read_table

# A position ends a chunk when the top bits of its hash are zero ...
CUT_BITS = 4
# ... unless another one did within so many bytes before it.
LEAST_BYTES = 6
MOST_BYTES = 1024
# Shorter runs of chunks are stock phrases, not passages.
PASSAGE_WORDS = 30

_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 7) for b in range(256)], dtype=np.uint32)
# Any odd number has an inverse modulo 2^64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def chunk_ends(text: bytes) -> np.ndarray:
    """Where the chunks of a text end.

    The gear hash of a position is the sum of its last 32 bytes' table values,
    each shifted by its distance; it is built for all positions at once by
    doubling the number of bytes covered.
    """
    data = np.frombuffer(text, np.uint8)
    gear = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        longer = gear.copy()
        longer[step:] += gear[:-step] << np.uint32(step)
        gear = longer
    cuts = np.flatnonzero(gear >> np.uint32(32 - CUT_BITS) == 0) + 1
    cuts = cuts[np.diff(np.r_[-LEAST_BYTES, cuts]) >= LEAST_BYTES]
    cuts = np.r_[cuts[cuts < len(data)], len(data)]
    gaps = np.diff(np.r_[0, cuts])
    if gaps.max(initial=0) > MOST_BYTES:
        more = [np.arange(end - gap + MOST_BYTES, end, MOST_BYTES) for end, gap in zip(cuts, gaps) if gap > MOST_BYTES]
        cuts = np.sort(np.concatenate([cuts, *more]))
    return cuts


def passage_chunks(words_to_end: np.ndarray, words_to_start: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last chunk of the shortest runs of chunks that hold ``least``
    words: one from each chunk on, and one up to each chunk, so that together
    they cover every longer run to both of its ends."""
    last = np.searchsorted(words_to_end, words_to_start + least)
    first = np.searchsorted(words_to_start, words_to_end - least, side="right") - 1
    starts, ends = np.flatnonzero(last < len(last)), np.flatnonzero(first >= 0)
    ends = ends[last[first[ends]] != ends]
    return np.r_[starts, first[ends]], np.r_[last[starts], ends]


def passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per shortest run of chunks with ``passage_words`` words: document
    ``id``, ``digest`` of the run, the number of its first word and of the word
    after its last one (``word``, ``until``)."""
    id_type = documents.schema[id_column].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, digests, firsts, lasts = [], [], [], []
            for row, text in enumerate(utf8_values(batch.column("text"))):
                if not text:
                    continue
                ends = chunk_ends(text)
                starts = np.r_[0, ends[:-1]]
                blank = np.frombuffer(text, np.uint8) <= 32
                words = np.r_[0, np.cumsum(~blank & np.r_[True, blank[:-1]])]
                # A word that goes on into a run counts, whatever stands before the run.
                a, b = passage_chunks(words[ends], words[starts + 1] - ~blank[starts], passage_words)
                if not len(a):
                    continue
                owner.append(np.full(len(a), row))
                digests.append(_run_digests(np.array([xxhash.xxh3_64_intdigest(text[i:j]) for i, j in
                                                      zip(starts.tolist(), ends.tolist())], np.uint64), a, b))
                firsts.append(words[starts[a]].astype(np.int32))
                lasts.append(words[ends[b]].astype(np.int32))
            if owner:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.concatenate(owner))),
                     pa.array(np.concatenate(digests).view(np.int64)), pa.array(np.concatenate(firsts)),
                     pa.array(np.concatenate(lasts))], names=["id", "digest", "word", "until"])

    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(cut, f"id {id_type.simpleString()}, digest long, word int, until int")


def _run_digests(chunk_digests: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Digests of runs of chunks, as polynomials of the chunks' digests modulo
    2^64; the cost does not depend on how long the runs are."""
    n = len(chunk_digests)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)], dtype=np.uint64)
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE_INVERSE)], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(chunk_digests * powers[:n], dtype=np.uint64)]
    return (sums[last + 1] - sums[first]) * inverse[first]


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Documents that share a passage with another one: the id, the repeated
    ``passages`` (first and last word), how many words they hold
    (``n_repeated``), how many of those belong to a passage that a document of
    a smaller id holds and can go (``n_removable``), and where from
    (``copied_from``): for every stretch of ``passage_words`` words the
    smallest id that holds all of it.

    Documents without such a passage, null and empty texts have no row.  Rows
    that share an id are one document.  Copies within one document are not
    looked for.  Other columns are not read.
    """
    # Cut twice, once to count and once to look up: storing the runs takes more disk than the texts.
    cut = passages(documents, id_column, text_column, passage_words)
    shared = cut.groupBy("digest").agg(F.min("id").alias("original"), F.max("id").alias("latest")) \
        .where("original < latest").drop("latest")
    # Both word numbers travel in one column; a run is shorter than its passage and one chunk.
    placed = cut.select("id", "digest", (F.col("word") * F.lit(1 << 16).cast("long") + F.col("until") - F.col("word")).alias("place"))
    copied = F.col("original") < F.col("id")
    before = Window.partitionBy("id").orderBy("word", "until", "original")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    # Stretches overlap, so each one only adds the words after the furthest end so far.
    hits = placed.join(shared, "digest") \
        .select("id", "original", F.shiftright("place", 16).alias("word"),
                (F.shiftright("place", 16) + F.col("place").bitwiseAND(F.lit(0xFFFF))).alias("until")) \
        .withColumns({"covered": F.max("until").over(earlier),
                      "gone": F.max(F.when(copied, F.col("until"))).over(earlier)}) \
        .withColumn("run", F.sum(F.when(F.col("word") <= F.col("covered"), 0).otherwise(1)).over(before))
    removable = F.when(copied, F.greatest(F.col("until") - F.greatest("word", "gone"), F.lit(0))).otherwise(0)
    runs = hits.groupBy("id", "run").agg(
        F.min("word").alias("first"), F.max("until").alias("until"), F.sum(removable).alias("removable"),
        F.collect_set(F.when(copied, F.col("original"))).alias("sources"))
    return runs.groupBy(F.col("id").alias(id_column)).agg(
        F.sum(F.col("until") - F.col("first")).alias("n_repeated"), F.sum("removable").alias("n_removable"),
        F.array_sort(F.collect_list(F.struct("first", (F.col("until") - 1).cast("long").alias("last")))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("copied_from"))


def repeated_passages_job(spark: SparkSession, source: str) -> DataFrame:
    """All documents that share passages with others."""
    return repeated_passages(read_table(spark, source, "documents"))
