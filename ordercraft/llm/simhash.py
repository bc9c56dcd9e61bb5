"""Near-duplicate documents by SimHash fingerprints.

Two texts that share most of their word shingles get 64-bit fingerprints that
differ in few bits.  Fingerprints within ``max_bits`` bits of each other are
linked, and the connected groups of links are the near-duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.text import LOWER, bit_counts, stored, text_pieces, word_spans
from ordercraft.operators.graph import connected_components
from ordercraft.operators.profiling import row_digest
from ordercraft.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints compared with each other at once; larger groups are cut up.
TILE = 1024
# Groups up to this size are compared row against row in one sweep.
SMALL_GROUP = 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set when more than half of the shingle
    hashes (XXH64, seed 42) have it set.

    Words are separated by white space and A-Z is lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.translate(LOWER).split() if text else []
    if not words:
        return 0
    line, spans = word_spans(words, shingle_words)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans[at:at + (1 << 16)]], dtype="<u8")
        ones += bit_counts(hashes.view(np.uint8).reshape(-1, 8))
    return int(np.packbits(ones * 2 > len(spans), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text`` as a (signed) long."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = np.array([fingerprint(t, shingle_words) for piece in text_pieces(texts) for t in piece], dtype=np.uint64)
            yield pa.array(prints.view(np.int64))

    return simhash(text)


def _block_masks(max_bits: int) -> list[int]:
    """Bit masks of which two close fingerprints agree on at least one.

    64 bits are cut into ``max_bits + 2`` blocks.  Differing bits touch at
    most ``max_bits`` of them, so two whole blocks are equal; there is one
    mask for each pair of blocks.
    """
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly what all close pairs of ``prints`` connect,
    at most one per fingerprint: each group is walked outwards from one seed."""
    a, b, left = [], [], prints
    while len(left):
        seed, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for at in range(0, len(front), 256):
                near |= (np.bitwise_count(left[:, None] ^ front[None, at:at + 256]) <= max_bits).any(axis=1)
            front, left = left[near], left[~near]
            a.append(np.full(len(front), seed))
            b.append(front)
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def _links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside runs of equal ``groups`` values."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    a, b = [], []
    for lag in range(1, int(min(SMALL_GROUP, sizes.max()))):
        close = small[lag:] & (groups[lag:] == groups[:-lag])
        close &= np.bitwise_count(prints[lag:] ^ prints[:-lag]) <= max_bits
        a.append(prints[:-lag][close])
        b.append(prints[lag:][close])
    for i in np.flatnonzero(sizes > SMALL_GROUP):
        more = _forest(np.unique(prints[starts[i]:starts[i] + sizes[i]]), max_bits)
        a.append(more[0])
        b.append(more[1])
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def close_links(prints: DataFrame, column: str, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints of ``prints`` that
    connect everything within ``max_bits`` bits.

    Fingerprints meet when they agree on two whole blocks of bits, and only
    those are compared.  A block value shared by more than ``tile``
    fingerprints is cut into tiles; each pair of tiles is a work unit of its
    own, so a large cluster spreads over tasks, every pair in it is compared,
    and each unit returns at most one link per fingerprint.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("block"), F.col(column).bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(_block_masks(max_bits))])
    keyed = prints.select(F.col(column).alias("print"), F.explode(masks).alias("k")).select("print", "k.*")
    shared = keyed.groupBy("block", "bits").count().where("count > 1")
    tiles = F.ceil(F.col("count") / tile)
    own = F.pmod(F.xxhash64("print"), tiles)
    unit = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), tiles - 1),
                                 lambda t: F.xxhash64("block", "bits", F.least(t, own), F.greatest(t, own))))
    units = keyed.join(shared, ["block", "bits"]).select("print", unit.alias("unit")) \
        .repartition("unit").sortWithinPartitions("unit")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, found = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                unit = np.concatenate([unit, batch.column("unit").to_numpy()])
                found = np.concatenate([found, batch.column("print").to_numpy().view(np.uint64)])
            # The last unit may go on in the next batch.
            ready = len(unit) if batch is None else int(np.searchsorted(unit, unit[-1])) if len(unit) else 0
            if ready:
                a, b = _links(unit[:ready], found[:ready], max_bits)
                unit, found = unit[ready:], found[ready:]
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                                 names=["a", "b"])

    return units.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and
    ``component_id``, the smallest id of its near-duplicate group.

    Texts that are null, empty or blank have fingerprint 0 and are linked
    like any other.  Repeated rows give repeated rows, an empty table gives
    an empty one, and other columns are not read.
    """
    prints = stored(documents.select(F.col(id_column).alias("id"),
                                     fingerprint_column(F.col(text_column), shingle_words).alias("print")),
                    "simhash-fingerprints")
    first = prints.groupBy("print").agg(F.min("id").alias("first"))
    groups = connected_components(close_links(first, "print", max_bits), "a", "b") \
        .join(first, F.col("node") == F.col("print")).select("print", "component", "first")
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = groups.join(smallest, "component").select("print", "component_id")
    final = first.join(linked, "print", "left") \
        .select("print", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(final, "print") \
        .select(F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id")


def keep_first_of_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one left of each near-duplicate group: the one with
    the smallest id, of equals the one with the smallest row digest.  Columns
    are unchanged.  Ids may be null or shared; equal rows count as one."""
    row = row_digest(documents)
    prints = stored(documents.select(F.col(id_column).alias("id"), row.alias("row"),
                                     fingerprint_column(F.col(text_column), shingle_words).alias("print")),
                    "simhash-rows")
    distinct = prints.select("print").distinct()
    linked = connected_components(close_links(distinct, "print", max_bits), "a", "b")
    group = F.coalesce("component", "print").alias("group")
    kept = prints.join(linked, F.col("print") == F.col("node"), "left").select("id", "row", group) \
        .groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("__kept"))
    return documents.withColumn("__row", row).join(kept, F.col("__row") == F.col("__kept"), "left_semi") \
        .dropDuplicates(["__row"]).drop("__row")


def near_duplicates_job(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups over all documents, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, source, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
