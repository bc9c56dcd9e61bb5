"""Document fingerprints that add up: a homomorphic multiset hash.

Every paragraph hashes to a wide vector of 32-bit lanes, and a document's
fingerprint is the sum of its paragraphs' vectors modulo 2^32.  So the order
of paragraphs does not matter, and a paragraph is inserted or deleted by
adding or subtracting its vector, without reading the rest.

The first lanes come from a digest of the whole paragraph and decide
equality.  The other lanes add +1 or -1 for each shingle of words, so the
length of the difference of two fingerprints tells how much of the text
differs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ordercraft.llm.text import LOWER, bit_counts, utf8_values
from ordercraft.sources.tables import read_table

# Text that one slice of neighbouring documents holds.
SLICE_BYTES = 64 << 20
EXACT_LANES = 8
SIGN_LANES = 128


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprint(text: bytes | None) -> np.ndarray:
    """Sum of the vectors of a text's paragraphs (lines that are not empty);
    all zero for a null or empty text.  The fingerprint of a single paragraph
    is its vector, to add or subtract when it is inserted or deleted."""
    paragraphs = [p for p in (text or b"").split(b"\n") if p]
    digests = b"".join([hashlib.blake2b(p, digest_size=4 * EXACT_LANES).digest() for p in paragraphs])
    exact = np.frombuffer(digests, np.uint32).reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint32)
    words = [p.translate(LOWER).split() for p in paragraphs]
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for ws in words for w in ws], dtype=np.uint64)
    # Each word makes a shingle with the one before it in its paragraph.
    before = np.r_[np.zeros(1, np.uint64), hashes[:-1]][:len(hashes)]
    starts = np.cumsum([0, *map(len, words)])
    before[starts[starts < len(hashes)]] = 0
    signs = np.zeros(SIGN_LANES, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = _mixed(_mixed(before[at:at + (1 << 16)]) + hashes[at:at + (1 << 16)])
        signs += 2 * bit_counts(np.stack([part, _mixed(part)], axis=1).view(np.uint8)) - len(part)
    return np.concatenate([exact, signs.astype(np.uint32)])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: how much of two texts' shingles agree; 1 for equal fingerprints."""
    if (a == b).all():
        return 1.0
    x, y = (v[EXACT_LANES:].view(np.int32).astype(float) for v in (a, b))
    size = x @ x + y @ y
    return float(np.clip(1 - ((x - y) @ (x - y)) / size, 0, 1)) if size else 0.0


def with_next(documents: DataFrame, id_column: str, slices: int | None = None) -> DataFrame:
    """Put documents in slices by descending id so that each finds the next
    one in its own slice: ``slice``, and ``guest`` for the extra copy of the
    following slice's first document.

    Cut points come from approximate quantiles of the ids, and there are enough
    slices for each to hold about ``SLICE_BYTES`` of text.  The text moves
    once; only one document per slice is copied.
    """
    if not slices:
        total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        slices = max(2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SLICE_BYTES), 8)
    cuts = documents.select(id_column).dropna().approxQuantile(id_column, [i / slices for i in range(1, slices)], 0.001)
    at = F.lit(0)
    if cuts:
        cut = F.array(*[F.lit(c) for c in sorted(set(cuts))])
        at = F.size(F.filter(cut, lambda c: c >= F.coalesce(F.col(id_column), F.lit(float("-inf")))))
    tops = documents.select(F.col(id_column).alias("top"), at.alias("slice")).groupBy("slice").agg(F.max("top").alias("top"))
    order = Window.orderBy(F.col("slice"))
    last = F.max("slice").over(Window.partitionBy())
    tops = tops.select("top", F.coalesce(F.lag("slice").over(order), last).alias("before"))
    own = F.struct(at.alias("slice"), F.lit(False).alias("guest"))
    copied = F.struct(F.col("before").alias("slice"), F.lit(True).alias("guest"))
    return documents.join(F.broadcast(tops), F.col(id_column) == F.col("top"), "left") \
        .withColumn("to", F.explode(F.when(F.col("top").isNull(), F.array(own)).otherwise(F.array(own, copied)))) \
        .select(*documents.columns, "to.slice", "to.guest")


def compare_with_edit(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, whose last
    third is replaced by the start of the next document in descending id order
    (the first document follows the last).

    Returns the id, ``n_chars``, ``edited_sha256``, both fingerprints in hex,
    and their likeness to each other and to the next document's.  Null text
    counts as empty; a single document is its own next one; an empty table
    gives an empty one; other columns are not read.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for slice_, guest, doc, text in zip(*(batch.column(k).to_pylist() for k in ("slice", "guest", "id")),
                                                utf8_values(batch.column("text"))):
                text = text or b""
                print_ = fingerprint(text)
                if held and held[0] == slice_:
                    rows.append(_edited(*held[1:], text, print_))
                held = None if guest else (slice_, doc, text, print_)
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    id_type = documents.schema[id_column].dataType
    types = [to_arrow_type(id_type), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    names = [id_column, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    sliced = with_next(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "id") \
        .repartition("slice").sortWithinPartitions("slice", "guest", F.desc("id"))
    return sliced.mapInArrow(compare, f"`{id_column}` {id_type.simpleString()}, n_chars long, edited_sha256 string, "
                                      "fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _edited(doc, text: bytes, print_: np.ndarray, following: bytes, next_print: np.ndarray) -> tuple:
    chars = text.decode()
    cut = len(chars) // 3
    edited = (chars[:len(chars) - cut] + following[:4 * cut].decode(errors="ignore")[:cut]).encode()
    edited_print = fingerprint(edited)
    return (doc, len(chars), hashlib.sha256(edited).hexdigest(), print_.tobytes().hex(), edited_print.tobytes().hex(),
            likeness(print_, edited_print), likeness(print_, next_print))


def fingerprint_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return compare_with_edit(read_table(spark, source, "documents"))
