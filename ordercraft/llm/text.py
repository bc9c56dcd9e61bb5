"""Helpers shared by the text operators: word splitting inside tasks and
storing intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.session import new_run_folder

# Byte tables for ``bytes.translate``: A-Z become a-z; the second one also
# turns every ASCII byte that is neither a letter nor a digit into a space.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LOWER_ALNUM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)
# Texts of a batch that are worked on together.
PIECE_ROWS = 500
# Rows that Spark hands to Python at once.  Its default suits short rows; with
# whole texts it takes hundreds of megabytes per task.
ROWS_PER_BATCH = 1000


def hand_over_in_small_batches(spark: SparkSession) -> None:
    """Let this session pass texts to Python in batches of moderate size."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def utf8_values(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow column; null stays None."""
    binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(binary).to_pylist()


def text_pieces(column: pa.Array, rows: int = PIECE_ROWS) -> Iterator[list[bytes | None]]:
    """The texts of an Arrow column, ``rows`` at a time, for work that needs
    several times the memory of its texts."""
    for at in range(0, len(column), rows):
        yield utf8_values(column.slice(at, rows))


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of letters, digits and non-ASCII characters."""
    return text.translate(LOWER_ALNUM).split() if text else []


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many rows of ``hashes`` (bytes, one hash per row) have each bit set;
    the lowest bit of a byte comes first."""
    bits = np.unpackbits(hashes, axis=1, bitorder="little")
    # Up to 255 ones fit a byte, and adding bytes is much faster than longs.
    blocks = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8)
    return blocks.sum(axis=0, dtype=np.int64)


def word_spans(words: list[bytes], size: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The words joined by single spaces, and where each run of ``size``
    words lies in that line; fewer words make one shorter run."""
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    return b" ".join(words), list(zip(starts, ends[min(size, len(words)) - 1:]))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    What follows reads the stored rows, so an expensive step runs once and a
    lost executor never repeats it.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def group_key(column: Column) -> Column:
    """A never-null text key for a grouping column; null gets a key of its own."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Cut a stream of batches sorted by ``key`` into one batch per key value.

    Only the rows of the key being read are held, however the stream is cut.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and held[-1].column(key)[0] != batch.column(key)[a]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)


def work_units(keyed: DataFrame, keys: list[str], item: str, tile: int, weight: str | None = None) -> DataFrame:
    """Add ``unit``, so that any two rows with equal ``keys`` meet in a unit.

    A group whose rows (or whose sum of ``weight``) exceed ``tile`` is dealt to
    tiles by the hash of ``item``, and each pair of tiles is a unit of its own:
    large groups spread over tasks and no unit outgrows two tiles.  Rows that
    are alone with their keys are left out.
    """
    total = F.sum(weight) if weight else F.count(F.lit(1))
    groups = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"), F.ceil(total / tile).alias("__tiles")) \
        .where("__rows > 1").drop("__rows")
    own = F.pmod(F.xxhash64(item), F.col("__tiles"))
    unit = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("__tiles") - 1),
                                 lambda t: F.xxhash64(*keys, F.least(t, own), F.greatest(t, own))))
    return keyed.join(groups, keys).withColumn("unit", unit).drop("__tiles")
