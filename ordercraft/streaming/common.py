"""Shared stream plumbing: sources, triggers and idempotent batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordercraft.operators.profiling import row_digest

# Files taken into one batch.  Each batch reads the keys of all earlier ones and
# the stored tables it joins again, so a stream of many files needs large batches.
BYTES_PER_BATCH = 1 << 30


def file_stream(spark: SparkSession, folder: str, schema: StructType, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Parquet files of ``folder`` as a stream, oldest first, in batches of about ``bytes_per_batch``."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .option("latestFirst", False).parquet(folder))


def run_to_end(writer) -> None:
    """Start a stream that processes what has arrived, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def store_new(batch: DataFrame, batch_id: int, keys: list[str], folder: str, used: list[str] | None = None) -> DataFrame:
    """Write one row for each value of ``keys`` that no earlier batch had to
    ``folder/batch=<id>``, and return those rows.

    What earlier batches wrote there says which values are known, however long
    ago they came.  Overwriting the batch's own folder makes a replayed batch
    idempotent.  With ``used``, only these columns are moved and stored, next to
    a digest of ``keys``, and later batches read nothing but the digests.
    """
    def keyed(rows: DataFrame) -> DataFrame:
        digest = row_digest(rows, keys)
        return rows.withColumns({"__a": digest["a"], "__b": digest["b"]})

    new = keyed(batch)
    if used is not None:
        new = new.select(*used, "__a", "__b")
    stored = batch.sparkSession.read.schema(batch.schema if used is None else new.schema)
    new = new.dropDuplicates(["__a", "__b"])
    if batch_id:
        earlier = stored.parquet(*[f"{folder}/batch={i}" for i in range(batch_id)])
        known = (keyed(earlier) if used is None else earlier).select("__a", "__b")
        new = new.join(known, ["__a", "__b"], "left_anti")
    (new.drop("__a", "__b") if used is None else new).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return stored.parquet(f"{folder}/batch={batch_id}")


def append_new(df: DataFrame, keys: list[str], sink: str, checkpoint: str) -> DataFrame:
    """Append one row of the stream for each value of ``keys`` to ``sink``; returns all of them."""
    run_to_end(df.writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(lambda batch, batch_id: store_new(batch, batch_id, keys, sink.rstrip("/"))))
    return df.sparkSession.read.parquet(sink).drop("batch")


def append_results(df: DataFrame, result: Callable[[DataFrame], DataFrame], used: list[str], sink: str,
                   checkpoint: str) -> DataFrame:
    """Write ``result`` of each micro-batch to ``sink/batch=<id>``; returns what all batches wrote.

    ``result`` gets each row once in the whole stream, so sums over the batches
    add up to those of the stream.  Rows are told apart by all columns, but
    ``result`` gets only those in ``used``, which are kept beside the
    checkpoint's own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = store_new(batch, batch_id, batch.columns, f"{checkpoint.rstrip('/')}/known", used)
        result(new).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    run_to_end(df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return df.sparkSession.read.parquet(sink).drop("batch")
