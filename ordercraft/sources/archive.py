"""CSV members of one ZIP archive of any size, loaded with bounded memory.

Neither the archive nor a member has to fit a task:

1. Many tasks read the archive as text lines ended by the byte 0x0A.  Spark
   keeps such lines byte for byte, so the archive splits like any text file on
   any storage Spark reads.  Lines are joined and stored as short pieces.
2. The archive's directory, read on its own, says which bytes each member has.
   Its pieces are sorted by position and unpacked as a stream, one task per
   member, since packed data can only be read from its start.  The records are
   stored too, so all later work on them is parallel.

Every member is checked against its length and checksum in step 2, before
anything is returned.  Members may be stored or deflated; an archive that is
damaged, encrypted or packed in another way raises an error.
"""

from __future__ import annotations

import csv
import fnmatch
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.sources.csv_files import apply_types
from ordercraft.sources.store import TableStore
from ordercraft.sources.zipped import MAX_FIELD

# Bytes per stored piece.  Spark hands Python 10,000 rows at once by default,
# so a batch of pieces takes about 80 MB.
PIECE_BYTES = 8192
RECORDS_PER_BATCH = 5000
_RECORDS = pa.schema([("member", pa.int32()), ("line", pa.int64()), ("fields", pa.list_(pa.string()))])


class Member(NamedTuple):
    """A file inside the archive: its packed bytes are ``[start, end)``."""
    name: str
    start: int
    end: int
    deflated: bool
    size: int
    checksum: int


class StoredFile(io.RawIOBase):
    """A file on any storage Spark reads, for the few bytes the driver needs."""

    def __init__(self, spark: SparkSession, path: str):
        file = spark._jvm.org.apache.hadoop.fs.Path(path)
        storage = file.getFileSystem(spark._jsc.hadoopConfiguration())
        self.size, self._at = storage.getFileStatus(file).getLen(), 0
        self._stream, self._bytes = storage.open(file), spark._jvm.org.apache.commons.io.IOUtils

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._at

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        at = offset + (0, self._at, self.size)[whence]
        if at < 0:
            raise OSError("position before the start of the file")
        self._at = at
        return at

    def readinto(self, buffer) -> int:
        count = max(0, min(len(buffer), self.size - self._at))
        if count:
            self._stream.seek(self._at)
            buffer[:count] = self._bytes.toByteArray(self._stream, count)
            self._at += count
        return count

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


def list_members(spark: SparkSession, path: str, glob: str = "*.csv") -> list[Member]:
    """The archive's files whose name matches ``glob``, hidden ones left out."""
    members = []
    with StoredFile(spark, path) as file, zipfile.ZipFile(file) as archive:
        for info in archive.infolist():
            name = info.filename.rsplit("/", 1)[-1]
            if name.startswith(".") or not fnmatch.fnmatch(name, glob):
                continue
            if info.flag_bits & 1 or info.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
                raise zipfile.BadZipFile(f"{info.filename} is encrypted or packed by an unknown method")
            # The member's own header has a fixed part, a name and extra data.
            file.seek(info.header_offset)
            header = file.read(30)
            if header[:4] != b"PK\3\4":
                raise zipfile.BadZipFile(f"{info.filename} is not where the archive's directory says")
            start = info.header_offset + 30 + sum(struct.unpack("<HH", header[26:]))
            members.append(Member(name, start, start + info.compress_size, info.compress_type == zipfile.ZIP_DEFLATED,
                                  info.file_size, info.CRC))
    return members


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the archive, placed relative to the first line of their split."""
    block, at = None, 0
    for batch in batches:
        rows = zip(batch["block"].to_pylist(), batch["line"].to_pylist())
        for start, lines in groupby(rows, key=itemgetter(0)):
            if start != block:
                block, at = start, 0
            data = b"".join(part for _, line in lines for part in (line, b"\n"))
            cuts = range(0, len(data), PIECE_BYTES)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block] * len(cuts), pa.int64()), "place": pa.array([at + c for c in cuts], pa.int64()),
                "data": pa.array([data[c:c + PIECE_BYTES] for c in cuts], pa.binary())})
            at += len(data)


def _member_pieces(pieces: DataFrame, members: list[Member]) -> DataFrame:
    """The packed bytes of each member: ``member``, ``position``, ``data``."""
    # One row per split of the archive, whatever the number of its bytes.
    sizes = pieces.groupBy("block").agg(F.max(F.col("place") + F.octet_length("data")).alias("size")).orderBy("block").collect()
    starts = accumulate((r["size"] for r in sizes), initial=0)
    bases = F.create_map(*[F.lit(v) for r, start in zip(sizes, starts) for v in (r["block"], start)])
    listed = F.array(*[F.struct(F.lit(i).alias("member"), F.lit(m.start).cast("long").alias("start"),
                                F.lit(m.end).cast("long").alias("end")) for i, m in enumerate(members)])
    placed = pieces.select((bases[F.col("block")] + F.col("place")).alias("position"), "data")
    inside = F.filter(listed, lambda m: (m["start"] < F.col("position") + F.octet_length("data")) & (m["end"] > F.col("position")))
    first = F.greatest(F.col("m.start") - F.col("position"), F.lit(0))
    return placed.withColumn("m", F.explode(inside)).select(
        "m.member", "position",
        F.substr("data", (first + 1).cast("int"), F.least(F.col("m.end") - F.col("position") - first, F.lit(PIECE_BYTES))
                 .cast("int")).alias("data"))


class _Unpacked(io.RawIOBase):
    """A member's content as a stream; its end checks length and checksum."""

    def __init__(self, member: Member, pieces: Iterator[bytes]):
        self.member, self._pieces = member, pieces
        self._inflate = zlib.decompressobj(-zlib.MAX_WBITS) if member.deflated else None
        self._ready, self._size, self._checksum = memoryview(b""), 0, 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._ready:
            piece = next(self._pieces, None)
            if piece is None:
                if (self._size, self._checksum) != (self.member.size, self.member.checksum):
                    raise zipfile.BadZipFile(f"{self.member.name} is damaged")
                return 0
            content = self._inflate.decompress(piece) if self._inflate else piece
            self._size, self._checksum = self._size + len(content), zlib.crc32(content, self._checksum)
            self._ready = memoryview(content)
        count = min(len(buffer), len(self._ready))
        buffer[:count], self._ready = self._ready[:count], self._ready[count:]
        return count


def _parse(members: list[Member]):
    """Sorted pieces to CSV records; line 0 of a member is its header."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(MAX_FIELD)
        pieces = ((m.as_py(), data.as_py()) for b in batches for m, data in zip(b["member"], b["data"]))
        for at, group in groupby(pieces, key=itemgetter(0)):
            content = io.BufferedReader(_Unpacked(members[at], (data for _, data in group)))
            records = filter(None, csv.reader(io.TextIOWrapper(content, encoding="utf-8-sig", newline="")))
            for first, batch in _batches(records):
                yield pa.RecordBatch.from_arrays([
                    pa.array([at] * len(batch), pa.int32()), pa.array(range(first, first + len(batch)), pa.int64()),
                    pa.array(batch, pa.list_(pa.string()))], schema=_RECORDS)
    return parse


def _batches(records: Iterator[list[str]]) -> Iterator[tuple[int, list[list[str]]]]:
    for _, numbered in groupby(enumerate(records), key=lambda r: r[0] // RECORDS_PER_BATCH):
        batch = list(numbered)
        yield batch[0][0], [fields for _, fields in batch]


def read_archive(spark: SparkSession, path: str, scratch: TableStore,
                 types: dict[str, dict[str, str]] | None = None) -> dict[str, DataFrame]:
    """The CSV files of the archive at ``path`` as tables, named by file name
    without ``.csv`` and typed by ``types[name]`` like other CSV reads.

    Intermediate rows are written to ``scratch``.  Blank lines are skipped and
    fields missing at the end of a record are null.  A file without any byte is
    a table without rows.  Two files of one name raise a ``ValueError``.
    """
    members = list_members(spark, path)
    names = [m.name.rsplit(".", 1)[0] for m in members]
    if len(set(names)) < len(names):
        raise ValueError(f"the archive holds several files of one name: {sorted(names)}")
    if not members:
        return {}
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))
    pieces = scratch.replace("pieces", lines.mapInArrow(_join_lines, "block long, place long, data binary"))
    sorted_pieces = _member_pieces(pieces, members).repartitionById(len(members), F.col("member")) \
        .sortWithinPartitions("member", "position")
    records = scratch.replace("records", sorted_pieces.mapInArrow(_parse(members), "member int, line long, fields array<string>"))
    headers = {r["member"]: r["fields"] for r in records.where("line = 0").collect()}
    tables = {}
    for at, name in enumerate(names):
        columns = [F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(headers.get(at, []))]
        text = records.where((F.col("member") == at) & (F.col("line") > 0)).select(*columns)
        tables[name] = apply_types(text, (types or {}).get(name))
    return tables
