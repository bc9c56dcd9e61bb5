"""Reading CSV members of ZIP archives in parallel.

Each archive is one ``binaryFile`` row, so archives are spread over tasks;
inside a task the member is parsed as a stream and emitted in batches, and
nothing is extracted to disk.  A single archive must stay under the 2 GiB
limit of one binary value; ``ordercraft.sources.archive`` reads larger ones.
"""

from __future__ import annotations

import csv
import fnmatch
import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.sources.csv_files import apply_types

# Longest field accepted; the parser's own limit cuts off at 131,072 characters.
MAX_FIELD = 2**31 - 1

_RECORD_SCHEMA = "archive string, member string, line long, record map<string,string>"


def _parse_members(member_glob: str, batch_rows: int):
    def parse(batches):
        csv.field_size_limit(MAX_FIELD)
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for name in zf.namelist():
                        if not fnmatch.fnmatch(name.rsplit("/", 1)[-1], member_glob):
                            continue
                        with zf.open(name) as raw:
                            text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
                            reader = csv.reader(text)
                            header = next(reader, None)
                            if header is None:
                                continue
                            rows = []
                            for i, values in enumerate(reader, start=1):
                                rows.append((path, name, i, dict(zip(header, values))))
                                if len(rows) >= batch_rows:
                                    yield pd.DataFrame(rows, columns=["archive", "member", "line", "record"])
                                    rows = []
                            if rows:
                                yield pd.DataFrame(rows, columns=["archive", "member", "line", "record"])
    return parse


def _member_headers(member_glob: str):
    def headers(batches):
        csv.field_size_limit(MAX_FIELD)
        for pdf in batches:
            out = []
            for content in pdf["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for name in zf.namelist():
                        if fnmatch.fnmatch(name.rsplit("/", 1)[-1], member_glob):
                            with zf.open(name) as raw:
                                text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
                                header = next(csv.reader(text), None) or []
                                out.extend((i, h) for i, h in enumerate(header))
            yield pd.DataFrame(out, columns=["position", "name"]).astype({"position": "int32"})
    return headers


def read_zipped_csv(spark: SparkSession, folder: str, member_glob: str = "*.csv",
                    types: dict[str, str] | None = None, archive_glob: str = "*.zip",
                    batch_rows: int = 10000) -> DataFrame:
    """Rows of every CSV member matching ``member_glob`` in the archives of
    ``folder``, typed like :func:`ordercraft.sources.csv_files.read_csv`."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", archive_glob).load(folder) \
        .select("path", "content")
    records = archives.mapInPandas(_parse_members(member_glob, batch_rows), _RECORD_SCHEMA)
    # Headers only: reading the first line of each member is cheap, and the
    # column list is as long as a header, whatever the data volume.
    headers = archives.mapInPandas(_member_headers(member_glob), "position int, name string") \
        .groupBy("name").agg(F.min("position").alias("position")).orderBy("position", "name").collect()
    names = [r["name"] for r in headers]
    ordered = [n for n in (types or {}) if n in names] + [n for n in names if n not in (types or {})]
    wide = records.select(*[F.col("record").getItem(n).alias(n) for n in ordered])
    return apply_types(wide, types)
