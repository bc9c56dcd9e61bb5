"""One ZIP archive with all tables: read in many splits, checked before anything is stored."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile
import zipfile

import pytest
from pyspark.errors import PySparkException

from ordercraft.plans.exchange import ingest_dataset_archive
from ordercraft.sources.archive import read_archive
from ordercraft.sources.store import TableStore


@pytest.fixture
def small_splits(spark):
    """Cuts files into splits far shorter than the archive's members."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "20000")
    yield
    spark.conf.set(key, before)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="ordercraft-archive-")


def _archive(members: dict[str, str], compressions=(zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED)) -> str:
    path = os.path.join(_folder(), "all.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for i, (name, text) in enumerate(members.items()):
            archive.writestr(name, text, compressions[i % len(compressions)])
    return path


def _csv(rows: list[tuple]) -> str:
    out = io.StringIO()
    csv.writer(out).writerows(rows)
    return out.getvalue()


def _made_up_rows(count: int, seed: int) -> list[tuple]:
    """Made-up values with quotes, separators, line breaks and padding."""
    pick = random.Random(seed)
    return [(str(i), "".join(pick.choices('ab ,"\n\ré€', k=pick.randrange(1, 60))) + "x") for i in range(count)]


def test_members_cut_by_many_splits_keep_every_value(spark, small_splits):
    expected = {name: _made_up_rows(3000, seed) for seed, name in enumerate(("first", "second", "third"))}
    members = {f"data/{name}.csv": _csv([("id", "note"), *rows]) for name, rows in expected.items()}
    path = _archive({"notes.txt": "a,b\n1,2\n", **members, "data/.hidden.csv": "no table", "none.csv": ""})
    tables = read_archive(spark, path, TableStore(spark, _folder()), {"none": {"id": "bigint"}})
    assert sorted(tables) == ["first", "none", "second", "third"]
    for name, rows in expected.items():
        assert sorted(tuple(r) for r in tables[name].collect()) == sorted(rows)
    assert tables["none"].dtypes == [("id", "bigint")] and tables["none"].count() == 0


def test_values_per_column_are_counted(spark):
    # Made-up rows: a short record, a blank line, repeated rows and missing values of three kinds.
    path = _archive({"t.csv": "id,price,city\n1,2.50,Rio\n1,2.50,Rio\n\n2,NA,rio\n3,,null\n4\n"})
    store = TableStore(spark, _folder())
    found = ingest_dataset_archive(spark, path, store, {"t": {"id": "bigint", "price": "decimal(18,2)"}})
    assert {tuple(r) for r in found.collect()} == {("t", "id", 5, 0, 4), ("t", "price", 5, 3, 1), ("t", "city", 5, 2, 2)}
    assert store.read("t").dtypes == [("id", "bigint"), ("price", "decimal(18,2)"), ("city", "string")]


@pytest.mark.parametrize("compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED])
def test_a_damaged_archive_changes_no_table(spark, compression):
    path = _archive({"a.csv": "id\n1\n", "b.csv": _csv([("id", "note"), *_made_up_rows(500, 1)])}, (compression,))
    store = TableStore(spark, _folder())
    ingest_dataset_archive(spark, path, store, {})
    before = {name: sorted(map(str, store.read(name).collect())) for name in ("a", "b")}
    with open(path, "r+b") as file:
        file.seek(os.path.getsize(path) // 2)
        byte = file.read(1)[0]
        file.seek(-1, os.SEEK_CUR)
        file.write(bytes([byte ^ 1]))
    with pytest.raises(PySparkException):
        ingest_dataset_archive(spark, path, store, {})
    assert {name: sorted(map(str, store.read(name).collect())) for name in ("a", "b")} == before


def test_unreadable_archives_are_refused(spark):
    cut = _archive({"a.csv": "id\n1\n"})
    with open(cut, "r+b") as file:
        file.truncate(os.path.getsize(cut) - 30)
    with pytest.raises(zipfile.BadZipFile):
        read_archive(spark, cut, TableStore(spark, _folder()))
    with pytest.raises(ValueError):
        read_archive(spark, _archive({"x/a.csv": "id\n", "y/a.csv": "id\n"}), TableStore(spark, _folder()))
