"""Stored profiles against full ones, with the earlier files gone."""

from __future__ import annotations

import os
import tempfile

from ordercraft.operators.profile_store import StoredProfile
from ordercraft.operators.profiling import duplicate_count, nulls_and_duplicates
from ordercraft.sources.store import TableStore


def test_new_files_alone_bring_a_profile_up_to_date(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/products.parquet")
    parts = rows.repartition(4).randomSplit([0.5, 0.3, 0.2], seed=1)
    folder, profile = tempfile.mkdtemp(prefix="ordercraft-arrivals-"), StoredProfile(TableStore(spark, tempfile.mkdtemp()), "products")
    seen = None
    for part in parts:
        before = set(os.listdir(folder))
        part.write.mode("append").parquet(folder)
        table = spark.read.parquet(folder)
        profile.update(table)
        seen = part if seen is None else seen.unionByName(part)
        expected = {r.column_name: (r.row_count, r.null_count, r.duplicate_rows) for r in nulls_and_duplicates(seen).collect()}
        for _ in range(2):
            assert {r.column_name: (r.row_count, r.null_count, r.duplicate_rows) for r in profile.read().collect()} == expected
            profile.update(table)
        # The next update must do without the files read so far.
        for name in set(os.listdir(folder)) - before:
            os.remove(os.path.join(folder, name))


def test_nulls_in_other_places_make_other_rows(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", None), (None, None), ("", None)], "x string, y string")
    assert duplicate_count(rows).first().asDict() == {"row_count": 5, "duplicate_rows": 1}
