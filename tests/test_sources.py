"""CSV folder sources: one table per file, typed by name, written back losslessly."""

from __future__ import annotations

import os
import tempfile
import zipfile

from ordercraft.plans.exchange import ingest_untyped_csv
from ordercraft.sources.csv_files import column_facts, infer_types, read_csv, read_csv_dir, write_csv
from ordercraft.sources.store import TableStore
from ordercraft.sources.zipped import read_zipped_csv


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_read_csv_dir_names_tables_by_file_and_types_by_column(spark):
    folder = tempfile.mkdtemp(prefix="ordercraft-csvdir-")
    # Made-up rows: a quoted line break, a null token, an extra column and
    # columns in another order than declared.
    _write(folder, "sellers.csv", 'seller_city,seller_id,note\n"sao\npaulo",s1,x\nNA,s2,\n')
    _write(folder, "payments.csv", "order_id,payment_value\no1,10.50\no2,not a number\n")
    _write(folder, "readme.txt", "not a table\n")
    os.makedirs(os.path.join(folder, "nested"))
    _write(os.path.join(folder, "nested"), "inner.csv", "a\n1\n")
    tables = read_csv_dir(spark, folder, {"payments": {"order_id": "string", "payment_value": "decimal(12,2)"},
                                          "sellers": {"seller_id": "string", "seller_city": "string"}})
    assert sorted(tables) == ["payments", "sellers"]
    sellers = tables["sellers"]
    assert sellers.columns == ["seller_id", "seller_city", "note"]
    assert sorted(tuple(r) for r in sellers.collect()) == [("s1", "sao\npaulo", "x"), ("s2", None, None)]
    pays = {r.order_id: r.payment_value for r in tables["payments"].collect()}
    assert str(pays["o1"]) == "10.50" and pays["o2"] is None


def test_write_csv_reads_back_the_same_rows(spark):
    rows = [("a, b", None, "  padded  "), ('say "hi"', "x", "line\nbreak")]
    df = spark.createDataFrame(rows, "p string, q string, r string")
    out = os.path.join(tempfile.mkdtemp(prefix="ordercraft-csvout-"), "t")
    write_csv(df, out)
    back = read_csv(spark, out, {"p": "string", "q": "string", "r": "string"})
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_files_of_one_folder_may_differ_in_column_order(spark):
    folder = tempfile.mkdtemp(prefix="ordercraft-csvmix-")
    _write(folder, "a.csv", "id,name,zip\n1,None,01234\n2,x,99999\n")
    _write(folder, "b.csv", "name,extra,id\ny,2024-01-02,3\n")
    rows = {r["id"]: r for r in read_csv(spark, folder, infer=True, null_tokens=[""]).collect()}
    assert rows[1]["name"] == "None" and rows[1]["zip"] == "01234" and rows[3]["name"] == "y"
    assert str(rows[3]["extra"]) == "2024-01-02" and rows[3]["zip"] is None


def test_zipped_field_may_be_very_long(spark):
    folder = tempfile.mkdtemp(prefix="ordercraft-zip-")
    with zipfile.ZipFile(os.path.join(folder, "t.zip"), "w") as z:
        z.writestr("t.csv", "id,text\n1," + "x" * 200_000 + "\n")
    assert read_zipped_csv(spark, folder).selectExpr("length(text)").first()[0] == 200_000


def test_types_found_hold_every_value(spark):
    columns = {"whole": (["1", "-20", "0"], "bigint"), "large": (["9223372036854775807", "-9223372036854775808"], "bigint"),
               "too_large": (["9223372036854775808"], "string"), "code": (["12", "01310"], "string"), "padded": (["1", " 2"], "string"),
               "plus": (["+1"], "string"), "number": (["1", "2.50", "-1.0E-5"], "double"), "empty": ([None], "double"),
               "time": (["2024-01-02"], "string"), "flag": (["true"], "string"), "line": (["1\n"], "string")}
    rows = [tuple(values[i] if i < len(values) else None for values, _ in columns.values()) for i in range(3)]
    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    for found in (text, text.orderBy("whole"), text.repartition(3)):
        assert infer_types(found) == {c: kind for c, (_, kind) in columns.items()}
    assert {r.column_name: r.missing_values for r in column_facts(text).collect()} == \
        {c: 3 - sum(v is not None for v in values) for c, (values, _) in columns.items()}


def test_untyped_folders_become_typed_tables(spark):
    """The landing folder is made up: headers in two orders, an archive, every kind of missing value."""
    landing, store = tempfile.mkdtemp(prefix="ordercraft-untyped-"), TableStore(spark, tempfile.mkdtemp(prefix="ordercraft-typed-"))
    folder = os.path.join(landing, "t")
    os.makedirs(folder)
    _write(folder, "a.csv", "zip,price,n,none\n01310,1.5,1,\n99999,NaN,2,null\n")
    _write(folder, "b.csv", "n,price,zip,none\nNULL,2,5,n/a\n")
    with zipfile.ZipFile(os.path.join(folder, "c.zip"), "w") as z:
        z.writestr("c.csv", "zip,price,n,none\n7,-0.25,-3,\n")
    found = {r.column_name: (r.column_position, r.missing_values, r.inferred_type)
             for r in ingest_untyped_csv(spark, landing, store, ["t"]).collect()}
    assert found == {"zip": (1, 0, "string"), "price": (2, 1, "double"), "n": (3, 1, "bigint"), "none": (4, 4, "double")}
    assert store.read("t").dtypes == [("zip", "string"), ("price", "double"), ("n", "bigint"), ("none", "double")]
    assert {(r.zip, r.price, r.n) for r in store.read("t").collect()} == \
        {("01310", 1.5, 1), ("99999", None, 2), ("5", 2.0, None), ("7", -0.25, -3)}
