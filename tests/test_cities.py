"""Common city spellings in the stored tables."""

from __future__ import annotations

import tempfile

from ordercraft.plans.cities import conform_city_names
from ordercraft.sources.store import TableStore


def test_every_row_gets_the_common_spelling(spark):
    """Made-up places: accents, hyphens and case differ, and one row has no city."""
    def table(prefix, rows):
        return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"id long, {prefix}_city string, {prefix}_state string")

    tables = {"customers": table("customer", [("são-josé", "SP"), ("são-josé", "SP"), ("são josé", "SP"), (None, "SP")]),
              "sellers": table("seller", [(" SAO JOSE ", "sp"), ("sao jose", None)]),
              "geolocation": table("geolocation", [("d'oeste", "RO"), ("d oeste", "RO")])}
    store = TableStore(spark, tempfile.mkdtemp(prefix="ordercraft-cities-"))
    found = {(r.state, r.city_key): tuple(r)[2:] for r in conform_city_names(tables, store).collect()}
    assert found == {("SP", "sao jose"): ("são-josé", 3, 3, 1, 0), (None, "sao jose"): ("sao jose", 1, 0, 1, 0),
                     ("RO", "d oeste"): ("d oeste", 2, 0, 0, 2)}
    assert [r.customer_city for r in store.read("customers").orderBy("id").collect()] == ["são-josé"] * 3 + [None]
    assert [r.seller_city for r in store.read("sellers").orderBy("id").collect()] == ["são-josé", "sao jose"]
    assert store.read("sellers").columns == tables["sellers"].columns
