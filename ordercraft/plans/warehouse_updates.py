"""A warehouse that grows by batches instead of being rebuilt.

Each load takes a batch of the seven raw tables and ends where a full build
over all batches would end, but it writes only what the batch adds, and every
surrogate key already published stays with its row:

* Staging tables, the customer and date dimensions and the fact are
  append-only, partitioned by ``load``.  A load adds the cleaned rows that no
  earlier load holds, so delivering a batch twice adds nothing.
* Products are small and change as a whole, because fills are medians over all
  raw rows.  Their tables are computed anew from the raw rows kept.
* New fact rows are those in which at least one joined row is new.  That also
  finds old lines whose order, customer or product arrives only now.

A load counts once its number is in the log.  An interrupted one is invisible,
and the next load writes over its remains.
"""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.operators.aggregates import with_scalars
from ordercraft.operators.keys import surrogate_key
from ordercraft.operators.profiling import row_digest
from ordercraft.plans.cleaning import CleanTables
from ordercraft.plans.warehouse import STAGING, dim_customers, dim_date, fact_orders, validate_warehouse
from ordercraft.sources.store import TableStore

# Staging tables that only grow.
APPENDED = ("stg_customers", "stg_orders", "stg_order_items", "stg_payments", "stg_reviews", "stg_sellers")
# Tables written whole by every load, in turn into one of two places.
SNAPSHOTS = ("stg_products", "dim_products")
REPORTED = ("dim_customers", "dim_products", "dim_date", "fact_orders")


class GrowingWarehouse:
    """The warehouse at ``root``; :meth:`load` adds a batch, :meth:`read` gives
    a table as the last complete load left it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def loads(self) -> int:
        """Number of complete loads."""
        if not self.store.exists("_loads"):
            return 0
        return self.store.read("_loads").agg(F.max("load")).first()[0]

    def read(self, name: str) -> DataFrame:
        return self._before(name, self.loads() + 1)

    def _before(self, name: str, load: int) -> DataFrame:
        """Table ``name`` as the loads before ``load`` left it."""
        if name in SNAPSHOTS:
            return self.store.read(f"{name}/{(load - 1) % 2}")
        return self.store.read(name).where(F.col("load") < load).drop("load")

    def _add(self, name: str, load: int, rows: DataFrame) -> DataFrame:
        return self.store.replace(f"{name}/load={load}", rows)

    def load(self, batch: dict[str, DataFrame]) -> DataFrame:
        """Bring the warehouse up to date with ``batch``, raw tables by name.

        A batch whose product rows equal an earlier batch's counts as the same
        delivery, so its repeated product rows do not shift the medians.
        Returns the revenue validation of the whole warehouse.
        """
        load = self.loads() + 1
        cleaned = CleanTables(SimpleNamespace(**batch))
        new, old = {}, {}
        for name in APPENDED:
            rows = getattr(cleaned, STAGING[name])
            old[name] = self._before(name, load) if load > 1 else rows.limit(0)
            new[name] = self._add(name, load, _unseen(rows, old[name]))

        delivery = _content_digest(batch["products"])
        repeated = load > 1 and not self.store.read("_loads").where(F.col("products") == delivery).isEmpty()
        self._add("raw_products", load, batch["products"].limit(0) if repeated else batch["products"])
        raw_products = self._before("raw_products", load + 1)
        staged = self.store.replace(f"stg_products/{load % 2}", CleanTables(SimpleNamespace(products=raw_products)).products)

        keys = dim_customers(new["stg_customers"])
        old["dim_customers"] = self._before("dim_customers", load) if load > 1 else keys.limit(0)
        new["dim_customers"] = self._add("dim_customers", load, _continue_keys(keys, "customer_key", old["dim_customers"]))
        self._number_products(load, staged, new, old)
        dates = dim_date(new["stg_orders"])
        self._add("dim_date", load, dates.subtract(self._before("dim_date", load)) if load > 1 else dates)
        self._add("fact_orders", load, _new_facts(new, old))

        row = self.spark.createDataFrame([(load, delivery)], "load long, products string")
        self.store.append("_loads", row)
        return validate_warehouse(self.read("stg_order_items"), self.read("fact_orders"))

    def _number_products(self, load: int, staged: DataFrame, new: dict, old: dict) -> None:
        """Give unnumbered products the next keys and write the dimension.

        A product id normally has one row.  Should it have several, they are
        told apart by their place among them.
        """
        attributes = staged.select("product_id", "product_category_name", "product_weight_g")
        place = F.row_number().over(Window.partitionBy("product_id").orderBy("product_category_name", "product_weight_g"))
        placed = attributes.withColumn("place", place)
        ids = placed.select("product_id", "place")
        old["product_keys"] = self._before("product_keys", load) if load > 1 \
            else ids.withColumn("product_key", F.lit(0).cast("long")).limit(0)
        added = surrogate_key(ids.subtract(old["product_keys"].select("product_id", "place")), "product_key", ["product_id"])
        new["product_keys"] = self._add("product_keys", load, _continue_keys(added, "product_key", old["product_keys"]))
        keys = self._before("product_keys", load + 1)
        same = placed["product_id"].eqNullSafe(keys["product_id"]) & (placed["place"] == keys["place"])
        self.store.replace(f"dim_products/{load % 2}", placed.join(keys, same).select("product_key", attributes["*"]))


def _unseen(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Those of the distinct ``rows`` that ``stored`` lacks.  Only digests of
    the stored rows are moved."""
    known = stored.select(row_digest(stored).alias("__row"))
    return rows.withColumn("__row", row_digest(rows)).join(known, "__row", "left_anti").drop("__row")


def _continue_keys(numbered: DataFrame, key: str, stored: DataFrame) -> DataFrame:
    """Shift keys that start at 1 behind the highest stored one."""
    last = stored.agg(F.max(key)).first()[0] or 0
    return numbered.withColumn(key, F.col(key) + last)


def _content_digest(rows: DataFrame) -> str:
    """A text that tells batches of different content apart, in any row order."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return ":".join(str(v) for v in rows.agg(F.count("*"), digest).first())


def _new_facts(new: dict[str, DataFrame], old: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with at least one new line, order, customer or product.

    Each of the four joins takes one side from the batch alone and what comes
    before it from earlier loads alone, so no fact row appears twice.  Large
    tables are reduced to the batch's keys before they are joined.
    """
    def every(name: str) -> DataFrame:
        return old[name].unionByName(new[name])

    items, orders, customers, products = "stg_order_items", "stg_orders", "dim_customers", "product_keys"
    touched = old[orders].join(new[customers].select("customer_id").distinct(), "customer_id", "left_semi")
    listed = old[items].join(new[products].select("product_id").distinct(), "product_id", "left_semi")
    return reduce(DataFrame.unionByName, [
        fact_orders(new[items], every(orders), every(customers), every(products)),
        fact_orders(old[items], new[orders], every(customers), every(products)),
        fact_orders(old[items], touched, new[customers], every(products)),
        fact_orders(listed, old[orders], old[customers], new[products])])


def update_warehouse(spark: SparkSession, first: dict[str, DataFrame], later: dict[str, DataFrame], root: str) -> DataFrame:
    """Load two batches into a new warehouse at ``root``; returns the rows of
    the dimensions and the fact before and after the second one."""
    warehouse = GrowingWarehouse(spark, root)
    warehouse.load(first)
    before = {name: warehouse.read(name) for name in REPORTED}
    warehouse.load(later)
    counts = [with_scalars(before[name].agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_before")),
                           warehouse.read(name).agg(F.count("*").alias("rows_after"))) for name in REPORTED]
    return reduce(DataFrame.unionByName, counts)
