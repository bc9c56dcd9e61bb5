"""Demand forecasts: units sold per product category in the coming weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.plans.cleaning import CleanTables
from ordercraft.session import new_run_folder
from ordercraft.sources.store import TableStore

HORIZON = 8
# Weeks that a category's level is drawn from, and how much less each earlier one counts.
MEMORY = 12
DECAY = 0.9
YEAR = timedelta(weeks=52)
# A week's season may change a level by at most this factor.
MOST_SEASON = 4.0


def weekly_units(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``category``, ``week_start`` (a Monday) and ``units``, from cleaned tables."""
    week = F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week_start")
    dated = orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", week)
    named = products.select("product_id", F.col("product_category_name").alias("category"))
    return items.select("order_id", "product_id").join(dated, "order_id").join(named, "product_id") \
        .groupBy("category", "week_start").agg(F.count("*").alias("units"))


def _weeks(column: str, start: date, end: date) -> Column:
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))


def forecasts_from(weekly: DataFrame, origin: date, horizon: int = HORIZON) -> DataFrame:
    """``category``, ``week_start`` and ``forecast_units`` for the ``horizon``
    weeks from ``origin`` on, from units of earlier weeks alone.

    A forecast is the category's level times the week's season.  The level is
    a mean of the latest weeks in which recent ones count more.  The season
    compares all categories' sales of the same week a year ago with that
    year's level; without such a week it is 1.
    """
    known = weekly.where(F.col("week_start") < F.lit(origin))
    weights = sum(DECAY ** k for k in range(MEMORY))

    def level(units: str, until: date) -> Column:
        age = F.datediff(F.lit(until), F.col("week_start")) / 7 - 1
        recent = _weeks("week_start", until - timedelta(weeks=MEMORY), until)
        return F.coalesce(F.sum(F.when(recent, F.col(units) * F.pow(F.lit(DECAY), age))), F.lit(0.0)) / weights

    totals = known.groupBy("week_start").agg(F.sum("units").alias("total"))
    first, usual = totals.agg(F.min("week_start"), level("total", origin - YEAR)).first()
    measured = first is not None and usual > 0 and first <= origin - YEAR - timedelta(weeks=MEMORY)
    season = F.least(F.col("total") / F.lit(usual if measured else None), F.lit(MOST_SEASON))
    seasons = totals.where(_weeks("week_start", origin - YEAR, origin - YEAR + timedelta(weeks=horizon))) \
        .select((F.date_add("week_start", YEAR.days)).alias("week_start"), season.alias("season"))
    ahead = F.array(*[F.lit(origin + timedelta(weeks=k)) for k in range(horizon)])
    return known.groupBy("category").agg(level("units", origin).alias("level")) \
        .select("category", "level", F.explode(ahead).alias("week_start")).join(seasons, "week_start", "left") \
        .select("category", "week_start", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast_units"))


def category_demand_forecast(weekly: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts for the coming ``horizon`` weeks next to a backtest.

    The latest week may be incomplete; it is the first one forecast and its
    units are not used.  The ``horizon`` weeks before it are forecast too, from
    what was known before them, and shown with the units actually sold.
    ``weekly`` is read several times and should be stored.
    """
    latest = weekly.agg(F.max("week_start")).first()[0] or date(1970, 1, 5)
    start = latest - timedelta(weeks=horizon)
    sold = weekly.where(F.col("week_start") < F.lit(latest))
    weeks = F.explode(F.array(*[F.lit(start + timedelta(weeks=k)) for k in range(2 * horizon)])).alias("week_start")
    forecast = forecasts_from(weekly, start, horizon).unionByName(forecasts_from(weekly, latest, horizon))
    actual = F.when(F.col("week_start") < F.lit(latest), F.coalesce("units", F.lit(0))).cast("long")
    return sold.select("category").distinct().select("category", weeks) \
        .join(sold, ["category", "week_start"], "left").join(forecast, ["category", "week_start"], "left") \
        .select("category", "week_start", actual.alias("actual_units"),
                F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"))


def category_demand_forecast_job(spark: SparkSession, source: str) -> DataFrame:
    c = CleanTables.load(spark, source)
    weekly = TableStore(spark, new_run_folder(spark, "category_demand_forecast")) \
        .replace("weekly_units", weekly_units(c.items, c.orders, c.products))
    return category_demand_forecast(weekly)
