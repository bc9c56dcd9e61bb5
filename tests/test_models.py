"""Model jobs: held-out accuracy on rows the tests build, brute-force checks
of the feature steps, and shape checks on the small and odd-rows tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from compare import plan_of
from ordercraft.plans import models
from ordercraft.plans.cleaning import CleanTables


def test_holdout_split_is_stable_and_near_its_share(spark):
    keys = spark.range(20000).select(F.format_string("k%05d", "id").alias("key"))
    a = models.holdout_split(keys, "key")
    b = models.holdout_split(keys, "key")
    share = a.where(F.col("split") == "test").count() / 20000
    assert 0.18 < share < 0.22
    assert a.join(b.withColumnRenamed("split", "again"), "key").where(F.col("split") != F.col("again")).count() == 0


def _made_up_reviews(spark, n: int = 600):
    # Made-up review texts for the test: each class draws from its own words.
    good = ["otimo", "excelente", "recomendo", "perfeito", "rapido", "lindo", "adorei", "qualidade"]
    bad = ["pessimo", "atrasou", "quebrado", "nunca", "chegou", "defeito", "horrivel", "devolver"]
    shared = ["produto", "entrega", "loja", "compra", "pedido"]
    rng = random.Random(11)
    rows = []
    for i in range(n):
        positive = i % 2 == 0
        words = rng.sample(good if positive else bad, 3) + rng.sample(shared, 2)
        rng.shuffle(words)
        score = rng.choice([4, 5]) if positive else rng.choice([1, 2])
        rows.append((f"r{i:05d}", f"o{i:05d}", score, "no_title" if i % 3 else words[0], " ".join(words)))
    # Odd rows: no text at all, a neutral score, and a review on two orders.
    rows.append(("r-empty", "o-empty", 1, "no_title", "no_comment"))
    rows.append(("r-neutral", "o-neutral", 3, "no_title", "produto entrega"))
    rows.append(("r-twice", "o-a", 5, "otimo", "adorei"))
    rows.append(("r-twice", "o-b", 5, "otimo", "adorei"))
    return spark.createDataFrame(rows, "review_id string, order_id string, review_score int, "
                                       "review_comment_title string, review_comment_message string")


def test_sentiment_separates_held_out_reviews(spark):
    scored = models.review_text_sentiment(_made_up_reviews(spark))
    assert models.binary_auc(scored) > 0.95
    ids = {r.review_id for r in scored.select("review_id").collect()}
    assert "r-empty" not in ids and "r-neutral" in ids
    assert scored.where(F.col("review_id") == "r-twice").count() == 2
    assert scored.where(F.col("review_id") == "r-neutral").first().label is None


def test_pipeline_helpers_recover_a_linear_signal(spark):
    rng = random.Random(2)
    rows = []
    for i in range(2000):
        region = rng.choice(["north", "south", None])
        x = rng.random() * 10
        effect = {"north": 5.0, "south": -5.0, None: 0.0}[region]
        rows.append((f"e{i}", region, x, 3.0 * x + 2.0 + effect))
    data = spark.createDataFrame(rows, "id string, region string, x double, label double")
    data = models.holdout_split(data, "id")
    data = data.withColumns({"x": models.numeric_feature("x"),
                             "region": models.category_feature("region")})
    model = models.fit_on_train(data, models.feature_stages(["region"], ["x"]) + [LinearRegression(regParam=0.0)])
    assert models.rmse(model.transform(data)) < 1e-6


def test_features_are_computed_once(spark):
    """Fitting and scoring read stored rows, not the joins behind them."""
    rows = spark.range(50).groupBy((F.col("id") % 7).alias("region")).agg(F.sum("id").alias("x"))
    assert "Exchange" not in plan_of(models._prepare(rows, ["region"], ["x"]))


def test_only_needed_columns_reach_the_stored_features(spark, small_dir, monkeypatch):
    """Ids that no feature uses are not moved through the joins of the order facts."""
    stored = []
    keep = models._stored
    monkeypatch.setattr(models, "_stored", lambda df, name: stored.append(df.columns) or keep(df, name))
    models.late_delivery_classifier(CleanTables.load(spark, small_dir))
    assert set(stored[0]) == {"order_id", "split", "label", *models.LATE_CATEGORIES, *models.LATE_NUMBERS}
