"""Trained models over the cleaned tables, as Spark MLlib pipelines.

Every model job has the same shape:

1. build one feature row per entity (order, review or person) with joins and
   aggregations over the cleaned tables;
2. put each entity in a ``train`` or ``test`` split by a hash of its key, so
   the split is stable across reruns and lost executors and costs no shuffle;
3. fit a pipeline (category indexing, one-hot encoding, vector assembly,
   estimator) on the train rows only;
4. return every entity with its label, split and score, so held-out quality
   is an ordinary query over the result (:func:`binary_auc`, :func:`rmse`).

Feature rows are stored once, since fitting and scoring both read them.
Training data is persisted (memory, then disk) only while the estimator
iterates over it and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (IDF, HashingTF, OneHotEncoder, RegexTokenizer, StandardScaler, StopWordsRemover,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.functions.money import line_total
from ordercraft.functions.time import EPOCH, floor_days, hours_between, seconds_between
from ordercraft.operators.aggregates import with_scalars
from ordercraft.operators.sequence import previous_in_group, running_sums_in_group
from ordercraft.plans.cleaning import CleanTables
from ordercraft.plans.customers import PERSON, PURCHASED, customer_rfm, person_orders
from ordercraft.plans.geo import haversine_km, zip_centroids
from ordercraft.session import new_run_folder
from ordercraft.sources.store import TableStore

TEST_PERCENT = 20
REPEAT_WINDOW_DAYS = 90


# ---------------------------------------------------------------- helpers

def holdout_split(df: DataFrame, key: str, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Add ``split``: ``test`` for about ``test_percent`` % of keys, else ``train``."""
    h = F.pmod(F.xxhash64(F.col(key)), F.lit(100))
    return df.withColumn("split", F.when(h < test_percent, F.lit("test")).otherwise(F.lit("train")))


def numeric_feature(col: str) -> Column:
    """A numeric feature as a double with null and NaN mapped to 0."""
    c = F.col(col).cast("double")
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def category_feature(col: str) -> Column:
    """A categorical feature as text, with null as its own ``unknown`` value."""
    return F.coalesce(F.col(col).cast("string"), F.lit("unknown"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows that several steps read, so that their joins run once."""
    return TableStore(df.sparkSession, new_run_folder(df.sparkSession, name)).replace("rows", df)


def _prepare(df: DataFrame, categorical: list[str], numeric: list[str], keep: list[str] | None = None) -> DataFrame:
    """Stored rows with their features ready for :func:`feature_stages`, and
    of the other columns only ``keep`` (default: all), so that joins move no others."""
    if keep is not None:
        df = df.select(*keep, *categorical, *numeric)
    return _stored(df.withColumns({**{c: numeric_feature(c) for c in numeric},
                                   **{c: category_feature(c) for c in categorical}}), "model-features")


def feature_stages(categorical: list[str], numeric: list[str]) -> list:
    """Index and one-hot encode categories (unseen values get their own slot),
    then assemble them with the numbers into ``features``."""
    stages = []
    vectors = []
    if categorical:
        indexed = [f"{c}__idx" for c in categorical]
        vectors = [f"{c}__vec" for c in categorical]
        stages.append(StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=vectors, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=vectors + numeric, outputCol="features"))
    return stages


def fit_on_train(data: DataFrame, stages: list) -> PipelineModel:
    """Fit a pipeline on the ``train`` rows of ``data`` (and, for a label
    column, only where the label is known)."""
    train = data.where(F.col("split") == "train")
    if "label" in data.columns:
        train = train.where(F.col("label").isNotNull())
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def binary_auc(scored: DataFrame, score: str = "score", split: str = "test") -> float:
    """Area under the ROC curve of ``score`` against ``label`` on one split."""
    rows = scored.where((F.col("split") == split) & F.col("label").isNotNull()) \
        .select(F.col(score).cast("double").alias("rawPrediction"), F.col("label").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(rows)


def rmse(scored: DataFrame, split: str = "test") -> float:
    rows = scored.where(F.col("split") == split)
    return RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(rows)


# ------------------------------------------------------------ order facts

def order_facts(c: CleanTables) -> DataFrame:
    """One row per cleaned order: basket size, value and weight, the parties'
    states, the longest seller-to-customer distance, and its time line.

    Lines are reduced to (order, seller) before the distance joins, and every
    join is on a key of a table that grows with the orders, so the plan is
    shuffle joins that AQE may turn into broadcasts when a side is small.
    """
    weights = c.products.groupBy("product_id").agg(F.max("product_weight_g").alias("weight_g"))
    lines = c.items.join(weights, "product_id", "left")
    basket = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("double").alias("price_total"),
        F.sum("freight_value").cast("double").alias("freight_total"),
        F.sum("weight_g").alias("weight_total_g"),
        F.count_distinct("seller_id").alias("sellers"),
        F.min("seller_id").alias("main_seller"))

    centres = zip_centroids(c.geolocation).select("zip_code_prefix", "lat", "lng")
    cust = c.customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"),
                                                  F.min("customer_zip_code_prefix").alias("c_zip"))
    sell = c.sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"),
                                              F.min("seller_zip_code_prefix").alias("s_zip"))
    orders = c.orders.join(cust, "customer_id", "left")
    pairs = c.items.select("order_id", "seller_id").distinct() \
        .join(orders.select("order_id", "c_zip"), "order_id") \
        .join(sell.select("seller_id", "s_zip"), "seller_id") \
        .join(centres.toDF("c_zip", "c_lat", "c_lng"), "c_zip") \
        .join(centres.toDF("s_zip", "s_lat", "s_lng"), "s_zip")
    distance = pairs.groupBy("order_id").agg(
        F.max(haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))).alias("distance_km"))

    main_state = sell.select(F.col("seller_id").alias("main_seller"), "seller_state")
    purchase = F.col(PURCHASED)
    return (orders.join(basket, "order_id", "left").join(distance, "order_id", "left")
            .join(main_state, "main_seller", "left")
            .select("order_id", "customer_id", "order_status", PURCHASED, "items", "price_total", "freight_total",
                    "weight_total_g", "sellers", "main_seller", "customer_state", "seller_state", "distance_km",
                    (F.col("customer_state") == F.col("seller_state")).cast("double").alias("same_state"),
                    F.month(purchase).alias("purchase_month"),
                    F.dayofweek(purchase).alias("purchase_dow"),
                    hours_between("order_approved_at", PURCHASED).alias("approval_hours"),
                    (hours_between("order_estimated_delivery_date", PURCHASED) / 24).alias("promised_days"),
                    floor_days("order_delivered_customer_date", PURCHASED).alias("delivery_days"),
                    F.col("delivery_delay_days"),
                    F.col("order_delivered_customer_date").isNotNull().cast("double").alias("delivered")))


# ----------------------------------------------------- low review scores

REVIEW_CATEGORIES = ["customer_state", "seller_state", "order_status"]
REVIEW_NUMBERS = ["delivered", "late", "days_late", "delivery_days", "price_total", "freight_total", "items",
                  "sellers", "same_state", "distance_km"]


def review_score_classifier(c: CleanTables) -> DataFrame:
    """Logistic regression of a low score (1 or 2) on what happened to the
    order: delivered or not, how late, how long, its value, freight, basket,
    seller and regions.  One row per (review, order), split by review id so
    a review filed under several orders never straddles the split."""
    reviews = c.reviews.select("review_id", "order_id", "review_score").distinct()
    facts = order_facts(c).withColumns({
        "late": (F.col("delivery_delay_days") > 0).cast("double"),
        "days_late": F.greatest(F.col("delivery_delay_days"), F.lit(0)).cast("double")})
    data = holdout_split(reviews.join(facts, "order_id", "left"), "review_id") \
        .withColumn("label", (F.col("review_score") <= 2).cast("double"))
    data = _prepare(data, REVIEW_CATEGORIES, REVIEW_NUMBERS, ["review_id", "order_id", "review_score", "split", "label"])
    model = fit_on_train(data, feature_stages(REVIEW_CATEGORIES, REVIEW_NUMBERS)
                         + [LogisticRegression(maxIter=100, regParam=0.001)])
    return model.transform(data).select("review_id", "order_id", "review_score", "split", "label",
                                        positive_probability().alias("score"), "prediction")


# ---------------------------------------------------------- late orders

LATE_CATEGORIES = ["customer_state", "seller_state", "purchase_month", "purchase_dow"]
LATE_NUMBERS = ["approval_hours", "promised_days", "price_total", "freight_total", "weight_total_g", "items",
                "sellers", "same_state", "distance_km"]


def late_delivery_classifier(c: CleanTables) -> DataFrame:
    """Logistic regression of "delivered a full day or more past the
    estimate" on what is known once the order is approved: the promise,
    approval delay, basket, weight, freight, distance, regions and season.
    Trained and scored on delivered orders (the only ones with a label)."""
    facts = order_facts(c).where(F.col("delivery_delay_days").isNotNull())
    data = holdout_split(facts, "order_id").withColumn("label", (F.col("delivery_delay_days") > 0).cast("double"))
    data = _prepare(data, LATE_CATEGORIES, LATE_NUMBERS, ["order_id", "split", "label"])
    model = fit_on_train(data, feature_stages(LATE_CATEGORIES, LATE_NUMBERS)
                         + [LogisticRegression(maxIter=100, regParam=0.001)])
    return model.transform(data).select("order_id", "split", "label", positive_probability().alias("score"),
                                        "prediction")


# ------------------------------------------------------- delivery days

DAYS_CATEGORIES = ["seller_state", "customer_state", "purchase_month", "purchase_dow"]
DAYS_NUMBERS = ["distance_km", "weight_total_g", "freight_total", "same_state", "items"]


def delivery_days_regression(c: CleanTables) -> DataFrame:
    """Linear regression of whole days from purchase to delivery on distance,
    weight, freight, seller and customer region and purchase season."""
    facts = order_facts(c).where(F.col("delivery_days").isNotNull())
    data = holdout_split(facts, "order_id").withColumn("label", F.col("delivery_days").cast("double"))
    data = _prepare(data, DAYS_CATEGORIES, DAYS_NUMBERS, ["order_id", "split", "label"])
    model = fit_on_train(data, feature_stages(DAYS_CATEGORIES, DAYS_NUMBERS)
                         + [LinearRegression(maxIter=100, regParam=0.01)])
    return model.transform(data).select("order_id", "split", "label", "prediction")


# ------------------------------------------------------ RFM segments

def customer_segments_kmeans(c: CleanTables, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """k-means segments of the persons' recency, frequency and spend."""
    return segment_persons(customer_rfm(c.orders, c.persons, c.lines()), k, seed, max_iter)


def segment_persons(rfm: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """k-means (k-means|| start, Lloyd iterations until the centres settle or
    ``max_iter``) over standardised recency, log frequency and log spend of
    an RFM table.  Segments are numbered 0..k-1 by rising mean log spend of
    their members (then by mean recency)."""
    rfm = _stored(rfm.withColumns({
        "f_recency": F.col("recency_days").cast("double"),
        "f_frequency": F.log1p(F.col("frequency").cast("double")),
        "f_monetary": F.log1p(F.col("monetary").cast("double"))}), "person-features")
    stages = [VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"], outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster")]
    train = rfm.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()
    assigned = model.transform(rfm)
    # One row per cluster: the numbering sorts k rows and is broadcast.
    order = assigned.groupBy("cluster").agg(F.avg("f_monetary").alias("m"), F.avg("f_recency").alias("r")) \
        .withColumn("segment", F.row_number().over(Window.orderBy("m", "r")) - 1)
    return assigned.join(F.broadcast(order.select("cluster", "segment")), "cluster").select(
        PERSON, "recency_days", "frequency", "monetary", F.col("segment").cast("int"))


# ---------------------------------------------------- review sentiment

PLACEHOLDER_TITLE = "no_title"
PLACEHOLDER_MESSAGE = "no_comment"


def review_text(reviews: DataFrame) -> DataFrame:
    """Written reviews only: title and message joined, placeholders dropped."""
    title = F.when(F.col("review_comment_title") != PLACEHOLDER_TITLE, F.col("review_comment_title"))
    message = F.when(F.col("review_comment_message") != PLACEHOLDER_MESSAGE, F.col("review_comment_message"))
    return reviews.select("review_id", "order_id", "review_score", F.concat_ws(" ", title, message).alias("text")) \
        .where(F.length(F.trim("text")) > 0).distinct()


def review_text_sentiment(reviews: DataFrame, features: int = 1 << 18) -> DataFrame:
    """Bag-of-words logistic regression on the whole review text (letters and
    digits tokens, Portuguese stop words removed, hashed term frequencies
    weighted by IDF).  Scores 4-5 are positive, 1-2 negative; score 3 is left
    out of training but still scored.  ``score`` is the positive probability."""
    data = _stored(holdout_split(review_text(reviews), "review_id").withColumn(
        "label", F.when(F.col("review_score") >= 4, 1.0).when(F.col("review_score") <= 2, 0.0)), "review-texts")
    stages = [RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
              StopWordsRemover(inputCol="tokens", outputCol="words",
                               stopWords=StopWordsRemover.loadDefaultStopWords("portuguese")),
              HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
              IDF(inputCol="tf", outputCol="features", minDocFreq=2),
              LogisticRegression(maxIter=100, regParam=0.01)]
    model = fit_on_train(data, stages)
    return model.transform(data).select("review_id", "order_id", "review_score", "split", "label",
                                        positive_probability().alias("score"))


# -------------------------------------------------- repeat purchases

REPEAT_CATEGORIES = ["customer_state"]
REPEAT_NUMBERS = ["order_number", "spend_to_date", "days_since_first", "days_since_previous", "order_value"]


def purchase_snapshots(c: CleanTables, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """One row per (person, order): what was known right after that purchase,
    and ``label`` = the person ordered again within ``window_days``.  The
    label is null where the window reaches past the newest purchase in the
    data (the outcome is not yet known).  The order's own review and delivery
    come later, so they are no features."""
    value = c.items.groupBy("order_id").agg(F.sum(line_total()).cast("double").alias("order_value"))
    state = c.customer_states.join(c.persons, "customer_id").groupBy(PERSON) \
        .agg(F.min("customer_state").alias("customer_state"))
    po = _stored(person_orders(c.orders, c.persons).join(value, "order_id", "left"), "person-orders")
    d = running_sums_in_group(po, PERSON, PURCHASED, "order_id", {
        "order_number": F.lit(1), "spend_to_date": F.coalesce(F.col("order_value"), F.lit(0.0))})
    d = previous_in_group(d, PERSON, PURCHASED, "order_id")
    # The next order is the previous one in reversed time: negate the
    # zone-free seconds since the epoch and look one row back.
    secs = seconds_between(PURCHASED, F.lit(EPOCH).cast("timestamp_ntz"))
    rev = d.select(PERSON, "order_id", (-secs).alias("__neg"))
    nxt = previous_in_group(rev, PERSON, "__neg", "order_id", bucket=F.floor(F.col("__neg") / F.lit(86400)))
    d = d.join(nxt.select(PERSON, "order_id", "prev___neg"), [PERSON, "order_id"])
    first = po.groupBy(PERSON).agg(F.min(PURCHASED).alias("__first"))
    as_of = po.agg(F.max(PURCHASED).alias("__as_of"))
    next_gap_days = (-F.col("prev___neg") - secs) / F.lit(86400)
    observable = F.date_add(F.col(PURCHASED).cast("date"), window_days) <= F.col("__as_of").cast("date")
    again = F.coalesce(next_gap_days <= window_days, F.lit(False))
    label = F.when(observable, again.cast("double"))
    return (with_scalars(d.join(first, PERSON), as_of).join(state, PERSON, "left")
            .select(PERSON, "order_id", PURCHASED, "order_number", "spend_to_date", "order_value", "customer_state",
                    floor_days(PURCHASED, "__first").alias("days_since_first"),
                    floor_days(PURCHASED, f"prev_{PURCHASED}").alias("days_since_previous"),
                    F.col("prev___neg").isNull().alias("is_latest"), label.alias("label")))


def fit_repeat_purchase(snapshots: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on snapshots of train persons whose outcome is known; return the
    model and every snapshot with its split and score."""
    data = _prepare(holdout_split(snapshots, PERSON), REPEAT_CATEGORIES, REPEAT_NUMBERS)
    model = fit_on_train(data, feature_stages(REPEAT_CATEGORIES, REPEAT_NUMBERS)
                         + [LogisticRegression(maxIter=100, regParam=0.001)])
    scored = model.transform(data).withColumn("score", positive_probability())
    return model, scored


def repeat_purchase_propensity(c: CleanTables) -> DataFrame:
    """Each person's chance to order again within 90 days of their latest
    purchase, from a model trained on earlier purchases whose outcome is known."""
    _, scored = fit_repeat_purchase(purchase_snapshots(c))
    return scored.where(F.col("is_latest")).select(
        PERSON, F.col(PURCHASED).alias("last_purchase"), F.col("order_number").cast("long").alias("orders"),
        "split", F.col("score").alias("repeat_probability"))


# ------------------------------------------------------------- jobs

def review_score_classifier_job(spark: SparkSession, source: str) -> DataFrame:
    return review_score_classifier(CleanTables.load(spark, source))


def late_delivery_classifier_job(spark: SparkSession, source: str) -> DataFrame:
    return late_delivery_classifier(CleanTables.load(spark, source))


def delivery_days_regression_job(spark: SparkSession, source: str) -> DataFrame:
    return delivery_days_regression(CleanTables.load(spark, source))


def customer_segments_kmeans_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_segments_kmeans(CleanTables.load(spark, source))


def review_text_sentiment_job(spark: SparkSession, source: str) -> DataFrame:
    return review_text_sentiment(CleanTables.load(spark, source).reviews)


def repeat_purchase_propensity_job(spark: SparkSession, source: str) -> DataFrame:
    return repeat_purchase_propensity(CleanTables.load(spark, source))
