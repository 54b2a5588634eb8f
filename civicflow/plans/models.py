"""Predictive jobs: days to close, first-call resolution, hot-spot centres, daily demand.

Each model learns only from columns known when a request is created (never
its status, closing columns or first-call answer) and is trained on
requests created before 2017, then scores requests created in 2017.

* Days to close: a conditional-median regressor.  The median minimises
  absolute error, so the model predicts the exact median duration of the
  request's segment.  Candidate segmentations are compared on a held-out
  validation year and the best is kept; the per-topic segmentation is
  always a candidate.  Exact medians are found from value counts per
  segment (durations are whole days), so no group's raw rows are gathered.
* First-call resolution: Spark MLlib logistic regression over one-hot
  encoded creation-time categories and calendar features.
* Agency routing: MLlib naive Bayes over the words of the summary.
* Accident hot spots: MLlib k-means over accident coordinates.
* Daily request forecast: per neighbourhood and weekday, the mean daily
  count of the most recent weeks of history, projected forward.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.dates import calendar_date, days_between, wall_clock
from civicflow.functions.names import name_key
from civicflow.operators import merge

TRAIN_END = dt.datetime(2017, 1, 1)
TEST_END = dt.datetime(2018, 1, 1)
VALIDATION_START = dt.datetime(2016, 1, 1)

# Segmentations tried for the days-to-close model, simplest first.
SEGMENTATIONS: tuple[tuple[str, ...], ...] = (
    ("topic",),
    ("topic", "agency"),
    ("topic", "type"),
    ("topic", "case_source"),
    ("topic", "major_area"),
)
# A richer segmentation must beat the simplest by this share of its error.
MIN_GAIN = 0.005


def _durations(sr: DataFrame) -> DataFrame:
    kept = sr.where(F.col("case_created_dttm").isNotNull() & F.col("case_closed_dttm").isNotNull())
    return kept.withColumn("actual_days", days_between("case_closed_dttm", "case_created_dttm"))


def exact_median(counts: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Exact median of an integer column per group (mean of the two middle values).

    ``counts`` says in ``rows`` how often each value occurs, so the running
    count runs over distinct values only.
    """
    g = list(groups)
    per_value = counts.groupBy(*g, value).agg(F.sum("rows").alias("_n"))
    w = Window.partitionBy(*g).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*g)
    ranked = per_value.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(total))
    lo = F.floor((F.col("_tot") + 1) / 2)
    hi = F.floor(F.col("_tot") / 2) + 1
    return ranked.groupBy(*g).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"),
    ).select(*g, ((F.col("_lo") + F.col("_hi")) / 2.0).alias("_median"))


def _predict_medians(counts: DataFrame, rows: DataFrame, segment: Sequence[str]) -> DataFrame:
    seg = exact_median(counts, segment, "actual_days")
    overall = exact_median(counts.withColumn("_all", F.lit(1)), ["_all"], "actual_days")
    joined = rows.join(seg, merge.null_safe_on(rows, seg, segment), "left")
    for c in segment:
        joined = joined.drop(seg[c])
    joined = joined.withColumn("_all", F.lit(1)).join(
        overall.withColumnRenamed("_median", "_overall"), "_all", "left")
    return joined.withColumn("predicted_days", F.coalesce("_median", "_overall")).drop(
        "_median", "_overall", "_all")


def _error(counts: DataFrame, segment: tuple[str, ...]) -> DataFrame:
    """Mean absolute error in the validation year of medians learned before it."""
    scored = _predict_medians(counts.where("not validation"), counts.where("validation"), segment)
    miss = F.abs(F.col("actual_days") - F.col("predicted_days")) * F.col("rows")
    return scored.agg((F.sum(miss) / F.sum("rows")).alias("error")).select(
        F.lit(SEGMENTATIONS.index(segment)).alias("segmentation"), "error")


def choose_segmentation(counts: DataFrame) -> tuple[str, ...]:
    """The segmentation with the least validation error on the last training year."""
    errors = reduce(DataFrame.union, [_error(counts, segment) for segment in SEGMENTATIONS]).collect()
    found = {r["segmentation"]: r["error"] for r in errors if r["error"] is not None}
    best = min(found, key=lambda i: (found[i], i), default=0)
    return SEGMENTATIONS[best if best and found[best] < found[0] * (1 - MIN_GAIN) else 0]


def response_time_model(sr: DataFrame) -> DataFrame:
    """Days-to-close predictions for requests created in 2017.

    Training rows are counted once per segment and duration; all medians and
    errors come from those counts.
    Columns: case_summary, case_created_dttm, actual_days, predicted_days.
    """
    rows = _durations(sr)
    ts = F.col("case_created_dttm")
    columns = sorted({c for segment in SEGMENTATIONS for c in segment})
    validation = (ts >= wall_clock(VALIDATION_START)).alias("validation")
    counts = (
        rows.where(ts < wall_clock(TRAIN_END)).groupBy(*columns, validation, "actual_days")
        .agg(F.count(F.lit(1)).alias("rows")).persist()
    )
    try:
        segment = choose_segmentation(counts)
    finally:
        counts.unpersist()
    test = rows.where((ts >= wall_clock(TRAIN_END)) & (ts < wall_clock(TEST_END)))
    return _predict_medians(counts, test, segment).select(
        "case_summary", "case_created_dttm", F.col("actual_days").cast("int"),
        F.col("predicted_days").cast("double"),
    )


CATEGORIES = ("agency", "division", "major_area", "type", "topic", "case_source",
              "council_district", "police_district")


def _creation_features(sr: DataFrame) -> DataFrame:
    ts = F.col("case_created_dttm")
    return sr.withColumns({
        "_month": F.month(calendar_date(ts)).cast("string"),
        "_weekday": F.dayofweek(calendar_date(ts)).cast("string"),
        "_hour": F.hour(ts).cast("string"),
        "_area": name_key("neighborhood"),
    })


def first_call_resolution_model(sr: DataFrame) -> DataFrame:
    """Chance of first-call resolution for labelled requests created in 2017.

    Columns: case_summary, case_created_dttm, label, p_yes.
    """
    fcr = F.col("first_call_resolution")
    ts = F.col("case_created_dttm")
    labelled = _creation_features(
        sr.where(fcr.isin("Yes", "No") & ts.isNotNull())
        .withColumn("label", F.when(fcr == F.lit("Yes"), 1).otherwise(0))
    )
    cats = [*CATEGORIES, "_month", "_weekday", "_hour", "_area"]
    filled = labelled.fillna("(none)", subset=cats)
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(
        filled.where(ts < wall_clock(TRAIN_END)))
    test = filled.where((ts >= wall_clock(TRAIN_END)) & (ts < wall_clock(TEST_END)))
    return model.transform(test).select(
        "case_summary", "case_created_dttm", F.col("label").cast("int"),
        vector_to_array("probability")[1].alias("p_yes"),
    )


def accident_location_clusters(ta: DataFrame, k: int = 12, seed: int = 42) -> DataFrame:
    """Accident hot spots: ``k`` centres of accident coordinates found by k-means.

    Rows without coordinates, and the placeholder 0.0 coordinates, are left
    out.  One row per centre: cluster_id, center_lon, center_lat, accidents
    (rows assigned), cyclist or pedestrian accidents, and the mean distance
    of its accidents to the centre in degrees.
    """
    pts = ta.where(
        F.col("geo_lon").isNotNull() & F.col("geo_lat").isNotNull()
        & (F.col("geo_lon") != F.lit(0.0)) & (F.col("geo_lat") != F.lit(0.0))
    ).select("geo_lon", "geo_lat", "bicycle_ind", "pedestrian_ind")
    features = VectorAssembler(inputCols=["geo_lon", "geo_lat"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features",
                   predictionCol="cluster_id").fit(features)
    centres = model.clusterCenters()
    centre_df = features.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster_id int, center_lon double, center_lat double",
    )
    assigned = model.transform(features)
    return (
        assigned.join(F.broadcast(centre_df), "cluster_id")
        .groupBy("cluster_id", "center_lon", "center_lat")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.count_if((F.col("bicycle_ind") == 1) | (F.col("pedestrian_ind") == 1))
            .alias("vulnerable_user_accidents"),
            F.avg(F.sqrt((F.col("geo_lon") - F.col("center_lon")) ** 2
                         + (F.col("geo_lat") - F.col("center_lat")) ** 2)).alias("mean_distance_deg"),
        )
    )


def daily_request_forecast(sr: DataFrame, horizon_days: int = 28, history_weeks: int = 8,
                           prior_weeks: int = 4) -> DataFrame:
    """Forecast daily requests per neighbourhood name key for ``horizon_days`` after the history.

    For each name key and weekday the forecast is the mean count over the last
    ``history_weeks`` weeks, drawn towards the mean over the whole history as if
    that were ``prior_weeks`` more weeks.  Days without requests count as zero, so
    neighbourhoods without recent requests get a small forecast, not none.
    Columns: name_key, day, weekday, forecast_requests, history_mean (mean daily
    count over the recent weeks).
    """
    daily = (
        sr.where(F.col("case_created_dttm").isNotNull())
        .select(name_key("neighborhood").alias("name_key"),
                calendar_date("case_created_dttm").alias("day"))
        .groupBy("name_key", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    start, end = daily.agg(F.min("day"), F.max("day")).first()
    if end is None:
        return daily.sparkSession.createDataFrame(
            [], "name_key string, day date, weekday int, forecast_requests double, history_mean double")
    all_weeks = max(((end - start).days + 1) / 7.0, 1.0)
    recent = F.col("day") >= F.lit(end - dt.timedelta(days=history_weeks * 7 - 1))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    weekdays = [F.dayofweek("day") == F.lit(d) for d in range(1, 8)]
    per_key = daily.groupBy("name_key").agg(
        F.array(*[
            (total(recent & d) + total(d) * F.lit(prior_weeks / all_weeks)) / F.lit(float(history_weeks + prior_weeks))
            for d in weekdays
        ]).alias("_means"),
        (total(recent) / F.lit(7.0 * history_weeks)).alias("history_mean"),
    )
    horizon = F.sequence(F.lit(end + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=horizon_days)))
    return (
        per_key.select("name_key", "_means", "history_mean", F.explode(horizon).alias("day"))
        .withColumn("weekday", F.dayofweek("day"))
        .select("name_key", "day", "weekday",
                F.element_at("_means", F.col("weekday")).alias("forecast_requests"), "history_mean")
    )


def agency_routing_model(sr: DataFrame, words: int = 1 << 14) -> DataFrame:
    """The agency that each request created in 2017 should go to, judged by its summary alone.

    Naive Bayes over the summary's words learns from the requests of earlier years
    in one pass of sums per agency.  Numbers are left out: case references say nothing.
    Columns: case_summary, case_created_dttm, agency, predicted_agency, which is null
    only without anything to learn from.
    """
    ts = F.col("case_created_dttm")
    rows = sr.where("case_summary is not null").select("case_summary", "case_created_dttm", "agency")
    past = rows.where((ts < wall_clock(TRAIN_END)) & F.col("agency").isNotNull())
    new = rows.where((ts >= wall_clock(TRAIN_END)) & (ts < wall_clock(TEST_END)))
    if past.isEmpty():
        return new.withColumn("predicted_agency", F.lit(None).cast("string"))
    tokens = RegexTokenizer(inputCol="case_summary", outputCol="tokens", pattern=r"\p{L}+", gaps=False)
    counts = HashingTF(inputCol="tokens", outputCol="features", numFeatures=words)
    label = StringIndexer(inputCol="agency", outputCol="label").fit(past)
    learned = Pipeline(stages=[tokens, counts, NaiveBayes()]).fit(label.transform(past))
    name = IndexToString(inputCol="prediction", outputCol="predicted_agency", labels=label.labels)
    return name.transform(learned.transform(new)).select("case_summary", "case_created_dttm", "agency", "predicted_agency")
