"""Quality of the learned models, measured on rows held out from training."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tripframe.functions import expressions as X
from tripframe.operators import models as M
from tripframe.plans import queries as Q


@pytest.fixture(scope="module")
def mid_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _labels(raw):
    return raw.where(F.col("booking_status").isin(*M.KNOWN_STATUSES)).select(
        "booking_id",
        "received_at",
        F.col("booking_status").isin(*M.UNFULFILLED).cast("double").alias("label"),
    ).dropDuplicates(["booking_id", "received_at"])


def test_classifier_scores_only_later_bookings(spark, mid_dir):
    raw = spark.read.parquet(os.path.join(mid_dir, "raw_bookings.parquet"))
    scored = Q.cancellation_classifier(spark, mid_dir)
    assert scored.columns == ["booking_id", "received_at", "p_unfulfilled"]
    later = raw.where(F.col("booking_status").isin(*M.KNOWN_STATUSES)).where(
        X.parse_date("date") >= F.lit("2024-10-01").cast("date")
    )
    assert scored.count() == later.count()
    low, high = scored.agg(F.min("p_unfulfilled"), F.max("p_unfulfilled")).first()
    assert 0.0 <= low <= high <= 1.0


def test_classifier_ranks_unfulfilled_above_chance(spark, mid_dir):
    raw = spark.read.parquet(os.path.join(mid_dir, "raw_bookings.parquet"))
    scored = Q.cancellation_classifier(spark, mid_dir).dropDuplicates(
        ["booking_id", "received_at"]
    )
    joined = scored.join(_labels(raw), ["booking_id", "received_at"])
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="p_unfulfilled", labelCol="label"
    ).evaluate(joined)
    assert auc >= 0.57


def test_fare_regression_median_error(spark, mid_dir):
    raw = spark.read.parquet(os.path.join(mid_dir, "raw_bookings.parquet"))
    predicted = Q.fare_regression(spark, mid_dir)
    assert predicted.columns == ["booking_id", "received_at", "predicted_fare"]
    truth = raw.select("booking_id", "received_at", X.coerce_numeric("booking_value").alias("fare"))
    err = (
        predicted.join(truth.dropDuplicates(["booking_id", "received_at"]), ["booking_id", "received_at"])
        .agg(F.median(F.abs(F.col("predicted_fare") - F.col("fare"))))
        .first()[0]
    )
    assert err is not None and err <= 40


def test_models_tolerate_odd_rows(spark, odd_dir):
    assert Q.cancellation_classifier(spark, odd_dir).count() >= 0
    assert Q.fare_regression(spark, odd_dir).where(F.col("predicted_fare").isNull()).count() == 0
