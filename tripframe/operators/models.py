"""Models learned from past bookings with Spark ML.

* ``cancellation_classifier``: the chance that a booking request goes
  unfulfilled (cancelled by either side, or no driver found), from the hour
  and weekday of the request and the vehicle asked for.
* ``fare_regression``: the fare of a ride from its distance and vehicle
  type, with a separate base fare and per-distance rate for every vehicle.

Training and scoring are distributed Spark ML pipelines; only model
coefficients reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe import schema as S
from tripframe.functions import expressions as X

# Booking statuses the classifier learns from; the last three are requests
# that went unfulfilled.
KNOWN_STATUSES = [
    S.STATUS_SUCCESS,
    S.STATUS_INCOMPLETE,
    S.STATUS_CANCELED_BY_DRIVER,
    S.STATUS_CANCELED_BY_CUSTOMER,
    S.STATUS_NOT_FOUND,
]
UNFULFILLED = KNOWN_STATUSES[2:]

CATEGORICAL = ["vehicle_type", "hour", "weekday"]


MISSING = "(missing)"


def _category(c) -> F.Column:
    """A categorical input as a non-empty label; missing values share one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(MISSING))


def _request_features(raw: DataFrame) -> DataFrame:
    day = X.parse_date("date")
    clock = X.parse_time("time")
    return raw.select(
        "booking_id",
        "received_at",
        day.alias("day"),
        _category(vehicle_key("vehicle_type")).alias("vehicle_type"),
        _category(X.hour_of_time(clock).cast("string")).alias("hour"),
        F.weekday(day).cast("string").alias("weekday"),
        F.col("booking_status").isin(*UNFULFILLED).cast("double").alias("label"),
    ).where(F.col("day").isNotNull())


def _fit_on_persisted(features: Pipeline, estimator, train: DataFrame) -> PipelineModel:
    """Fit the feature stages in one pass, then fit the iterative estimator
    on the encoded rows kept in executor memory (spilling to disk), so its
    passes over the data do not rescan and re-encode the source."""
    encoder = features.fit(train)
    encoded = encoder.transform(train).select("features", "label").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        learned = estimator.fit(encoded)
    finally:
        encoded.unpersist()
    return PipelineModel(stages=[encoder, learned])


def cancellation_classifier(
    raw: DataFrame,
    train_until: str = "2024-09-30",
    score_from: str = "2024-10-01",
) -> DataFrame:
    """Learn which requests go unfulfilled from bookings dated up to
    ``train_until`` and score every booking dated ``score_from`` or later:
    ``booking_id, received_at, p_unfulfilled``.

    A logistic regression over one-hot vehicle type, hour of day and weekday;
    the inputs are known when the request is made, so scoring needs nothing
    about the outcome.
    """
    known = raw.where(F.col("booking_status").isin(*KNOWN_STATUSES))
    feats = _request_features(known)
    train = feats.where(F.col("day") <= F.lit(train_until).cast("date"))
    score = feats.where(F.col("day") >= F.lit(score_from).cast("date"))

    indexer = StringIndexer(
        inputCols=CATEGORICAL,
        outputCols=[f"{c}_ix" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    model = _fit_on_persisted(
        Pipeline(stages=[indexer, encoder, assembler]),
        LogisticRegression(maxIter=50, regParam=0.01),
        train,
    )
    return model.transform(score).select(
        "booking_id",
        "received_at",
        vector_to_array("probability")[1].alias("p_unfulfilled"),
    )


def vehicle_key(c: str):
    """Vehicle type folded for modelling: letters only, lower case, so
    ``Sedan ``, ``sedan`` and ``Sedan`` share one rate."""
    return F.lower(F.regexp_replace(F.col(c), "[^A-Za-z]", ""))


def fare_regression(trips: DataFrame, raw: DataFrame) -> DataFrame:
    """Learn fare from distance and vehicle type on successful trips, then
    predict the fare of successful raw bookings with a readable distance and
    fare: ``booking_id, received_at, predicted_fare``."""
    train = trips.where(
        (F.col("booking_status") == F.lit(S.STATUS_SUCCESS))
        & F.col("booking_value").isNotNull()
        & F.col("ride_distance").isNotNull()
        & F.col("vehicle_type").isNotNull()
    ).select(
        F.col("ride_distance").cast("double").alias("distance"),
        _category(vehicle_key("vehicle_type")).alias("vehicle_type"),
        F.col("booking_value").cast("double").alias("label"),
    )
    score = raw.where(
        (F.col("booking_status") == F.lit(S.STATUS_SUCCESS))
        & X.whole_number("ride_distance").isNotNull()
        & X.is_number_text("booking_value")
    ).select(
        "booking_id",
        "received_at",
        X.whole_number("ride_distance").cast("double").alias("distance"),
        _category(vehicle_key("vehicle_type")).alias("vehicle_type"),
    )
    features = [
        StringIndexer(inputCol="vehicle_type", outputCol="vehicle_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["vehicle_ix"], outputCols=["vehicle_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=["distance"], outputCol="distance_vec"),
        Interaction(inputCols=["vehicle_oh", "distance_vec"], outputCol="rate_by_vehicle"),
        VectorAssembler(
            inputCols=["vehicle_oh", "distance", "rate_by_vehicle"], outputCol="features"
        ),
    ]
    model = _fit_on_persisted(
        Pipeline(stages=features), LinearRegression(loss="huber", maxIter=100, regParam=0.0), train
    )
    return model.transform(score).select(
        "booking_id", "received_at", F.col("prediction").alias("predicted_fare")
    )
