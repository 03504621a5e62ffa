"""Forecast each station's temperature and rain one hour ahead.

A *sample* is a reading followed by another from the same station exactly one hour later. Samples
from the first three weeks of each month form the training set; the rest are held out and scored.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from keyloom.functions.instants import epoch_hour_parts
from keyloom.functions.numbers import clipped, null_if_out_of_range
from keyloom.operators.joins import skew_join
from keyloom.operators.learning import (
    feature_vector,
    fit_and_save,
    positive_probability,
    add_smoothing_examples,
)
from keyloom.operators.series import with_lookback_columns
from keyloom.plans.weather.tables import (
    READINGS,
    STATION,
    STATIONS,
    rainfall,
    with_epoch_hour,
    valid_measure,
)
from keyloom.runtime import materialize
from keyloom.sources.store import Store

TEMPERATURE_MODEL_PATH = "models/next_hour_temperature"
RAIN_MODEL_PATH = "models/next_hour_rain"
LAST_TRAINING_DAY = 21

# An hourly temperature change of more than this many degrees is treated as a faulty reading.
MAX_PLAUSIBLE_CHANGE = 6.0


def build_hourly_samples(readings: DataFrame) -> DataFrame:
    """Return each sample's key and valid measures ``now`` and an hour ``before`` and ``after``."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        def lag_measures(hours: int) -> Column:
            is_contiguous = F.lag("tick", hours).over(window) == F.col("tick") - hours
            return F.when(is_contiguous, F.lag("after", hours).over(window))

        return {"now": lag_measures(1), "before": lag_measures(2)}

    measures = F.struct(
        *(
            valid_measure(name).alias(name)
            for name in ("temperature", "dewpoint", "pressure")
        ),
        null_if_out_of_range(F.col("sky_condition"), 0, 8).alias("oktas"),
        rainfall().alias("rain"),
    )
    series = with_epoch_hour(readings).select(STATION, "tick", measures.alias("after"))
    return (
        with_lookback_columns(series, STATION, "tick", 2, build_lag_columns)
        .dropna(subset="now")
        .select(STATION, *epoch_hour_parts(F.col("tick") - 1), "before", "now", "after")
    )


def build_temperature_samples(store: Store) -> DataFrame:
    """Return samples with current and next-hour temperatures, adding ``zone`` (country, hour)."""
    locations = store.read(STATIONS).select(
        F.col("id").alias(STATION),
        "country_code",
        null_if_out_of_range(F.col("long"), -180, 180).alias("long"),
    )
    samples = build_hourly_samples(store.read(READINGS)).select(
        *READINGS.key,
        *(
            F.col(f"{step}.temperature").alias(step)
            for step in ("before", "now", "after")
        ),
    )
    enriched = skew_join(
        samples.dropna(subset=["now", "after"]), locations, [STATION], "left"
    )
    return enriched.withColumn("zone", F.struct("country_code", "hour")).drop(
        "country_code"
    )


def train_temperature_model(store: Store, samples: DataFrame) -> None:
    """Save a baseline (mean change per country and hour) and a linear model that refines it."""
    change = clipped(F.col("after").cast("double") - F.col("now"), MAX_PLAUSIBLE_CHANGE)
    training = samples.filter(_is_training_day()).withColumn("label", change)
    estimator = LinearRegression(solver="normal", regParam=0.0001)
    with store.saving(TEMPERATURE_MODEL_PATH) as path:
        training.groupBy("zone").agg(F.avg("label").alias("usual")).write.parquet(
            f"{path}/usual"
        )
        examples = _with_temperature_features(
            add_smoothing_examples(training, [0.0]), path
        )
        fit_and_save(
            estimator, examples.select("features", "label"), f"{path}/regression"
        )


def forecast_temperature(store: Store, samples: DataFrame) -> DataFrame:
    """Add ``predicted``, the next-hour temperature from the latest saved model."""
    path = store.last_saved(TEMPERATURE_MODEL_PATH)
    model = LinearRegressionModel.load(f"{path}/regression")
    scored = model.transform(_with_temperature_features(samples, path))
    return scored.select(
        *samples.columns, (F.col("now") + F.col("prediction")).alias("predicted")
    )


def _with_temperature_features(samples: DataFrame, path: str) -> DataFrame:
    """Add features for the baseline change, the last hour's deviation from it, and solar time."""
    baseline = samples.sparkSession.read.parquet(f"{path}/usual")
    solar_angle = F.radians("long") + F.col("hour") * (math.tau / 24)
    trend = clipped(F.col("now") - F.col("before"), MAX_PLAUSIBLE_CHANGE)
    features = feature_vector(
        [F.col("usual"), trend - F.col("usual"), F.sin(solar_angle), F.cos(solar_angle)]
    )
    return skew_join(samples, baseline, ["zone"], "left").withColumn(
        "features", features
    )


def build_rain_samples(store: Store) -> DataFrame:
    """Return samples with non-null rainfall for both the current and the next hour."""
    samples = build_hourly_samples(store.read(READINGS))
    return samples.filter(
        F.col("now.rain").isNotNull() & F.col("after.rain").isNotNull()
    )


def train_rain_model(store: Store, samples: DataFrame) -> None:
    """Fit and save a logistic regression for rain in the next hour."""
    training = samples.filter(_is_training_day()).withColumn(
        "label", (F.col("after.rain") > 0).cast("double")
    )
    examples = add_smoothing_examples(training, [0.0, 1.0]).select(
        _rain_features().alias("features"), "label"
    )
    estimator = LogisticRegression(regParam=0.0005, maxIter=30, tol=0.0001)
    with store.saving(RAIN_MODEL_PATH) as path:
        fit_and_save(estimator, examples, path)


def forecast_rain(store: Store, samples: DataFrame) -> DataFrame:
    """Add ``p_rain``, the next-hour rain probability from the latest saved model."""
    model = LogisticRegressionModel.load(store.last_saved(RAIN_MODEL_PATH))
    scored = model.transform(samples.withColumn("features", _rain_features()))
    return scored.select(*samples.columns, positive_probability().alias("p_rain"))


def _rain_features() -> Column:
    """Build features from recent rain and centred cloud cover, dew point spread and pressure."""
    now, before = F.col("now"), F.col("before")
    is_raining = now["rain"] > 0
    predictors = [
        now["oktas"] - 4,
        clipped(now["temperature"] - now["dewpoint"] - 5, 10),
        clipped(now["pressure"] - 1013, 30),
    ]
    return feature_vector(
        [
            is_raining,
            F.coalesce(before["rain"] > 0, is_raining),
            *(F.when(is_raining, predictor) for predictor in predictors),
            *(F.when(~is_raining, predictor) for predictor in predictors),
        ]
    )


def _is_training_day() -> Column:
    return F.col("day") <= LAST_TRAINING_DAY


def model_temperature(store: Store) -> DataFrame:
    """Train and save the temperature model, then reload it to score the held-out samples."""
    samples = materialize(build_temperature_samples(store))
    train_temperature_model(store, samples)
    scored = forecast_temperature(store, samples.filter(~_is_training_day()))
    return scored.select(*READINGS.key, F.col("after").alias("actual"), "predicted")


def model_rain(store: Store) -> DataFrame:
    """Train and save the rain model, then reload it to score the held-out samples."""
    samples = materialize(build_rain_samples(store))
    train_rain_model(store, samples)
    scored = forecast_rain(store, samples.filter(~_is_training_day()))
    return scored.select(
        *READINGS.key, (F.col("after.rain") > 0).alias("rained"), "p_rain"
    )


def next_hour_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next-hour temperature for each held-out reading."""
    return model_temperature(Store.scratch(spark, data_dir))


def next_hour_rain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-hour rain probability and actual outcome for each held-out reading."""
    return model_rain(Store.scratch(spark, data_dir))
