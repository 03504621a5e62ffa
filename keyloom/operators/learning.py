"""Shared ML helpers for feature vectors, prior smoothing and model persistence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.runtime import cached

SEED = 7


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble a dense vector. Nulls become 0, so centre each feature on its typical value."""
    values = (F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    return array_to_vector(F.array(*values))


def positive_probability() -> Column:
    """Return a fitted classifier's predicted probability for the positive class (label 1)."""
    return vector_to_array(F.col("probability"))[1]


def add_smoothing_examples(
    training_df: DataFrame, labels: Sequence[float]
) -> DataFrame:
    """Append one training example per ``label``, with all other columns null.

    This applies add-one (Laplace) smoothing to the class prior. It also keeps the fit well defined
    when a label has no examples or the training data is empty.
    """
    prior_df = training_df.sparkSession.tvf.explode(F.lit(list(labels))).toDF("label")
    return training_df.unionByName(prior_df, allowMissingColumns=True)


def fit_and_save(estimator: Estimator, training_df: DataFrame, path: str) -> None:
    """Fit a model and save it for later jobs to load. ``path`` must not already exist."""
    with cached(training_df):
        estimator.fit(training_df).save(path)
