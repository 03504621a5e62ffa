"""Classify performers as a person or a group to infer missing types."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import word_terms
from keyloom.operators.learning import fit_and_save, add_smoothing_examples
from keyloom.plans.music.tables import PERFORMERS
from keyloom.sources.store import Store

MODEL_PATH = "models/performer_type"
PERSON, GROUP = "Person", "Group"
FEATURE_BUCKETS = 1 << 12


def data_split() -> Column:
    """Assign each row to ``train``, ``test`` or ``unlabelled``.

    A hash of the name deterministically holds out about 3/16 of the labelled rows for testing.
    """
    is_test = F.substring(F.md5("name"), 1, 1).isin("0", "1", "2")
    labelled_split = F.when(is_test, "test").otherwise("train")
    return F.when(F.col("type").isin(PERSON, GROUP), labelled_split).otherwise(
        "unlabelled"
    )


def with_features(performers: DataFrame) -> DataFrame:
    """Hash gender, name pattern and date attributes into a ``features`` vector.

    Full words in names are mostly unique and would cause overfitting, so suffixes are used instead.
    """
    name = F.col("name")
    words = word_terms(name)
    feature_exprs = {
        "gender": F.col("gender"),
        "shape": F.regexp_replace(name, r"[\p{L}\p{M}\p{N}]+", "w"),
        "article": F.when(F.length(F.get(words, 0)) <= 3, F.get(words, 0)),
        "ending": F.right(name, F.lit(3)),
        "born": F.left(F.col("born"), F.lit(3)),
        "born_length": F.length("born"),
        "died_length": F.length("died"),
    }
    tokens = F.array(
        *(
            F.concat_ws("=", F.lit(feature), expr)
            for feature, expr in feature_exprs.items()
        )
    )
    hashing_tf = HashingTF(
        numFeatures=FEATURE_BUCKETS, inputCol="facts", outputCol="features"
    )
    return hashing_tf.transform(performers.withColumn("facts", tokens))


def train_type_model(store: Store) -> None:
    """Fit a logistic regression on the training split and save the model to the store."""
    training = store.read(PERFORMERS).filter(data_split() == "train")
    labelled = training.withColumn("label", (F.col("type") == GROUP).cast("double"))
    examples = with_features(add_smoothing_examples(labelled, [0.0, 1.0])).select(
        "features", "label"
    )
    estimator = LogisticRegression(regParam=0.001, standardization=False, maxIter=25)
    with store.saving(MODEL_PATH) as path:
        fit_and_save(estimator, examples, path)


def predict_types(store: Store) -> DataFrame:
    """Predict each performer's type using the latest saved model."""
    model = LogisticRegressionModel.load(store.last_saved(MODEL_PATH))
    predicted_type = F.when(F.col("prediction") == 1, GROUP).otherwise(PERSON)
    scored = model.transform(with_features(store.read(PERFORMERS)))
    return scored.select(
        "name", data_split().alias("split"), predicted_type.alias("predicted")
    )


def model_performer_types(store: Store) -> DataFrame:
    """Train and save the classifier, then load it to predict each performer's type."""
    train_type_model(store)
    return predict_types(store)


def performer_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performer's predicted type and dataset split."""
    return model_performer_types(Store.scratch(spark, data_dir))
