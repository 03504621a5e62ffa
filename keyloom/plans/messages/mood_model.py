"""A joy/sadness classifier trained on emoticon labels, used to score messages without emoticons.

The model is multinomial naive Bayes, stored as a table with one weight per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import skew_join
from keyloom.plans.messages.keywords import (
    JOY,
    KEYWORDS,
    MESSAGES,
    SADNESS,
    deduplicate_messages,
    tokens,
)
from keyloom.runtime import materialize
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

HOLDOUT_MODULUS = 5

# Weights are decimals so that their sum does not depend on the order of addition.
MOOD_WEIGHTS = TableSpec(
    "message_mood_weights",
    {"token": "string", "log_odds": "decimal(18,12)"},
    key=("token",),
)

# Added once to every message, so its weight is the prior. Real tokens are never empty.
_BIAS_TOKEN = ""


def label_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate, label ``mood`` where emoticons agree and keep the other tokens as ``words``."""

    def get_emoticons(*moods: str) -> list[str]:
        return [token for token, keyword in KEYWORDS.items() if keyword in moods]

    def has_mood(mood: str) -> Column:
        return F.arrays_overlap("tokens", F.lit(get_emoticons(mood)))

    mood = F.when(
        has_mood(JOY) != has_mood(SADNESS),
        F.when(has_mood(JOY), JOY).otherwise(SADNESS),
    )
    return (
        deduplicate_messages(messages)
        .withColumn("tokens", tokens())
        .select(
            "message_id",
            mood.alias("mood"),
            (F.col("message_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            F.filter(
                "tokens", lambda token: ~token.isin(get_emoticons(JOY, SADNESS))
            ).alias("words"),
        )
    )


def train_mood_model(store: Store, labelled: DataFrame) -> None:
    """Fit and store token weights from the labelled messages outside the holdout set."""
    training = labelled.filter(F.col("mood").isNotNull() & ~F.col("held_out"))
    counts = materialize(
        _explode_tokens(training)
        .groupBy("token")
        .agg(
            *(
                (F.count_if(F.col("mood") == mood) + 1).alias(mood)
                for mood in (JOY, SADNESS)
            )
        )
    )
    is_word = F.col("token") != _BIAS_TOKEN
    baseline_odds = counts.filter(is_word).agg(F.sum(JOY) / F.sum(SADNESS)).scalar()
    odds = F.col(JOY) / F.col(SADNESS) / F.when(is_word, baseline_odds).otherwise(1.0)
    store.table(MOOD_WEIGHTS).rebuild(counts.withColumn("log_odds", F.log(odds)))


def score_moods(store: Store, labelled: DataFrame) -> DataFrame:
    """Predict ``p_joy``, the probability of joy, for each message using the stored model."""
    log_odds = F.coalesce(F.sum("log_odds").cast("double"), F.lit(0.0))
    return (
        skew_join(
            _explode_tokens(labelled), store.read(MOOD_WEIGHTS), ["token"], "left"
        )
        .groupBy("message_id", F.col("mood").alias("label"), "held_out")
        .agg((1 / (1 + F.exp(-log_odds))).alias("p_joy"))
    )


def _explode_tokens(labelled: DataFrame) -> DataFrame:
    token = F.explode(F.array_append("words", _BIAS_TOKEN))
    return labelled.withColumn("token", token).drop("words")


def model_moods(store: Store) -> DataFrame:
    """Train and save the mood model, then score every message with the saved model."""
    labelled = materialize(label_messages(store.read(MESSAGES)))
    train_mood_model(store, labelled)
    return score_moods(store, labelled)


def message_mood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each message's probability of joy from its words, excluding emoticons."""
    return model_moods(Store.scratch(spark, data_dir))
