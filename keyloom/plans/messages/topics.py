"""Topic modelling of messages with tracked keywords, using latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.arrays import as_set, prevent_inlining
from keyloom.functions.text import recode, word_terms
from keyloom.operators.joins import skew_join
from keyloom.operators.learning import SEED
from keyloom.operators.ranking import top_k_per_group
from keyloom.operators.topics import fit_lda
from keyloom.plans.messages.keywords import (
    KEYWORDS,
    MESSAGES,
    deduplicate_messages,
    extract_keyword_tokens,
)
from keyloom.runtime import materialize, materialize_and_count
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

# Hashing words to this many features bounds the model size without dropping any words.
NUM_FEATURES = 1 << 16

# Each expectation-maximisation (EM) iteration scans every message.
MAX_ITERATIONS = 20

TOPICS = TableSpec(
    "message_topic_words",
    {"topic": "int", "topic_words": "array<string>"},
    key=("topic",),
)


def prepare_topic_messages(messages: DataFrame) -> DataFrame:
    """Extract ``keywords`` and model input ``words`` from each distinct message with a keyword.

    URLs, mentions, stop words and the keywords themselves carry no topic signal and are excluded.
    """
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), *KEYWORDS.values()]
    cleaned_text = F.regexp_replace(F.lower("text"), r"(?:https?://|@)\S+", " ")
    words = F.filter(
        F.array_distinct(word_terms(cleaned_text)), lambda word: ~word.isin(stop_words)
    )
    keywords = as_set(
        F.transform(extract_keyword_tokens(), lambda token: recode(token, KEYWORDS))
    )
    return (
        deduplicate_messages(messages)
        .withColumn("keywords", prevent_inlining(keywords))
        .filter(F.size("keywords") > 0)
        .select("message_id", "keywords", words.alias("words"))
    )


def fit_topics(documents: DataFrame, topics: int) -> PipelineModel:
    """Fit a topic model on the ``words`` of all messages, with priors suited to short texts."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES
    )
    lda = LDA(
        k=topics,
        optimizer="em",
        maxIter=MAX_ITERATIONS,
        docConcentration=[1.01],
        topicConcentration=1.001,
        seed=SEED,
    )
    return PipelineModel(
        [hashing_tf, fit_lda(hashing_tf.transform(documents), lda, NUM_FEATURES)]
    )


def get_top_topic_words(scored: DataFrame, num_words: int = 8) -> DataFrame:
    """Return each topic's top words: those common in its messages and rare in other messages."""
    weights = (
        scored.select(F.explode("words").alias("word"), "shares")
        .select("word", F.posexplode("shares").alias("topic", "share"))
        .groupBy("word", "topic")
        .agg((F.sum("share") * F.avg("share")).alias("relevance"))
    )
    ranked = top_k_per_group(
        weights, ["topic"], [F.desc("relevance"), F.asc("word")], num_words
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return ranked.groupBy("topic").agg(sorted_words["word"].alias("topic_words"))


def discover_topics(store: Store, topics: int = 10) -> DataFrame:
    """Store each topic's top words and assign a dominant topic to every message with a keyword.

    Returns:
        One row per message with ``keywords``, ``topic``, ``topic_share`` and ``topic_words``.
        The last three are null for messages with no words left after preprocessing.
    """
    has_words = F.size("words") > 0
    messages, num_docs = materialize_and_count(
        prepare_topic_messages(store.read(MESSAGES)), has_words
    )
    table = store.table(TOPICS)
    if num_docs:
        model = fit_topics(messages.filter(has_words), topics)
        shares = F.when(has_words, vector_to_array(F.col("topicDistribution"))).alias(
            "shares"
        )
        scored = materialize(
            model.transform(messages).select(*messages.columns, shares)
        )
        table.rebuild(get_top_topic_words(scored))
    else:
        table.truncate()
        scored = messages.withColumn("shares", F.lit(None).cast("array<double>"))
    top_topic = (F.array_position("shares", F.array_max("shares")) - 1).cast("int")
    assignments = scored.select(
        "message_id",
        "keywords",
        top_topic.alias("topic"),
        F.array_max("shares").alias("topic_share"),
    )
    with_topic_words = skew_join(assignments, table.read(), ["topic"], "left")
    return with_topic_words.select(*assignments.columns, "topic_words")


def message_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant topic and its words for each message with love, hate or an emoticon."""
    return discover_topics(Store.scratch(spark, data_dir))
