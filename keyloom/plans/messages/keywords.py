"""Message feed schema and keyword extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.text import recode, whitespace_tokens
from keyloom.operators.ranking import top_k_per_group
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store
from keyloom.streaming.landing import StreamJob, replay
from keyloom.streaming.sinks import append_to_folder

# One row per delivery, with both timestamps in UTC. The feed may deliver a message more than once.
MESSAGES = TableSpec(
    "messages",
    {
        "message_id": "bigint",
        "user_id": "bigint",
        "ts": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "text": "string",
    },
    key=("message_id", "received_at"),
)

JOY, SADNESS = "joy", "sadness"

# Maps each tracked token to its keyword.
KEYWORDS = {
    "love": "love",
    "hate": "hate",
    ":)": JOY,
    ":-)": JOY,
    ":(": SADNESS,
    ":-(": SADNESS,
}

OCCURRENCES_FOLDER = "keyword_occurrences"


def tokens() -> Column:
    """Tokenize the ``text`` column on whitespace."""
    return whitespace_tokens(F.col("text"))


def extract_keyword_tokens() -> Column:
    """Return a message's tracked tokens, including duplicates."""
    return F.filter(tokens(), lambda token: token.isin(*KEYWORDS))


def keyword_occurrences(messages: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per tracked token: ``token_no``, ``token`` and ``keyword``."""
    return (
        messages.select("*", F.posexplode(tokens()).alias("token_no", "token"))
        .filter(F.col("token").isin(*KEYWORDS))
        .withColumn("token_no", F.col("token_no") + 1)
        .withColumn("keyword", recode(F.col("token"), KEYWORDS))
        .drop("text")
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, keeping the earliest delivery."""
    return top_k_per_group(messages, ["message_id"], [F.asc("received_at")], 1).drop(
        "rank"
    )


def descending_day_partition_expr(time_column: str) -> str:
    """Return SQL that partitions by the day of a timestamp string, sorting newest first."""
    return f"lpad(datediff(DATE '9999-12-31', try_cast(left(`{time_column}`, 10) AS DATE)), 7, '0')"


def replay_messages(job: StreamJob, spark: SparkSession, data_dir: str) -> Store:
    """Replay the archived messages through a streaming job in arrival order."""
    return replay(job, spark, data_dir, MESSAGES, "received_at")


def follow_keyword_occurrences(
    store: Store, messages: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Append keyword occurrences to an output folder as they arrive."""
    occurrences = keyword_occurrences(messages).select(
        "message_id", "token_no", "token", "keyword"
    )
    return [append_to_folder(occurrences, store, OCCURRENCES_FOLDER, every)]


def stream_keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every keyword occurrence the stream emitted, with its position in the message."""
    store = replay_messages(follow_keyword_occurrences, spark, data_dir)
    return spark.read.parquet(store.folder.path(OCCURRENCES_FOLDER))
