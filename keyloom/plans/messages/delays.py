"""Message arrival delay analysis, used to choose a stream's allowed lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.instants import seconds
from keyloom.plans.messages.keywords import MESSAGES
from keyloom.sources.store import Store

ALLOWED_LATENESS_SECONDS = (1, 5, 15, 60, 300, 1_800, 7_200)


def is_on_time(allowed_seconds: int) -> Column:
    """Return whether a message arrived between 0 and ``allowed_seconds`` after its event time."""
    deadline = F.col("ts") + seconds(allowed_seconds)
    return F.col("ts").isNotNull() & F.col("received_at").between(F.col("ts"), deadline)


def message_delay_report(
    spark: SparkSession,
    data_dir: str,
    allowances: Sequence[int] = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Count the deliveries a stream would accept or divert at each allowed lateness threshold."""
    outcomes = (
        F.struct(
            F.lit(threshold).alias("allowed_seconds"),
            F.count_if(is_on_time(threshold)).alias("on_time"),
            F.count_if(~is_on_time(threshold)).alias("diverted"),
        )
        for threshold in allowances
    )
    counts = (
        Store(spark, data_dir).read(MESSAGES).agg(F.array(*outcomes).alias("outcomes"))
    )
    diverted_share = F.try_divide("diverted", F.col("on_time") + F.col("diverted"))
    return counts.select(F.inline("outcomes")).withColumn(
        "diverted_share", diverted_share
    )
