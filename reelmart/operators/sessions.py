"""Gap-based sessionization of events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.timestamps import elapsed_seconds, timestamp_literal


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Group each key's events into sessions, returning ``first_at``, ``last_at`` and the ``events`` count.

    A session continues while the next event is at most ``gap_seconds`` later. Events are pre-aggregated
    into time buckets of that length, since events in one bucket always share a session. This bounds the
    window input for a key by its time span rather than by its event count.
    """
    time_bucket = F.floor(
        elapsed_seconds(timestamp_literal("0001-01-01"), time_col) / gap_seconds
    )
    buckets = events.groupBy(*keys, time_bucket.alias("_slot")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count("*").alias("events"),
    )
    return merge_sessions(buckets, keys, gap_seconds)


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_at") > max_previous_end + F.make_dt_interval(
        secs=F.lit(gap_seconds)
    )
    return (
        sessions.withColumn("_opens", is_new_session)
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )
