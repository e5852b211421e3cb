"""As-of joins for point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    events_df: DataFrame, changes_df: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Add to each event the `value` of its key's latest change at or before the event's time.

    A change with a null time is effective from the beginning, and null keys never match.
    Values must not be null; wrap nullable values in a struct.

    Both sides are unioned into one sorted timeline per key, so each event matches at most one
    change. A single task processes each key, so aggregate both sides by key and time first. This
    bounds the timeline by the number of distinct times, regardless of the key's row count.
    """
    timeline_df = events_df.withColumn("_is_event", F.lit(True)).unionByName(
        changes_df.filter(F.isnotnull(key)).select(
            key, time, value, F.lit(False).alias("_is_event")
        ),
        allowMissingColumns=True,
    )
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy(F.asc_nulls_first(time), "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_value = F.last(value, ignorenulls=True).over(cumulative_window)
    return (
        timeline_df.withColumn(value, effective_value)
        .filter("_is_event")
        .drop("_is_event")
    )
