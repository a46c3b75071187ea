"""Reconciliation of a destination's stored data against the expected data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from stagedoor.delivery.routes import EVENT
from stagedoor.delivery.validation import deliverable
from stagedoor.functions.times import year_of
from stagedoor.models.event_names import EVENT_KEY


def reconcile_events(events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Count the ``expected`` (deliverable), ``missing`` and ``surplus`` events per event name and year.

    Either input may contain duplicates; each event key is counted once.
    """
    expected_events = deliverable(events, EVENT).selectExpr(
        *EVENT_KEY, "true AS is_expected", "false AS is_held"
    )
    grouped_by_key = expected_events.union(
        stored_events.selectExpr(*EVENT_KEY, "false", "true")
    ).groupBy(*EVENT_KEY)
    comparison_df = grouped_by_key.agg(
        F.max("is_expected").alias("is_expected"), F.max("is_held").alias("is_held")
    )
    return comparison_df.groupBy("event", year_of("time").alias("year")).agg(
        count_if("is_expected").alias("expected"),
        count_if(~col("is_held")).alias("missing"),
        count_if(~col("is_expected")).alias("surplus"),
    )
