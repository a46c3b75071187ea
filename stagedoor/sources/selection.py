"""Cutoff filters for incremental runs, and the per-show API requests derived from the selected rows."""

from __future__ import annotations

import logging
import re
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from stagedoor.functions.times import start_of_day
from stagedoor.functions.values import DATE_PATTERN, read_date
from stagedoor.sources.feeds import PER_SHOW_FEEDS, Feed

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 7
BACKFILL_CUTOFF = date(1980, 1, 1)


def resolve_cutoff(requested: str | None = None, today: date | None = None) -> date:
    """Return the requested date, or the UTC date of a requested ISO timestamp.

    If the value is missing or cannot be parsed, fall back to ``LOOKBACK_DAYS`` before today (UTC).
    """
    fallback = (today or datetime.now(UTC).date()) - timedelta(days=LOOKBACK_DAYS)
    if not requested:
        return fallback
    with suppress(ValueError, OverflowError):
        if re.fullmatch(DATE_PATTERN, requested):
            return date(*map(int, requested.split("-")))
        if re.match(f"{DATE_PATTERN}[T ]", requested):
            timestamp = datetime.fromisoformat(requested)
            return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).date()
    log.warning(
        "%r is neither a day nor a timestamp, so the cutoff is %s", requested, fallback
    )
    return fallback


def filter_after_cutoff(raw_df: DataFrame, feed: Feed, cutoff: date) -> DataFrame:
    """Return rows dated strictly after the start of the cutoff date, or all rows if the feed has no date column.

    A show on the cutoff date is therefore excluded, while a user who joined during that day is included.
    """
    if feed.dated_by is None:
        return raw_df
    timestamp = feed.readers[feed.dated_by](feed.dated_by).cast("timestamp_ntz")
    return raw_df.filter(timestamp > start_of_day(lit(cutoff)))


def filter_past_shows(raw_shows_df: DataFrame, today: date) -> DataFrame:
    """Return shows dated before today. Upcoming shows have no data to fetch yet."""
    return raw_shows_df.filter(read_date("showdate") < today)


def get_request_keys(raw_shows_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct request keys needed to fetch one per-show feed for the given shows."""
    return raw_shows_df.select(col(feed.requested_by).alias("request_key")).distinct()


def build_show_requests(raw_shows_df: DataFrame) -> DataFrame:
    """Return the distinct (``feed``, ``request_key``) pairs to fetch for the given shows."""
    requests = (
        struct(
            lit(feed.name).alias("feed"), col(feed.requested_by).alias("request_key")
        )
        for feed in PER_SHOW_FEEDS
    )
    return raw_shows_df.select(inline(array(*requests))).distinct()
