"""Parse raw API responses into feed records. Failed or malformed responses yield no records and do not fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get_json_object,
    posexplode_outer,
    when,
)

from stagedoor.functions.json_text import (
    is_json_object,
    parse_json_list,
    parse_json_object,
)
from stagedoor.operators.sizing import repartition_if_small
from stagedoor.sources.feeds import Feed

OK, NOT_FOUND, THROTTLED = 200, 404, 429

# Sort key that restores fetch order, regardless of storage or arrival order.
FETCH_ORDER = ("fetched_at", "response_id", "record_no")


def is_usable() -> Column:
    """Return whether a response has status 200 and a body that is a single complete JSON object. Never null."""
    return col("status").eqNullSafe(OK) & is_json_object("body")


def is_api_error() -> Column:
    """Return whether the response envelope reports an error, as the setlist API does for an invalid key. Never null."""
    return get_json_object("body", "$.error").eqNullSafe("true")


def filter_responses(
    responses_df: DataFrame, feed: Feed, request_keys_df: DataFrame | None = None
) -> DataFrame:
    """Filter responses to one feed and, if given, to ``request_keys_df``. Duplicate keys do not duplicate rows."""
    feed_df = responses_df.filter(col("feed") == feed.name)
    return (
        feed_df
        if request_keys_df is None
        else feed_df.join(request_keys_df, "request_key", "left_semi")
    )


def parse_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace each body in a feed's responses with a ``records`` array, or null if the response is unusable."""
    body = when(col("status") == OK, col("body"))
    if feed.enveloped:
        parsed = parse_json_list(body, "data", feed.schema)
        records = coalesce("parsed.data", array())
    else:
        parsed = parse_json_object(body, feed.schema)
        records = array("parsed")
    parsed_df = repartition_if_small(responses_df).withColumn("parsed", parsed)
    return parsed_df.withColumn(
        "records", when(col("parsed").isNotNull(), records)
    ).drop("body", "parsed")


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses to one row per record, with the ``FETCH_ORDER`` columns and the raw feed fields."""
    # posexplode_outer stops Spark from inferring a filter that would parse each body a second time.
    exploded_df = parsed_df.select(
        "fetched_at",
        "response_id",
        posexplode_outer("records").alias("index", "record"),
    )
    record_no = (col("index") + 1).cast("bigint").alias("record_no")
    return exploded_df.filter("record IS NOT NULL").select(
        "fetched_at", "response_id", record_no, "record.*"
    )


def feed_records(
    responses_df: DataFrame, feed: Feed, request_keys_df: DataFrame | None = None
) -> DataFrame:
    """Extract one feed's records from a batch or streaming DataFrame of responses."""
    return explode_records(
        parse_responses(filter_responses(responses_df, feed, request_keys_df), feed)
    )
