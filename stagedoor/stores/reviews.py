"""Maintain the latest version of each review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from stagedoor.functions.values import is_non_empty
from stagedoor.operators.survivors import last_per_key
from stagedoor.sources.responses import FETCH_ORDER
from stagedoor.stores.keyed import KeyedStore, join_old_and_new, upsert_action

VERSION_COLUMNS = ("uid", "showid", "posted_at", "score", "review_text")
_LATEST_REVIEW_ORDER = ("posted_at", "score", "review_text", "uid", "showid")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the most recently posted version of each reviewid."""
    return last_per_key(
        reviews.select("reviewid", *VERSION_COLUMNS), ["reviewid"], _LATEST_REVIEW_ORDER
    )


def merge_reviews(store: KeyedStore, fetched: DataFrame) -> DataFrame:
    """Upsert each review's last fetched version as a full row and return all reviews with their ``action``."""
    valid_reviews = fetched.filter(is_non_empty("reviewid")).select(
        "reviewid", *VERSION_COLUMNS, *FETCH_ORDER
    )
    latest = last_per_key(valid_reviews, ["reviewid"], FETCH_ORDER).drop(*FETCH_ORDER)
    merged = join_old_and_new(store.rows(), latest, "reviewid").withColumn(
        "final", coalesce("new", "old")
    )
    return store.publish(
        merged.select(
            "reviewid", "final.*", upsert_action(col("final")).alias("action")
        )
    )
