"""Upsert a newly fetched user list into the stored user profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from stagedoor.functions.labels import format_member_since
from stagedoor.functions.values import is_non_empty
from stagedoor.models.profiles import user_profiles
from stagedoor.operators.survivors import first_per_key, last_per_key
from stagedoor.sources.responses import FETCH_ORDER
from stagedoor.stores.keyed import DELETE, KeyedStore, join_old_and_new, upsert_action


def build_initial_profiles(users: DataFrame) -> DataFrame:
    """Build one profile per non-empty uid, keeping the first row ordered by name, then signup time."""
    return first_per_key(
        user_profiles(users.filter(is_non_empty("uid"))), ["distinct_id"]
    )


def upsert_user_profiles(
    store: KeyedStore, fetched: DataFrame, full_refresh: bool = False
) -> DataFrame:
    """Merge typed user records in fetch order and return each profile with its ``action``.

    By default, only non-null values are applied and nothing is deleted. With ``full_refresh``,
    the list is treated as a full snapshot: each user's latest record replaces the entire profile,
    and stored profiles missing from the snapshot are deleted.
    """
    merge = _merge_full_snapshot if full_refresh else _merge_incremental
    return store.publish(merge(store.rows(), fetched.filter(is_non_empty("uid"))))


def _merge_full_snapshot(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    latest = user_profiles(last_per_key(fetched, ["uid"], FETCH_ORDER))
    action = (
        when(col("new").isNull(), DELETE)
        .when(col("old").isNull(), "insert")
        .otherwise("replace")
    )
    return join_old_and_new(stored, latest, "distinct_id").select(
        "distinct_id", action.alias("action"), "new.*"
    )


def _merge_incremental(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    def last_non_null(column: str) -> Column:
        return max_by(column, when(col(column).isNotNull(), struct(*FETCH_ORDER)))

    updates = fetched.groupBy(col("uid").alias("distinct_id")).agg(
        last_non_null("username").alias("name"),
        last_non_null("date_joined").alias("created"),
    )
    values = [
        coalesce(f"new.{name}", f"old.{name}").alias(name)
        for name in ("name", "created")
    ]
    merged = join_old_and_new(stored.drop("email"), updates, "distinct_id").withColumn(
        "final", struct(*values)
    )
    return merged.select(
        "distinct_id",
        "final.*",
        format_member_since("final.created").alias("email"),
        upsert_action(col("final")).alias("action"),
    )
