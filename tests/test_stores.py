from __future__ import annotations

import pytest
from stagedoor.models.events import EVENT_FEEDS, event_log
from stagedoor.operators.sizing import SMALL_INPUT_SETTING
from stagedoor.sources.feeds import REVIEWS, USERS
from stagedoor.sources.responses import feed_records
from stagedoor.sources.tables import read_raw_table, read_typed_feed
from stagedoor.stores.keyed import KeyedStore
from stagedoor.stores.profiles import upsert_user_profiles, build_initial_profiles
from stagedoor.stores.reviews import get_latest_reviews, merge_reviews
from tests.support import feed, to_sorted_rows


def load_feed_records(spark, data_dir, feed_spec):
    return feed_spec.typed(
        feed_records(read_raw_table(spark, data_dir, "api_responses"), feed_spec)
    )


def test_user_upsert_is_idempotent_and_only_full_refresh_deletes(
    spark, tmp_path, data_root
):
    data_dir = f"{data_root}/sf0.001"
    store = KeyedStore(spark, str(tmp_path))
    store.load(build_initial_profiles(read_typed_feed(spark, data_dir, "users")))
    users_df = load_feed_records(spark, data_dir, USERS)
    first_result = to_sorted_rows(upsert_user_profiles(store, users_df).drop("action"))
    assert to_sorted_rows(upsert_user_profiles(store, users_df)) == [
        (*profile, "unchanged") for profile in first_result
    ]

    upsert_user_profiles(store, users_df, full_refresh=True)
    source_ids = to_sorted_rows(users_df.filter("uid != ''").select("uid").distinct())
    assert to_sorted_rows(store.rows(), "distinct_id") == source_ids
    assert len(source_ids) < len(first_result)


def test_merge_reviews_is_idempotent(spark, tmp_path, rough_dir):
    store = KeyedStore(spark, str(tmp_path))
    store.load(get_latest_reviews(read_typed_feed(spark, rough_dir, "reviews")))
    first_result = to_sorted_rows(
        merge_reviews(store, load_feed_records(spark, rough_dir, REVIEWS)).drop(
            "action"
        )
    )
    second_result = to_sorted_rows(
        merge_reviews(store, load_feed_records(spark, rough_dir, REVIEWS))
    )
    assert second_result == [(*review, "unchanged") for review in first_result]
