"""Primary and foreign key checks on the raw feeds, since no source enforces these constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from stagedoor.functions.values import is_non_empty
from stagedoor.operators.combine import create_small_dataframe, union_by_name
from stagedoor.operators.sizing import (
    broadcast_if_small,
    apply_by_group_size,
    repartition_for_fanout,
)
from stagedoor.sources.feeds import FEEDS
from stagedoor.storage.scratch import materialize

# Foreign keys the models rely on, as (feed, column, target feed). The target's key column has the same name.
FOREIGN_KEYS = (
    ("attendance", "uid", "users"),
    ("reviews", "uid", "users"),
    ("attendance", "showid", "shows"),
    ("reviews", "showid", "shows"),
    ("notes", "showid", "shows"),
    ("attendance", "venueid", "venues"),
    ("shows", "venueid", "venues"),
    ("performances", "showid", "shows"),
    ("performances", "songid", "songs"),
)


def audit_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's rows, rows with no key, and distinct, duplicate and conflicting keys.

    The first pass shuffles only the keys. Full rows are then compared for the duplicate keys.
    """

    def count_keys(keys_df: DataFrame, large: bool) -> DataFrame:
        # Most keys are unique, so map-side aggregation would only use up memory in the scan tasks.
        keys_df = (
            keys_df
            if large
            else repartition_for_fanout(keys_df, "feed", "key", growth=2)
        )
        return keys_df.groupBy("feed", "key").agg(count("*").alias("rows"))

    keyed = union_by_name(_to_keyed_rows(name, df) for name, df in feeds.items())
    key_counts = apply_by_group_size(
        keyed.select("feed", "key"), ["feed", "key"], count_keys
    )
    duplicate_keys = broadcast_if_small(
        materialize(key_counts.filter("rows > 1 AND key IS NOT NULL"))
    )
    versions = keyed.join(duplicate_keys, ["feed", "key"], "left_semi").distinct()
    conflict_flags = versions.groupBy("feed", "key").agg(
        (count("*") > 1).alias("differ")
    )
    conflicts = conflict_flags.groupBy("feed").agg(
        count_if("differ").alias("conflicting_keys")
    )
    has_key = col("key").isNotNull()
    audit = key_counts.groupBy("feed").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(~has_key, col("rows"))).alias("keyless"),
        count("key").alias("distinct_keys"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
    )
    feed_names = create_small_dataframe(keyed.sparkSession, zip(feeds), "feed string")
    return (
        feed_names.join(audit, "feed", "left").join(conflicts, "feed", "left").fillna(0)
    )


def audit_foreign_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each foreign key's rows, rows with no value, and orphans with no match in the target feed."""
    references = union_by_name(
        feeds[feed].selectExpr(
            f"'{feed}.{column}' AS link", f"'{target}' AS target", f"{column} AS value"
        )
        for feed, column, target in FOREIGN_KEYS
    )
    target_keys = union_by_name(
        feeds[target].select(
            lit(target).alias("target"),
            col(column).alias("value"),
            lit(True).alias("known"),
        )
        for column, target in sorted({foreign_key[1:] for foreign_key in FOREIGN_KEYS})
    )
    reference_counts = references.groupBy("link", "target", "value").agg(
        count("*").alias("rows")
    )
    is_orphan = is_non_empty("value") & col("known").isNull()
    audit = (
        reference_counts.join(target_keys.distinct(), ["target", "value"], "left")
        .groupBy("link")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(~is_non_empty("value"), col("rows"))).alias("missing"),
            F.sum(when(is_orphan, col("rows"))).alias("orphans"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )
    foreign_keys = create_small_dataframe(
        references.sparkSession,
        [(f"{feed}.{column}",) for feed, column, _ in FOREIGN_KEYS],
        "link string",
    )
    return foreign_keys.join(audit, "link", "left").fillna(0)


def _to_keyed_rows(feed: str, df: DataFrame) -> DataFrame:
    key_parts = array(*(col(column).cast("string") for column in FEEDS[feed].key))
    # A null key part makes the condition null, so those rows also get a null key.
    key = when(~array_contains(key_parts, ""), key_parts)
    return df.select(
        lit(feed).alias("feed"), key.alias("key"), struct("*").alias(f"{feed}_row")
    )
