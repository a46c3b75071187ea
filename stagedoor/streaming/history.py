"""Maintain each fan's username history (SCD Type 2) from user lists that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from stagedoor.functions.values import is_non_empty
from stagedoor.operators.ordering import with_lag, with_exclusive_cumsum
from stagedoor.operators.sizing import apply_by_group_size
from stagedoor.sources.feeds import USERS
from stagedoor.sources.responses import FETCH_ORDER, feed_records
from stagedoor.storage.buckets import BUCKET_ROWS
from stagedoor.storage.scratch import materialize
from stagedoor.streaming.tables import StreamTable, catch_up

_OBSERVATIONS_SCHEMA = "uid string, username string, fetched_at timestamp_ntz, response_id bigint, record_no bigint"
_VERSIONS_SCHEMA = "distinct_id string, version bigint, name string, valid_from timestamp_ntz, valid_to timestamp_ntz"


class ProfileHistory:
    """Stores every username observation and recomputes the versions of the fans in each batch.

    A late observation can fall between any two others, so a fan's observations are unbounded and cannot be kept
    in one state row. They are bucketed by fan, about ``bucket_rows`` per bucket, and a batch reads only those it needs.
    A late observation can split a version but never merge two, so upserting by version number leaves no stale rows.
    """

    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS):
        self._root = root
        self._sightings = StreamTable(
            spark,
            f"{root}/sightings",
            _OBSERVATIONS_SCHEMA,
            bucket_by="uid",
            bucket_rows=bucket_rows,
        )
        self._versions = StreamTable(
            spark, f"{root}/versions", _VERSIONS_SCHEMA, key=["distinct_id", "version"]
        )

    def catch_up(self, responses: DataFrame) -> None:
        observations = (
            feed_records(responses, USERS)
            .filter(is_non_empty("uid"))
            .select("uid", "username", *FETCH_ORDER)
        )
        catch_up(observations, self._root, self._handle)

    def rows(self) -> DataFrame:
        return self._versions.rows()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch)
        self._sightings.write(incoming, batch_id)
        affected_uids = incoming.select("uid").distinct()
        self._versions.write(
            build_username_history(self._sightings.rows_matching(affected_uids)),
            batch_id,
        )


def build_username_history(sightings: DataFrame) -> DataFrame:
    """Collapse each fan's consecutive observations of the same username into one row with its validity period."""
    return apply_by_group_size(sightings, ["uid"], _versions)


def _versions(sightings: DataFrame, large: bool) -> DataFrame:
    # Wrap the username in a struct to distinguish a null name from having no previous observation.
    name_struct = struct("username")
    lagged = with_lag(sightings, "before", name_struct, ["uid"], FETCH_ORDER, large)
    changes = lagged.filter(~name_struct.eqNullSafe(col("before")))
    numbered = with_exclusive_cumsum(
        changes, "earlier", lit(1), ["uid"], FETCH_ORDER, large
    )
    versions = with_lag(
        numbered, "valid_to", "fetched_at", ["uid"], [desc("earlier")], large
    )
    return versions.selectExpr(
        "uid AS distinct_id",
        "earlier + 1 AS version",
        "username AS name",
        "fetched_at AS valid_from",
        "valid_to",
    )
