"""A response log shared across runs, so each run fetches only missing, recent or expired data.

The log is append-only and includes failures. A request's *cached result* consists of its final
responses from the latest commit that has any: a newer result fully replaces an older one, and a
failure never replaces a result. The ``final`` flag and record count are stored with each response,
so planning a run does not read response bodies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, count, lit, when

from stagedoor.functions.json_text import parse_json_list
from stagedoor.functions.values import zero_if_null, read_date
from stagedoor.operators.combine import null_safe_join, union_by_name
from stagedoor.operators.sizing import broadcast_if_small, repartition_if_small
from stagedoor.operators.survivors import last_per_key
from stagedoor.sources.feeds import METADATA
from stagedoor.sources.fetching import RequestSender
from stagedoor.sources.responses import NOT_FOUND, OK
from stagedoor.sources.selection import build_show_requests
from stagedoor.sources.tables import RESPONSE_SCHEMA
from stagedoor.storage.commits import COMMIT_COLUMN, CommitFolder
from stagedoor.storage.scratch import materialize

MAX_AGE = timedelta(hours=24)
FRESH = "fresh"

_REQUEST_KEY_COLUMNS = ["feed", "request_key"]


@dataclass(frozen=True)
class FreshnessPolicy:
    """Cache expiry rules, evaluated at ``now`` (a naive UTC datetime).

    Results stay fresh for ``max_age``. Shows after ``lookback_cutoff`` are always refetched.
    """

    now: datetime
    lookback_cutoff: date
    max_age: timedelta = MAX_AGE

    def requests_for(self, raw_shows_df: DataFrame) -> DataFrame:
        """Return the distinct requests for these shows, flagged ``recent`` if any of their shows is after the cutoff."""
        recent_df = build_show_requests(
            raw_shows_df.filter(read_date("showdate") > self.lookback_cutoff)
        )
        flagged_df = union_by_name(
            [
                build_show_requests(raw_shows_df),
                recent_df.withColumn("recent", lit(True)),
            ]
        )
        return flagged_df.groupBy(*_REQUEST_KEY_COLUMNS).agg(
            (count("recent") > 0).alias("recent")
        )


@dataclass(frozen=True)
class ResponseLog:
    spark: SparkSession
    root: str

    def entries(self) -> DataFrame:
        """Return a snapshot of all logged responses, including failures. Later runs do not affect it."""
        return self._waves.read_all(f"{RESPONSE_SCHEMA}, final boolean, records bigint")

    def held(self) -> DataFrame:
        """Return ``fetched_at``, ``responses``, ``records`` and ``commit`` for each request's cached result."""
        by_request_and_commit = (
            self.entries().filter("final").groupBy(*_REQUEST_KEY_COLUMNS, COMMIT_COLUMN)
        )
        count_exprs = count("*").alias("responses"), F.sum("records").alias("records")
        return last_per_key(
            by_request_and_commit.agg(
                F.max("fetched_at").alias("fetched_at"), *count_exprs
            ),
            _REQUEST_KEY_COLUMNS,
            [COMMIT_COLUMN],
        )

    def responses(self) -> DataFrame:
        """Return the responses in the cached results. Fully superseded commits are skipped."""
        cached_keys_df = materialize(
            self.held().select(*_REQUEST_KEY_COLUMNS, COMMIT_COLUMN)
        )
        commits = [
            commit
            for (commit,) in cached_keys_df.select(COMMIT_COLUMN).distinct().collect()
        ]
        final_responses_df = self.entries().filter(
            col("final") & col(COMMIT_COLUMN).isin(commits)
        )
        current_df = null_safe_join(
            final_responses_df,
            broadcast_if_small(cached_keys_df),
            [*_REQUEST_KEY_COLUMNS, COMMIT_COLUMN],
            "left_semi",
        )
        return current_df.drop("final", "records", COMMIT_COLUMN)

    def refresh(
        self,
        requests_df: DataFrame,
        send_requests: RequestSender,
        freshness: FreshnessPolicy,
        is_accepted: Column | None = None,
    ) -> DataFrame:
        """Send one request per ``feed`` and ``request_key`` that is not fresh, and log the responses.

        Returns each request's ``state`` before the refresh ('missing', 'recent', 'expired' or 'fresh'),
        the stats of its cached result afterwards, and an ``open`` flag if it was sent but got no final response.
        A response is final if it is usable and satisfies ``is_accepted``, or reports that the recording was not found.
        """
        expiry_cutoff = lit(str(freshness.now - freshness.max_age)).cast(
            "timestamp_ntz"
        )
        state = (
            when(col(COMMIT_COLUMN).isNull(), "missing")
            .when(col("recent"), "recent")
            .when(col("fetched_at") < expiry_cutoff, "expired")
            .otherwise(FRESH)
        )
        before_df = null_safe_join(
            requests_df, self.held(), _REQUEST_KEY_COLUMNS, "left"
        )
        states_df = materialize(
            before_df.select(
                *_REQUEST_KEY_COLUMNS,
                state.alias("state"),
                col(COMMIT_COLUMN).alias("earlier"),
            )
        )
        for responses_df in send_requests(
            states_df.filter(col("state") != FRESH).select(*_REQUEST_KEY_COLUMNS)
        ):
            self._waves.append(
                _classify_responses(responses_df, is_accepted), partition_by=["feed"]
            )

        after_df = null_safe_join(states_df, self.held(), _REQUEST_KEY_COLUMNS, "left")
        is_unresolved = (col("state") != FRESH) & col("earlier").eqNullSafe(
            col(COMMIT_COLUMN)
        )
        return after_df.withColumn("open", is_unresolved).drop("earlier", COMMIT_COLUMN)

    @property
    def _waves(self) -> CommitFolder:
        return CommitFolder(self.spark, self.root)


def replay(captured_df: DataFrame, day: date) -> RequestSender:
    """Return a sender that replays responses captured on ``day``. Unmatched requests get a row with a null status."""
    day_responses_df = captured_df.filter(col("fetched_at").cast("date") == day)

    def send_requests(requests_df: DataFrame) -> Iterator[DataFrame]:
        matched_df = null_safe_join(
            day_responses_df,
            broadcast_if_small(requests_df),
            _REQUEST_KEY_COLUMNS,
            "left_semi",
        )
        unmatched_df = null_safe_join(
            requests_df,
            day_responses_df.select(*_REQUEST_KEY_COLUMNS).distinct(),
            _REQUEST_KEY_COLUMNS,
            "left_anti",
        )
        yield union_by_name(
            [
                repartition_if_small(matched_df),
                unmatched_df.withColumn("fetched_at", lit(day).cast("timestamp_ntz")),
            ]
        )

    return send_requests


def _classify_responses(
    responses_df: DataFrame, is_accepted: Column | None
) -> DataFrame:
    is_recording = col("feed") == METADATA.name
    body = when(
        (col("status") == OK) & (lit(True) if is_accepted is None else is_accepted),
        col("body"),
    )
    # Records are only counted here, so any single-field schema is sufficient.
    parsed_df = responses_df.withColumn(
        "parsed", parse_json_list(body, "data", "showid string")
    )
    is_usable = col("parsed").isNotNull()
    array_length = array_size(array_compact("parsed.data"))
    is_final = is_usable | (is_recording & col("status").eqNullSafe(NOT_FOUND))
    record_count = zero_if_null(
        when(is_recording, is_usable.cast("int")).otherwise(array_length)
    ).cast("bigint")
    return parsed_df.withColumns({"final": is_final, "records": record_count}).drop(
        "parsed"
    )
