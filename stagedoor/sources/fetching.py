"""Send requests from the executors and resume from previously logged responses."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, pmod, when, xxhash64

from stagedoor.functions.values import zero_if_null
from stagedoor.operators.combine import null_safe_join
from stagedoor.operators.sizing import repartition_if_small
from stagedoor.sources.feeds import METADATA
from stagedoor.sources.responses import NOT_FOUND, is_usable
from stagedoor.sources.tables import RESPONSE_SCHEMA
from stagedoor.storage.commits import COMMIT_COLUMN, CommitFolder
from stagedoor.storage.scratch import materialize

# Sends a request for a feed name and request key (None for a bulk feed) and returns the status and body.
Transport = Callable[[str, str | None], tuple[int | None, str | None]]
# Yields response batches for a DataFrame of ``feed`` and ``request_key``. Each batch must be written exactly once.
RequestSender = Callable[[DataFrame], Iterator[DataFrame]]

# Source rate limits: maximum concurrent requests, and the delay in seconds after each request.
MAX_IN_FLIGHT = 30
PAUSE_SECONDS = 0.1
REQUESTS_PER_COMMIT = 2000

_RESPONSES_PER_BATCH = 32
_FETCH_RESULT_SCHEMA = "feed string, request_key string, fetched_at timestamp_ntz, status int, body string, crash string"
_FETCH_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "request_key": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "body": pa.string(),
        "crash": pa.string(),
    }
)


class UnexpectedTransportError(RuntimeError):
    """Raised when the transport fails with a non-network error. All responses received so far are logged."""


def get_request_states(
    requests_df: DataFrame, responses_df: DataFrame, is_accepted: Column | None = None
) -> DataFrame:
    """Return each request with its number of ``attempts`` and its ``state``.

    The state is 'landed' if a response satisfies ``is_accepted`` (by default, any usable response), 'absent' if
    the source reports the recording as not found, 'retry' if all attempts failed, and 'new' if it was never sent.
    """
    join_keys = ["feed", "request_key"]
    history_df = (
        repartition_if_small(responses_df)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("attempts"),
            bool_or(is_usable() if is_accepted is None else is_accepted).alias(
                "landed"
            ),
            bool_or(
                (col("feed") == METADATA.name) & (col("status") == NOT_FOUND)
            ).alias("absent"),
        )
    )
    state = (
        when(col("landed"), "landed")
        .when(col("absent"), "absent")
        .when(col("attempts") > 0, "retry")
        .otherwise("new")
    )
    return null_safe_join(requests_df, history_df, join_keys, "left").select(
        *join_keys, zero_if_null("attempts").alias("attempts"), state.alias("state")
    )


@dataclass(frozen=True)
class Fetcher:
    """Sends requests through a transport and logs every response, including failures.

    ``earlier`` holds externally stored responses that are treated as part of the log. Responses are committed
    about every ``requests_per_wave`` requests, so a killed application repeats at most one batch.
    """

    transport: Transport
    log: CommitFolder
    earlier: DataFrame | None = None
    max_in_flight: int = MAX_IN_FLIGHT
    pause_seconds: float = PAUSE_SECONDS
    requests_per_wave: int = REQUESTS_PER_COMMIT

    def responses(self) -> DataFrame:
        logged_df = self.log.read_all(RESPONSE_SCHEMA).drop(COMMIT_COLUMN)
        return (
            logged_df if self.earlier is None else self.earlier.unionByName(logged_df)
        )

    def fetch_missing(
        self, requests_df: DataFrame, is_accepted: Column | None = None
    ) -> DataFrame:
        """Send each request without a final response once, and return the request states from before the fetch."""
        states_df = materialize(
            get_request_states(requests_df.distinct(), self.responses(), is_accepted)
        )
        send_requests = RateLimitedTransport(
            self.transport,
            self.max_in_flight,
            self.pause_seconds,
            self.requests_per_wave,
        )
        for responses_df in send_requests(
            states_df.filter(col("state").isin("retry", "new"))
        ):
            self.log.append(responses_df)
        return states_df


@dataclass(frozen=True)
class RateLimitedTransport:
    """A ``RequestSender`` that calls a transport from the executors, within the sources' rate limits."""

    transport: Transport
    max_in_flight: int = MAX_IN_FLIGHT
    pause_seconds: float = PAUSE_SECONDS
    requests_per_wave: int = REQUESTS_PER_COMMIT

    def __call__(self, requests_df: DataFrame) -> Iterator[DataFrame]:
        num_batches = math.ceil(requests_df.count() / self.requests_per_wave)
        for batch_id in range(num_batches):
            error_observation = Observation()
            responses_df = self._answers(
                requests_df.filter(
                    pmod(xxhash64("feed", "request_key"), lit(num_batches)) == batch_id
                )
            )
            yield responses_df.observe(
                error_observation, F.max("crash").alias("crash")
            ).drop("crash")
            if error_observation.get["crash"]:
                raise UnexpectedTransportError(error_observation.get["crash"])

    def _answers(self, requests_df: DataFrame) -> DataFrame:
        transport = self.transport
        pause_seconds = self.pause_seconds

        def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            """Yield responses. On an unexpected error, stop without failing the task, which would discard its output."""
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                try:
                    request["status"], request["body"] = transport(
                        request["feed"], request["request_key"]
                    )
                except Exception as error:
                    request["crash"] = (
                        None if isinstance(error, OSError) else repr(error)
                    )
                yield request | {"fetched_at": datetime.now(UTC).replace(tzinfo=None)}
                if request.get("crash"):
                    return
                time.sleep(pause_seconds)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            responses = fetch_responses(batches)
            while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, _FETCH_RESULT_ARROW_SCHEMA)

        # Each task sends one request at a time, so the partition count limits concurrency.
        num_partitions = min(
            self.max_in_flight, requests_df.sparkSession.sparkContext.defaultParallelism
        )
        partitioned_df = requests_df.select("feed", "request_key").repartition(
            num_partitions, "feed", "request_key"
        )
        response_id = xxhash64("feed", "request_key", "fetched_at").alias("response_id")
        return partitioned_df.mapInArrow(fetch_partition, _FETCH_RESULT_SCHEMA).select(
            response_id, "*"
        )
