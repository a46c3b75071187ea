"""HTTP clients for fetching feeds and delivering records. The caller always supplies URLs and credentials."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from stagedoor.delivery.service import Refused

RETRYABLE_STATUSES = frozenset({429, 500, 502, 503, 504})
# These statuses mean that an import was rejected because of its payload.
REJECTED_STATUSES = frozenset({400, 413, 422})


@dataclass(frozen=True)
class WebClient:
    """Sends a request, retrying with exponential backoff on retryable statuses and connection failures."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    attempts: int = 4
    first_wait_seconds: float = 1.0
    timeout_seconds: float = 60.0
    opener: Callable = urlopen

    def send(
        self, method: str, url: str, body: bytes | None = None
    ) -> tuple[int | None, str | None]:
        """Return the status and response body of the last attempt; both are None if it got no response."""
        content_headers = {"Content-Type": "application/x-ndjson"} if body else {}
        request = Request(url, body, {**content_headers, **self.headers}, method=method)
        status, text = self._attempt(request)
        for retry in range(self.attempts - 1):
            if status is not None and status not in RETRYABLE_STATUSES:
                break
            time.sleep(self.first_wait_seconds * 2**retry)
            status, text = self._attempt(request)
        return status, text

    def _attempt(self, request: Request) -> tuple[int | None, str | None]:
        try:
            with self.opener(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class WebTransport:
    """Fetches feeds using one URL template per feed, where ``{key}`` is replaced by the request key."""

    urls: Mapping[str, str] = field(repr=False)
    client: WebClient = field(default_factory=WebClient)

    def __call__(
        self, feed: str, request_key: str | None
    ) -> tuple[int | None, str | None]:
        return self.client.send(
            "GET", self.urls[feed].replace("{key}", quote(request_key or "", safe=""))
        )


@dataclass(frozen=True)
class WebService:
    """A service with one endpoint per record type: POST imports JSON lines, DELETE removes all records of the type.

    Groups are deleted one key at a time, selected by the ``group_key`` parameter. Individual profiles
    are deleted by importing records of type 'deletion'.
    """

    urls: Mapping[str, str] = field(repr=False)
    client: WebClient = field(default_factory=WebClient)

    def import_records(self, record_type: str, records: list[str]) -> None:
        self._call("POST", record_type, "\n".join(records).encode())

    def delete_all(self, record_type: str, group_key: str | None = None) -> None:
        separator = "&" if "?" in self.urls[record_type] else "?"
        query = f"{separator}group_key={quote(group_key, safe='')}" if group_key else ""
        self._call("DELETE", record_type, query=query)

    def _call(
        self, method: str, record_type: str, body: bytes | None = None, query: str = ""
    ) -> None:
        status, text = self.client.send(method, self.urls[record_type] + query, body)
        if method == "POST" and status in REJECTED_STATUSES:
            raise Refused(f"status {status}: {text}")
        if status is None or not 200 <= status < 300:
            raise ConnectionError(
                f"{method} of {record_type} records ended with status {status}: {text}"
            )
