"""Tests for HTTP behaviour using a stub opener. The URLs and the token are fake."""

from __future__ import annotations

import io
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from stagedoor.web import WebClient, WebService, WebTransport


def make_stub_client(*statuses: int | None) -> tuple[WebClient, list]:
    requests = []

    def stub_opener(request, timeout):
        requests.append(request)
        status = statuses[len(requests) - 1]
        if status is None:
            raise URLError("unreachable")
        if status >= 400:
            raise HTTPError(request.full_url, status, "refused", {}, io.BytesIO(b"no"))
        return addinfourl(io.BytesIO(b"{}"), {}, request.full_url, status)

    return (
        WebClient(
            {"Authorization": "made-up-token"},
            attempts=3,
            first_wait_seconds=0,
            opener=stub_opener,
        ),
        requests,
    )


@pytest.mark.parametrize(
    ("statuses", "outcome"),
    [
        ((429, None, 200), (200, "{}")),
        ((404,), (404, "no")),
        ((503, 503, 503), (503, "no")),
        ((None, None, None), (None, None)),
    ],
)
def test_only_transient_errors_are_retried(statuses, outcome):
    client, requests = make_stub_client(*statuses)
    assert (
        WebTransport({"reviews": "https://feeds.example/{key}.json"}, client)(
            "reviews", "a/b"
        )
        == outcome
    )
    assert [request.full_url for request in requests] == [
        "https://feeds.example/a%2Fb.json"
    ] * len(statuses)


def test_service_posts_json_lines_and_raises_on_http_error():
    client, requests = make_stub_client(200, 400)
    service = WebService({"user": "https://analytics.example/users"}, client)
    service.import_records("user", ['{"a":1}', '{"a":2}'])
    with pytest.raises(ConnectionError, match="400"):
        service.delete_all("user")
    assert [(request.method, request.data) for request in requests] == [
        ("POST", b'{"a":1}\n{"a":2}'),
        ("DELETE", None),
    ]
    assert "made-up-token" not in repr(service)


@pytest.mark.parametrize(("status", "error"), [(401, ConnectionError)])
def test_non_payload_error_is_not_treated_as_record_rejection(status, error):
    with pytest.raises(error, match=f"status {status}: no"):
        WebService(
            {"user": "https://analytics.example/users"}, make_stub_client(status)[0]
        ).import_records("user", ["{}"])
