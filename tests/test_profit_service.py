"""Tests for retries, rate limiting and resuming lookups against an offline mock service."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from earnmark import LookupPolicy
from earnmark.plans.profit_cache import (
    failed_lookup_retry,
    profit_cache_refresh,
    profit_lookup,
)
from earnmark.sources.profit_service import HttpFetch, make_rate_limited_calls
from tests.helpers import plain, stopped_at, write_tables

MOCK_RESPONSES = {
    "at-once": [(200, "5"), (200, "6")],
    "third-time": [(503, "9"), (None, None), (200, '{"data": 7}')],
    "garbled-first": [(200, "oops"), (302, "8")],
    "throttled": [(429, "1"), (200, "1")],
    "down": [(503, "")] * 5 + [(200, "1")],
    "gone": [(500, "")],
    "stale": [(200, "3")],
}
# Columns: barcode, profit, failed, call count, last status, backoff seconds
EXPECTED_OUTCOMES = [
    ("", None, True, 0, None, 0),
    ("at-once", 5, False, 1, 200, 0),
    ("down", None, True, 5, 503, 15),
    ("garbled-first", 8, False, 2, 302, 1),
    ("gone", None, True, 2, 404, 1),
    ("stale", 3, False, 1, 200, 0),
    ("third-time", 7, False, 3, 200, 3),
    ("throttled", None, True, 1, 429, 0),
    ("unheard-of", None, True, 1, 404, 0),
]
NO_BACKOFF_POLICY = LookupPolicy(
    first_wait_seconds=0, jitter_seconds=0, calls_per_second=1000, calls_per_save=4
)


def write_source(folder, barcodes):
    responses = [
        (barcode, *response)
        for barcode, responses in MOCK_RESPONSES.items()
        for response in responses
    ]
    payloads = [(n, "service", *response) for n, response in enumerate(responses)]
    return write_tables(
        folder,
        order_header=[
            (n, n, 1, 1, "2026-02-02", "partner", b) for n, b in enumerate(barcodes)
        ],
        profit_payloads=[*payloads, (99, "cache", None, None, '{"stale": "NA"}')],
    )


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path, [outcome[0] for outcome in EXPECTED_OUTCOMES] + ["at-once", None]
    )


@pytest.fixture
def call_log(tmp_path):
    path = tmp_path / "calls.log"
    path.touch()
    return path


@pytest.fixture
def live(settings, call_log):
    """Return settings that replay `MOCK_RESPONSES` on the Python workers and log every call."""
    responses_json = json.dumps(MOCK_RESPONSES)

    def mock_fetch(barcode, timeout):
        prior_calls = call_log.read_text().split().count(barcode)
        with call_log.open("a") as log:
            log.write(f"{barcode}\n")
        status, body = next(
            iter(json.loads(responses_json).get(barcode, [])[prior_calls:]), (404, "")
        )
        if status is None:
            raise TimeoutError(timeout)
        return status, body

    return settings.changed(fetch=mock_fetch, lookup=NO_BACKOFF_POLICY)


def test_recorded_service_retries_only_retryable_errors(spark, source):
    assert plain(profit_lookup(spark, source)) == EXPECTED_OUTCOMES


def test_live_service_resumes_and_matches_recorded_outcomes(
    spark, source, live, call_log
):
    with stopped_at("profit_calls", after_writing=True):
        profit_lookup(spark, source, live)
    assert 0 < len(call_log.read_text().split()) < 8

    outcomes_df = profit_lookup(spark, source, live).drop("backoff_seconds")

    assert (
        plain(outcomes_df)
        == plain(outcomes_df)
        == [outcome[:-1] for outcome in EXPECTED_OUTCOMES]
    )
    assert Counter(call_log.read_text().split()) == {
        o[0]: o[3] for o in EXPECTED_OUTCOMES if o[3]
    }


def test_cached_failure_is_refetched_only_by_retry_job(spark, tmp_path, live, call_log):
    source = write_source(tmp_path, ["at-once", "stale"])
    expected_cache = [("at-once", 5, False, True, 1), ("stale", None, True, False, 0)]
    for _ in range(2):
        assert plain(profit_cache_refresh(spark, source, live)) == expected_cache
        assert call_log.read_text().split() == ["at-once"]
        assert len(list(Path(live.output, "profit_cache").iterdir())) == 1

    expected_after_retry = [
        ("at-once", 5, False, "untouched", 0),
        ("stale", 3, False, "recovered", 1),
    ]
    for _ in range(2):
        assert plain(failed_lookup_retry(spark, source, live)) == expected_after_retry
        assert call_log.read_text().split() == ["at-once", "stale"]


class FakeClock:
    now = 1000.3

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def get_call_times(requests, policy, worker):
    calls = make_rate_limited_calls(
        requests, lambda barcode, timeout: (200, "1"), policy, worker, FakeClock()
    )
    return [call[-1] for call in calls]


def test_rate_limit_is_shared_across_workers():
    policy = LookupPolicy(calls_per_second=2, workers=3)
    times = sorted(
        t
        for worker in range(3)
        for t in get_call_times([("B", 1, 0)] * 5, policy, worker)
    )
    assert [later - earlier for earlier, later in pairwise(times)] == pytest.approx(
        [0.5] * 14
    )


@pytest.mark.parametrize(("call_no", "wait"), [(2, 1), (3, 2), (4, 4), (5, 8), (9, 30)])
def test_backoff_is_exponential_and_capped(call_no, wait):
    (called_at,) = get_call_times(
        [("B", call_no, FakeClock.now)], LookupPolicy(calls_per_second=1000), 0
    )
    assert wait <= called_at - FakeClock.now <= wait + 0.51


def test_http_fetch_url_encodes_barcode_and_returns_error_status(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "busy", {}, io.BytesIO(f"{url} {timeout}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    fetch = HttpFetch("https://profit.example.com/?barcode={barcode}")
    assert fetch("A&B 1", 10) == (
        503,
        "https://profit.example.com/?barcode=A%26B%201 10",
    )
