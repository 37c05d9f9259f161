"""Landing responses: every request answered once, retries counted, failures kept."""

import json
import os

from tidemark.plans.prices import pending_symbols
from tidemark.sources.fetch import fetch_responses, land_responses

def made_up_fetch_function():
    """A stand-in for a web API, made up for the test: symbols starting with 'X' always
    fail, symbols starting with 'F' fail on their first attempt, others succeed.

    Built inside a function so that Spark ships it to the Python workers by value."""
    seen: dict[str, int] = {}

    def fetch(request):
        ticker = request["ticker"]
        seen[ticker] = seen.get(ticker, 0) + 1
        if ticker.startswith("X"):
            raise ConnectionError(f"refused {ticker}")
        if ticker.startswith("F") and seen[ticker] == 1:
            raise TimeoutError("slow")
        return json.dumps({"ticker": ticker, "window": [str(request["window_start"]), str(request["window_end"])]})

    return fetch


def expected(ticker):
    if ticker.startswith("X"):
        return ("failed", 3, f"ConnectionError: refused {ticker}")
    if ticker.startswith("F"):
        return ("ok", 2, "TimeoutError: slow")  # the last failure stays on record
    return ("ok", 1, None)


def test_fetch_answers_each_request_once(spark, scratch):
    tickers = ["AAA", "FLAKY", "XBAD", "BBB", "FOO", "XNO", "CCC"]
    requests = spark.createDataFrame(
        [(t, "2024-01-02", "2025-12-31") for t in tickers], "ticker string, window_start string, window_end string"
    )
    landed = land_responses(
        spark, requests, made_up_fetch_function(), os.path.join(scratch, "run-1"), retry_wait=0.0, tasks=3
    )
    rows = {r.ticker: r for r in landed.collect()}
    assert sorted(rows) == sorted(tickers)
    for t in tickers:
        r = rows[t]
        assert (r.status, r.attempts, r.error) == expected(t)
        assert r.fetched_at is not None
        if r.status == "ok":
            assert json.loads(r.body)["ticker"] == t
        else:
            assert r.body is None


def test_pending_requests_feed_the_fetch(spark, tiny):
    pending = pending_symbols(spark, tiny)
    landed = fetch_responses(pending, made_up_fetch_function(), retry_wait=0.0)
    assert landed.columns == [*pending.columns, "status", "attempts", "error", "body", "fetched_at"]
    assert landed.count() == pending.count()


def test_fetch_needs_at_least_one_attempt(spark):
    import pytest

    requests = spark.createDataFrame([("AAA",)], "ticker string")
    with pytest.raises(ValueError):
        fetch_responses(requests, made_up_fetch_function(), max_attempts=0)
