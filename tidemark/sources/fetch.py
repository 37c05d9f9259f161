"""Turn a table of requests into landed responses.

Feeds are fetched from web APIs; everything else in the package decodes the landed
responses. This module runs the fetching itself as a Spark job: the request table is
spread over tasks, each task calls the caller's ``fetch`` function for its requests
(Arrow batches in, Arrow batches out), and every request gives exactly one response
row with its status, number of attempts, last error and body. A request that still
fails after its last attempt is recorded as failed, and the others go on.

Fetching has side effects and Spark may run a task again (a lost executor, a
speculative copy), so a run's responses are written once to their own folder
(``land_responses``) and everything downstream reads that folder, never the live
fetching plan. Credentials, paging and pacing belong to ``fetch``; ``tasks`` bounds how
many requests run at the same time.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

RESPONSE_FIELDS = [
    StructField("status", StringType()),
    StructField("attempts", IntegerType()),
    StructField("error", StringType()),
    StructField("body", StringType()),
    StructField("fetched_at", TimestampNTZType()),
]


def _utc_now():
    import datetime as dt

    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class FetchError(Exception):
    """A failed attempt whose text is recorded as it is, without the exception's name."""


def _attempt_all(
    fetch: Callable[[dict[str, Any]], str], request: dict[str, Any], max_attempts: int, retry_wait: float
) -> tuple[str, int, str | None, str | None]:
    error = None
    for attempt in range(1, max_attempts + 1):
        try:
            return "ok", attempt, error, fetch({**request, "attempt": attempt})
        except Exception as exc:  # any failure of the caller's fetch is one failed attempt
            error = str(exc) if isinstance(exc, FetchError) else f"{type(exc).__name__}: {exc}"
            if attempt < max_attempts and retry_wait > 0:
                time.sleep(retry_wait)
    return "failed", max_attempts, error, None


def fetch_responses(
    requests: DataFrame,
    fetch: Callable[[dict[str, Any]], str],
    *,
    max_attempts: int = 3,
    retry_wait: float = 15.0,
    tasks: int | None = None,
) -> DataFrame:
    """One response row per request: the request's columns plus ``status`` ('ok' or
    'failed'), ``attempts``, ``error`` (the last failure, kept after a later success), ``body`` and ``fetched_at``
    (UTC).

    ``fetch(request)`` gets the request row as a dict, with the number of the ``attempt`` (from 1), and
    returns the response body as text; raising is a failed attempt, retried after ``retry_wait`` seconds up to
    ``max_attempts`` attempts. ``tasks`` repartitions the requests first, which sets how
    many fetch at once. The plan is lazy and calls ``fetch`` every time it runs: land
    it with ``land_responses`` before reading it more than once.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    out_schema = StructType(list(requests.schema.fields) + RESPONSE_FIELDS)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        arrow_schema = None
        for batch in batches:
            if arrow_schema is None:
                arrow_schema = pa.schema(
                    list(batch.schema)
                    + [
                        pa.field("status", pa.string()),
                        pa.field("attempts", pa.int32()),
                        pa.field("error", pa.string()),
                        pa.field("body", pa.string()),
                        pa.field("fetched_at", pa.timestamp("us")),
                    ]
                )
            rows = []
            for request in batch.to_pylist():
                status, attempts, error, body = _attempt_all(fetch, request, max_attempts, retry_wait)
                rows.append(
                    {**request, "status": status, "attempts": attempts, "error": error, "body": body,
                     "fetched_at": _utc_now()}
                )
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    if tasks:
        requests = requests.repartition(tasks)
    return requests.mapInArrow(run, out_schema)


def land_responses(
    spark: SparkSession,
    requests: DataFrame,
    fetch: Callable[[dict[str, Any]], str],
    folder: str,
    **options: Any,
) -> DataFrame:
    """Fetch every request once, write the responses to ``folder`` (a new folder per
    run; an existing one is refused) and return them as read back from it."""
    fetch_responses(requests, fetch, **options).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
