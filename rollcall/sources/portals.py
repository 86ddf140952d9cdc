"""Clients for the portals that publish monthly workbooks.

Both implementations take a DataFrame of requested months (``feed_id, year, month, uris``), where ``uris``
lists candidate URIs in priority order. Each URI is tried up to ``MAX_ATTEMPTS`` times: a 200 ends the
search, a 404 moves on to the next URI, and anything else is retried.
"""

import itertools
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.functions.sql import exprs
from rollcall.session import get_shuffle_partitions

MAX_ATTEMPTS = 5
MONTH_COLUMNS = ["feed_id", "year", "month"]

_MONTH_FIELDS = [("feed_id", pa.int64()), ("year", pa.int16()), ("month", pa.int16())]
_AVAILABILITY_SCHEMA = pa.schema(
    [*_MONTH_FIELDS, ("priority", pa.int32()), ("uri", pa.string())]
)
_DOWNLOAD_SCHEMA = pa.schema(
    [
        *_MONTH_FIELDS,
        ("uri", pa.string()),
        ("attempts", pa.int32()),
        ("file_bytes", pa.binary()),
        ("error", pa.string()),
    ]
)


class Portal(Protocol):
    def available(self, months_df: DataFrame, first_only: bool = False) -> DataFrame:
        """Return ``feed_id, year, month, priority, uri`` for each available URI.

        With ``first_only``, return only the highest-priority available URI for each feed and month.
        """

    def download(self, months_df: DataFrame) -> DataFrame:
        """Download each month's file and return ``feed_id, year, month, uri, attempts, file_bytes, error``.

        If no file is found, ``uri`` and ``file_bytes`` are null, and ``error`` describes any request that
        could not be sent (e.g. because of a malformed URI).
        """


@dataclass
class RecordedPortal:
    """A portal that replays a crawl log of ``uri, attempt, http_status, body_bytes``.

    A request missing from the log is treated as a 404, and a null status as a timeout.
    """

    responses: DataFrame

    def available(self, months_df: DataFrame, first_only: bool = False) -> DataFrame:
        successful_uris_df = (
            self.responses.where("http_status = 200").select("uri").distinct()
        )
        available_df = (
            _explode_uris(months_df)
            .join(successful_uris_df, "uri", "left_semi")
            .select(*_AVAILABILITY_SCHEMA.names)
        )
        top_priority_aggs = exprs(
            "min(priority) AS priority", "min_by(uri, priority) AS uri"
        )
        return (
            available_df.groupBy(*MONTH_COLUMNS).agg(*top_priority_aggs)
            if first_only
            else available_df
        )

    def download(self, months_df: DataFrame) -> DataFrame:
        attempts_df = self.responses.where(f"attempt BETWEEN 1 AND {MAX_ATTEMPTS}")
        # The first non-retryable attempt determines the outcome for a URI.
        retryable_attempts_expr = "collect_list(attempt) FILTER (WHERE coalesce(http_status, 0) NOT IN (200, 404))"
        uri_outcomes_df = (
            attempts_df.groupBy("uri")
            .agg(
                *exprs(
                    f"array_min(array_except(sequence(1, {MAX_ATTEMPTS}), {retryable_attempts_expr})) AS attempt",
                    "collect_list(attempt) FILTER (WHERE http_status = 200) AS successes",
                )
            )
            .selectExpr(
                "uri",
                f"coalesce(attempt, {MAX_ATTEMPTS}) AS attempt",
                "array_contains(successes, attempt) AS succeeds",
            )
        )
        month_outcomes_df = (
            _explode_uris(months_df)
            .join(uri_outcomes_df, "uri", "left")
            .groupBy(*MONTH_COLUMNS)
            .agg(
                *exprs(
                    "min(struct(priority, uri, attempt)) FILTER (WHERE succeeds) AS hit",
                    "collect_list(struct(priority, coalesce(attempt, 1) AS requests)) AS tried",
                )
            )
            .selectExpr(
                *MONTH_COLUMNS,
                "hit.uri",
                "hit.attempt",
                "aggregate(tried, 0, (n, t) -> n + IF(t.priority > hit.priority, 0, t.requests))"
                " AS attempts",
            )
        )
        bodies_df = attempts_df.where("http_status = 200").selectExpr(
            "uri AS body_uri",
            "attempt AS body_attempt",
            "coalesce(body_bytes, X'') AS file_bytes",
        )
        # Give each month without a file its own join key to avoid skew on null.
        join_key = "coalesce(uri, concat_ws(' ', feed_id, year, month))"
        [join_condition] = exprs(f"{join_key} = body_uri AND attempt = body_attempt")
        return month_outcomes_df.join(bodies_df, join_condition, "left").selectExpr(
            *_DOWNLOAD_SCHEMA.names[:-1], "string(NULL) AS error"
        )


def _explode_uris(months_df: DataFrame) -> DataFrame:
    return months_df.selectExpr(*MONTH_COLUMNS, "posexplode(uris) AS (priority, uri)")


def http_request(
    method: str, uri: str, timeout: float = 20
) -> tuple[int | None, bytes]:
    """Send one request and return its status and body. The status is None if no complete response arrives."""
    request = urllib.request.Request(
        uri, method=method, headers={"User-Agent": "Mozilla/5.0 (rollcall)"}
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        return error.code, b""
    except (OSError, HTTPException):
        return None, b""


class _HttpResult(NamedTuple):
    status: int | None
    body: bytes
    error: Exception | None = None


@dataclass
class HttpPortal:
    """An HTTP client for live portals, limited to ``connections`` concurrent requests per host.

    ``request`` has the signature of ``http_request``; override it for custom headers or a proxy. Any exception it
    raises counts as a failed attempt and does not affect other months or feeds. Malformed URIs are not retried.
    """

    connections: int = 5
    retry_seconds: float = 6
    request: Callable[[str, str], tuple[int | None, bytes]] = http_request

    def available(self, months_df: DataFrame, first_only: bool = False) -> DataFrame:
        limit = 1 if first_only else None
        return self._ask(
            months_df,
            lambda uris: itertools.islice(self._probe(uris), limit),
            _AVAILABILITY_SCHEMA,
        )

    def download(self, months_df: DataFrame) -> DataFrame:
        return self._ask(months_df, self._search, _DOWNLOAD_SCHEMA)

    def _ask(
        self, months_df: DataFrame, fetch: Callable, schema: pa.Schema
    ) -> DataFrame:
        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for month in batch.to_pylist():
                    records = [{**month, **fields} for fields in fetch(month["uris"])]
                    yield pa.RecordBatch.from_pylist(records, schema)

        # Cap concurrency by splitting each host's months into ``connections`` slots, each run serially by one task.
        host_expr = "lower(regexp_extract(get(uris, 0), '//([^/]*)', 1))"
        slot_expr = f"pmod(feed_id % {self.connections} + year * 12 + month, {self.connections})"
        spark = months_df.sparkSession
        num_partitions = max(
            get_shuffle_partitions(spark),
            spark.sparkContext.defaultParallelism,
            self.connections,
        )
        partitioned_df = months_df.select(*MONTH_COLUMNS, "uris").repartition(
            num_partitions, *exprs(host_expr, slot_expr)
        )
        return partitioned_df.mapInArrow(fetch_partition, from_arrow_schema(schema))

    def _try(self, method: str, uri: str) -> _HttpResult:
        try:
            return _HttpResult(*self.request(method, uri))
        except Exception as error:
            return _HttpResult(None, b"", error)

    def _probe(self, uris: list[str]) -> Iterator[dict]:
        for priority, uri in enumerate(uris):
            status = self._try("HEAD", uri).status
            if status == 405:
                status = self._try("GET", uri).status
            if status == 200:
                yield {"priority": priority, "uri": uri}

    def _search(self, uris: list[str]) -> list[dict]:
        attempts, error = 0, None
        for uri in uris:
            for result in self._answers(uri):
                attempts = attempts + 1
                error = error or result.error
                if result.status == 200:
                    return [
                        {"uri": uri, "attempts": attempts, "file_bytes": result.body}
                    ]
        return [
            {
                "attempts": attempts,
                "error": error and f"{type(error).__name__}: {error}",
            }
        ]

    def _answers(self, uri: str) -> Iterator[_HttpResult]:
        """Yield the result of each GET attempt for a URI, with a jittered delay before each retry."""
        for attempt in range(MAX_ATTEMPTS):
            if attempt:
                time.sleep(self.retry_seconds * random.uniform(1, 1.3))
            result = self._try("GET", uri)
            yield result
            if result.status == 404 or isinstance(result.error, ValueError):
                return
