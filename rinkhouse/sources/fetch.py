"""Parallel HTTP fetch of planned requests, one retry, one record per attempt.

The fetch is the only step that runs Python per row: each task opens one
HTTP session (a transport) and walks its share of the requests.  The number
of partitions bounds how many requests run at once, which is how the
request rate to the upstream API is limited.  Every attempt is returned,
so the result can be written once and replayed without fetching again.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame

from rinkhouse.tables import API_RESPONSES

RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})
#: Responses are handed on once they hold this many characters, or this many are done.
HANDED_CHARACTERS = 1 << 22
HANDED_ROWS = 500


class TransportError(Exception):
    """The request got no HTTP response (connection refused, timeout, ...)."""


class UrllibTransport:
    """A plain HTTP GET transport on the standard library, with a timeout."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def get(self, url: str) -> tuple[int, str]:
        try:
            try:
                answer = urllib.request.urlopen(url, timeout=self.timeout)
            except urllib.error.HTTPError as err:
                answer = err
            with answer:
                return answer.status, answer.read().decode("utf-8", errors="replace")
        except (http.client.HTTPException, OSError) as err:
            raise TransportError(str(err)) from err

    def close(self) -> None:
        return None


def request_url(base_url: str, endpoint: str, params: str | None) -> str:
    """Base URL + endpoint, with the JSON object ``params`` as a query string."""
    url = base_url.rstrip("/") + endpoint
    if params:
        try:
            options = json.loads(params)
        except ValueError:
            options = None
        if isinstance(options, dict) and options:
            url += "?" + urllib.parse.urlencode({k: str(v) for k, v in sorted(options.items())})
    return url


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _fetch_partition(
    batches: Iterator[pd.DataFrame],
    base_url: str,
    make_transport: Callable[[], object],
    retries: int,
    backoff: float,
) -> Iterator[pd.DataFrame]:
    def handed(rows: list[tuple]) -> pd.DataFrame:
        types = {"request_id": "int64", "attempt": "int32", "http_status": "Int32"}
        return pd.DataFrame(rows, columns=API_RESPONSES.names).astype(types)

    transport = make_transport()
    rows, held = [], 0
    try:
        for batch in batches:
            for req in batch.itertuples(index=False):
                for attempt in range(1, retries + 2):
                    status, body, error = None, None, None
                    try:
                        url = request_url(base_url, req.endpoint, getattr(req, "params", None))
                        status, body = transport.get(url)
                    except (TransportError, ValueError) as err:  # a ValueError: no address can be made of the endpoint
                        error = str(err) or "transport error"
                    rows.append((req.request_id, attempt, req.endpoint, _utc_now(), status, body, error))
                    held += len(body or "")
                    if status is not None and status not in RETRY_STATUSES:
                        break
                    if attempt <= retries and backoff:
                        time.sleep(backoff * attempt)
                if held >= HANDED_CHARACTERS or len(rows) >= HANDED_ROWS:
                    yield handed(rows)
                    rows, held = [], 0
        yield handed(rows)
    finally:
        transport.close()


def fetch_endpoints(
    requests: DataFrame,
    base_url: str,
    make_transport: Callable[[], object] = UrllibTransport,
    retries: int = 1,
    concurrency: int | None = None,
    backoff: float = 0.0,
) -> DataFrame:
    """Fetch every planned request; one output row per attempt, as ``api_responses``.

    A transport error, 429 or 5xx status is retried up to ``retries`` times.  An
    endpoint of which no address can be made counts as a transport error.
    ``concurrency`` sets the number of tasks, and so the number of requests
    in flight; the requests are spread over them by request_id.
    """
    planned = requests.select("request_id", "endpoint", "params")
    if concurrency:
        planned = planned.repartition(concurrency, "request_id")

    def run(batches):
        return _fetch_partition(batches, base_url, make_transport, retries, backoff)

    return planned.mapInPandas(run, API_RESPONSES)
