"""The daily job on a stand-in for the network, made up for the test: broken answers, and a stop between two waves."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from rinkhouse.operators.responses import outcomes
from rinkhouse.plans.fetching import fetch_and_load, fetch_responses, over_http
from rinkhouse.plans.ingestion import Warehouse, ingestion_runs, landed_payloads
from rinkhouse.sources.fetch import TransportError, UrllibTransport

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = "http://league.invalid"
REQUESTS = "request_id long, endpoint string, scheduled_at timestamp_ntz, params string"


class Answers:
    """Writes down every GET; odd endpoints get odd answers."""

    def __init__(self, log: str):
        self.log = Path(log)

    def get(self, url: str) -> tuple[int, str]:
        url.encode("ascii")
        name = url.removeprefix(BASE)
        seen = self.log / name.strip("/").replace("/", "_")
        count = len(seen.read_text()) + 1 if seen.exists() else 1
        seen.write_text("x" * count)
        if name == "/lost":
            raise TransportError("connection reset")
        if name == "/late" and count == 1:
            return 503, "busy"
        return {"/cut": (200, '{"standings":[1,'), "/gone": (404, "{}"), "/odd": (200, '{"standings":7}')}.get(name, (200, '{"standings":[1,2]}'))

    def close(self) -> None:
        return None


def gets(log):
    return {p.name: len(p.read_text()) for p in log.iterdir()}


def test_a_broken_response_affects_no_other_request(spark, tmp_path):
    log = tmp_path / "gets"
    log.mkdir()
    names = ["/a", "/lost", "/late", "/cut", "/gone", "/odd", "/équipe", "/b"]
    requests = spark.createDataFrame([(i, n, None, None) for i, n in enumerate(names)], REQUESTS)
    warehouse = Warehouse(f"{tmp_path}/warehouse")
    fetch = over_http(BASE, make_transport=lambda: Answers(str(log)))
    for _ in range(2):  # the second time fetches and changes nothing
        rows = {r.endpoint: r for r in fetch_and_load(requests, fetch, warehouse, "day").collect()}
        assert {n: (r.attempts, r.failure, r.landed, r.records_fetched) for n, r in rows.items()} == {
            "/a": (1, None, True, 2),
            "/b": (1, None, True, 2),
            "/late": (2, None, True, 2),
            "/lost": (2, "http_error", False, 0),
            "/cut": (2, "malformed", False, 0),
            "/gone": (2, "http_error", False, 0),
            "/odd": (1, "uncountable", True, 0),
            "/équipe": (2, "http_error", False, 0),
        }
        assert gets(log) == {"a": 1, "b": 1, "late": 2, "lost": 2, "cut": 2, "gone": 2, "odd": 1}
        runs = {r.endpoint: (r.status, r.error_message) for r in ingestion_runs(spark, warehouse).collect()}
        assert len(runs) == 8 and runs["/lost"] == ("failed", "transport error: connection reset")
        assert landed_payloads(spark, warehouse).count() == 4


def test_a_restart_repeats_no_get(spark, tmp_path):
    log = tmp_path / "gets"
    log.mkdir()
    requests = spark.createDataFrame([(i, f"/{i}", None, None) for i in range(40)], REQUESTS)
    over = over_http(BASE, make_transport=lambda: Answers(str(log)))
    calls = []

    def stops(due, attempt):
        calls.append(attempt)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return over(due, attempt)

    with pytest.raises(KeyboardInterrupt):
        fetch_responses(requests, stops, f"{tmp_path}/store", wave=10)
    assert 0 < len(gets(log)) < 40
    last = fetch_responses(requests, over, f"{tmp_path}/store", wave=10)
    assert last.agg(F.count_distinct("request_id")).first()[0] == last.count() == 40
    assert set(gets(log).values()) == {1} and len(gets(log)) == 40


def test_bodies_are_parsed_once_for_retries_and_load(spark, tmp_path, capsys):
    requests = spark.createDataFrame([(i, f"/{i}", None, None) for i in range(4)], REQUESTS)

    def broken(due, attempt):  # answers made up for the test: request 0 gets half a document
        due.explain()
        body = F.when(F.col("request_id") == 0, '{"standings":[1,').otherwise('{"standings":[1,2]}')
        return due.select("request_id", "endpoint", F.lit(200).alias("http_status"), body.alias("body")).selectExpr(
            "*", "timestamp_ntz'2024-01-01' AS fetched_at", "CAST(NULL AS STRING) AS error"
        )

    last = fetch_responses(requests, broken, f"{tmp_path}/store")
    outcomes(last).explain()
    assert "parseJson" not in capsys.readouterr().out
    got = {(r.request_id, r.attempt, r.records, r.failure) for r in outcomes(last).collect()}
    assert got == {(0, 2, None, "malformed"), (1, 1, 2, None), (2, 1, 2, None), (3, 1, 2, None)}


def test_no_requests(spark, tmp_path):
    requests = spark.createDataFrame([], REQUESTS)
    assert fetch_and_load(requests, over_http(BASE), Warehouse(f"{tmp_path}/w"), "day").count() == 0


def test_an_address_that_is_no_url_is_a_transport_error():
    with pytest.raises((TransportError, ValueError)):
        UrllibTransport(timeout=0.1).get("http://league.invalid/équipe")
