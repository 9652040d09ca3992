"""The whole daily job: fetch every planned request, store the responses, log a run and land the payload for each.

Responses are stored before anything reads them, so no result is fetched again because
a later step needs it.  Each is checked while it is stored and carries its outcome, so
neither the retries nor the load parse it for that again.  The store is also the log of what has been fetched: requests go
out in waves, each wave is one write, and a job that starts again skips the waves it
finds.  Only a wave that was under way at the stop, or a task that Spark repeats, asks
for a response twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkhouse.clock import AS_OF
from rinkhouse.operators.responses import classify
from rinkhouse.plans.ingestion import Warehouse, daily_ingestion
from rinkhouse.session import configure
from rinkhouse.sources.fetch import fetch_endpoints
from rinkhouse.sources.storage import BATCH, append_batch, exists, read_batch, read_batches
from rinkhouse.tables import API_RESPONSES

#: Requests in one wave.
WAVE = 1_000_000

#: A stored response: the row of ``api_responses`` with its outcome, as ``classify`` decides it.
CHECKED = T.StructType(
    [
        *API_RESPONSES.fields,
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("records", T.IntegerType()),
        T.StructField("failure", T.StringType()),
    ]
)

#: Answers each request (request_id, endpoint, params) once, as rows of ``api_responses``; the number is the attempt.
Fetch = Callable[[DataFrame, int], DataFrame]


def over_http(base_url: str, **options) -> Fetch:
    """GET each endpoint below ``base_url``; for ``options`` see ``fetch_endpoints``."""
    return lambda requests, attempt: fetch_endpoints(requests, base_url, retries=0, **options)


def fetch_responses(requests: DataFrame, fetch: Fetch, store: str, retries: int = 1, wave: int = WAVE) -> DataFrame:
    """Fetch every request into ``store``, once more if there was no good answer; returns each request's last response.

    The responses come with their outcome: ``well_formed``, ``records`` and ``failure``.
    A request is repeated after an HTTP error, no response or a body that is not JSON.
    ``request_id`` is unique, and ``requests`` has to be the same when the job starts again.
    """
    spark = requests.sparkSession
    configure(spark)
    planned = requests.select("request_id", "endpoint", "params")
    waves = -(-planned.count() // wave)
    for attempt in range(1, retries + 2):
        for k in range(waves):
            name = f"{attempt:02d}-{k:06d}"
            if exists(spark, f"{store}/{BATCH}={name}"):
                continue
            due = planned.filter(F.pmod(F.xxhash64("request_id"), F.lit(waves)) == k)
            if attempt > 1:
                before = read_batch(spark, store, CHECKED, f"{attempt - 1:02d}-{k:06d}")
                failed = before.filter(F.col("failure").isin("http_error", "malformed"))
                due = due.join(failed.select("request_id"), "request_id", "left_semi")
            answers = fetch(due, attempt).withColumn("attempt", F.lit(attempt)).select(*API_RESPONSES.names)
            append_batch(classify(answers).select(*CHECKED.names), store, name)
    stored = read_batches(spark, store, CHECKED)
    repeated = stored.filter("attempt > 1").select("request_id", (F.col("attempt") - 1).alias("attempt"))
    return stored.join(repeated, ["request_id", "attempt"], "left_anti").select(*CHECKED.names)


def fetch_and_load(
    requests: DataFrame, fetch: Fetch, warehouse: Warehouse, batch_id: str, now: datetime = AS_OF, retries: int = 1, wave: int = WAVE
) -> DataFrame:
    """Fetch the requests of one batch, then open, land and close a run for each; returns one row for each request.

    The last response of a request decides its run.  Starting the same batch again
    fetches what is missing and changes no table.
    """
    last = fetch_responses(requests, fetch, f"{warehouse.root}/checked_responses/{batch_id}", retries, wave)
    report = daily_ingestion(last, warehouse, batch_id, now=now)
    return report.join(last.select("request_id", "http_status"), "request_id").select(
        "request_id",
        "endpoint",
        F.col("attempt").alias("attempts"),
        "http_status",
        "run_id",
        "status",
        "failure",
        "records_fetched",
        "landed",
        "payload_id",
    )
