"""Jobs over fetch responses: reading, the HTTP check, parsing and fetch monitoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.clock import AS_OF
from rinkhouse.functions.json import exact_text
from rinkhouse.functions.text import endpoint_family
from rinkhouse.functions.time import ts_literal
from rinkhouse.operators import ledger as L
from rinkhouse.operators.ids import assign_ids
from rinkhouse.operators.responses import (
    RESPONSE_KEY,
    distinct_responses,
    error_text,
    outcomes,
    with_http_flag,
    with_parsed,
)
from rinkhouse.session import configure, materialize, new_location
from rinkhouse.sources.files import FeedTables
from rinkhouse.sources.storage import append_batch, read_batches
from rinkhouse.tables import RUN_EVENTS



def _run_order():
    return [F.coalesce(F.col("fetched_at"), F.col("_now")), F.col("request_id"), F.col("attempt")]


def read_responses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses read with their declared schema, one row per fetch attempt."""
    return distinct_responses(FeedTables(spark, source_dir).api_responses)


def split_http_errors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every response with ``http_ok``: false for transport failures and 400-599."""
    responses = read_responses_job(spark, source_dir)
    return with_http_flag(responses).select("request_id", "attempt", "http_status", "http_ok")


def parse_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """HTTP-successful responses with ``well_formed`` and the decoded payload text.

    Malformed bodies are also written to a quarantine table with their ids.
    """
    configure(spark)
    responses = with_http_flag(read_responses_job(spark, source_dir)).filter("http_ok")
    payload = F.when(F.col("well_formed"), exact_text(F.col("body"), F.col("doc"))).alias("payload")
    parsed = with_parsed(responses).select(*RESPONSE_KEY, "endpoint", "body", "well_formed", payload)
    # Parsed once: filtering on well_formed would otherwise repeat the parse.
    parsed = materialize(parsed)
    quarantine = new_location(spark, "parse_payloads_quarantine")
    parsed.filter("NOT well_formed").select(*RESPONSE_KEY, "endpoint", "body").write.parquet(quarantine)
    return parsed.select(*RESPONSE_KEY, "well_formed", "payload")


def _runs(distinct: DataFrame, now: datetime, start: int) -> DataFrame:
    """One run per response, ids after ``start`` in (fetched_at or now, request_id, attempt) order.

    All columns are sorted and stored, so callers leave the bodies out.
    """
    staged = distinct.withColumn("_now", ts_literal(now))
    return assign_ids(staged, _run_order(), "run_id", start=start + 1).drop("_now")


def open_runs(
    responses: DataFrame,
    dag_id: str = L.DAG_ID,
    source: str = L.SOURCE,
    now: datetime = AS_OF,
    start: int = 0,
) -> DataFrame:
    """Open one run per response, as the loader's insert does, before anything lands."""
    runs = _runs(distinct_responses(responses.drop("body")), now, start)
    return runs.select(
        *RESPONSE_KEY,
        "run_id",
        F.lit(dag_id).alias("dag_id"),
        F.lit(source).alias("source"),
        "endpoint",
        ts_literal(now).alias("started_at"),
        ts_literal(None).alias("finished_at"),
        F.lit("running").alias("status"),
        F.lit(0).cast("int").alias("records_fetched"),
        F.lit(None).cast("string").alias("error_message"),
    )


def open_runs_job(spark: SparkSession, source_dir: str, now: datetime = AS_OF, start: int = 0) -> DataFrame:
    """Open runs for every response and append their open events to a new ledger."""
    opened = open_runs(FeedTables(spark, source_dir).api_responses, now=now, start=start)
    ledger = new_location(spark, "open_runs")
    append_batch(L.open_events(opened, now), f"{ledger}/run_events", "open")
    stored = read_batches(spark, f"{ledger}/run_events", RUN_EVENTS).select("run_id")
    return stored.join(opened, "run_id").select(*opened.columns)


def fail_runs(responses: DataFrame, now: datetime = AS_OF, start: int = 0) -> DataFrame:
    """A failed run, with its cause, for every response rejected by a check."""
    configure(responses.sparkSession)
    return _runs(outcomes(responses), now, start).filter(F.col("failure").isNotNull()).select(
        *RESPONSE_KEY,
        "run_id",
        "failure",
        F.lit("failed").alias("status"),
        ts_literal(now).alias("finished_at"),
        F.lit(0).cast("int").alias("records_fetched"),
        error_text(F.col("failure"), F.col("http_status"), F.col("error")).alias("error_message"),
    )


def fail_runs_job(spark: SparkSession, source_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Failed runs for rejected responses, appended as fail events to a new ledger."""
    failed = fail_runs(FeedTables(spark, source_dir).api_responses, now=now)
    ledger = f"{new_location(spark, 'fail_runs')}/run_events"
    append_batch(L.fail_events(failed), ledger, "fail")
    stored = read_batches(spark, ledger, RUN_EVENTS).select("run_id")
    return stored.join(failed, "run_id").drop("run_id")


def fetch_retry_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request: attempts taken, and the outcome and status of the last one."""
    configure(spark)
    checked = outcomes(FeedTables(spark, source_dir).api_responses)
    outcome = (
        F.when(~F.col("http_ok"), "http_error").when(~F.col("well_formed"), "malformed").otherwise("ok")
    )
    last = F.max_by(F.struct(F.col("http_status").alias("s"), outcome.alias("o")), F.col("attempt"))
    return (
        checked.groupBy("request_id")
        .agg(
            F.count("attempt").cast("int").alias("attempts"),
            F.max("attempt").alias("final_attempt"),
            last.alias("last"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .select(
            "request_id",
            "attempts",
            "final_attempt",
            F.col("last.s").alias("final_status"),
            F.col("last.o").alias("final_outcome"),
            "first_fetched_at",
            "last_fetched_at",
        )
    )


def request_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned requests without a response, and responses without a planned request."""
    feed = FeedTables(spark, source_dir)
    planned = feed.fetch_requests.select("request_id", "endpoint", "scheduled_at")
    answered = feed.api_responses.groupBy("request_id").agg(
        F.min_by("endpoint", "attempt").alias("endpoint")
    )
    unanswered = planned.join(answered.select("request_id"), "request_id", "left_anti").select(
        F.lit("unanswered").alias("kind"), "request_id", "endpoint", "scheduled_at"
    )
    unrequested = answered.join(planned.select("request_id"), "request_id", "left_anti").select(
        F.lit("unrequested").alias("kind"), "request_id", "endpoint", ts_literal(None).alias("scheduled_at")
    )
    return unanswered.unionByName(unrequested)


def endpoint_error_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of failed responses per endpoint family."""
    configure(spark)
    checked = outcomes(FeedTables(spark, source_dir).api_responses)
    malformed = F.col("http_ok") & ~F.col("well_formed")
    return (
        checked.groupBy(
            F.to_date("fetched_at").alias("fetch_date"), endpoint_family(F.col("endpoint")).alias("family")
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~F.col("http_ok")).alias("http_errors"),
            F.count_if(malformed).alias("malformed"),
        )
        .withColumn("error_rate", (F.col("http_errors") + F.col("malformed")) / F.col("responses"))
    )


def approx_top_endpoints(responses: DataFrame, k: int = 20) -> DataFrame:
    """Endpoints drawing the most traffic: estimated counts within N/k of the truth.

    Counts are combined map-side (partial aggregation), so a hot endpoint
    costs one row per task; only the k heaviest are kept.
    """
    counts = responses.groupBy("endpoint").agg(F.count("*").alias("estimated_rows"))
    return counts.orderBy(F.desc("estimated_rows"), F.asc("endpoint")).limit(k)


def approx_top_endpoints_job(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return approx_top_endpoints(FeedTables(spark, source_dir).api_responses, k)
