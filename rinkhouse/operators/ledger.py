"""The run ledger: an append-only event log folded into the state of every run.

Parquet tables cannot be updated in place, so opening, closing and failing a
run each append an event, and the current state of a run is a fold over its
events by ``event_at`` (never by file order).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.functions.time import ts_literal
from rinkhouse.tables import RUN_EVENTS

LEDGER_COLUMNS = [
    "run_id",
    "dag_id",
    "source",
    "endpoint",
    "started_at",
    "finished_at",
    "status",
    "records_fetched",
    "error_message",
]

DAG_ID = "league_ingestion"
SOURCE = "league_api"


def fold_events(events: DataFrame) -> DataFrame:
    """Fold events per run into (run_id, o, c): its earliest open and its deciding closing event.

    Only ``min`` and ``max`` over structs are used, so the fold is
    associative, ignores repeated events and does not depend on arrival
    order; the same expression runs in batch and as streaming state.
    """
    ev = F.col("event")
    opened = F.min(
        F.when(
            ev == "open",
            F.struct(
                F.col("event_at").alias("at"),
                F.col("dag_id").alias("dag_id"),
                F.col("source").alias("source"),
                F.col("endpoint").alias("endpoint"),
            ),
        )
    )
    closed = F.max(
        F.when(
            ev.isin("close", "fail"),
            F.struct(
                F.col("event_at").alias("at"),
                (ev == "fail").alias("is_fail"),
                F.when(ev == "close", F.col("records_fetched")).alias("records"),
                F.col("status").alias("status"),
                F.when(ev == "fail", F.col("error_message")).alias("message"),
            ),
        )
    )
    return events.groupBy("run_id").agg(opened.alias("o"), closed.alias("c"))


def finish_state(folded: DataFrame) -> DataFrame:
    """Turn folded (run_id, o, c) rows into the nine ledger columns."""
    return folded.select(
        "run_id",
        F.col("o.dag_id").alias("dag_id"),
        F.col("o.source").alias("source"),
        F.col("o.endpoint").alias("endpoint"),
        F.col("o.at").alias("started_at"),
        F.col("c.at").alias("finished_at"),
        F.coalesce(F.col("c.status"), F.lit("running")).alias("status"),
        F.when(F.col("c").isNull(), F.lit(0))
        .when(F.col("c.is_fail"), F.lit(0))
        .otherwise(F.col("c.records"))
        .cast("int")
        .alias("records_fetched"),
        F.col("c.message").alias("error_message"),
    )


def ledger_state(events: DataFrame) -> DataFrame:
    """Current state of every run, one row per run_id.

    The earliest open event gives dag_id, source, endpoint and started_at.
    The latest closing event (close or fail) decides status, finished_at,
    records_fetched and error_message; at equal times a fail beats a close,
    and among closes the larger count wins.  Without a closing event the run
    is still running.  Repeated events change nothing.
    """
    return finish_state(fold_events(events))


def open_events(runs: DataFrame, now: datetime) -> DataFrame:
    """Ledger events for opened runs (run_id, dag_id, source, endpoint)."""
    return runs.select(
        F.col("run_id").cast("long"),
        F.lit("open").alias("event"),
        ts_literal(now).alias("event_at"),
        "dag_id",
        "source",
        "endpoint",
        F.lit("running").alias("status"),
        F.lit(0).cast("int").alias("records_fetched"),
        F.lit(None).cast("string").alias("error_message"),
    )


def close_events(closed: DataFrame) -> DataFrame:
    """Ledger events for closed runs (run_id, finished_at, records_fetched)."""
    return closed.select(
        F.col("run_id").cast("long"),
        F.lit("close").alias("event"),
        F.col("finished_at").cast("timestamp_ntz").alias("event_at"),
        F.lit(None).cast("string").alias("dag_id"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("endpoint"),
        F.lit("success").alias("status"),
        F.col("records_fetched").cast("int"),
        F.lit(None).cast("string").alias("error_message"),
    )


def fail_events(failed: DataFrame) -> DataFrame:
    """Ledger events for failed runs (run_id, finished_at, error_message)."""
    return failed.select(
        F.col("run_id").cast("long"),
        F.lit("fail").alias("event"),
        F.col("finished_at").cast("timestamp_ntz").alias("event_at"),
        F.lit(None).cast("string").alias("dag_id"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("endpoint"),
        F.lit("failed").alias("status"),
        F.lit(None).cast("int").alias("records_fetched"),
        F.col("error_message"),
    )


def payload_counts(payload_records: DataFrame) -> DataFrame:
    """Per run: payloads landed, whether all are countable, and their record total.

    ``payload_records`` holds (run_id, records) with records null when uncountable.
    """
    return (
        payload_records.filter(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count("*").alias("payloads"),
            F.bool_and(F.col("records").isNotNull()).alias("countable"),
            F.sum("records").alias("records"),
        )
    )


def close_runs(state: DataFrame, payload_records: DataFrame, now: datetime) -> DataFrame:
    """Close running runs whose landed payloads are all countable.

    Returns (run_id, status, finished_at, records_fetched, error_message) for
    the runs to close; every other run is left untouched.
    """
    counts = payload_counts(payload_records).filter("countable")
    running = state.filter(F.col("status") == "running").select("run_id")
    return running.join(counts, "run_id").select(
        "run_id",
        F.lit("success").alias("status"),
        ts_literal(now).alias("finished_at"),
        F.col("records").cast("int").alias("records_fetched"),
        F.lit(None).cast("string").alias("error_message"),
    )


def empty_events(spark) -> DataFrame:
    return spark.createDataFrame([], RUN_EVENTS)
