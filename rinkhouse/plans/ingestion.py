"""Daily ingestion: fetched responses become run-ledger events and landed payloads.

The job runs in four steps:

1. Check.  Every response is checked where it is read (HTTP status, strict JSON, record
   count).  Only the outcomes move, to collapse copies to one row per (request_id, attempt).
2. Identify.  Run ids and payload ids are assigned in one sorted pass over
   (fetched_at or now, request_id, attempt), starting after the highest ids
   stored by earlier batches.
3. Write open events, then the payloads, then the close and fail events last.  Documents
   are joined to their ids, which is their only shuffle, and written once, partitioned by
   fetch month; each file is sorted by id, so row-group statistics prune id ranges.
4. Report one row per response.

Every table is written under the batch's own partition with dynamic
overwrite, so replaying a batch replaces what it wrote and adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkhouse.clock import AS_OF
from rinkhouse.functions.json import inexact_text, parse_stored
from rinkhouse.functions.time import ts_literal
from rinkhouse.operators import ledger as L
from rinkhouse.operators.ids import assign_serials
from rinkhouse.operators.payloads import latest_payload
from rinkhouse.operators.responses import distinct_responses, error_text, outcomes
from rinkhouse.session import configure, materialize, new_location
from rinkhouse.sources.files import FeedTables
from rinkhouse.sources.storage import append_batch, read_batch, read_batches
from rinkhouse.tables import RUN_EVENTS

ORDER = ["order_at", "request_id", "attempt"]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.VariantType()),
        # The document's text, where the variant may not hold its every value exactly.
        T.StructField("exact_payload", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetch_month", T.StringType()),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("failure", T.StringType()),
        T.StructField("records_fetched", T.IntegerType()),
        T.StructField("landed", T.BooleanType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)

OUTCOME_COLUMNS = [
    "request_id",
    "attempt",
    "endpoint",
    "run_id",
    "status",
    "failure",
    "records_fetched",
    "landed",
    "payload_id",
]


class Warehouse:
    """Locations of the ledger, payload and outcome tables under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def run_events(self) -> str:
        return f"{self.root}/run_events"

    @property
    def raw_payloads(self) -> str:
        return f"{self.root}/raw_api_payloads"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/ingestion_outcomes"


def identify(checked: DataFrame, run_start: int, payload_start: int) -> DataFrame:
    """Run ids for every response and payload ids for the landed ones, in one order."""
    return assign_serials(
        checked,
        ORDER,
        [("run_id", run_start, None), ("payload_id", payload_start, F.col("well_formed"))],
    )


def report_of(identified: DataFrame) -> DataFrame:
    """One row per response: its run, status, failure, count and payload id."""
    failed = F.col("failure").isNotNull()
    return identified.select(
        "request_id",
        "attempt",
        "endpoint",
        "run_id",
        F.when(failed, "failed").otherwise("success").alias("status"),
        "failure",
        F.when(failed, F.lit(0)).otherwise(F.col("records")).cast("int").alias("records_fetched"),
        F.coalesce(F.col("well_formed"), F.lit(False)).alias("landed"),
        "payload_id",
        error_text(F.col("failure"), F.col("http_status"), F.col("error")).alias("error_message"),
    )


def landed(responses: DataFrame, report: DataFrame, now: datetime) -> DataFrame:
    """The documents of the responses that land, with their ids; copies share an id and land once."""
    ids = report.filter("landed").select("request_id", "attempt", "run_id", "payload_id")
    found = distinct_responses(responses.join(ids, ["request_id", "attempt"]))
    at = F.coalesce("fetched_at", ts_literal(now))
    return found.select(
        F.col("payload_id").alias("id"),
        "run_id",
        "endpoint",
        at.alias("fetched_at"),
        parse_stored(F.col("body")).alias("payload"),
        inexact_text(F.col("body")).alias("exact_payload"),
        "request_id",
        "attempt",
        F.date_format(at, "yyyy-MM").alias("fetch_month"),
    )


def _max_id(df: DataFrame, col: str) -> int:
    top = df.agg(F.max(col).alias("m")).collect()[0]["m"]
    return 0 if top is None else int(top)


def daily_ingestion(
    responses: DataFrame,
    warehouse: Warehouse,
    batch_id: str,
    now: datetime = AS_OF,
    dag_id: str = L.DAG_ID,
    source: str = L.SOURCE,
    start: int = 1,
) -> DataFrame:
    """Land one batch of responses, read twice; returns the per-response outcome table.

    The first payload gets the id ``start`` unless earlier batches have landed some.

    A batch that ran before keeps its first ids, so running it again changes nothing
    even if later batches have landed since.
    """
    spark = responses.sparkSession
    configure(spark)
    earlier_events = read_batches(spark, warehouse.run_events, RUN_EVENTS, exclude_batch=batch_id)
    earlier_payloads = read_batches(spark, warehouse.raw_payloads, LANDED_SCHEMA, exclude_batch=batch_id)
    before = read_batch(spark, warehouse.outcomes, OUTCOME_SCHEMA, batch_id).agg(F.min("run_id"), F.min("payload_id")).first()
    run_start = before[0] or _max_id(earlier_events, "run_id") + 1
    payload_start = before[1] or max(_max_id(earlier_payloads, "id") + 1, start)

    # Stored, because ordering reads its input twice: once to find the ranges, once to deal the rows.
    checked = materialize(outcomes(responses)).withColumn("order_at", F.coalesce("fetched_at", ts_literal(now)))
    report = report_of(identify(checked, run_start, payload_start))
    append_batch(report, warehouse.outcomes, batch_id)
    report = read_batch(spark, warehouse.outcomes, OUTCOME_SCHEMA, batch_id)

    opened = report.select(
        "run_id", F.lit(dag_id).alias("dag_id"), F.lit(source).alias("source"), "endpoint"
    )
    append_batch(L.open_events(opened, now), warehouse.run_events, batch_id, partition_by=["event"])

    documents = landed(responses, report, now)
    append_batch(documents, warehouse.raw_payloads, batch_id, partition_by=["fetch_month"], sort_within=["id"])

    closing = report.select(
        "run_id",
        ts_literal(now).alias("finished_at"),
        "records_fetched",
        "error_message",
        "status",
    )
    events = L.close_events(closing.filter(F.col("status") == "success")).unionByName(
        L.fail_events(closing.filter(F.col("status") == "failed"))
    )
    append_batch(events, warehouse.run_events, batch_id, partition_by=["event"])
    return report.select(*OUTCOME_COLUMNS)


def payload_text() -> Column:
    """A landed payload as JSON text with its exact values."""
    return F.coalesce("exact_payload", F.to_json("payload"))


def landed_payloads(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The raw payload table as stored (payload as variant)."""
    return read_batches(spark, warehouse.raw_payloads, LANDED_SCHEMA)


def ingestion_runs(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Current state of every run in the warehouse ledger."""
    return L.ledger_state(read_batches(spark, warehouse.run_events, RUN_EVENTS))


# Jobs over a folder of feed tables -------------------------------------------------


def daily_ingestion_job(spark: SparkSession, source_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Ingest every response in ``source_dir`` into a fresh warehouse."""
    feed = FeedTables(spark, source_dir)
    wh = Warehouse(new_location(spark, "daily_ingestion"))
    return daily_ingestion(feed.api_responses, wh, "all", now=now)


def land_payloads_job(spark: SparkSession, source_dir: str, now: datetime = AS_OF, start: int = 1) -> DataFrame:
    """The raw payload table after landing every response, payload as JSON text; ids begin with ``start``."""
    feed = FeedTables(spark, source_dir)
    wh = Warehouse(new_location(spark, "land_payloads"))
    daily_ingestion(feed.api_responses, wh, "all", now=now, start=start)
    return landed_payloads(spark, wh).select(
        "id", "request_id", "attempt", "run_id", "endpoint", "fetched_at", payload_text().alias("payload")
    )


def ingest_then_latest_job(spark: SparkSession, source_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Land the responses, then read back the newest landed payload."""
    feed = FeedTables(spark, source_dir)
    wh = Warehouse(new_location(spark, "ingest_then_latest"))
    daily_ingestion(feed.api_responses, wh, "all", now=now)
    stored = landed_payloads(spark, wh)
    return latest_payload(stored, payload=payload_text())
