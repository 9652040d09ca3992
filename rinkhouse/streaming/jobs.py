"""Structured Streaming jobs that keep ledger, payload, box-score and standings state current.

Each job reads its input table as a file stream, keeps per-key state in the
streaming state store (so out-of-order and repeated input is folded exactly
as the batch jobs fold it), writes changed rows per micro-batch with
``foreachBatch``, and records progress in a checkpoint so that a stopped
job resumes where it left off.  ``trigger(availableNow=True)`` processes
whatever input exists and stops, which also serves scheduled runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkhouse.operators import ledger as L
from rinkhouse.operators.payloads import standings_records, with_doc
from rinkhouse.operators.responses import http_ok
from rinkhouse.functions.json import with_strict_parse
from rinkhouse.plans import ingestion as I
from rinkhouse.plans.warehouse import WarehouseBuild, team_keys
from rinkhouse.session import configure, new_location
from rinkhouse.sources.storage import exists, read_batches
from rinkhouse.streaming.common import StreamPaths, latest_rows, run_to_completion, start, stream_table, upsert_sink
from rinkhouse.tables import API_RESPONSES, RAW_PAYLOADS, RUN_EVENTS, STAT_LINES


# Run ledger -----------------------------------------------------------------------

_FOLDED = ["run_id", "o", "c"]


def stream_run_ledger(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Current state of every run while ledger events stream in (close may precede open)."""
    events = stream_table(spark, source, "run_events", RUN_EVENTS, max_files)
    folded = L.fold_events(events)
    run_to_completion(start(folded, paths, upsert_sink(paths.output, ["run_id"])))
    return L.finish_state(latest_rows(spark, paths.output, ["run_id"], _FOLDED, folded.schema))


def stream_run_ledger_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_run_ledger(spark, source_dir, StreamPaths(new_location(spark, "stream_run_ledger")))


# Latest payload per endpoint ------------------------------------------------------


def stream_latest_payload_per_endpoint(
    spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Each endpoint's highest-id payload; a lower id arriving later never replaces it."""
    raw = stream_table(spark, source, "raw_payloads", RAW_PAYLOADS, max_files)
    best = raw.groupBy("endpoint").agg(F.max(F.struct("id", "fetched_at", "payload")).alias("b"))
    flat = best.select("endpoint", "b.id", "b.fetched_at", "b.payload")
    run_to_completion(start(flat, paths, upsert_sink(paths.output, ["endpoint"])))
    return latest_rows(spark, paths.output, ["endpoint"], ["endpoint", "id", "fetched_at", "payload"], flat.schema).select(
        "endpoint", "id", "fetched_at", "payload"
    )


def stream_latest_payload_per_endpoint_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_latest_payload_per_endpoint(
        spark, source_dir, StreamPaths(new_location(spark, "stream_latest_payload_per_endpoint"))
    )


# Box scores ---------------------------------------------------------------------------


def line_hash():
    """A content hash of a whole stat line, so that copies arriving in any batch match."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in STAT_LINES.names]), {"ignoreNullFields": "false"}), 256)


BOX_SUMS = ("goals", "shots", "hits", "power_play_goals")


def stream_box_scores(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Team box scores per game, with exact copies of a line counted once across batches."""
    lines = stream_table(spark, source, "stat_lines", STAT_LINES, max_files)
    unique = lines.withColumn("_line", line_hash()).dropDuplicates(["_line"])
    box = unique.groupBy("game_id", "team_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in BOX_SUMS],
        F.bool_and("penalty_kill_success").alias("penalty_kill_success"),
    )
    run_to_completion(start(box, paths, upsert_sink(paths.output, ["game_id", "team_id"])))
    cols = ["game_id", "team_id", *BOX_SUMS, "penalty_kill_success"]
    return latest_rows(spark, paths.output, ["game_id", "team_id"], cols, box.schema).select(*cols)


def stream_box_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_box_scores(spark, source_dir, StreamPaths(new_location(spark, "stream_box_scores")))


# Standings history ----------------------------------------------------------------

_SNAP_KEY = ["season", "team_id", "snapshot_date"]
_COUNTS = ["wins", "losses", "ot_losses", "points"]


def stream_standings_snapshot(
    spark: SparkSession, source: str, teams: DataFrame, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Dated standings kept current as payloads stream in; the highest payload id wins."""
    configure(spark)
    raw = stream_table(spark, source, "raw_payloads", RAW_PAYLOADS, max_files)
    records = standings_records(with_doc(raw))
    best = records.groupBy(*_SNAP_KEY).agg(F.max(F.struct("id", "position", *_COUNTS, "bad_value")).alias("b"))
    flat = best.select(*_SNAP_KEY, *[F.col(f"b.{c}").alias(c) for c in ["id", "position", *_COUNTS, "bad_value"]])
    keys = team_keys(teams).select(F.col("team_id").alias("_tid")).distinct().withColumn("_known", F.lit(True))

    def checked(batch: DataFrame) -> DataFrame:
        joined = batch.join(keys, batch["team_id"] == keys["_tid"], "left")
        refused = F.col("bad_value") | (F.col("team_id").isNotNull() & F.col("_known").isNull())
        return joined.select(*_SNAP_KEY, *_COUNTS, refused.alias("refused"))

    run_to_completion(start(flat, paths, upsert_sink(paths.output, _SNAP_KEY, checked)))
    written = T.StructType(
        [flat.schema[c] for c in [*_SNAP_KEY, *_COUNTS]] + [T.StructField("refused", T.BooleanType())]
    )
    latest = latest_rows(spark, paths.output, _SNAP_KEY, [*_SNAP_KEY, *_COUNTS, "refused"], written)
    return latest.filter(~F.col("refused")).select(*_SNAP_KEY, *_COUNTS)


def stream_standings_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    teams = WarehouseBuild(spark, source_dir).teams()
    return stream_standings_snapshot(
        spark, source_dir, teams, StreamPaths(new_location(spark, "stream_standings_snapshot"))
    )


# Hourly failure rate ---------------------------------------------------------------


def stream_fetch_failure_rate(
    spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None
) -> DataFrame:
    """Hourly share of failed responses (HTTP error or malformed body), late rows included.

    No watermark is set: a late response still updates its hour.  Copies are
    dropped by (request_id, attempt) across batches.
    """
    configure(spark)
    responses = stream_table(spark, source, "api_responses", API_RESPONSES, max_files)
    dated = responses.filter(F.col("fetched_at").isNotNull())
    ok = http_ok(F.col("http_status"))
    parsed = with_strict_parse(dated.withColumn("_ok_body", F.when(ok, F.col("body"))), "_ok_body")
    outcomes = parsed.select("request_id", "attempt", "fetched_at", (~ok | ~F.col("well_formed")).alias("failed"))
    failed = F.col("failed")
    hourly = outcomes.dropDuplicates(["request_id", "attempt"]).groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count("*").alias("responses"), F.count_if(failed).alias("failed")
    )
    flat = hourly.select(
        F.col("w.start").alias("window_start"),
        "responses",
        "failed",
        (F.col("failed") / F.col("responses")).alias("failure_rate"),
    )
    run_to_completion(start(flat, paths, upsert_sink(paths.output, ["window_start"])))
    cols = ["window_start", "responses", "failed", "failure_rate"]
    return latest_rows(spark, paths.output, ["window_start"], cols, flat.schema).select(*cols)


def stream_fetch_failure_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_fetch_failure_rate(spark, source_dir, StreamPaths(new_location(spark, "stream_fetch_failure_rate")))


# Incremental ingestion ------------------------------------------------------------

_BATCH_CLOCK = T.StructType([T.StructField("now", T.TimestampNTZType())])


def _batch_clock(spark: SparkSession, root: str, batch_id: str) -> datetime:
    """The batch's processing time, recorded on its first attempt and reused on replay."""
    path = f"{root}/_clock/{batch_id}"
    if exists(spark, f"{path}/_SUCCESS"):
        return spark.read.schema(_BATCH_CLOCK).parquet(path).collect()[0]["now"]
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(now,)], _BATCH_CLOCK).write.mode("overwrite").parquet(path)
    return spark.read.schema(_BATCH_CLOCK).parquet(path).collect()[0]["now"]


def incremental_ingestion(
    spark: SparkSession, source: str, warehouse: I.Warehouse, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Land whatever responses are new since the last run, one daily-ingestion batch per micro-batch.

    Copies of a response are dropped across batches by the stream's state.
    Each micro-batch writes under its own epoch, so a replayed batch replaces
    its own output; ids continue after every earlier batch.
    """
    configure(spark)
    responses = stream_table(spark, source, "api_responses", API_RESPONSES, max_files)
    fresh = responses.dropDuplicates(["request_id", "attempt"])

    def load(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"{int(epoch_id):012d}"
        now = _batch_clock(spark, warehouse.root, batch_id)
        batch.persist()  # read twice, and the copies dropped so far are looked up each time
        I.daily_ingestion(batch, warehouse, now=now, batch_id=batch_id)
        batch.unpersist()

    query = (
        fresh.writeStream.outputMode("append")
        .foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return read_batches(spark, warehouse.outcomes, I.OUTCOME_SCHEMA).select(*I.OUTCOME_COLUMNS)


def incremental_ingestion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_location(spark, "incremental_ingestion")
    return incremental_ingestion(spark, source_dir, I.Warehouse(f"{root}/warehouse"), f"{root}/checkpoint")
