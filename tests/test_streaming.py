"""Streaming jobs equal their batch counterparts in any split into micro-batches and across restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkhouse.plans import ingestion as I
from rinkhouse.plans import payloads as P
from rinkhouse.plans.warehouse import WarehouseBuild
from rinkhouse.streaming import common as C
from rinkhouse.streaming import jobs as S
from rinkhouse.streaming import scores as SC
from rinkhouse.tables import INPUTS


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_feed(spark, sf001, tmp_path_factory):
    """The feed tables rewritten as several files each, in file order, so streams see many batches."""
    root = tmp_path_factory.mktemp("split")
    for name in INPUTS:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        df.repartition(4).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_latest_payload_stream(spark, split_feed, tmp_path):
    got = S.stream_latest_payload_per_endpoint(spark, split_feed, S.StreamPaths(str(tmp_path / "l")), max_files=1)
    want = P.latest_payload_per_endpoint_job(spark, split_feed).select("endpoint", "id", "fetched_at", "payload")
    assert same(got, want)


def test_box_scores_stream(spark, split_feed, tmp_path):
    got = S.stream_box_scores(spark, split_feed, S.StreamPaths(str(tmp_path / "b")), max_files=1)
    lines = spark.read.parquet(f"{split_feed}/stat_lines.parquet").distinct()
    want = lines.groupBy("game_id", "team_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in S.BOX_SUMS],
        F.bool_and("penalty_kill_success").alias("penalty_kill_success"),
    )
    assert same(got, want)


def test_standings_stream(spark, split_feed, tmp_path):
    wb = WarehouseBuild(spark, split_feed)
    got = S.stream_standings_snapshot(spark, split_feed, wb.teams(), S.StreamPaths(str(tmp_path / "s")), max_files=1)
    assert same(got, wb.standings_snapshot().drop("id"))


def test_failure_rate_stream(spark, split_feed, tmp_path):
    got = S.stream_fetch_failure_rate(spark, split_feed, S.StreamPaths(str(tmp_path / "f")), max_files=1)
    outcomes = I.daily_ingestion_job(spark, split_feed)
    resp = spark.read.parquet(f"{split_feed}/api_responses.parquet").dropDuplicates(["request_id", "attempt"])
    joined = resp.filter("fetched_at IS NOT NULL").join(outcomes, ["request_id", "attempt"])
    failed = F.col("failure").isin("http_error", "malformed")
    want = joined.groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count("*").alias("responses"), F.count_if(failed).alias("failed")
    ).withColumn("failure_rate", F.col("failed") / F.col("responses"))
    assert same(got, want)


def test_incremental_equals_daily_and_restarts(spark, split_feed, tmp_path):
    cols = ["request_id", "attempt", "status", "failure", "records_fetched", "landed"]
    wh = I.Warehouse(str(tmp_path / "wh"))
    checkpoint = str(tmp_path / "cp")
    first = S.incremental_ingestion(spark, split_feed, wh, checkpoint, max_files=2)
    assert spark.read.parquet(wh.outcomes).select("batch").distinct().count() > 1
    again = S.incremental_ingestion(spark, split_feed, wh, checkpoint, max_files=2)
    daily = I.daily_ingestion_job(spark, split_feed)
    assert same(first.select(*cols), daily.select(*cols))
    assert same(again.select(*cols), first.select(*cols))
    landed = I.landed_payloads(spark, wh)
    assert landed.count() == landed.select("id").distinct().count() == daily.filter("landed").count()
    per_batch = spark.read.parquet(wh.raw_payloads).groupBy("batch").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    spans = sorted((r.batch, r.lo, r.hi) for r in per_batch.collect())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))
    assert os.path.isdir(checkpoint)


def test_incremental_resumes_after_stop(spark, split_feed, tmp_path):
    """Input arriving in two steps, with the job stopped in between, lands like one uninterrupted run."""
    src = os.path.join(split_feed, "api_responses.parquet")
    parts = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    inbox = tmp_path / "inbox" / "api_responses.parquet"
    inbox.mkdir(parents=True)
    wh = I.Warehouse(str(tmp_path / "wh"))
    checkpoint = str(tmp_path / "cp")
    for f in parts[:2]:
        shutil.copy(os.path.join(src, f), inbox / f)
    S.incremental_ingestion(spark, str(tmp_path / "inbox"), wh, checkpoint)
    for f in parts[2:]:
        shutil.copy(os.path.join(src, f), inbox / f)
    resumed = S.incremental_ingestion(spark, str(tmp_path / "inbox"), wh, checkpoint)
    cols = ["request_id", "attempt", "status", "failure", "records_fetched", "landed"]
    daily = I.daily_ingestion_job(spark, split_feed)
    assert same(resumed.select(*cols), daily.select(*cols))
    state = I.ingestion_runs(spark, wh)
    assert state.count() == daily.count() and state.filter("status = 'running'").count() == 0


def test_score_changes_do_not_depend_on_the_split(spark, split_feed, tmp_path):
    """The same rows from one batch, from one file at a time, and from two runs of a job that stopped."""
    whole = SC.stream_score_changes(spark, split_feed, S.StreamPaths(str(tmp_path / "whole")))
    assert same(SC.stream_score_changes(spark, split_feed, S.StreamPaths(str(tmp_path / "files")), max_files=1), whole)
    source, inbox = os.path.join(split_feed, "game_records.parquet"), tmp_path / "inbox" / "game_records.parquet"
    inbox.mkdir(parents=True)
    parts = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    for arrived in (parts[2:], parts[:2]):
        for f in arrived:
            shutil.copy(os.path.join(source, f), inbox / f)
        stopped = SC.stream_score_changes(spark, str(tmp_path / "inbox"), S.StreamPaths(str(tmp_path / "stopped")))
    assert same(stopped, whole)


def test_late_and_repeated_records_correct_later_changes(spark, tmp_path):
    """Records made up for the test, one file and batch each."""
    steps = [
        [(1, 7, 0, 0, "Live "), (5, 7, 2, 0, "live"), (6, 7, 2, 1, "final"), (9, None, 1, 1, "live")],
        [(3, 7, 2, 0, "live"), (5, 7, 2, 0, "live")],  # the change moves from 5 to 3
        [(6, 7, None, 1, "final"), (2, 8, 1, None, None)],  # a smaller record with the same id
    ]
    paths = S.StreamPaths(str(tmp_path / "out"))
    for k, rows in enumerate(steps):
        frame = spark.createDataFrame(
            [(p, g, None, None, 1, 2, h, a, s, None) for p, g, h, a, s in rows], INPUTS["game_records"]
        )
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/game_records.parquet")
        got = {tuple(r) for r in SC.stream_score_changes(spark, f"{tmp_path}/in", paths).collect()}
        want = [
            {(7, 1, "live", 0, 0, 0, 0), (7, 5, "live", 2, 0, 2, 0), (7, 6, "final", 2, 1, 0, 1)},
            {(7, 1, "live", 0, 0, 0, 0), (7, 3, "live", 2, 0, 2, 0), (7, 6, "final", 2, 1, 0, 1)},
            {(7, 1, "live", 0, 0, 0, 0), (7, 3, "live", 2, 0, 2, 0), (7, 6, "final", None, 1, -2, 1), (8, 2, None, 1, None, 1, 0)},
        ]
        assert got == want[k]


def test_merged_epochs_give_one_row_a_key_and_an_interrupted_merge_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "out")
    sink = C.upsert_sink(path, ["k"], merge_every=3)

    def epoch(n):
        sink(spark.createDataFrame([(None if k == 0 else k, n if k % (n + 1) == 0 else None) for k in range(n + 2)], "k long, v long"), n)

    def read():
        return {(r.k, r.v) for r in C.latest_rows(spark, path, ["k"], ["k", "v"], T.StructType.fromDDL("k long, v long")).collect()}

    def stops(*_):
        raise RuntimeError("stopped")

    for n in range(5):
        epoch(n)
    want = {(None, 4), (5, 4), *((k, None) for k in range(1, 5))}
    schema = T.StructType.fromDDL("k long, v long")
    assert read() == want
    monkeypatch.setattr(C, "append_batch", stops)
    with pytest.raises(RuntimeError):
        epoch(5)
    monkeypatch.undo()
    after = read()
    epoch(5)
    assert read() == after == {(None, 5), (6, 5), *((k, None) for k in range(1, 6))}
    assert C.stored_epochs(spark, path, schema).count() == 7


def test_batch_clock_after_a_stop_while_it_was_written(spark, tmp_path):
    (tmp_path / "_clock" / "7").mkdir(parents=True)
    first = S._batch_clock(spark, str(tmp_path), "7")
    assert S._batch_clock(spark, str(tmp_path), "7") == first
