"""JSON-dependent queries checked against brute-force Python over the same files."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from rinkhouse.functions.json import with_strict_parse
from rinkhouse.plans import ingestion as I
from rinkhouse.plans import payloads as P
from rinkhouse.plans import responses as RS
from rinkhouse.plans import warehouse as W
from rinkhouse.session import configure, work_root
from rinkhouse.tables import STANDINGS_SNAPSHOT
from tests import brute


@pytest.fixture(scope="module")
def folder(sf001):
    return sf001


def test_strict_parse_edge_cases(spark):
    configure(spark)
    # Made-up bodies covering the malformed shapes a feed can return.
    bodies = {
        '{"a":1}': True,
        ' {"a":1}\n': True,
        "﻿{\"a\":1}": True,
        "null": True,
        '"text"': True,
        "[1,2]": True,
        '{"a":1} x': False,
        '{"a":1}]': False,
        '{"a":NaN}': False,
        '{"a":Infinity}': False,
        "": False,
        "   ": False,
        '{"a":1': False,
        "<html>error</html>": False,
        '[1,2] ,0]': False,
        '1,0] x': False,
        "﻿﻿{}": False,
        '{"a":01}': False,
    }
    df = spark.createDataFrame([(b,) for b in bodies] + [(None,)], "body string")
    got = {r["body"]: r["well_formed"] for r in with_strict_parse(df, "body").collect()}
    for body, ok in bodies.items():
        assert got[body] is ok, body
    assert got[None] is False
    dup = spark.createDataFrame([('{"a":1,"a":2}',)], "body string")
    doc = with_strict_parse(dup, "body").select(F.to_json("doc").alias("j")).collect()[0]["j"]
    assert json.loads(doc) == {"a": 2}


def test_parse_payloads_matches_python(spark, folder):
    got = {(r.request_id, r.attempt): (r.well_formed, r.payload) for r in RS.parse_payloads_job(spark, folder).collect()}
    want = {k: v for k, v in brute.classify(folder).items() if v[0] != "http_error"}
    assert set(got) == set(want)
    for key, (failure, _, doc) in want.items():
        ok, payload = got[key]
        assert ok is (failure != "malformed"), key
        if ok:
            assert json.loads(payload) == doc


def test_count_records_matches_python(spark, folder):
    got = {r.id: (r.records, r.countable) for r in P.count_records_job(spark, folder).collect()}
    raw = brute.read(folder, "raw_payloads")
    assert len(got) == len(raw)
    for r in raw.itertuples(index=False):
        assert got[r.id] == brute.count_of(json.loads(r.payload)), r.id


def test_land_payloads_and_latest(spark, folder):
    land = I.land_payloads_job(spark, folder).collect()
    want = brute.classify(folder)
    assert len(land) == sum(1 for v in want.values() if v[0] not in ("http_error", "malformed"))
    for r in land:
        assert json.loads(r.payload) == want[(r.request_id, r.attempt)][2]
    top = max(land, key=lambda r: r.id)
    latest = I.ingest_then_latest_job(spark, folder).collect()
    assert len(latest) == 1 and json.loads(latest[0].payload) == json.loads(top.payload)


def test_replay_changes_nothing(spark, folder, tmp_path):
    feed = spark.read.parquet(f"{folder}/api_responses.parquet")
    wh = I.Warehouse(str(tmp_path / "wh"))
    first = sorted(I.daily_ingestion(feed, wh, batch_id="b1").collect())
    payloads = I.landed_payloads(spark, wh).count()
    events = spark.read.parquet(wh.run_events).count()
    again = sorted(I.daily_ingestion(feed, wh, batch_id="b1").collect())
    assert first == again
    assert I.landed_payloads(spark, wh).count() == payloads
    assert spark.read.parquet(wh.run_events).count() == events
    state = I.ingestion_runs(spark, wh)
    assert state.count() == len(first)
    assert state.filter("status = 'running'").count() == 0


def test_second_batch_ids_are_higher(spark, folder, tmp_path):
    feed = spark.read.parquet(f"{folder}/api_responses.parquet")
    cut = "fetched_at < TIMESTAMP_NTZ'2024-06-01 00:00:00'"
    early, late = feed.filter(cut), feed.filter(f"NOT coalesce({cut}, false)")
    wh = I.Warehouse(str(tmp_path / "wh"))
    a = I.daily_ingestion(early, wh, batch_id="a").collect()
    b = I.daily_ingestion(late, wh, batch_id="b").collect()
    assert sorted(I.daily_ingestion(early, wh, batch_id="a").collect()) == sorted(a)  # its ids stay
    assert max(r.payload_id or 0 for r in a) < min(r.payload_id for r in b if r.payload_id)
    assert max(r.run_id for r in a) < min(r.run_id for r in b)


def test_apply_defaults_and_snapshot(spark, folder):
    rows = brute.standings_elements(folder)
    got = Counter(tuple(r) for r in P.apply_defaults_job(spark, folder).collect())
    want = Counter(
        (r["id"], r["position"], r["season"], r["team_id"], r["snapshot_date"], r["wins"], r["losses"], r["ot_losses"], r["points"])
        for r in rows
    )
    assert got == want
    wb = W.WarehouseBuild(spark, folder)
    team_ids = {r.team_id for r in wb.teams().collect()}
    snap = wb.standings_snapshot().collect()
    assert Counter(tuple(r)[1:] for r in snap) == Counter(brute.latest_standings(rows, team_ids))
    assert len({r.id for r in snap}) == len(snap)
    backfill = W.standings_backfill_job(spark, folder).collect()
    dated = brute.standings_elements(folder, dated_only=True)
    assert Counter(tuple(r) for r in backfill) == Counter(brute.latest_standings(dated, team_ids))


def test_serialize_round_trip(spark, folder):
    got = {r.id: r.json_text for r in P.serialize_payloads_job(spark, folder).collect()}
    raw = brute.read(folder, "raw_payloads")
    assert len(got) == len(raw)
    for r in raw.itertuples(index=False):
        assert json.loads(got[r.id]) == json.loads(r.payload)


def test_duplicates_and_change_points(spark, folder):
    raw = brute.read(folder, "raw_payloads").sort_values("id")
    raw["c"] = [brute.canonical(json.loads(p)) for p in raw.payload]
    groups = {}
    for r in raw.itertuples(index=False):
        groups.setdefault((r.endpoint, r.c), []).append(r)
    want = Counter(
        (e, g[0].id, g[-1].id, len(g), len(g[0].payload.encode("utf-8")))
        for (e, _), g in groups.items()
        if len(g) >= 2
    )
    assert Counter(tuple(r) for r in P.duplicate_payload_content_job(spark, folder).collect()) == want
    changes, prev = [], {}
    for r in raw.itertuples(index=False):
        p = prev.get(r.endpoint)
        if p is None or p.c != r.c:
            changes.append((r.id, r.endpoint, None if p is None else p.id, r.fetched_at.to_pydatetime()))
        prev[r.endpoint] = r
    assert Counter(tuple(r) for r in P.payload_change_points_job(spark, folder).collect()) == Counter(changes)


def test_payload_top_keys(spark, folder):
    raw = brute.read(folder, "raw_payloads")
    want = {}
    for r in raw.itertuples(index=False):
        doc = json.loads(r.payload)
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(doc), "number")
        keys = tuple(sorted(set(doc))) if isinstance(doc, dict) else None
        k = (r.endpoint.split("/")[1], kind, keys)
        n, lo, hi = want.get(k, (0, r.fetched_at, r.fetched_at))
        want[k] = (n + 1, min(lo, r.fetched_at), max(hi, r.fetched_at))
    got = {
        (r.family, r.root_type, tuple(r.top_keys) if r.top_keys is not None else None): (r.payloads, pd.Timestamp(r.first_fetched_at), pd.Timestamp(r.last_fetched_at))
        for r in P.payload_top_keys_job(spark, folder).collect()
    }
    assert got == want


def test_shred_roster_players(spark, folder):
    raw = brute.read(folder, "raw_payloads")
    want = []
    for r in raw.itertuples(index=False):
        doc = json.loads(r.payload)
        if not isinstance(doc, dict) or not isinstance(doc.get("roster"), list):
            continue
        team = doc.get("team") if isinstance(doc.get("team"), str) else None
        for i, e in enumerate(doc["roster"]):
            if isinstance(e, dict):
                name, position = (e.get(k) if isinstance(e.get(k), str) else None for k in ("name", "position"))
                want.append((r.id, i, team, brute.int_in(e.get("player_id"), 64), name, position, brute.int_in(e.get("sweater"))))
    got = [tuple(r) for r in P.shred_roster_players_job(spark, folder).collect()]
    assert Counter(got) == Counter(want)


def test_failures_and_error_rates(spark, folder):
    want = brute.classify(folder)
    fails = {(r.request_id, r.attempt): r for r in RS.fail_runs_job(spark, folder).collect()}
    assert set(fails) == {k for k, v in want.items() if v[0]}
    resp = brute.distinct_responses(folder).set_index(["request_id", "attempt"])
    for k, r in fails.items():
        assert r.failure == want[k][0] and r.status == "failed" and r.records_fetched == 0
        status = resp.loc[k, "http_status"]
        if r.failure == "http_error" and not pd.isna(status):
            assert str(int(status)) in r.error_message
    opened = RS.open_runs_job(spark, folder).collect()
    assert len(opened) == len(want) and len({r.run_id for r in opened}) == len(want)
    assert min(r.run_id for r in opened) == 1
    rates = {(r.fetch_date, r.family): r for r in RS.endpoint_error_rates_job(spark, folder).collect()}
    df = brute.distinct_responses(folder)
    for (d, fam), g in df.groupby([df.fetched_at.dt.date, df.endpoint.str.split("/").str[1]], dropna=False):
        d = None if pd.isna(d) else d
        r = rates[(d, fam)]
        fl = [want[(x.request_id, x.attempt)][0] for x in g.itertuples()]
        assert r.responses == len(fl)
        assert r.http_errors == fl.count("http_error") and r.malformed == fl.count("malformed")


def test_retry_report(spark, folder):
    want = brute.classify(folder)
    df = brute.distinct_responses(folder)
    got = {r.request_id: r for r in RS.fetch_retry_report_job(spark, folder).collect()}
    assert set(got) == set(df.request_id)
    for rid, g in df.groupby("request_id"):
        last = g.sort_values("attempt").iloc[-1]
        r = got[rid]
        assert r.attempts == len(g) and r.final_attempt == last.attempt
        failure = want[(rid, last.attempt)][0]
        assert r.final_outcome == {"http_error": "http_error", "malformed": "malformed"}.get(failure, "ok")


def test_backfilled_standings_are_part_of_the_history(spark, folder):
    """Every backfilled row is in the stored history, which has one row for each season, team and day."""
    build = W.WarehouseBuild(spark, folder)
    fetched = {tuple(r)[1:4] for r in build.standings_snapshot().collect()}
    backfilled = {tuple(r) for r in W.standings_backfill_job(spark, folder).collect()}
    newest = max(glob.glob(f"{work_root(spark)}/rinkhouse/warehouse/*/standings_snapshot"), key=os.path.getmtime)
    history = {tuple(r)[1:] for r in spark.read.schema(STANDINGS_SNAPSHOT.schema).parquet(newest).select(*STANDINGS_SNAPSHOT.names).collect()}
    assert backfilled <= history and len(history) == len(fetched | {r[:3] for r in backfilled})
