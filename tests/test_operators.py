"""Operators checked on small made-up inputs, including odd rows, against brute-force Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pyspark.sql import functions as F

from rinkhouse.operators.contract import apply_defaults, duplicate_keys, latest_per_key, missing_references
from rinkhouse.operators.ids import assign_ids, assign_serials
from rinkhouse.operators.sequence import with_previous
from rinkhouse.tables import PLAYER_GAME_STATS


def test_ids_do_not_depend_on_partitioning(spark):
    base = datetime(2024, 1, 1)
    rows = [(i, base + timedelta(minutes=(i * 7919) % 500)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    one = assign_ids(df.coalesce(1), ["ts", "id"], "n", ranges=8)
    many = assign_ids(df.repartition(16), ["ts", "id"], "n", ranges=8)
    want = {r[0]: k + 1 for k, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.id: r.n for r in one.collect()} == want
    assert {r.id: r.n for r in many.collect()} == want
    later = assign_ids(df, ["ts", "id"], "n", start=3001, ranges=8)
    assert min(r.n for r in later.collect()) == 3001


def test_serials_count_only_flagged_rows(spark):
    rows = [(i, i % 3 == 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, keep boolean")
    out = assign_serials(df, ["k"], [("all", 1, None), ("kept", 10, F.col("keep"))], ranges=7).collect()
    got = {r.k: (r.all, r.kept) for r in out}
    kept = iter(range(10, 10 + 334))
    for k, keep in rows:
        assert got[k] == (k + 1, next(kept) if keep else None)


def test_previous_row_spans_buckets(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.6 else f"e{rnd.randint(0, 20)}", i, rnd.randint(0, 3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, v int")
    got = {r.id: (r.previous_id, r.previous_v) for r in with_previous(df, "g", "id", ["v"], ranges=20).collect()}
    last = {}
    for g, i, v in sorted(rows, key=lambda r: (r[0], r[1])):
        p = last.get(g)
        assert got[i] == ((p[0], p[1]) if p else (None, None))
        last[g] = (i, v)


def test_defaults_fill_only_omitted_columns(spark):
    # goals is given (one null), the other counts are omitted.
    df = spark.createDataFrame([(1, 10, 7, 3), (2, 10, 8, None)], "id long, game_id long, player_id long, goals long")
    out = {r.id: r for r in apply_defaults(df, PLAYER_GAME_STATS).collect()}
    assert out[1].goals == 3 and out[2].goals is None
    assert out[2].assists == 0 and out[2].time_on_ice_seconds == 0 and out[2].team_id is None


def test_keys_and_references(spark):
    df = spark.createDataFrame([(1, 7), (1, 7), (1, None), (1, None), (2, 5)], "a long, b long")
    stored = spark.createDataFrame([(2, 5)], "a long, b long")
    clashes = {(r.a, r.b): r.reason for r in duplicate_keys(df, ["a", "b"], existing=stored).collect()}
    assert clashes == {(1, 7): "duplicate key in batch", (2, 5): "key already stored"}
    teams = spark.createDataFrame([(1,), (2,)], "team_id long")
    games = spark.createDataFrame([(10, 1, None), (11, 1, 9)], "game_id long, home_team_id long, away_team_id long")
    broken = missing_references(games, {"home_team_id": (teams, "team_id"), "away_team_id": (teams, "team_id")}).collect()
    assert [(r.game_id, r.column_name) for r in broken] == [(11, "away_team_id")]


def test_latest_record_wins_whole(spark):
    recs = spark.createDataFrame(
        [(1, 5, "scheduled", None), (3, 5, "final", 4), (2, 5, "live", 2), (3, 5, "final", 4), (1, 6, "scheduled", None)],
        "payload_id long, game_id long, status string, home_score int",
    )
    got = {r.game_id: (r.payload_id, r.status, r.home_score) for r in latest_per_key(recs, ["game_id"]).collect()}
    assert got == {5: (3, "final", 4), 6: (1, "scheduled", None)}


def test_refresh_is_repeatable(spark, sf0001):
    from rinkhouse.plans.warehouse import REFRESH_ORDER, WarehouseBuild, refresh_warehouse_job

    first = {r.table_name: (r.accepted, r.refused) for r in refresh_warehouse_job(spark, sf0001).collect()}
    assert list(first) == REFRESH_ORDER
    a, b = WarehouseBuild(spark, sf0001), WarehouseBuild(spark, sf0001)
    for name in REFRESH_ORDER:
        x, y = getattr(a, name)(), getattr(b, name)()
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name
        assert x.count() == first[name][0]
