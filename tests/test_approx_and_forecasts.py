"""Approximate queries stay within their stated error; forecasts are consistent with their inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

from rinkhouse.plans import forecasts as FC
from rinkhouse.plans import payloads as P
from rinkhouse.plans import players as PL
from rinkhouse.plans import responses as RS
from rinkhouse.plans.reference_sql import APPROX_DISTINCT_PAYLOADS_EXACT, GAMES_CTE, TEAMS_CTE, _with
from rinkhouse.plans.warehouse import WarehouseBuild
from tests.conftest import duck


def test_approx_distinct_players(spark, sf001):
    got = {r.season: (r.distinct_players, r.lines) for r in PL.approx_distinct_players_job(spark, sf001).collect()}
    sql = _with(TEAMS_CTE, GAMES_CTE) + """
    SELECT g.season, count(DISTINCT l.player_id), count(*) FROM stat_lines l JOIN games g USING (game_id)
    WHERE g.season IS NOT NULL GROUP BY 1"""
    want = {s: (d, n) for s, d, n in duck(sf001).execute(sql).fetchall()}
    assert set(got) == set(want)
    for s, (d, n) in want.items():
        assert got[s][1] == n
        assert abs(got[s][0] - d) <= 0.05 * d


def test_approx_distinct_payloads(spark, sf001):
    got = {r.family: (r.payloads, r.distinct_payloads) for r in P.approx_distinct_payloads_job(spark, sf001).collect()}
    want = {f: (n, d) for f, n, d in duck(sf001).execute(APPROX_DISTINCT_PAYLOADS_EXACT).fetchall()}
    assert set(got) == set(want)
    for f, (n, d) in want.items():
        assert got[f][0] == n and abs(got[f][1] - d) <= 0.05 * d


def test_approx_ice_time_quantiles(spark, sf001):
    wb = WarehouseBuild(spark, sf001)
    stats, players = wb.player_game_stats(), wb.players()
    values = {}
    for r in stats.join(players.select("player_id", "position"), "player_id").collect():
        if r.time_on_ice_seconds is not None:
            values.setdefault(r.position, []).append(r.time_on_ice_seconds)
    got = {r.position: r for r in PL.approx_ice_time_quantiles(stats, players).collect()}
    assert set(got) == set(values)
    for pos, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[pos].n == n
        for q, v in ((0.5, got[pos].p50), (0.9, got[pos].p90)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and any(abs(rk - q * n) <= max(0.01 * n, 1) for rk in ranks)


def test_approx_top_endpoints(spark, sf001, k=20):
    rows = spark.read.parquet(f"{sf001}/api_responses.parquet").groupBy("endpoint").count().collect()
    true = {r.endpoint: r["count"] for r in rows}
    n = sum(true.values())
    got = {r.endpoint: r.estimated_rows for r in RS.approx_top_endpoints_job(spark, sf001, k).collect()}
    assert len(got) <= k
    assert {e for e, c in true.items() if c > n / k} <= set(got)
    assert all(abs(got[e] - true[e]) <= n / k for e in got)


def test_game_outcome_probabilities(spark, sf001):
    wb = WarehouseBuild(spark, sf001)
    games = wb.games()
    out = FC.game_outcome_model(games).collect()
    scheduled = [g for g in games.collect() if (g.status or "").strip().lower() == "scheduled"]
    assert Counter(r.game_id for r in out) == Counter(g.game_id for g in scheduled)
    whole = {
        g.game_id for g in scheduled
        if g.game_date and g.season and g.away_team_id is not None and g.home_team_id not in (None, g.away_team_id)
    }
    told = [r for r in out if r.home_win_probability is not None]
    assert {r.game_id for r in told} == whole and all(0.0 <= r.home_win_probability <= 1.0 for r in told)
    assert all(0.0 <= r.home_win_rate <= 1.0 and 0 <= r.home_games <= FC.FORM_GAMES for r in told)


def test_team_form_equals_a_replay(spark):
    """Results of four teams over two seasons, made up for the test."""
    rng, rows = random.Random(3), []
    for i in range(200):
        home, away = rng.sample(range(4), 2)
        day = date(2020, 1, 1) + timedelta(days=rng.randrange(90))
        status = rng.choice(["Final", "Final", "Final", "Scheduled"])
        rows.append((i, rng.choice(["19", "20"]), rng.choice([day, day, day, None]), home, away, rng.randrange(6), rng.randrange(6), status))
    games = spark.createDataFrame(
        rows, "game_id int, season string, game_date date, home_team_id int, away_team_id int, home_score int, away_score int, status string"
    )
    final = {r.game_id for r in FC.final_games(games).collect()}
    rows = sorted((g for g in games.collect() if g.game_date and g.season), key=lambda g: (g.game_date, g.game_id))
    past, want = defaultdict(list), {}
    for g in rows:
        for team, sign in {g.home_team_id: 1, g.away_team_id: -1}.items():
            last = past[team, g.season][-FC.FORM_GAMES :]
            want[team, g.game_id] = (len(last), sum(d > 0 for d in last) / len(last) if last else 0.5)
            if g.game_id in final:
                past[team, g.season].append(sign * (g.home_score - g.away_score))
    got = FC.team_form_before(games).collect()
    assert len(got) > 100
    for r in got:
        n, rate = want[r.team_id, r.game_id]
        assert r.form_games == n and abs(r.win_rate - rate) < 1e-9


def test_game_outcomes_without_results(spark, sf001):
    games = WarehouseBuild(spark, sf001).games()
    assert FC.game_outcome_model(games.limit(0)).count() == 0
    ahead = games.filter("lower(trim(status)) = 'scheduled'")
    out = FC.game_outcome_model(ahead).collect()
    assert len(out) == ahead.count() and {r.home_win_probability for r in out} <= {None}


def test_points_forecast_is_rate_times_games_left(spark, sf001):
    wb = WarehouseBuild(spark, sf001)
    out = FC.player_points_forecast(wb.player_game_stats(), wb.games()).collect()
    left = Counter()
    for g in wb.games().collect():
        if (g.status or "").strip().lower() == "scheduled":
            for t in {g.home_team_id, g.away_team_id} - {None}:
                left[(g.season, t)] += 1
    for r in out:
        assert r.remaining_games == left[(r.season, r.team_id)]
        assert abs(r.forecast_remaining_points - r.points_per_game * r.remaining_games) < 1e-9
        assert r.points_per_game >= 0
