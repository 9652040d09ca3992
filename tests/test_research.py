"""Season odds against every possible outcome, the name index against a plain loop, and odd summaries, on rows made up for the test."""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
from collections import defaultdict
from datetime import datetime

import pytest

from rinkhouse.plans.odds import season_finish_odds, season_finish_odds_job
from rinkhouse.plans.players import player_name_index, player_name_index_job
from rinkhouse.plans.summaries import game_stats_from_payloads
from rinkhouse.sources.files import FeedTables
from rinkhouse.tables import GAMES, INPUTS, RAW_PAYLOADS
from tests.conftest import scale_dir


def exact_odds(games):
    """(wins, remaining, expected wins, chance to end first) by season and team, over all outcomes."""
    record, left = defaultdict(lambda: [0, 0]), defaultdict(list)
    for _, season, _, home, away, hs, as_, status, _ in games:
        if None in (home, away):
            continue
        if status == "final" and None not in (hs, as_):
            for team, own, other in ((home, hs, as_), (away, as_, hs)):
                record[season, team][0] += own > other
                record[season, team][1] += 1
        elif status != "final" and season is not None and home != away:
            left[season].append((home, away))
    out = {}
    for season, fixtures in left.items():
        teams = {t for s, t in record if s == season} | {t for f in fixtures for t in f}
        strength = {t: (record[season, t][0] + 1) / (record[season, t][1] + 2) for t in teams}
        expected, first = {t: float(record[season, t][0]) for t in teams}, dict.fromkeys(teams, 0.0)
        odds = []
        for home, away in fixtures:
            up, down = strength[home] * (1 - strength[away]), strength[away] * (1 - strength[home])
            odds.append(up / (up + down))
            expected[home] += odds[-1]
            expected[away] += 1 - odds[-1]
        for outcome in itertools.product((True, False), repeat=len(fixtures)):
            wins, chance = {t: record[season, t][0] for t in teams}, 1.0
            for (home, away), p, won in zip(fixtures, odds, outcome, strict=True):
                wins[home if won else away] += 1
                chance *= p if won else 1 - p
            best = [t for t in teams if wins[t] == max(wins.values())]
            for t in best:
                first[t] += chance / len(best)
        for t in teams:
            out[season, t] = (record[season, t][0], sum(t in f for f in fixtures), expected[t], first[t])
    return out


def test_odds_are_those_of_all_outcomes(spark):
    rows = [
        (1, 2020, None, 1, 2, 3, 1, "final", None),
        (2, 2020, None, 2, 3, 2, 2, "final", None),
        (3, 2020, None, 1, 3, 0, 4, "final", None),
        *[(10 + k, 2020, None, *pair, None, None, status, None) for k, (pair, status) in enumerate(
            zip([(1, 2), (1, 2), (3, 1), (2, 4), (4, 3), (3, 3), (None, 1), (2, 1)], ["live", None, "x", "scheduled"] * 2, strict=True))],
        (30, 2021, None, 1, 2, 1, 0, "final", None),
        (40, None, None, 1, 2, None, None, "live", None),
        (50, 2022, None, 5, 6, None, None, "live", None),
    ]
    got = season_finish_odds(spark.createDataFrame(rows, GAMES.schema)).collect()
    want = exact_odds(rows)
    assert {(r.season, r.team_id) for r in got} == want.keys()
    for r in got:
        wins, remaining, expected, first = want[r.season, r.team_id]
        assert (r.wins, r.remaining) == (wins, remaining)
        assert abs(r.expected_wins - expected) < 1e-9 and abs(r.first_chance - first) < 0.02


def test_chances_of_a_season_sum_to_one(spark):
    sums = defaultdict(float)
    for r in season_finish_odds_job(spark, scale_dir("0.1")).collect():
        sums[r.season] += r.first_chance
    assert sums and all(abs(s - 1) < 1e-9 for s in sums.values())


def index_of(records):
    found, spelled = defaultdict(set), {}
    for payload_id, player_id, name in records:
        if player_id is None or name is None:
            continue
        bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
        key = " ".join(bare.casefold().split())
        if key:
            found[key].add(player_id)
            spelled[key, player_id] = min(spelled.get((key, player_id), (-payload_id, name)), (-payload_id, name))
    return {(key, p, spelled[key, p][1], len(ids)) for key, ids in found.items() for p in ids}


def test_every_spelling_finds_its_players(spark, sf001):
    names = ["José Ñandú", " jose  NANDU ", "JOSÉ ÑANDÚ", "José Nandu", "Øystein Straße", "øystein strasse", " ", "́", None, "Łukasz"]
    rows = [(k % 4, k % 7 or None, n, None, None, None, None, None) for k, n in enumerate(names * 5)]
    got = player_name_index(spark.createDataFrame(rows, INPUTS["player_records"]))
    assert {tuple(r) for r in got.collect()} == index_of([r[:3] for r in rows])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_index_of_the_feed(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    records = FeedTables(spark, folder).player_records.select("payload_id", "player_id", "full_name").collect()
    assert {tuple(r) for r in player_name_index_job(spark, folder).collect()} == index_of(records)


def test_summaries_with_odd_lines(spark):
    def line(player, team=1, **more):
        return {"player_id": player, "team_id": team, **more}

    newest = [
        line(1, goals=1, toi="12:05"), line(1, goals=1, toi="12:05"), line(1, goals=None, shots="3", toi="100:59"),
        line(2, toi="1:60"), line(2, toi=" 1:00"), line(2, toi="1:00\n"), line(2, toi=61, goals=1.5, assists=True),
        line(3), line(3, team=2), line(4, team=9), line("5"), line(6, team=None), 7, None, line(8, Goals=4, plus_minus=-2),
    ]
    documents = [
        {"game": {"game_id": 1}, "lines": [line(1, goals=9)]},
        {"game": {"game_id": 1}, "lines": newest},
        {"game": {"game_id": "1"}, "lines": [line(1)]},
        {"game": [{"game_id": 1}], "lines": [line(1)]},
        {"game": {"game_id": 1}, "lines": {}},
        {"game": {"game_id": 2}, "lines": [line(1)]},
        [1],
    ]
    at = datetime(2024, 1, 1)
    raw = spark.createDataFrame([(k, None, "/x", at, json.dumps(d)) for k, d in enumerate(documents)], RAW_PAYLOADS)
    keys = [spark.createDataFrame([(k,) for k in ids], f"{name} long") for name, ids in (("game_id", [1]), ("player_id", range(1, 9)), ("team_id", [1, 2]))]
    accepted, refused = game_stats_from_payloads(raw, *keys)
    assert {tuple(r) for r in accepted.collect()} == {
        (1, 1, 1, 1, 2, 0, 0, 0, 0, 2 * 725 + 6059),
        (1, 2, 1, 1, 0, 0, 0, 0, 0, None),
        (1, 8, 1, 1, 0, 0, 0, -2, 0, 0),
    }
    assert {(r.game_id, r.player_id, r.reason) for r in refused.collect()} == {
        (1, 3, "lines for more than one team"), (1, 4, "team_id has no team"), (2, 1, "game_id has no game")
    }
