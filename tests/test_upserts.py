"""Merging newer records into a dimension, and team names spelled several ways, on rows made up for the test."""

from datetime import date

import pytest

from rinkhouse.plans.records import team_name_variants
from rinkhouse.plans.warehouse import WarehouseBuild, upsert_games, upsert_games_job, upsert_players_job
from rinkhouse.tables import GAMES, INPUTS


def test_refused_record_leaves_the_stored_game(spark):
    def game(i, day, score, status):
        return (i, 20242025, day, 1, 2, score, 0, status, None)

    stored = spark.createDataFrame(
        [game(i, date(2025, 1, i), None, "scheduled") for i in (1, 2, 3)], GAMES.schema
    )
    batch = spark.createDataFrame(
        [(10, *game(1, "2025-01-01", 4, "final")), (11, *game(2, "01/02/2025", 5, "final")), (12, *game(4, "2025-01-04", 6, "live"))],
        INPUTS["game_records"],
    )
    teams = spark.createDataFrame([(1,), (2,)], "team_id long")
    merged, refused = upsert_games(stored, batch, teams)
    assert merged.columns == GAMES.names
    got = {r.game_id: (r.home_score, r.status) for r in merged.collect()}
    assert got == {1: (4, "final"), 2: (None, "scheduled"), 3: (None, "scheduled"), 4: (6, "live")}
    assert [r.game_id for r in refused.collect()] == [2]


@pytest.mark.parametrize("name, job", [("games", upsert_games_job), ("players", upsert_players_job)])
def test_upsert_without_stored_rows_builds_the_table(spark, sf001, name, job):
    want = getattr(WarehouseBuild(spark, sf001), name)().collect()
    assert sorted(map(repr, job(spark, sf001, cutoff=-1).collect())) == sorted(map(repr, want))


def test_team_names_spelled_several_ways(spark):
    rows = [
        (1, 1, "Montr\u00e9al"), (2, 1, "Montre\u0301al"), (3, 1, "  MONTR\u00c9AL "), (3, 1, "Montr\u00e9al"),
        (1, 2, "Kings"), (2, 2, "Queens"), (3, 2, None),
        (1, 3, "Stars"), (2, 3, "Stars"),
    ]
    records = spark.createDataFrame(rows, "payload_id long, team_id long, name string")
    got = {r.team_id: tuple(r)[1:] for r in team_name_variants(records).collect()}
    assert got == {1: (3, 1, "  MONTR\u00c9AL "), 2: (2, 2, "Queens")}
