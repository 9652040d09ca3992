"""Each team's chance of ending a season with the most wins.

The unplayed games are played many times over.  Games between the same two teams have the
same odds, so one draw gives the wins of a whole fixture, and the work does not grow with
the number of games.  Blocks of rounds with fixed seeds run as tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.plans.games import team_season_record
from rinkhouse.plans.warehouse import WarehouseBuild

#: Rounds of a season: a chance is off by 0.0035 at most as its standard error.
BLOCKS, ROUNDS = 20, 1000


def unplayed_games(games: DataFrame) -> DataFrame:
    """Games of a season between two different teams that aren't final."""
    final = F.coalesce(F.lower(F.trim("status")) == "final", F.lit(False))
    return games.filter(F.col("season").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")) & ~final)


def _play(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rounds won in a block, a tie between k teams giving each 1/k."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            teams = {t["team_id"]: k for k, t in enumerate(row.teams)}
            wins = np.tile(np.array([t["wins"] for t in row.teams], np.int64), (ROUNDS, 1))
            rng = np.random.default_rng([int(row.season), int(row.block)])
            for fixture in row.fixtures:
                home = rng.binomial(fixture["games"], fixture["chance"], ROUNDS)
                wins[:, teams[fixture["home"]]] += home
                wins[:, teams[fixture["away"]]] += fixture["games"] - home
            first = wins == wins.max(1, keepdims=True)
            shares = (first / first.sum(1, keepdims=True)).sum(0)
            yield pd.DataFrame({"season": row.season, "team_id": list(teams), "share": shares})


def season_finish_odds(games: DataFrame) -> DataFrame:
    """Wins, unplayed games, expected wins and the chance to end first, for every team of a season with unplayed games.

    A team's strength is (wins + 1) / (games + 2); the stronger side wins more often, and
    strengths don't change on the way.
    """
    open_games = unplayed_games(games)
    sides = open_games.select("season", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    remaining = sides.groupBy("season", "team_id").agg(F.count("*").alias("remaining"))
    record = team_season_record(games).select("season", "team_id", "wins", "games")
    record = record.join(remaining.select("season").distinct(), "season", "left_semi")
    teams = record.join(remaining, ["season", "team_id"], "full").fillna(0, ["wins", "games", "remaining"])
    strength = ((F.col("wins") + 1) / (F.col("games") + 2)).alias("strength")
    strong = teams.select("season", "team_id", strength)
    fixtures = open_games.groupBy("season", F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away")).agg(F.count("*").alias("games"))
    for side in ("home", "away"):
        fixtures = fixtures.join(strong.select("season", F.col("team_id").alias(side), F.col("strength").alias(f"{side}_strength")), ["season", side])
    up, down = F.col("home_strength") * (1 - F.col("away_strength")), F.col("away_strength") * (1 - F.col("home_strength"))
    fixtures = fixtures.select("season", "home", "away", "games", (up / (up + down)).alias("chance"))

    won = F.explode(
        F.array(
            F.struct(F.col("home").alias("team_id"), (F.col("games") * F.col("chance")).alias("more")),
            F.struct(F.col("away").alias("team_id"), (F.col("games") * (1 - F.col("chance"))).alias("more")),
        )
    ).alias("won")
    expected = fixtures.select("season", won).groupBy("season", "won.team_id").agg(F.sum("won.more").alias("more"))

    # One row for each season and block; it holds the season's pairs of teams, not its games.
    played = fixtures.groupBy("season").agg(F.sort_array(F.collect_list(F.struct("home", "away", "games", "chance"))).alias("fixtures"))
    lists = teams.groupBy("season").agg(F.sort_array(F.collect_list(F.struct("team_id", "wins"))).alias("teams"))
    blocks = played.join(lists, "season").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    shares = blocks.repartition("season", "block").mapInPandas(_play, "season int, team_id long, share double")
    first = shares.groupBy("season", "team_id").agg((F.sum("share") / (BLOCKS * ROUNDS)).alias("first_chance"))
    out = teams.join(expected, ["season", "team_id"], "left").join(first, ["season", "team_id"])
    return out.select(
        "season", "team_id", "wins", "remaining", (F.col("wins") + F.coalesce("more", F.lit(0.0))).alias("expected_wins"), "first_chance"
    )


def season_finish_odds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_finish_odds(WarehouseBuild(spark, source_dir).games())
