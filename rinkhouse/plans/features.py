"""What was known about both teams before a game: record, standings points and rest, as training data.

Everything is first summed up by team and day, and a season has few days.  So the values
as of a day come from a short window over a team's days, and games look theirs up by team
and day, however many games there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.plans.games import final_games, team_results
from rinkhouse.plans.warehouse import WarehouseBuild

TEAM_DAY = ["season", "team_id", "day"]


def before_each_day(games: DataFrame, standings: DataFrame) -> DataFrame:
    """For every team and day it plays: earlier final games and wins, latest earlier points, last day it played, first game of the day."""
    dated = games.filter(F.col("season").isNotNull() & F.col("game_date").isNotNull())
    results = team_results(dated).groupBy("season", "team_id", F.col("game_date").alias("day")).agg(
        F.count("*").alias("games"), F.count_if(F.col("goals_for") > F.col("goals_against")).alias("wins")
    )
    teams = F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    played = dated.select("season", teams, F.col("game_date").alias("day"), "game_id").groupBy(*TEAM_DAY).agg(
        F.min("game_id").alias("first_game")
    )
    # A snapshot counts even where its points are null, so they are wrapped.
    points = standings.select("season", "team_id", F.col("snapshot_date").alias("day"), F.struct("points").alias("standing"))
    days = played.unionByName(results, allowMissingColumns=True).unionByName(points, allowMissingColumns=True)
    days = days.filter(F.col("team_id").isNotNull()).groupBy(*TEAM_DAY).agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins"), F.max("standing").alias("standing"), F.min("first_game").alias("first_game")
    )
    earlier = Window.partitionBy("season", "team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        *TEAM_DAY,
        "first_game",
        F.coalesce(F.sum("games").over(earlier), F.lit(0)).alias("games"),
        F.coalesce(F.sum("wins").over(earlier), F.lit(0)).alias("wins"),
        F.last("standing", ignorenulls=True).over(earlier)["points"].alias("points"),
        F.max(F.when(F.col("first_game").isNotNull(), F.col("day"))).over(earlier).alias("last_day"),
    )
    return known.filter(F.col("first_game").isNotNull())


def pregame_features(games: DataFrame, standings: DataFrame) -> DataFrame:
    """Both teams' games, share of wins, points and days of rest before each dated game, and whether the home team won.

    Nothing dated on or after the day of a game plays a part, but for ``home_won``, which
    is null for games that aren't final.
    """
    known = before_each_day(games, standings)
    final = final_games(games).select("game_id", (F.col("home_score") > F.col("away_score")).alias("home_won"))
    out = games.filter("season IS NOT NULL AND game_date IS NOT NULL AND home_team_id <> away_team_id")
    out = out.select("game_id", "season", "game_date", "home_team_id", "away_team_id").join(final, "game_id", "left")
    for side in ("home", "away"):
        team = known.select(F.struct("*").alias(side))
        match = [F.col(f"{side}.season") == F.col("season"), F.col(f"{side}.team_id") == F.col(f"{side}_team_id"), F.col(f"{side}.day") == F.col("game_date")]
        rest = F.when(F.col(f"{side}.first_game") < F.col("game_id"), 0).otherwise(F.date_diff("game_date", f"{side}.last_day"))
        games_before = F.col(f"{side}.games")
        out = out.join(team, match).withColumns(
            {
                f"{side}_games": games_before,
                f"{side}_win_share": F.when(games_before > 0, F.col(f"{side}.wins") / games_before),
                f"{side}_points": F.col(f"{side}.points"),
                f"{side}_rest_days": rest,
            }
        ).drop(side)
    pairs = [f"{side}_{name}" for name in ("games", "win_share", "points", "rest_days") for side in ("home", "away")]
    return out.select("game_id", "season", "game_date", "home_team_id", "away_team_id", *pairs, "home_won")


def pregame_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    build = WarehouseBuild(spark, source_dir)
    return pregame_features(build.games(), build.standings_snapshot())
