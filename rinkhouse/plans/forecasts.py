"""Predictions from the built tables: game outcomes and players' remaining points.

Both are plain Spark plans.  The game model is Spark ML's distributed
logistic regression over pre-game team form; the points forecast is a
shrunken per-game scoring rate times the games a player's team has left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.plans.games import final_games, team_results
from rinkhouse.plans.players import points_of, with_game
from rinkhouse.plans.warehouse import WarehouseBuild

FORM_GAMES = 10
FEATURES = ["home_win_rate", "home_goal_diff", "away_win_rate", "away_goal_diff", "home_games", "away_games"]


def team_form_before(games: DataFrame) -> DataFrame:
    """For every team and game it plays (any status): its form over the previous final games.

    Form is the win rate and mean goal difference over the team's last
    ``FORM_GAMES`` final results strictly before the game, within the season.
    """
    order = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id")
    before, latest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1 - FORM_GAMES, 0)
    form = F.struct(
        F.count("*").over(latest).cast("int").alias("n"),
        F.sum((F.col("goals_for") > F.col("goals_against")).cast("int")).over(latest).alias("wins"),
        F.sum(F.col("goals_for") - F.col("goals_against")).over(latest).alias("diff"),
    )
    results = team_results(games).filter("game_date is not null and season is not null").select("team_id", "game_id", form.alias("form"))
    dated = games.filter(F.col("game_date").isNotNull() & F.col("season").isNotNull())
    sides = dated.select(
        "game_id", "season", "game_date", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    ).filter(F.col("team_id").isNotNull()).distinct()
    appearances = sides.join(results, ["team_id", "game_id"], "left")
    return appearances.select(
        "team_id",
        "game_id",
        F.coalesce(F.last("form.n", ignorenulls=True).over(before), F.lit(0)).alias("form_games"),
        F.coalesce(F.last(F.col("form.wins") / F.col("form.n"), ignorenulls=True).over(before), F.lit(0.5)).alias("win_rate"),
        F.coalesce(F.last(F.col("form.diff") / F.col("form.n"), ignorenulls=True).over(before), F.lit(0.0)).alias("goal_diff"),
    )


def game_features(games: DataFrame) -> DataFrame:
    form = team_form_before(games)
    home = form.select(
        "game_id", F.col("team_id").alias("home_team_id"), F.col("win_rate").alias("home_win_rate"),
        F.col("goal_diff").alias("home_goal_diff"), F.col("form_games").alias("home_games"),
    )
    away = form.select(
        "game_id", F.col("team_id").alias("away_team_id"), F.col("win_rate").alias("away_win_rate"),
        F.col("goal_diff").alias("away_goal_diff"), F.col("form_games").alias("away_games"),
    )
    base = games.filter(F.col("away_team_id").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))
    return base.join(home, ["game_id", "home_team_id"]).join(away, ["game_id", "away_team_id"])


def game_outcome_model(games: DataFrame) -> DataFrame:
    """Home-win probability for every scheduled game, from a model trained on final games.

    It is null where a game lacks its date, its season or one of two different teams, and
    everywhere if no final game has a winner to learn from.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = game_features(games)
    scheduled = F.lower(F.trim(F.col("status"))) == "scheduled"
    train = feats.join(final_games(games).select("game_id"), "game_id", "left_semi").filter("home_score <> away_score").withColumn(
        "label", (F.col("home_score") > F.col("away_score")).cast("double")
    )
    todo, chance = feats.filter(scheduled), F.lit(None).cast("double")
    if not train.isEmpty():
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LogisticRegression(maxIter=50, regParam=0.01).fit(assembler.transform(train))
        todo, chance = model.transform(assembler.transform(todo)), F.element_at(vector_to_array(F.col("probability")), 2)
    scored = todo.select("game_id", *FEATURES, chance.alias("home_win_probability"))
    listed = games.filter(scheduled).select("game_id", "season", "game_date", "home_team_id", "away_team_id")
    return listed.join(scored, "game_id", "left")


PRIOR_GAMES = 10


def player_points_forecast(player_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Points each player is expected to add in the rest of the season.

    The scoring rate is shrunk toward the season's league-wide rate by
    ``PRIOR_GAMES`` pseudo-games, then multiplied by the scheduled games left
    for the player's latest team.
    """
    rows = with_game(player_stats, games).filter(F.col("season").isNotNull())
    played = rows.groupBy("season", "player_id").agg(
        F.count("*").alias("games_played"),
        F.sum(points_of()).cast("long").alias("points"),
        F.max_by("team_id", F.struct(F.col("game_date"), F.col("game_id"))).alias("team_id"),
    )
    league = played.groupBy("season").agg((F.sum("points") / F.sum("games_played")).alias("league_rate"))
    status = F.lower(F.trim(F.col("status")))
    upcoming = games.filter(status == "scheduled").select(
        "season", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id")
    ).filter(F.col("team_id").isNotNull())
    remaining = upcoming.groupBy("season", "team_id").agg(F.count("*").alias("remaining_games"))
    rate = (F.col("points") + F.col("league_rate") * PRIOR_GAMES) / (F.col("games_played") + PRIOR_GAMES)
    out = (
        played.join(league, "season")
        .join(remaining, ["season", "team_id"], "left")
        .withColumn("remaining_games", F.coalesce("remaining_games", F.lit(0)).cast("long"))
        .withColumn("points_per_game", rate)
    )
    return out.select(
        "season", "player_id", "team_id", "games_played", "points", "points_per_game", "remaining_games",
        (F.col("points_per_game") * F.col("remaining_games")).alias("forecast_remaining_points"),
        (F.col("points") + F.col("points_per_game") * F.col("remaining_games")).alias("forecast_season_points"),
    )


def game_outcome_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_outcome_model(WarehouseBuild(spark, source_dir).games())


def player_points_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = WarehouseBuild(spark, source_dir)
    return player_points_forecast(wb.player_game_stats(), wb.games())
