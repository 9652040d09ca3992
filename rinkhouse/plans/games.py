"""Team and game analytics over the built games and team statistics.

A final game is a game of the games dimension whose status, trimmed and
ignoring case, is ``final`` and which has both scores and both teams.  A team
result is one team's view of a final game.  Records count both results of a team
that plays itself; form and running totals leave such games out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.plans.warehouse import WarehouseBuild


def final_games(games: DataFrame) -> DataFrame:
    status = F.lower(F.trim(F.col("status")))
    return games.filter(
        (status == "final")
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
        & F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull()
    )


def team_results(games: DataFrame, against_itself: bool = False) -> DataFrame:
    """One row per team and final game: side, goals for and against; games of a team against itself on request."""
    finals = final_games(games)
    if not against_itself:
        finals = finals.filter(F.col("home_team_id") != F.col("away_team_id"))
    sides = F.explode(
        F.array(
            F.struct(
                F.lit("home").alias("side"),
                F.col("home_team_id").alias("team_id"),
                F.col("away_team_id").alias("opponent_id"),
                F.col("home_score").alias("goals_for"),
                F.col("away_score").alias("goals_against"),
            ),
            F.struct(
                F.lit("away").alias("side"),
                F.col("away_team_id").alias("team_id"),
                F.col("home_team_id").alias("opponent_id"),
                F.col("away_score").alias("goals_for"),
                F.col("home_score").alias("goals_against"),
            ),
        )
    )
    return finals.select("game_id", "season", "game_date", sides.alias("r")).select(
        "game_id", "season", "game_date", "r.*"
    )


def _record_aggs():
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return [
        F.count("*").alias("games"),
        F.count_if(gf > ga).alias("wins"),
        F.count_if(gf < ga).alias("losses"),
        F.count_if(gf == ga).alias("ties"),
        F.sum(gf).cast("long").alias("goals_for"),
        F.sum(ga).cast("long").alias("goals_against"),
    ]


def team_season_record(games: DataFrame) -> DataFrame:
    """Per (season, team): games, wins, losses, ties, goals for and against."""
    return team_results(games, against_itself=True).groupBy("season", "team_id").agg(*_record_aggs())


def home_away_splits(games: DataFrame) -> DataFrame:
    """Team results per (season, team, side)."""
    return team_results(games, against_itself=True).groupBy("season", "team_id", "side").agg(*_record_aggs())


def head_to_head(games: DataFrame) -> DataFrame:
    """Season series of every pair of teams that met in final games (team_a < team_b)."""
    finals = final_games(games).filter(F.col("home_team_id") != F.col("away_team_id"))
    a = F.least("home_team_id", "away_team_id")
    a_home = F.col("home_team_id") == a
    a_goals = F.when(a_home, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(a_home, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = finals.select(
        "season",
        a.alias("team_a"),
        F.greatest("home_team_id", "away_team_id").alias("team_b"),
        a_goals.alias("ga"),
        b_goals.alias("gb"),
    )
    return pairs.groupBy("season", "team_a", "team_b").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("ga") > F.col("gb")).alias("team_a_wins"),
        F.count_if(F.col("gb") > F.col("ga")).alias("team_b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("ties"),
        F.sum("ga").cast("long").alias("team_a_goals"),
        F.sum("gb").cast("long").alias("team_b_goals"),
    )


def _team_order():
    return [F.col("game_date"), F.col("game_id")]


def _dated_results(games: DataFrame) -> DataFrame:
    return team_results(games).filter(F.col("game_date").isNotNull() & F.col("season").isNotNull())


def team_rolling_form(games: DataFrame, window: int = 10) -> DataFrame:
    """At every result: wins and goal difference over the team's last ``window`` results of the season."""
    res = _dated_results(games)
    w = Window.partitionBy("season", "team_id").orderBy(*_team_order()).rowsBetween(-(window - 1), 0)
    diff = F.col("goals_for") - F.col("goals_against")
    return res.select(
        "season",
        "team_id",
        "game_id",
        "game_date",
        F.count("*").over(w).cast("int").alias("window_games"),
        F.count_if(F.col("goals_for") > F.col("goals_against")).over(w).cast("int").alias("wins_last10"),
        F.sum(diff).over(w).cast("long").alias("goal_diff_last10"),
    )


def goal_differential_running(games: DataFrame) -> DataFrame:
    """Running season totals per team after every result."""
    res = _dated_results(games)
    w = Window.partitionBy("season", "team_id").orderBy(*_team_order()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return res.select(
        "season",
        "team_id",
        "game_id",
        "game_date",
        F.count("*").over(w).cast("int").alias("games_to_date"),
        F.count_if(F.col("goals_for") > F.col("goals_against")).over(w).cast("int").alias("wins_to_date"),
        F.sum(F.col("goals_for") - F.col("goals_against")).over(w).cast("long").alias("goal_diff_to_date"),
    )


def rest_days(games: DataFrame) -> DataFrame:
    """Days since each team's previous game of the season, and back-to-back flags."""
    dated = games.filter(F.col("game_date").isNotNull() & F.col("season").isNotNull())
    teams = F.array_distinct(F.filter(F.array("home_team_id", "away_team_id"), lambda t: t.isNotNull()))
    per_team = dated.select("game_id", "season", "game_date", F.explode(teams).alias("team_id"))
    w = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id")
    rest = F.datediff(F.col("game_date"), F.lag("game_date").over(w))
    out = per_team.withColumn("rest_days", rest.cast("int"))
    return out.select(
        "team_id",
        "game_id",
        "season",
        "game_date",
        "rest_days",
        F.when(F.col("rest_days").isNotNull(), F.col("rest_days") == 1).alias("back_to_back"),
    )


def games_calendar(games: DataFrame) -> DataFrame:
    """Games per (date, status) and the distinct teams playing in them."""
    per_team = games.select(
        "game_date", "status", F.explode_outer(F.array("home_team_id", "away_team_id")).alias("team_id")
    )
    counts = games.groupBy("game_date", "status").agg(F.count("*").alias("games"))
    teams = per_team.groupBy("game_date", "status").agg(F.count_distinct("team_id").alias("teams"))
    keys = ["game_date", "status"]
    cond = [counts[k].eqNullSafe(teams[k]) for k in keys]
    return counts.join(teams, cond).select(counts["game_date"], counts["status"], "games", "teams")


def score_reconciliation(games: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Final-game sides whose recorded score differs from the goals of the team's stat lines."""
    finals = final_games(games)
    sides = finals.select(
        "game_id",
        F.explode(
            F.array(
                F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"), F.col("home_score").alias("score")),
                F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"), F.col("away_score").alias("score")),
            )
        ).alias("s"),
    ).select("game_id", "s.*")
    stats = team_stats.select("game_id", "team_id", F.col("goals").alias("line_goals"))
    joined = sides.join(stats, ["game_id", "team_id"], "left")
    return joined.filter(
        F.col("line_goals").isNull() | (F.col("line_goals") != F.col("score"))
    ).select("game_id", "side", "team_id", "score", "line_goals")


def team_season_stats(games: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Season totals of team game statistics with shooting and penalty-kill rates."""
    joined = team_stats.join(games.select("game_id", "season"), "game_id")
    agg = joined.groupBy("season", "team_id").agg(
        F.count("*").alias("games"),
        F.sum("goals").alias("goals"),
        F.sum("shots").alias("shots"),
        F.sum("hits").alias("hits"),
        F.sum("power_play_goals").alias("power_play_goals"),
        F.count_if(F.col("penalty_kill_success")).alias("pk_successes"),
        F.count("penalty_kill_success").alias("pk_known"),
    )
    return agg.select(
        "season",
        "team_id",
        "games",
        "goals",
        "shots",
        "hits",
        "power_play_goals",
        F.when(F.col("shots") > 0, F.col("goals") / F.col("shots")).alias("shooting_pct"),
        "pk_known",
        F.when(F.col("pk_known") > 0, F.col("pk_successes") / F.col("pk_known")).alias("pk_success_rate"),
    )


# Jobs ---------------------------------------------------------------------------


def _games(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseBuild(spark, source_dir).games()


def team_season_record_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_season_record(_games(spark, source_dir))


def home_away_splits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return home_away_splits(_games(spark, source_dir))


def head_to_head_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return head_to_head(_games(spark, source_dir))


def team_rolling_form_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_rolling_form(_games(spark, source_dir))


def goal_differential_running_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return goal_differential_running(_games(spark, source_dir))


def rest_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rest_days(_games(spark, source_dir))


def games_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return games_calendar(_games(spark, source_dir))


def score_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = WarehouseBuild(spark, source_dir)
    return score_reconciliation(wb.games(), wb.team_game_stats())


def team_season_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = WarehouseBuild(spark, source_dir)
    return team_season_stats(wb.games(), wb.team_game_stats())
