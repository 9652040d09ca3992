"""Player analytics over the built per-game player statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.functions.text import search_name
from rinkhouse.plans.warehouse import WarehouseBuild
from rinkhouse.sources.files import FeedTables


def points_of(goals: str = "goals", assists: str = "assists"):
    return F.coalesce(F.col(goals), F.lit(0)) + F.coalesce(F.col(assists), F.lit(0))


def with_game(player_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Player game rows with their game's season and date (rows of unknown games drop)."""
    return player_stats.join(games.select("game_id", "season", "game_date", "home_team_id", "away_team_id"), "game_id")


def player_season_totals(player_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Per (season, player): games and summed statistics across all the player's teams."""
    rows = with_game(player_stats, games)
    sums = ["goals", "assists", "shots", "penalty_minutes", "plus_minus", "time_on_ice_seconds"]
    agg = rows.groupBy("season", "player_id").agg(
        F.count("*").alias("games"), *[F.sum(c).cast("long").alias(c) for c in sums]
    )
    return agg.select(
        "season",
        "player_id",
        "games",
        "goals",
        "assists",
        points_of().cast("long").alias("points"),
        "shots",
        "penalty_minutes",
        "plus_minus",
        "time_on_ice_seconds",
        F.when(F.col("shots") != 0, F.col("goals") / F.col("shots")).alias("shooting_pct"),
    )


def player_career_totals(player_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Per player: seasons, first and last season, games, goals, assists, points, teams."""
    rows = with_game(player_stats, games)
    agg = rows.groupBy("player_id").agg(
        F.count_distinct("season").cast("int").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count("*").alias("games"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("long").alias("goals"),
        F.coalesce(F.sum("assists"), F.lit(0)).cast("long").alias("assists"),
        F.count_distinct("team_id").cast("int").alias("teams"),
    )
    return agg.select(
        "player_id", "seasons", "first_season", "last_season", "games", "goals", "assists",
        (F.col("goals") + F.col("assists")).alias("points"), "teams",
    )


def player_game_log(player_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Game-by-game log with opponent and running season points."""
    rows = with_game(player_stats, games)
    opponent = (
        F.when(F.col("team_id") == F.col("home_team_id"), F.col("away_team_id"))
        .when(F.col("team_id") == F.col("away_team_id"), F.col("home_team_id"))
    )
    w = (
        Window.partitionBy("player_id", "season")
        .orderBy(F.col("game_date").asc_nulls_first(), F.col("game_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pts = points_of().cast("long")
    return rows.select(
        "player_id",
        "game_id",
        "season",
        "game_date",
        "team_id",
        opponent.alias("opponent_id"),
        "goals",
        "assists",
        pts.alias("points"),
        F.sum(pts).over(w).alias("season_points_to_date"),
    )


def player_point_streaks(player_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Longest run of consecutive point games per (season, player), with its first date.

    Gaps and islands: within a player's season, the difference between a
    game's position and its position among point games is constant along a
    streak.
    """
    rows = with_game(player_stats, games).filter(F.col("season").isNotNull() & F.col("game_date").isNotNull())
    rows = rows.withColumn("point_game", points_of() > 0)
    order = [F.col("game_date"), F.col("game_id")]
    w_all = Window.partitionBy("season", "player_id").orderBy(*order)
    w_pts = Window.partitionBy("season", "player_id", "point_game").orderBy(*order)
    marked = rows.withColumn("island", F.row_number().over(w_all) - F.row_number().over(w_pts))
    streaks = (
        marked.filter("point_game")
        .groupBy("season", "player_id", "island")
        .agg(F.count("*").alias("length"), F.min(F.struct(*order)).alias("first"))
    )
    best = streaks.groupBy("season", "player_id").agg(
        F.max(F.struct(F.col("length"), F.struct(-F.unix_date(F.col("first.game_date")), -F.col("first.game_id")).alias("neg_first"), F.col("first.game_date").alias("start"))).alias("b")
    )
    games_per = rows.groupBy("season", "player_id").agg(F.count("*").alias("games"))
    return games_per.join(best, ["season", "player_id"], "left").select(
        "season",
        "player_id",
        "games",
        F.coalesce(F.col("b.length"), F.lit(0)).cast("int").alias("longest_streak"),
        F.col("b.start").alias("streak_start"),
    )


def ice_time_by_position(player_stats: DataFrame, players: DataFrame) -> DataFrame:
    """Mean and maximum ice time per game for each position."""
    rows = player_stats.filter(F.col("time_on_ice_seconds").isNotNull()).join(
        players.select("player_id", "position"), "player_id"
    )
    return rows.groupBy("position").agg(
        F.count("*").alias("player_games"),
        F.count_distinct("player_id").alias("players"),
        F.avg("time_on_ice_seconds").alias("avg_seconds"),
        F.max("time_on_ice_seconds").cast("long").alias("max_seconds"),
    )


def approx_ice_time_quantiles(player_stats: DataFrame, players: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of per-game ice time per position.

    percentile_approx keeps a bounded sketch per group, merged map-side.
    """
    rows = player_stats.filter(F.col("time_on_ice_seconds").isNotNull()).join(
        players.select("player_id", "position"), "player_id"
    )
    agg = rows.groupBy("position").agg(
        F.count("*").alias("n"),
        F.percentile_approx("time_on_ice_seconds", [0.5, 0.9], 10000).alias("q"),
    )
    return agg.select(
        "position", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90")
    )


def approx_distinct_players(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Estimated distinct players per season (HyperLogLog++), with exact line counts."""
    rows = lines.join(games.select("game_id", "season"), "game_id").filter(F.col("season").isNotNull())
    return rows.groupBy("season").agg(
        F.approx_count_distinct("player_id", 0.01).alias("distinct_players"),
        F.count("*").alias("lines"),
    )


def top_scorers(player_stats: DataFrame, games: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """Each season's scoring leaders: players ranked in the top ``k`` by points, ties included."""
    totals = player_season_totals(player_stats, games).filter(F.col("season").isNotNull())
    w = Window.partitionBy("season").orderBy(F.desc("points"))
    ranked = totals.withColumn("rank", F.rank().over(w))
    named = ranked.filter(F.col("rank") <= k).join(players.select("player_id", "full_name", "team_id"), "player_id", "left")
    return named.select("season", "rank", "player_id", "full_name", "team_id", "points", "goals", "assists")


def team_rosters(players: DataFrame) -> DataFrame:
    """Current roster size per team and position, and how many of its players are marked active."""
    current = players.filter(F.col("team_id").isNotNull())
    return current.groupBy("team_id", "position").agg(
        F.count("*").alias("players"), F.count_if("active").alias("active_players")
    )


# Jobs ---------------------------------------------------------------------------


def _stats(spark: SparkSession, source_dir: str):
    wb = WarehouseBuild(spark, source_dir)
    return wb, wb.player_game_stats(), wb.games()


def player_season_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stats, games = _stats(spark, source_dir)
    return player_season_totals(stats, games)


def player_career_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stats, games = _stats(spark, source_dir)
    return player_career_totals(stats, games)


def player_game_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stats, games = _stats(spark, source_dir)
    return player_game_log(stats, games)


def player_point_streaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stats, games = _stats(spark, source_dir)
    return player_point_streaks(stats, games)


def ice_time_by_position_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wb, stats, _ = _stats(spark, source_dir)
    return ice_time_by_position(stats, wb.players())


def approx_ice_time_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wb, stats, _ = _stats(spark, source_dir)
    return approx_ice_time_quantiles(stats, wb.players())


def approx_distinct_players_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wb = WarehouseBuild(spark, source_dir)
    return approx_distinct_players(wb.feed.stat_lines, wb.games())


def top_scorers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, stats, games = _stats(spark, source_dir)
    return top_scorers(stats, games, WarehouseBuild(spark, source_dir).players())


def team_rosters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_rosters(WarehouseBuild(spark, source_dir).players())


def player_name_index(player_records: DataFrame) -> DataFrame:
    """Every player that a typed name can mean: search_name, player_id, latest_name, players (that share it).

    Each spelling in the records counts, older ones included.  Spellings are brought
    together before their search names are made, so a name costs one call however often it occurs.
    """
    named = player_records.filter(F.col("player_id").isNotNull() & F.col("full_name").isNotNull())
    spellings = named.groupBy("player_id", "full_name").agg(F.max("payload_id").alias("latest"))
    searched = spellings.withColumn("search_name", search_name("full_name")).filter("search_name <> ''")
    index = searched.groupBy("search_name", "player_id").agg(F.min_by("full_name", F.struct(-F.col("latest"), "full_name")).alias("latest_name"))
    shared = index.groupBy("search_name").agg(F.count("*").alias("players"))
    return index.join(shared, "search_name").select("search_name", "player_id", "latest_name", "players")


def player_name_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_name_index(FeedTables(spark, source_dir).player_records)
