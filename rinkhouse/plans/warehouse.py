"""Builders of the seven analytics tables, and the parent-first refresh.

Every builder returns ``(accepted, refused)``: the rows that meet the table's
contract, and the candidates it set aside with a ``reason``.  Dimensions are
"latest record wins" by payload id; facts are sums of de-duplicated
additive stat lines.  Children are checked against the parents as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.functions.text import strict_date
from rinkhouse.operators.contract import latest_per_key, reference_ok
from rinkhouse.operators.ids import assign_ids
from rinkhouse.operators.payloads import standings_records, with_doc
from rinkhouse.session import configure, materialize, new_location
from rinkhouse.sources.files import FeedTables
from rinkhouse.sources.storage import write_table
from rinkhouse.tables import GAMES, PLAYER_GAME_STATS, PLAYERS, SEASONS, STANDINGS_SNAPSHOT, TEAM_GAME_STATS, TEAMS


def _refuse(df: DataFrame, reason) -> DataFrame:
    return df.withColumn("reason", reason)


def _first_reason(*pairs) -> F.Column:
    expr = None
    for cond, text in pairs:
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def _split(candidates: DataFrame, reason, columns) -> tuple[DataFrame, DataFrame]:
    flagged = materialize(candidates.withColumn("reason", reason))
    accepted = flagged.filter(F.col("reason").isNull()).select(*columns)
    refused = flagged.filter(F.col("reason").isNotNull())
    return accepted, refused


def build_teams(team_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest record per team; a null name refuses the team (values kept exactly)."""
    latest = latest_per_key(team_records.filter(F.col("team_id").isNotNull()), ["team_id"])
    reason = _first_reason((F.col("name").isNull(), "name is null"))
    return _split(latest, reason, TEAMS.names)


def team_keys(teams: DataFrame) -> DataFrame:
    return teams.select("team_id")


def build_players(player_records: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest record per player with a strictly typed birth date and a known team."""
    null_key = player_records.filter(F.col("player_id").isNull()).distinct()
    latest = latest_per_key(player_records.filter(F.col("player_id").isNotNull()), ["player_id"])
    typed = latest.withColumn("birth_date_value", strict_date(F.col("birth_date")))
    checked = reference_ok(typed, "team_id", team_keys(teams), "team_ok")
    reason = _first_reason(
        (F.col("full_name").isNull(), "full_name is null"),
        (F.col("birth_date").isNotNull() & F.col("birth_date_value").isNull(), "birth_date is not a yyyy-MM-dd date"),
        (~F.col("team_ok"), "team_id has no team"),
    )
    flagged = checked.withColumn("_reason", reason).withColumn("birth_date_text", F.col("birth_date"))
    accepted, refused = _split(
        flagged.withColumn("birth_date", F.col("birth_date_value")), F.col("_reason"), PLAYERS.names
    )
    refused = refused.select(
        "payload_id", "player_id", "full_name", "position", "team_id",
        F.col("birth_date_text").alias("birth_date"), "nationality", "active", "reason",
    )
    nulls = null_key.withColumn("reason", F.lit("player_id is null"))
    return accepted, refused.unionByName(nulls)


def build_games(game_records: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest record per game (status may advance or regress), dates typed, teams checked."""
    null_key = game_records.filter(F.col("game_id").isNull()).distinct()
    latest = latest_per_key(game_records.filter(F.col("game_id").isNotNull()), ["game_id"])
    typed = latest.withColumn("game_date_value", strict_date(F.col("game_date")))
    keys = team_keys(teams)
    checked = reference_ok(reference_ok(typed, "home_team_id", keys, "home_ok"), "away_team_id", keys, "away_ok")
    reason = _first_reason(
        (F.col("game_date").isNotNull() & F.col("game_date_value").isNull(), "game_date is not a yyyy-MM-dd date"),
        (~F.col("home_ok"), "home_team_id has no team"),
        (~F.col("away_ok"), "away_team_id has no team"),
    )
    flagged = checked.withColumn("_reason", reason).withColumn("game_date_text", F.col("game_date"))
    accepted, refused = _split(
        flagged.withColumn("game_date", F.col("game_date_value")), F.col("_reason"), GAMES.names
    )
    refused = refused.select(
        "payload_id", "game_id", "season", F.col("game_date_text").alias("game_date"), "home_team_id",
        "away_team_id", "home_score", "away_score", "status", "venue", "reason",
    )
    return accepted, refused.unionByName(null_key.withColumn("reason", F.lit("game_id is null")))


def build_seasons(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per non-null season with the first and last calendar year of its games."""
    seasons = (
        games.filter(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.min(F.year("game_date")).alias("start_year"), F.max(F.year("game_date")).alias("end_year"))
    )
    empty = seasons.limit(0).withColumn("reason", F.lit(None).cast("string"))
    return seasons.select(*SEASONS.names), empty


def distinct_lines(stat_lines: DataFrame) -> DataFrame:
    """Stat lines with exact copies removed (replayed feeds repeat lines)."""
    return stat_lines.distinct()


PLAYER_SUMS = ("goals", "assists", "shots", "plus_minus", "penalty_minutes", "time_on_ice_seconds")
TEAM_SUMS = ("goals", "shots", "hits", "power_play_goals")


def build_player_game_stats(
    lines: DataFrame, games: DataFrame, players: DataFrame, teams: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """One row per (game_id, player_id): summed lines, key and references enforced.

    A player whose lines name more than one team in a game breaks the key
    and is refused whole.
    """
    per_player = (
        lines.filter(F.col("player_id").isNotNull())
        .groupBy("game_id", "player_id")
        .agg(
            F.min("team_id").alias("team_id"),
            F.max("team_id").alias("_other_team"),
            *[F.sum(c).cast("long").alias(c) for c in PLAYER_SUMS],
        )
    )
    checked = reference_ok(per_player, "game_id", games.select("game_id"), "game_ok")
    checked = reference_ok(checked, "player_id", players.select("player_id"), "player_ok")
    checked = reference_ok(checked, "team_id", team_keys(teams), "team_ok")
    reason = _first_reason(
        (~F.col("team_id").eqNullSafe(F.col("_other_team")), "lines for more than one team"),
        (~F.col("game_ok"), "game_id has no game"),
        (~F.col("player_ok"), "player_id has no player"),
        (~F.col("team_ok"), "team_id has no team"),
    )
    flagged = materialize(checked.withColumn("reason", reason))
    accepted = assign_ids(flagged.filter(F.col("reason").isNull()), ["game_id", "player_id"], "id")
    return accepted.select(*PLAYER_GAME_STATS.names), flagged.filter(F.col("reason").isNotNull()).drop(
        "game_ok", "player_ok", "team_ok"
    )


def build_team_game_stats(lines: DataFrame, games: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per (game_id, team_id) from the lines, with the penalty-kill outcome.

    penalty_kill_success is false if any line says false, else true if any
    says true, else null.
    """
    per_team = lines.groupBy("game_id", "team_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in TEAM_SUMS],
        F.bool_and("penalty_kill_success").alias("penalty_kill_success"),
    )
    checked = reference_ok(per_team, "game_id", games.select("game_id"), "game_ok")
    checked = reference_ok(checked, "team_id", team_keys(teams), "team_ok")
    reason = _first_reason((~F.col("game_ok"), "game_id has no game"), (~F.col("team_ok"), "team_id has no team"))
    flagged = materialize(checked.withColumn("reason", reason))
    accepted = assign_ids(flagged.filter(F.col("reason").isNull()), ["game_id", "team_id"], "id")
    return accepted.select(*TEAM_GAME_STATS.names), flagged.filter(F.col("reason").isNotNull()).drop("game_ok", "team_ok")


SNAPSHOT_KEY = ["season", "team_id", "snapshot_date"]


def latest_standings(records: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (season, team_id, snapshot_date): the highest payload id, then the later element.

    A candidate with a present non-integer count, or an unknown team, is
    refused and its key is then absent.
    """
    counts = ["wins", "losses", "ot_losses", "points"]
    best = F.max(F.struct("id", "position", *counts, "bad_value"))
    folded = records.groupBy(*SNAPSHOT_KEY).agg(best.alias("b")).select(
        *SNAPSHOT_KEY, *[F.col(f"b.{c}").alias(c) for c in ["id", "position", *counts, "bad_value"]]
    )
    checked = reference_ok(folded, "team_id", team_keys(teams), "team_ok")
    reason = _first_reason((F.col("bad_value"), "a count is not an integer"), (~F.col("team_ok"), "team_id has no team"))
    flagged = materialize(checked.withColumn("reason", reason))
    accepted = flagged.filter(F.col("reason").isNull()).select(*SNAPSHOT_KEY, *counts)
    return accepted, flagged.filter(F.col("reason").isNotNull()).drop("team_ok")


def build_standings_snapshot(raw_payloads: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dated standings history from every stored payload's standings elements."""
    records = standings_records(with_doc(raw_payloads))
    accepted, refused = latest_standings(records, teams)
    with_ids = assign_ids(accepted, [F.col("snapshot_date"), F.col("season"), F.col("team_id")], "id")
    return with_ids.select(*STANDINGS_SNAPSHOT.names), refused


DATED_STANDINGS = r"^/standings/([0-9]{4}-[0-9]{2}-[0-9]{2})$"


def standings_backfill(raw_payloads: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standings history from dated standings endpoints, dated by the endpoint's date."""
    dated = raw_payloads.withColumn(
        "_described", strict_date(F.regexp_extract("endpoint", DATED_STANDINGS, 1))
    ).filter(F.col("endpoint").rlike(DATED_STANDINGS) & F.col("_described").isNotNull())
    records = standings_records(with_doc(dated.withColumn("fetched_at", F.col("_described").cast("timestamp_ntz"))))
    return latest_standings(records, teams)


# Jobs ---------------------------------------------------------------------------


@dataclass
class Built:
    name: str
    path: str
    accepted: DataFrame
    refused: int


def _write(spark: SparkSession, root: str, name: str, accepted: DataFrame, refused: DataFrame, spec=None) -> DataFrame:
    path = f"{root}/{name}"
    partition_by = list(spec.partition_by) if spec is not None else []
    sort_by = list(spec.sort_by) if spec is not None else []
    write_table(accepted, path, partition_by=partition_by, sort_within=sort_by)
    refused.write.mode("errorifexists").parquet(f"{root}/_quarantine/{name}")
    return spark.read.schema(accepted.schema).parquet(path).select(*accepted.columns)


class WarehouseBuild:
    """Builds tables parent-first into one new location, each child checked against written parents."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        configure(spark)
        self.spark = spark
        self.feed = FeedTables(spark, source_dir)
        self.root = root or new_location(spark, "warehouse")
        self.tables: dict[str, DataFrame] = {}
        self.refused: dict[str, DataFrame] = {}

    def _store(self, name, accepted, refused, spec=None) -> DataFrame:
        self.tables[name] = _write(self.spark, self.root, name, accepted, refused, spec)
        self.refused[name] = self.spark.read.schema(refused.schema).parquet(f"{self.root}/_quarantine/{name}")
        return self.tables[name]

    def teams(self) -> DataFrame:
        if "teams" not in self.tables:
            self._store("teams", *build_teams(self.feed.team_records), TEAMS)
        return self.tables["teams"]

    def players(self) -> DataFrame:
        if "players" not in self.tables:
            self._store("players", *build_players(self.feed.player_records, self.teams()), PLAYERS)
        return self.tables["players"]

    def games(self) -> DataFrame:
        if "games" not in self.tables:
            self._store("games", *build_games(self.feed.game_records, self.teams()), GAMES)
        return self.tables["games"]

    def seasons(self) -> DataFrame:
        if "seasons" not in self.tables:
            self._store("seasons", *build_seasons(self.games()), SEASONS)
        return self.tables["seasons"]

    def lines(self) -> DataFrame:
        if "_lines" not in self.tables:
            path = f"{self.root}/_staging/stat_lines"
            distinct_lines(self.feed.stat_lines).write.parquet(path)
            self.tables["_lines"] = self.spark.read.schema(self.feed.stat_lines.schema).parquet(path)
        return self.tables["_lines"]

    def player_game_stats(self) -> DataFrame:
        if "player_game_stats" not in self.tables:
            built = build_player_game_stats(self.lines(), self.games(), self.players(), self.teams())
            self._store("player_game_stats", *built, PLAYER_GAME_STATS)
        return self.tables["player_game_stats"]

    def team_game_stats(self) -> DataFrame:
        if "team_game_stats" not in self.tables:
            built = build_team_game_stats(self.lines(), self.games(), self.teams())
            self._store("team_game_stats", *built, TEAM_GAME_STATS)
        return self.tables["team_game_stats"]

    def standings_snapshot(self) -> DataFrame:
        if "standings_snapshot" not in self.tables:
            built = build_standings_snapshot(self.feed.raw_payloads, self.teams())
            self._store("standings_snapshot", *built, STANDINGS_SNAPSHOT)
        return self.tables["standings_snapshot"]


def build_teams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseBuild(spark, source_dir).teams()


def build_players_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseBuild(spark, source_dir).players()


def build_games_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseBuild(spark, source_dir).games()


def build_seasons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseBuild(spark, source_dir).seasons()


def build_player_game_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseBuild(spark, source_dir).player_game_stats()


def build_team_game_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseBuild(spark, source_dir).team_game_stats()


def build_standings_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return WarehouseBuild(spark, source_dir).standings_snapshot()


def standings_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfilled snapshot rows, merged into the snapshot history with refused records quarantined.

    Where the history has a row for the same season, team and day, the one that describes the day replaces it.
    """
    wb = WarehouseBuild(spark, source_dir)
    accepted, refused = standings_backfill(wb.feed.raw_payloads, wb.teams())
    fetched, more = latest_standings(standings_records(with_doc(wb.feed.raw_payloads)), wb.teams())
    same = F.lit(True)
    for c in SNAPSHOT_KEY:
        same = same & fetched[c].eqNullSafe(accepted[c])
    history = assign_ids(fetched.join(accepted, same, "left_anti").unionByName(accepted), ["snapshot_date", "season", "team_id"], "id")
    wb._store("standings_snapshot", history.select(*STANDINGS_SNAPSHOT.names), refused.unionByName(more), STANDINGS_SNAPSHOT)
    return accepted


REFRESH_ORDER = [
    "teams",
    "players",
    "games",
    "seasons",
    "player_game_stats",
    "team_game_stats",
    "standings_snapshot",
]


def refresh_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all seven tables parent-first; one row per table with accepted and refused counts."""
    wb = WarehouseBuild(spark, source_dir)
    rows = []
    for name in REFRESH_ORDER:
        table = getattr(wb, name)()
        refused = wb.refused[name]
        if name == "player_game_stats":
            refused = refused.select("game_id", "player_id").distinct()
        rows.append((name, table.count(), refused.count()))
    return spark.createDataFrame(rows, "table_name string, accepted bigint, refused bigint")


# Merging a new batch into a stored dimension -----------------------------------------


def upsert_dimension(existing: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Stored rows with their key replaced by the batch's candidates, and new keys added."""
    cols = existing.columns
    old = existing.select(key, F.struct(*cols).alias("_old"))
    new = candidates.select(key, F.struct(*cols).alias("_new"))
    row = F.coalesce("_new", "_old")
    return old.join(new, key, "full_outer").select(*[row[c].alias(c) for c in cols])


def upsert_games(existing: DataFrame, records: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of game records into a games dimension; the batch's latest record wins.

    Returns (merged dimension, refused batch records); a refused record leaves the stored row as it is.
    """
    candidates, refused = build_games(records, teams)
    return upsert_dimension(existing, candidates, "game_id"), refused


def upsert_players(existing: DataFrame, records: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of player records into a players dimension: changed players update, new ones insert."""
    candidates, refused = build_players(records, teams)
    return upsert_dimension(existing, candidates, "player_id"), refused


def _upsert_job(spark: SparkSession, source_dir: str, name: str, build, upsert, cutoff: int | None) -> DataFrame:
    wb = WarehouseBuild(spark, source_dir)
    records = wb.feed.table(f"{name[:-1]}_records")
    if cutoff is None:
        cutoff = records.agg(F.percentile_approx("payload_id", 0.5, 10000)).first()[0] or 0
    stored, _ = build(records.filter(F.col("payload_id") <= cutoff), wb.teams())
    return wb._store(name, *upsert(stored, records.filter(F.col("payload_id") > cutoff), wb.teams()))


def upsert_games_job(spark: SparkSession, source_dir: str, cutoff: int | None = None) -> DataFrame:
    """The games table after merging the records above ``cutoff`` into those up to it.

    ``cutoff`` is a payload id, by default the median.  The merged table and the refused records are written.
    """
    return _upsert_job(spark, source_dir, "games", build_games, upsert_games, cutoff)


def upsert_players_job(spark: SparkSession, source_dir: str, cutoff: int | None = None) -> DataFrame:
    """The players table after merging the records above ``cutoff`` into those up to it, as for games."""
    return _upsert_job(spark, source_dir, "players", build_players, upsert_players, cutoff)
