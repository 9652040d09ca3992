"""Declared tables of the warehouse and of the feed inputs.

Each warehouse table carries its columns in declared order, the columns that
must not be null, its primary and unique keys, its foreign keys and the
defaults that fill omitted columns.  Parquet enforces none of these, so the
operators in ``rinkhouse.operators.contract`` apply them to whole DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    # One of: a Python literal, "now" (the run clock) or "today" (its date).
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    serial: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def required(self) -> list[str]:
        keys = set(self.primary_key)
        return [c.name for c in self.columns if c.required or c.name in keys]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


L, I, S, B, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()

# Ids are 64-bit throughout: serial keys and every column that refers to one.
INGESTION_RUNS = TableSpec(
    "ingestion_runs",
    (
        Column("run_id", L, True),
        Column("dag_id", S, True),
        Column("source", S, True),
        Column("endpoint", S, True),
        Column("started_at", TS, default="now"),
        Column("finished_at", TS),
        Column("status", S),
        Column("records_fetched", I, default=0),
        Column("error_message", S),
    ),
    primary_key=("run_id",),
    serial="run_id",
)

RAW_API_PAYLOADS = TableSpec(
    "raw_api_payloads",
    (
        Column("id", L, True),
        Column("run_id", L),
        Column("endpoint", S, True),
        Column("fetched_at", TS, default="now"),
        Column("payload", S, True),
    ),
    primary_key=("id",),
    foreign_keys=(ForeignKey("run_id", "ingestion_runs", "run_id"),),
    serial="id",
)

TEAMS = TableSpec(
    "teams",
    (
        Column("team_id", L, True),
        Column("name", S, True),
        Column("abbreviation", S),
        Column("city", S),
        Column("conference", S),
        Column("division", S),
        Column("active", B, default=True),
    ),
    primary_key=("team_id",),
)

PLAYERS = TableSpec(
    "players",
    (
        Column("player_id", L, True),
        Column("full_name", S, True),
        Column("position", S),
        Column("team_id", L),
        Column("birth_date", D),
        Column("nationality", S),
        Column("active", B, default=True),
    ),
    primary_key=("player_id",),
    foreign_keys=(ForeignKey("team_id", "teams", "team_id"),),
)

GAMES = TableSpec(
    "games",
    (
        Column("game_id", L, True),
        Column("season", I),
        Column("game_date", D),
        Column("home_team_id", L),
        Column("away_team_id", L),
        Column("home_score", I),
        Column("away_score", I),
        Column("status", S),
        Column("venue", S),
    ),
    primary_key=("game_id",),
    foreign_keys=(
        ForeignKey("home_team_id", "teams", "team_id"),
        ForeignKey("away_team_id", "teams", "team_id"),
    ),
    partition_by=("season",),
)

_STAT = T.LongType()

PLAYER_GAME_STATS = TableSpec(
    "player_game_stats",
    (
        Column("id", L, True),
        Column("game_id", L),
        Column("player_id", L),
        Column("team_id", L),
        Column("goals", _STAT, default=0),
        Column("assists", _STAT, default=0),
        Column("shots", _STAT, default=0),
        Column("plus_minus", _STAT, default=0),
        Column("penalty_minutes", _STAT, default=0),
        Column("time_on_ice_seconds", _STAT, default=0),
    ),
    primary_key=("id",),
    unique=(("game_id", "player_id"),),
    foreign_keys=(
        ForeignKey("game_id", "games", "game_id"),
        ForeignKey("player_id", "players", "player_id"),
        ForeignKey("team_id", "teams", "team_id"),
    ),
    sort_by=("game_id",),
    serial="id",
)

TEAM_GAME_STATS = TableSpec(
    "team_game_stats",
    (
        Column("id", L, True),
        Column("game_id", L),
        Column("team_id", L),
        Column("goals", _STAT, default=0),
        Column("shots", _STAT, default=0),
        Column("hits", _STAT, default=0),
        Column("power_play_goals", _STAT, default=0),
        Column("penalty_kill_success", B),
    ),
    primary_key=("id",),
    unique=(("game_id", "team_id"),),
    foreign_keys=(
        ForeignKey("game_id", "games", "game_id"),
        ForeignKey("team_id", "teams", "team_id"),
    ),
    sort_by=("game_id",),
    serial="id",
)

SEASONS = TableSpec(
    "seasons",
    (Column("season", I, True), Column("start_year", I), Column("end_year", I)),
    primary_key=("season",),
)

STANDINGS_SNAPSHOT = TableSpec(
    "standings_snapshot",
    (
        Column("id", L, True),
        Column("season", I),
        Column("team_id", L),
        Column("snapshot_date", D, default="today"),
        Column("wins", I, default=0),
        Column("losses", I, default=0),
        Column("ot_losses", I, default=0),
        Column("points", I, default=0),
    ),
    primary_key=("id",),
    foreign_keys=(ForeignKey("team_id", "teams", "team_id"),),
    partition_by=("season",),
    serial="id",
)

WAREHOUSE = {
    s.name: s
    for s in (
        INGESTION_RUNS,
        RAW_API_PAYLOADS,
        TEAMS,
        PLAYERS,
        GAMES,
        PLAYER_GAME_STATS,
        TEAM_GAME_STATS,
        SEASONS,
        STANDINGS_SNAPSHOT,
    )
}

# Feed inputs, as the fetch and the shredding jobs deliver them.
FETCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("endpoint", S),
        T.StructField("scheduled_at", TS),
        T.StructField("params", S),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("attempt", I),
        T.StructField("endpoint", S),
        T.StructField("fetched_at", TS),
        T.StructField("http_status", I),
        T.StructField("body", S),
        T.StructField("error", S),
    ]
)

RAW_PAYLOADS = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("run_id", L),
        T.StructField("endpoint", S),
        T.StructField("fetched_at", TS),
        T.StructField("payload", S),
    ]
)

RUN_EVENTS = T.StructType(
    [
        T.StructField("run_id", L),
        T.StructField("event", S),
        T.StructField("event_at", TS),
        T.StructField("dag_id", S),
        T.StructField("source", S),
        T.StructField("endpoint", S),
        T.StructField("status", S),
        T.StructField("records_fetched", I),
        T.StructField("error_message", S),
    ]
)

TEAM_RECORDS = T.StructType(
    [
        T.StructField("payload_id", L),
        T.StructField("team_id", L),
        T.StructField("name", S),
        T.StructField("abbreviation", S),
        T.StructField("city", S),
        T.StructField("conference", S),
        T.StructField("division", S),
        T.StructField("active", B),
    ]
)

PLAYER_RECORDS = T.StructType(
    [
        T.StructField("payload_id", L),
        T.StructField("player_id", L),
        T.StructField("full_name", S),
        T.StructField("position", S),
        T.StructField("team_id", L),
        T.StructField("birth_date", S),
        T.StructField("nationality", S),
        T.StructField("active", B),
    ]
)

GAME_RECORDS = T.StructType(
    [
        T.StructField("payload_id", L),
        T.StructField("game_id", L),
        T.StructField("season", I),
        T.StructField("game_date", S),
        T.StructField("home_team_id", L),
        T.StructField("away_team_id", L),
        T.StructField("home_score", I),
        T.StructField("away_score", I),
        T.StructField("status", S),
        T.StructField("venue", S),
    ]
)

STAT_LINES = T.StructType(
    [
        T.StructField("payload_id", L),
        T.StructField("game_id", L),
        T.StructField("player_id", L),
        T.StructField("team_id", L),
        T.StructField("period", I),
        T.StructField("goals", I),
        T.StructField("assists", I),
        T.StructField("shots", I),
        T.StructField("plus_minus", I),
        T.StructField("penalty_minutes", I),
        T.StructField("time_on_ice_seconds", I),
        T.StructField("hits", I),
        T.StructField("power_play_goals", I),
        T.StructField("penalty_kill_success", B),
    ]
)

INPUTS = {
    "fetch_requests": FETCH_REQUESTS,
    "api_responses": API_RESPONSES,
    "raw_payloads": RAW_PAYLOADS,
    "run_events": RUN_EVENTS,
    "team_records": TEAM_RECORDS,
    "player_records": PLAYER_RECORDS,
    "game_records": GAME_RECORDS,
    "stat_lines": STAT_LINES,
}
