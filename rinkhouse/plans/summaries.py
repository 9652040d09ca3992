"""Per-game player statistics straight from stored game summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.functions.json import int_field, parse_stored, string_field
from rinkhouse.operators.contract import reference_ok
from rinkhouse.operators.payloads import explode_objects, field
from rinkhouse.plans.warehouse import WarehouseBuild
from rinkhouse.session import materialize

COUNTS = ("goals", "assists", "shots", "plus_minus", "penalty_minutes")
_CLOCK = r"^([0-9]+):([0-5][0-9])\z"


def clock_seconds(text: Column) -> Column:
    """Seconds of a time such as 12:05 or 118:30; null for anything else."""
    minutes = F.regexp_extract(text, _CLOCK, 1).try_cast("long")
    seconds = F.regexp_extract(text, _CLOCK, 2).try_cast("long")
    return F.when(text.rlike(_CLOCK), F.try_add(F.try_multiply(minutes, F.lit(60)), seconds))


def latest_summaries(raw_payloads: DataFrame) -> DataFrame:
    """The newest summary document of each game: payload_id, summary_game, doc.

    A summary is an object with an array ``lines`` and an object ``game`` that holds a
    whole ``game_id``.  Only ids are compared to find the newest, then its document is read.
    """
    doc = F.col("doc")
    parsed = raw_payloads.select(F.col("id").alias("payload_id"), parse_stored(F.col("payload")).alias("doc"))
    lines = F.schema_of_variant(F.try_variant_get(doc, "$.lines", "variant")).startswith("ARRAY")
    game = F.try_variant_get(doc, "$.game", "variant")
    number = F.when(lines & F.schema_of_variant(game).startswith("OBJECT"), int_field(F.try_variant_get(doc, "$.game.game_id", "variant"), "bigint"))
    newest = parsed.select("payload_id", number.alias("summary_game")).filter(F.col("summary_game").isNotNull())
    newest = newest.groupBy("summary_game").agg(F.max("payload_id").alias("payload_id"))
    return parsed.join(newest, "payload_id")


def game_stats_from_payloads(
    raw_payloads: DataFrame, games: DataFrame, players: DataFrame, teams: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(accepted, refused) sums for each game and player of the newest summaries.

    A missing key counts as 0.  Null and anything but a whole number, or for ``toi`` a
    time, is skipped, and a sum of nothing else is null.  Lines need a whole player and
    team id; a player whose lines name several teams is refused, and so are rows that
    refer to a game, player or team that does not exist.
    """
    lines = explode_objects(latest_summaries(raw_payloads), "lines", ["payload_id", "summary_game"])
    values = {name: int_field(field(F.col("elem"), name), "bigint") for name in COUNTS}
    values["time_on_ice_seconds"] = clock_seconds(string_field(field(F.col("elem"), "toi")))
    keys = {name: "toi" if name == "time_on_ice_seconds" else name for name in values}
    sums = {name: F.when(field(F.col("elem"), keys[name]).isNull(), F.lit(0)).otherwise(v) for name, v in values.items()}
    read = lines.select(
        F.col("summary_game").alias("game_id"),
        "payload_id",
        int_field(field(F.col("elem"), "player_id"), "bigint").alias("player_id"),
        int_field(field(F.col("elem"), "team_id"), "bigint").alias("team_id"),
        *[v.cast("long").alias(name) for name, v in sums.items()],
    ).filter(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
    totals = read.groupBy("game_id", "player_id", "payload_id").agg(
        F.min("team_id").alias("team_id"), F.max("team_id").alias("other_team"), *[F.sum(name).alias(name) for name in sums]
    )
    checked = reference_ok(totals, "game_id", games.select("game_id"), "game_ok")
    checked = reference_ok(checked, "player_id", players.select("player_id"), "player_ok")
    checked = reference_ok(checked, "team_id", teams.select("team_id"), "team_ok")
    reason = (
        F.when(F.col("team_id") != F.col("other_team"), "lines for more than one team")
        .when(~F.col("game_ok"), "game_id has no game")
        .when(~F.col("player_ok"), "player_id has no player")
        .when(~F.col("team_ok"), "team_id has no team")
    )
    judged = materialize(checked.withColumn("reason", reason).drop("game_ok", "player_ok", "team_ok"))
    accepted = judged.filter(F.col("reason").isNull()).select("game_id", "player_id", "team_id", "payload_id", *sums)
    return accepted, judged.filter(F.col("reason").isNotNull())


def game_stats_from_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statistics table as written, with refused players in its quarantine."""
    build = WarehouseBuild(spark, source_dir)
    stats = game_stats_from_payloads(build.feed.raw_payloads, build.games(), build.players(), build.teams())
    return build._store("game_stats_from_payloads", *stats)
