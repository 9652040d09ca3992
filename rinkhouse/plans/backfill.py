"""Fetches that would close the gaps in the stored history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.functions.json import count_under, parse_stored, root_type_of_text
from rinkhouse.functions.time import date_literal
from rinkhouse.operators.responses import RECORDS_KEY
from rinkhouse.plans.warehouse import WarehouseBuild
from rinkhouse.session import configure

#: The first day with daily standings.
FIRST_DAY = date(2024, 1, 1)
CURRENT = "/standings/current"


def wanted_endpoints(raw_payloads: DataFrame, games: DataFrame, players: DataFrame, first_day: date = FIRST_DAY) -> DataFrame:
    """Every day up to the last fetch, final game and player as endpoint, kind and subject."""
    last = raw_payloads.agg(F.to_date(F.max("fetched_at")).alias("last")).filter(F.col("last") >= date_literal(first_day))
    days = last.select(F.explode(F.sequence(date_literal(first_day), "last").cast("array<string>")).alias("subject"))
    final = games.filter(F.lower(F.trim("status")) == "final").select(F.col("game_id").cast("string").alias("subject"))
    known = players.select(F.col("player_id").cast("string").alias("subject"))

    def named(subjects: DataFrame, kind: str, before: str, after: str = "") -> DataFrame:
        return subjects.select(F.concat(F.lit(before), "subject", F.lit(after)).alias("endpoint"), F.lit(kind).alias("kind"), "subject")

    wanted = named(days, "standings", "/standings/").unionAll(named(final, "game", "/games/", "/summary"))
    return wanted.unionAll(named(known, "player", "/players/", "/profile"))


def covered_endpoints(raw_payloads: DataFrame) -> DataFrame:
    """Endpoints with a stored document whose records can be counted; current standings stand for their day."""
    stored = raw_payloads.select("endpoint", "fetched_at", "payload", parse_stored(F.col("payload")).alias("doc"))
    records = count_under(F.col("doc"), RECORDS_KEY, root_type_of_text(F.col("payload")) == "object")
    day = F.when(F.col("endpoint") == CURRENT, F.concat(F.lit("/standings/"), F.to_date("fetched_at").cast("string")))
    return stored.filter(records.isNotNull()).select(F.coalesce(day, "endpoint").alias("endpoint")).distinct()


def plan_backfill(raw_payloads: DataFrame, games: DataFrame, players: DataFrame, first_day: date = FIRST_DAY) -> DataFrame:
    """Wanted endpoints that no stored document covers, once each."""
    wanted = wanted_endpoints(raw_payloads, games, players, first_day)
    return wanted.join(covered_endpoints(raw_payloads), "endpoint", "left_anti")


def plan_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    build = WarehouseBuild(spark, source_dir)
    return plan_backfill(build.feed.raw_payloads, build.games(), build.players())
