"""Checks and histories over the shredded feed records, and the checked append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.functions.text import normal_name, strict_date
from rinkhouse.operators import ledger as L
from rinkhouse.operators.contract import check_not_null, duplicate_keys, null_violations
from rinkhouse.session import new_location
from rinkhouse.sources.files import FeedTables
from rinkhouse.sources.storage import create_table, exists
from rinkhouse.tables import INGESTION_RUNS, TableSpec


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team and player records lacking a required value, one row per missing column."""
    feed = FeedTables(spark, source_dir)
    teams = check_not_null(feed.team_records, ["team_id", "name"]).select(
        F.lit("team_records").alias("table_name"), "payload_id", F.col("team_id").alias("record_id"), "column_name"
    )
    players = check_not_null(feed.player_records, ["player_id", "full_name"]).select(
        F.lit("player_records").alias("table_name"), "payload_id", F.col("player_id").alias("record_id"), "column_name"
    )
    return teams.unionByName(players).distinct()


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players recorded for more than one team in the same game."""
    lines = FeedTables(spark, source_dir).stat_lines.distinct()
    keyed = lines.filter(F.col("game_id").isNotNull() & F.col("player_id").isNotNull())
    counts = keyed.groupBy("game_id", "player_id").agg(
        F.count_distinct("team_id").cast("int").alias("teams"), F.count("*").alias("lines")
    )
    return counts.filter(F.col("teams") > 1)


def check_foreign_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """References in the record tables with no parent record anywhere."""
    feed = FeedTables(spark, source_dir)
    team_ids = feed.team_records.select(F.col("team_id").alias("k")).dropna().distinct()
    player_ids = feed.player_records.select(F.col("player_id").alias("k")).dropna().distinct()
    game_ids = feed.game_records.select(F.col("game_id").alias("k")).dropna().distinct()
    checks = [
        ("player_records", "team_id", feed.player_records, team_ids),
        ("game_records", "home_team_id", feed.game_records, team_ids),
        ("game_records", "away_team_id", feed.game_records, team_ids),
        ("stat_lines", "team_id", feed.stat_lines, team_ids),
        ("stat_lines", "player_id", feed.stat_lines, player_ids),
        ("stat_lines", "game_id", feed.stat_lines, game_ids),
    ]
    parts = []
    for table, column, child, parents in checks:
        counted = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("k")).agg(F.count("*").alias("rows"))
        missing = counted.join(parents, "k", "left_anti")
        parts.append(
            missing.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col("k").alias("missing_id"), "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player birth dates converted strictly; failures are set aside with the column name."""
    records = FeedTables(spark, source_dir).player_records.select("payload_id", "player_id", "birth_date").distinct()
    value = strict_date(F.col("birth_date"))
    out = records.select(
        "payload_id",
        "player_id",
        "birth_date",
        value.alias("birth_date_value"),
        (F.col("birth_date").isNull() | value.isNotNull()).alias("ok"),
    )
    rejected = new_location(spark, "conform_types_rejected")
    out.filter("NOT ok").withColumn("column_name", F.lit("birth_date")).write.parquet(rejected)
    return out


def player_team_history(player_records: DataFrame) -> DataFrame:
    """Spells of a player's team between the feed documents where it changed."""
    recs = player_records.filter(F.col("player_id").isNotNull()).select("player_id", "payload_id", "team_id").distinct()
    order = [F.col("payload_id"), F.col("team_id").asc_nulls_first()]
    w = Window.partitionBy("player_id").orderBy(*order)
    marked = recs.withColumn(
        "starts", F.coalesce(~F.col("team_id").eqNullSafe(F.lag("team_id").over(w)), F.lit(True))
    )
    marked = marked.withColumn("_first", F.row_number().over(w) == 1)
    starts = marked.filter(F.col("starts") | F.col("_first"))
    w2 = Window.partitionBy("player_id").orderBy(*order)
    spells = starts.select(
        "player_id",
        F.col("payload_id").alias("from_payload_id"),
        F.lead("payload_id").over(w2).alias("to_payload_id"),
        "team_id",
    )
    return spells.withColumn("is_current", F.col("to_payload_id").isNull())


def player_team_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_team_history(FeedTables(spark, source_dir).player_records)




def _rank_names():
    return F.create_map(F.lit(0), F.lit("scheduled"), F.lit(1), F.lit("live"), F.lit(2), F.lit("final"))


def game_status_regressions(game_records: DataFrame) -> DataFrame:
    """Records whose status ranks below the highest status of the game's earlier records.

    scheduled and postponed rank 0, live 1, final 2 (trimmed, ignoring case).
    """
    status = F.lower(F.trim(F.col("status")))
    rank = (
        F.when(status.isin("scheduled", "postponed"), 0).when(status == "live", 1).when(status == "final", 2)
    )
    recs = (
        game_records.filter(F.col("game_id").isNotNull())
        .select("game_id", "payload_id", "status")
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank").isNotNull())
    )
    earlier = Window.partitionBy("game_id").orderBy("payload_id").rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("game_id")
    marked = recs.withColumn("prior_rank", F.max("rank").over(earlier))
    for r in (0, 1, 2):
        marked = marked.withColumn(f"_first{r}", F.min(F.when(F.col("rank") == r, F.col("payload_id"))).over(whole))
    prior_pid = (
        F.when(F.col("prior_rank") == 0, F.col("_first0"))
        .when(F.col("prior_rank") == 1, F.col("_first1"))
        .when(F.col("prior_rank") == 2, F.col("_first2"))
    )
    return marked.filter(F.col("rank") < F.col("prior_rank")).select(
        "game_id",
        "payload_id",
        "status",
        F.element_at(_rank_names(), F.col("prior_rank")).alias("prior_status"),
        prior_pid.alias("prior_payload_id"),
    )


def game_status_regressions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_status_regressions(FeedTables(spark, source_dir).game_records)


def team_name_variants(team_records: DataFrame) -> DataFrame:
    """Teams whose records spell the name several ways: raw spellings, normal forms, and the latest name.

    Where ``normal_names`` is 1, the spellings differ only in case, white space or composition.
    """
    spellings = team_records.filter(F.col("name").isNotNull()).groupBy("team_id", "name").agg(F.max("payload_id").alias("at"))
    counted = spellings.withColumn("normal", normal_name("name")).groupBy("team_id").agg(
        F.count("*").cast("int").alias("raw_names"),
        F.count_distinct("normal").cast("int").alias("normal_names"),
        F.min_by("name", F.struct(-F.col("at"), "name")).alias("latest_name"),
    )
    return counted.filter("raw_names > 1")


def team_name_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_name_variants(FeedTables(spark, source_dir).team_records)


# Checked append -------------------------------------------------------------------


def append_table(batch: DataFrame, spec: TableSpec, path: str) -> tuple[DataFrame, DataFrame]:
    """Append the rows of ``batch`` that meet the table's contract; returns (table, quarantine).

    The table is created if absent.  A row is refused when a required column
    is null, or when its primary key occurs twice in the batch or is already
    stored.  Refused rows are written to ``<path>_quarantine`` with a reason
    and nothing of them reaches the table.
    """
    spark = batch.sparkSession
    create_table(spark, spec, path)
    stored = spark.read.schema(spec.schema).parquet(path)
    rows = batch.select(*spec.names)
    missing = null_violations(rows, spec.required)
    flagged = rows.withColumn("_missing", missing)
    clashes = duplicate_keys(rows, spec.primary_key, existing=stored)
    key = list(spec.primary_key)
    flagged = flagged.join(clashes.withColumnRenamed("reason", "_clash"), key, "left")
    reason = F.when(F.size("_missing") > 0, F.concat(F.lit("null in "), F.array_join("_missing", ", "))).otherwise(
        F.col("_clash")
    )
    flagged = flagged.withColumn("reason", reason).drop("_missing", "_clash")
    quarantine_path = f"{path}_quarantine"
    flagged.filter(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_path)
    flagged.filter(F.col("reason").isNull()).select(*spec.names).write.mode("append").parquet(path)
    table = spark.read.schema(spec.schema).parquet(path)
    quarantine = spark.read.parquet(quarantine_path) if exists(spark, quarantine_path) else None
    return table, quarantine


def append_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the current run state to an empty ingestion_runs table, twice; the second adds nothing."""
    state = L.ledger_state(FeedTables(spark, source_dir).run_events).select(*INGESTION_RUNS.names)
    path = f"{new_location(spark, 'append_table')}/ingestion_runs"
    append_table(state, INGESTION_RUNS, path)
    table, _ = append_table(state, INGESTION_RUNS, path)
    return table
