"""Standings analytics over the dated snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.plans.warehouse import WarehouseBuild

_KEY = ["season", "team_id", "snapshot_date"]


def _complete(snapshots: DataFrame) -> DataFrame:
    return snapshots.dropna(subset=_KEY)


def standings_latest(snapshots: DataFrame) -> DataFrame:
    """Each team's newest snapshot per season, ranked by points (ties share a rank)."""
    counts = ["wins", "losses", "ot_losses", "points"]
    latest = (
        _complete(snapshots)
        .groupBy("season", "team_id")
        .agg(F.max(F.struct("snapshot_date", *counts)).alias("s"))
        .select("season", "team_id", *[F.col(f"s.{c}").alias(c) for c in ["snapshot_date", *counts]])
    )
    w = Window.partitionBy("season").orderBy(F.col("points").desc_nulls_last())
    return latest.withColumn("rank", F.when(F.col("points").isNotNull(), F.rank().over(w)).cast("int"))


def standings_daily_movement(snapshots: DataFrame) -> DataFrame:
    """Day-over-day change in each team's points within a season."""
    w = Window.partitionBy("season", "team_id").orderBy("snapshot_date")
    return _complete(snapshots).select(
        *_KEY,
        "points",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        (F.col("points") - F.lag("points").over(w)).cast("int").alias("points_change"),
    )


def standings_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings_latest(WarehouseBuild(spark, source_dir).standings_snapshot())


def standings_daily_movement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return standings_daily_movement(WarehouseBuild(spark, source_dir).standings_snapshot())
