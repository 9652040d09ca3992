"""The table contract as set-based operators on whole DataFrames.

A database checks each inserted row against its table's keys, foreign keys,
types and defaults.  Parquet checks none of these, so each check here runs
over a whole batch: one aggregation or one anti-join per constraint, and
the offending rows come back with the reason instead of aborting the load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkhouse.clock import AS_OF
from rinkhouse.functions.text import strict_date
from rinkhouse.functions.time import date_literal, ts_literal
from rinkhouse.tables import TableSpec


def latest_per_key(
    records: DataFrame, key: Sequence[str], order: str = "payload_id", columns: Sequence[str] | None = None
) -> DataFrame:
    """The record with the highest ``order`` for every key, taken whole.

    One aggregation with map-side combining, so a key that holds a large
    share of the rows still costs one row per task in the shuffle.  Ties on
    ``order`` between distinct records resolve deterministically by the
    remaining values.
    """
    cols = list(columns or records.columns)
    rest = [c for c in cols if c != order and c not in key]
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest]))
    folded = records.groupBy(*key).agg(best.alias("_best"))
    return folded.select(*key, *[F.col(f"_best.{c}").alias(c) for c in [order, *rest]]).select(*cols)


def apply_defaults(df: DataFrame, spec: TableSpec, now: datetime = AS_OF) -> DataFrame:
    """Add every declared column the batch omits, filled with its default.

    A column that is present keeps its values, explicit nulls included.
    """
    out = df
    for c in spec.columns:
        if c.name in df.columns:
            continue
        if c.default == "now":
            value = ts_literal(now)
        elif c.default == "today":
            value = date_literal(now.date())
        else:
            value = F.lit(c.default)
        out = out.withColumn(c.name, value.cast(c.dtype))
    return out.select(*spec.names, *[c for c in df.columns if c not in spec.names])


def conform_date(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Convert a text column to DATE strictly; adds ``<out>`` and ``<column>_ok``."""
    target = out or f"{column}_value"
    value = strict_date(F.col(column))
    return df.withColumn(target, value).withColumn(
        f"{column}_ok", F.col(column).isNull() | F.col(target).isNotNull()
    )


def null_violations(df: DataFrame, required: Sequence[str]) -> Column:
    """Array of the required column names that are null in a row (empty when none)."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def check_not_null(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows that lack a required value, one row per (row, missing column)."""
    missing = null_violations(df, required)
    return df.withColumn("column_name", F.explode(missing))


def duplicate_keys(df: DataFrame, keys: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Keys that clash: held by more than one row of the batch, or already stored.

    Keys containing a null never clash.  Returns the key columns and ``reason``.
    """
    k = list(keys)
    present = df.dropna(subset=k)
    in_batch = present.groupBy(*k).count().filter("count > 1").select(*k, F.lit("duplicate key in batch").alias("reason"))
    if existing is None:
        return in_batch
    stored = present.select(*k).distinct().join(existing.select(*k).dropna(), k, "left_semi")
    return in_batch.unionByName(stored.select(*k, F.lit("key already stored").alias("reason"))).dropDuplicates(k)


def missing_references(
    df: DataFrame, refs: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Rows whose non-null reference has no parent, one row per broken reference.

    ``refs`` maps a child column to ``(parent DataFrame, parent column)``.
    Adds ``column_name``.
    """
    parts = []
    for column, (parent, parent_column) in refs.items():
        keys = parent.select(F.col(parent_column).alias(column)).dropna().distinct()
        broken = df.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(broken.withColumn("column_name", F.lit(column)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_ok(df: DataFrame, column: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``column`` is null or found among ``parent_keys``.

    ``parent_keys`` holds the parent key in its first column.
    """
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_pk")).dropna().distinct()
    keys = keys.withColumn("_hit", F.lit(True))
    joined = df.join(keys, df[column] == keys["_pk"], "left")
    return joined.withColumn(flag, F.col(column).isNull() | F.col("_hit").isNotNull()).drop("_pk", "_hit")
