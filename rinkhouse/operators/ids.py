"""Serial ids that follow a total order, as a database sequence would.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
depends on partitioning.  Instead rows are dealt into ranges of the order and
stored sorted, so each range has a fixed place.  Rows are counted per range, the
counts are summed up to the start of each range, and ids are that sum plus the
row's number within its range.  Ranges cut whole key tuples, so even a heavily
repeated leading value spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkhouse.session import materialize


def in_ranges(df: DataFrame, order_by: Sequence[str | Column], ranges: int | None = None) -> DataFrame:
    """Store ``df`` in order, adding ``_place`` (rises with the order) and ``_range`` (the part a row lies in).

    Without ``ranges``, Spark sizes the parts by their bytes.
    """
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *order_by).sortWithinPartitions(*order_by)
    placed = materialize(dealt.withColumn("_place", F.monotonically_increasing_id()))
    # The upper bits of a place are the number of its partition.
    return placed.withColumn("_range", F.shiftright("_place", 33))


def assign_ids(
    df: DataFrame, order_by: Sequence[str | Column], id_col: str = "id", start: int = 1, ranges: int | None = None
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_by``, which must be total.

    The result does not depend on how ``df`` is partitioned or ordered.
    """
    return assign_serials(df, order_by, [(id_col, start, None)], ranges)


def assign_serials(
    df: DataFrame,
    order_by: Sequence[str | Column],
    serials: Sequence[tuple[str, int, Column | None]],
    ranges: int | None = None,
) -> DataFrame:
    """Several serial columns over one total order, in a single sorted pass.

    Each entry is ``(column, start, counted)``: rows where ``counted`` holds
    (all rows when it is None) get consecutive ids from ``start`` in order;
    the others get null.  All of ``df`` is sorted and stored, so leave wide
    columns out and join them back by key.
    """
    flags = {
        f"_f{i}": F.lit(1) if counted is None else F.coalesce(counted, F.lit(False)).cast("int")
        for i, (_, _, counted) in enumerate(serials)
    }
    placed = in_ranges(df.withColumns(flags), order_by, ranges)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_range").agg(*[F.sum(f).alias(f) for f in flags])
    before = counts.select("_range", *[F.coalesce(F.sum(f).over(earlier), F.lit(0)).alias(f"_before{f}") for f in flags])
    running = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range: the broadcast side is bounded by the number of shuffle partitions.
    joined = placed.join(F.broadcast(before), "_range")
    ids = [
        F.when(F.col(f) == 1, F.col(f"_before{f}") + F.sum(f).over(running) + (start - 1)).cast("long").alias(name)
        for f, (name, start, _) in zip(flags, serials, strict=True)
    ]
    return joined.select(*df.columns, *ids)


def next_start(existing: DataFrame | None, col: str) -> int:
    """The first free id after the highest one already stored."""
    if existing is None:
        return 1
    top = existing.agg(F.max(col).alias("m")).collect()[0]["m"]
    return 1 if top is None else int(top) + 1
