"""The previous row within a group, without putting a whole group in one task.

A window partitioned by the group sends every row of a group to one task,
so a group holding a large share of the table becomes one long task.
Instead rows are stored in ranges of (group, order); within a range ``lag``
finds the predecessor, and the first row of each range takes the last row of
the range before it (one row per range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkhouse.operators.ids import in_ranges


def with_previous(
    df: DataFrame,
    group: str,
    order: str,
    carry: Sequence[str],
    prefix: str = "previous_",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``<prefix><order>`` and ``<prefix><c>`` for ``c`` in ``carry``: the row before, by ``order``, in ``group``.

    ``order`` must be unique within a group.  The first row of a group gets nulls.
    """
    cols = [order, *carry]
    placed = in_ranges(df, [group, order], ranges)
    row = F.struct(F.col(group).alias("g"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)])
    lasts = placed.groupBy("_range").agg(F.max_by(row, "_place").alias("_last"))
    lasts = lasts.select(F.lead("_range").over(Window.orderBy("_range")).alias("_range"), "_last")
    lagged = placed.withColumn("_previous", F.lag(row).over(Window.partitionBy("_range").orderBy("_place")))
    # One row per range: the broadcast side is bounded by the number of shuffle partitions.
    joined = lagged.join(F.broadcast(lasts), "_range", "left")
    before = F.coalesce("_previous", "_last")
    same_group = before["g"].eqNullSafe(F.col(group))
    return joined.select(*df.columns, *[F.when(same_group, before[f"c{i}"]).alias(prefix + c) for i, c in enumerate(cols)])
