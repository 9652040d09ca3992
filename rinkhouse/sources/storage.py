"""Table storage on Parquet: replay-safe batch appends and tolerant reads.

Each batch writes under its own ``batch`` partition with dynamic partition
overwrite, so re-running a batch after a failure replaces exactly what that
batch wrote before and never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkhouse.sources.files import SchemaMismatch
from rinkhouse.tables import TableSpec

BATCH = "batch"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``; a replay overwrites it."""
    out = df.withColumn(BATCH, F.lit(batch_id))
    if sort_within:
        out = out.sortWithinPartitions(BATCH, *partition_by, *sort_within)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *partition_by)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> None:
    """Write a whole table to a new location."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType, exclude_batch: str | None = None
) -> DataFrame:
    """Read a batch-partitioned table; an absent table reads as empty."""
    full = T.StructType(
        list(schema.fields) + ([] if BATCH in schema.names else [T.StructField(BATCH, T.StringType())])
    )
    if not _exists(spark, path):
        return spark.createDataFrame([], full).drop(BATCH)
    df = spark.read.schema(full).parquet(path)
    if exclude_batch is not None:
        df = df.filter(F.col(BATCH) != exclude_batch)
    return df.drop(BATCH)


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: str) -> DataFrame:
    """Read one batch of a batch-partitioned table (its partition only)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.StringType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full).drop(BATCH)
    return spark.read.schema(full).parquet(path).filter(F.col(BATCH) == batch_id).drop(BATCH)


def create_table(spark: SparkSession, spec: TableSpec, path: str) -> None:
    """Create the declared table if absent; an existing table is never altered.

    An existing table whose columns differ from the declaration is refused.
    """
    if _exists(spark, path):
        stored = spark.read.parquet(path).schema
        names = {f.name: f.dataType.simpleString() for f in stored.fields}
        wanted = {c.name: c.dtype.simpleString() for c in spec.columns}
        if {k: names.get(k) for k in wanted} != wanted:
            raise SchemaMismatch(f"{path} holds {names}, declared {wanted}")
        return
    spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(path)
