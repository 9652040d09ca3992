"""Streaming sources, the upsert sink and a run-to-completion helper.

Parquet cannot update rows in place, so the sink appends every
micro-batch's changed rows under the batch's epoch (dynamic partition
overwrite makes a replayed epoch replace itself), and readers take the row
of the highest epoch for each key.  Now and then the epochs are merged, so
that readers scan about one row for each key however long a stream has run.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rinkhouse.sources.storage import append_batch, exists, read_batches

EPOCH = "epoch"
#: Epochs after which a stream's output is merged.
MERGE_EVERY = 50
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output table."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"


def start(df: DataFrame, paths: StreamPaths, sink, mode: str = "update") -> StreamingQuery:
    """Process all input there is, then stop.  Keyed state is kept on local disks and saved to the checkpoint."""
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the table ``name`` under ``folder``: a directory of files, or one ``<name>.parquet`` file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = f"{folder.rstrip('/')}/{name}.parquet"
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def upsert_sink(
    path: str, key: Sequence[str], transform: Callable[[DataFrame], DataFrame] | None = None, merge_every: int = MERGE_EVERY
):
    """A foreachBatch function that appends each epoch's changed rows under that epoch.

    Every ``merge_every`` epochs it merges all rows so far to one for each ``key``.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        (
            rows.withColumn(EPOCH, F.lit(int(epoch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(path)
        )
        if (epoch_id + 1) % merge_every == 0:
            merge_epochs(batch.sparkSession, path, key, rows.schema, int(epoch_id))

    return write


_MERGES = T.StructType([T.StructField("folder", T.StringType()), T.StructField("last_epoch", T.LongType())])


def _last_merge(spark: SparkSession, path: str):
    return read_batches(spark, f"{path}_merges", _MERGES).orderBy(F.desc("last_epoch")).first()


def stored_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The last merged rows and those of later epochs; a stream that has written nothing yet reads as empty.

    ``schema`` describes the rows the sink wrote.
    """
    full = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    rows, merge = spark.read.schema(full).parquet(path), _last_merge(spark, path)
    if merge is None:
        return rows
    return spark.read.schema(full).parquet(merge.folder).unionByName(rows.filter(F.col(EPOCH) > merge.last_epoch))


def _latest(stored: DataFrame, key: Sequence[str]) -> DataFrame:
    rest = [c for c in stored.columns if c not in (*key, EPOCH)]
    best = stored.groupBy(*key).agg(F.max_by(F.struct(*rest), EPOCH).alias("_row"), F.max(EPOCH).alias(EPOCH))
    return best.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest], EPOCH)


def merge_epochs(spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType, last_epoch: int) -> None:
    """Write the rows up to ``last_epoch`` once more, one for each key, and let readers start from them.

    The merged rows go to a folder of their own, and an entry in the log of merges, written
    last, switches readers over.  A merge that stops before changes nothing.  The files of
    merged epochs stay until their owner removes them.
    """
    folder = f"{path}_merged/{uuid.uuid4().hex}"
    _latest(stored_epochs(spark, path, schema).filter(F.col(EPOCH) <= last_epoch), key).write.parquet(folder)
    entry = spark.range(1).select(F.lit(folder).alias("folder"), F.lit(last_epoch).cast("long").alias("last_epoch"))
    append_batch(entry, f"{path}_merges", f"{last_epoch:012d}")


def latest_rows(
    spark: SparkSession, path: str, key: Sequence[str], columns: Sequence[str], schema: T.StructType
) -> DataFrame:
    """For every key, the row written by the highest epoch (keys may contain nulls)."""
    return _latest(stored_epochs(spark, path, schema), key).select(*columns)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising failures."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
