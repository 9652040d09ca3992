"""Session settings and shared storage locations.

Jobs write their tables under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent (a local test
session) does the library pick a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEYS = ("spark.checkpoint.dir",)


def configure(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the JSON handling relies on.

    A repeated object key keeps its last value, as the JSON decoders of the
    feed consumers do, instead of failing the whole document.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables."""
    for key in _CHECKPOINT_KEYS:
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="rinkhouse-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/rinkhouse/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one result feeds several writes (accepted rows, refused rows,
    id counts), so the work behind it is not repeated for each of them.
    """
    spark = df.sparkSession
    work_root(spark)
    return df.checkpoint(eager=True)
