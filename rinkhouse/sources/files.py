"""Schema-checked Parquet readers for the feed inputs.

A file set is read only when every file's footer agrees with the declared
column names and types; nothing is coerced.  The check merges the footers in
a distributed job and never touches row data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rinkhouse.tables import INPUTS


class SchemaMismatch(ValueError):
    """Raised when stored files do not match the declared schema."""


def _describe(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def _data_file_count(spark: SparkSession, path: str, stop_at: int = 2) -> int:
    """Number of data files at ``path`` (a file or a folder tree), counting up to ``stop_at``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    n = 0
    while files.hasNext() and n < stop_at:
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, refusing files that differ.

    With several files, every footer is checked (schema merging runs as a
    distributed job over the footers); a single file's footer is read directly.
    """
    merge = _data_file_count(spark, path) > 1
    stored = spark.read.option("mergeSchema", str(merge).lower()).parquet(path).schema
    want, got = _describe(schema), _describe(stored)
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        changed = sorted(k for k in set(want) & set(got) if want[k] != got[k])
        raise SchemaMismatch(
            f"{path}: missing {missing}, unexpected {extra}, "
            f"retyped {[(k, got[k], want[k]) for k in changed]}"
        )
    return spark.read.schema(schema).parquet(path)


class FeedTables:
    """The feed inputs stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_declared(self.spark, self.path(name), INPUTS[name])
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return self.table(name)
        raise AttributeError(name)
