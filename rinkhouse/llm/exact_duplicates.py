"""Exact duplicates by progressive refinement: length, then a hash of the start, then a hash of the whole text.

Only a text whose length another text shares gets a hash of its start, and only one
whose start is shared as well gets its whole content hashed.  Texts never move: each
step marks the keys that occur more than once in a bitmap of fixed size, which all
tasks hold for the next step.  Two keys may share a mark; that costs a further hash and
changes no result.  What is shuffled are counts, combined before they move, and one
narrow row for each text that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.session import materialize

#: Bits of a bitmap: 8 MB, in rows of 4 kB.
MARKS = 1 << 26
#: Characters that the second step hashes.
START = 256


def _mark(key: Column) -> Column:
    return F.pmod(key, F.lit(MARKS))


def _repeated(keys: DataFrame) -> DataFrame:
    """Bitmap (bucket, bits) of the values of ``key`` that occur more than once."""
    again = keys.filter("key is not null").groupBy("key").count().filter("count > 1")
    at = _mark(F.col("key"))
    return again.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
    )


def _refined(rows: DataFrame, finer: Column) -> DataFrame:
    """Replace ``key`` by ``finer`` where it is repeated, and by null elsewhere."""
    # At most MARKS / 32768 rows of 4 kB, whatever the number of texts.
    marked = rows.withColumn("bucket", F.bitmap_bucket_number(_mark(F.col("key")))).join(
        F.broadcast(_repeated(rows.select("key"))), "bucket", "left"
    )
    at = F.bitmap_bit_position(_mark(F.col("key")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    shared = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return marked.withColumn("key", F.when(shared, finer)).drop("bucket", "bits")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digests: bool = False) -> DataFrame:
    """For every row: id, keep_id, group_size, kept, text_sha256.

    Rows with identical texts form a group, of which the largest id stays; a null text
    counts as empty.  ``text_sha256`` is the hash of the texts that reached the last
    step, or with ``digests`` of all.  A null id stays only where the whole group has
    none.  Rows that repeat the id that stays can't be told apart: all count as kept.
    No other column of ``docs`` plays a part, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    rows = rows.withColumn("key", F.octet_length("text").cast("long"))
    rows = _refined(rows, F.xxhash64("key", F.substring("text", 1, START)))
    whole = F.sha2("text", 256)
    rows = _refined(rows, whole)
    hashed = materialize(rows.select("id", "key", (whole if digests else F.col("key")).alias("text_sha256")))
    shared, alone = hashed.filter("key is not null"), hashed.filter("key is null")
    groups = shared.groupBy("key").agg(F.max("id").alias("largest"), F.count("*").alias("n"))
    # Stored, so that the join has a shuffle of its own, in which Spark can split a large group of copies.
    groups = materialize(groups.filter("n > 1"))
    found = shared.join(groups, "key", "left").select("id", "largest", "n", "text_sha256")
    none = F.lit(None)
    found = found.union(alone.select("id", none.cast(shared.schema["id"].dataType), none.cast("long"), "text_sha256"))
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("largest"))
    return found.select(
        "id",
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and the hash of its text."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), digests=True).withColumnRenamed("id", "doc_id")
