"""From raw documents to token ids: language, near duplicates, benchmark items, personal data, encoding.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written
and read back as the next one's ``docs``.  All but the last return the columns of
documents; ``folder`` holds the tables beside them.  Null texts leave in the first
stage.  An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm.byte_pairs import codec
from rinkhouse.llm.contamination import Q, contamination_finder
from rinkhouse.llm.language import UNKNOWN, language_detector
from rinkhouse.llm.near_duplicates import near_duplicates
from rinkhouse.llm.personal_data import personal_spans, redacted
from rinkhouse.session import new_location


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter; where ``lang`` is missing, fill in the language found, if there are labels to learn from."""
    detect = language_detector(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = docs.filter(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("doc"), detect(F.col("text"))["lang"].alias("found"))
    lang = F.coalesce("doc.lang", F.nullif("found", F.lit(UNKNOWN)))
    return found.select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")


def distinct_documents(docs: DataFrame, place: str) -> DataFrame:
    """One row (key, doc) for each ``doc_id`` and text; tables of repeated ids go to ``place``.

    The key is the ``doc_id``.  Where it is null, or stands for different texts, a hash
    above the usual ids replaces it, so that no text is taken for another.
    """

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{place}/{name}")
        return docs.sparkSession.read.schema(frame.schema).parquet(f"{place}/{name}")

    content = F.xxhash64("text")
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"), (F.min(content) < F.max(content)).alias("differ"))
    repeated = stored("repeated", ids.filter("n > 1 and doc_id is not null").select("doc_id", "differ"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("doc"))
    single = rows.filter("doc_id is not null").join(repeated, "doc_id", "left_anti").select(F.col("doc_id").alias("key"), "doc")
    again = rows.join(repeated, "doc_id", "left").filter("doc_id is null or differ is not null")
    hashed = F.xxhash64("doc_id", "doc.text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    key = F.when(F.col("doc_id").isNull() | F.col("differ"), hashed).otherwise(F.col("doc_id")).alias("key")
    return single.union(stored("again", again.select(key, "doc").dropDuplicates(["key"])))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; one without an id only if none has one."""
    place = new_location(spark, "pipeline")
    rows = distinct_documents(docs, place)
    groups = near_duplicates(rows.select(F.col("key").alias("id"), F.col("doc.text").alias("text")), place)
    copies = groups.filter("id <> component_id").select(F.col("id").alias("key"))
    return rows.join(copies, "key", "left_anti").select("doc.*")


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item; one under 16 bytes, such as a single word, marks no document."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    items = items.filter(F.octet_length("text") >= 2 * Q)
    return docs.filter(F.size(contamination_finder(items)("text")) == 0)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = docs.select(F.struct("*").alias("doc"), personal_spans(F.col("text")).alias("spans"))
    clean = found.select(F.col("doc").withField("text", redacted(F.col("doc.text"), F.col("spans"))).alias("doc"))
    return clean.select(F.col("doc").withField("n_chars", F.length("doc.text").cast("long")).alias("doc")).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, by the rank file in the folder that TOKENIZER_DIR names."""
    encode, _ = codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", encode("text").alias("token_ids"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), new_location(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
