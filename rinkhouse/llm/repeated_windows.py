"""Removal of word windows that an earlier document already holds, found by difference-cover anchors.

A difference cover of a period holds, for every shift, two places that differ by
it.  So if two documents share a long passage, wherever it lies in each, some word
of it stands at a cover place in both.  Only the short windows at cover places are
hashed and matched; where one is shared, the full windows around it are compared.

A document that repeats an earlier one word for word loses all its words if it has
a full window.  Null and empty texts have no words.  Repeated ids are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm.passages import after_first, by_hash, first_texts, group_bounds, rows, shared_anchors, text_keys, texts_with_places
from rinkhouse.llm.passages import ROW
from rinkhouse.llm.words import Words, find_words, slices, small_batches
from rinkhouse.session import new_location

PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)


def cover_anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` words at the cover places of each row, and their hashes."""
    at = words.window_starts(length)
    place = at - np.repeat(words.first[:-1], words.counts)[at]
    at = at[np.isin(place % PERIOD, COVER)]
    return at, words.window_hashes(at, length)


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, number of words and digest of each text."""
    for batch in batches:
        keys, counts, digests = [], [], []
        for a, b, data, offsets in slices(batch["text"]):
            words = find_words(data, offsets)
            keys.append(text_keys(words))
            counts.append(words.counts)
            whole = data.tobytes()
            digests += [hashlib.sha256(b" ".join(whole[x:y].split())).digest() for x, y in zip(offsets, offsets[1:], strict=False)]
        if keys:
            columns = [batch["id"], pa.array(np.concatenate(keys)), pa.array(np.concatenate(counts)), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "n_words", "digest"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Full windows that hold a shared anchor; those with a smaller document in the same batch are settled."""
    anchor = window - PERIOD + 1
    for batch in batches:
        parts, ids = [], batch["id"].to_numpy()
        for a, _, data, offsets in slices(batch["text"]):
            words = find_words(data, offsets)
            near = np.zeros(len(words.hashes) + 1, np.int64)
            for i, first in enumerate(words.first[:-1], a):
                at = first + batch["places"][i].values.to_numpy()
                np.add.at(near, np.maximum(at + anchor - window, first), 1)
                np.add.at(near, at + 1, -1)
            start = words.window_starts(window)
            start = start[np.cumsum(near)[start] > 0]
            row = np.searchsorted(words.first, start, "right") - 1
            parts.append((words.window_hashes(start, window), ids[a + row], start - words.first[row]))
        if not parts:
            continue
        hashes, owner, place = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((owner, hashes))
        hashes, owner, place = hashes[order], owner[order], place[order]
        if len(hashes):
            bounds = group_bounds(hashes)
            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            yield rows(hashes, owner, place, after_first(bounds, owner, group))


def _trim(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Kept text and number of removed words, given the starts of the windows to remove."""
    for batch in batches:
        removed, kept = [], []
        for a, b, data, offsets in slices(batch["text"]):
            words = find_words(data, offsets)
            for i in range(a, b):
                change = np.zeros(words.counts[i - a] + 1, np.int64)
                starts = np.unique(batch["starts"][i].values.to_numpy())
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
                keep = np.cumsum(change)[:-1] == 0
                removed.append(len(keep) - int(keep.sum()))
                kept.append(words.text(keep, i - a))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["id", "n_removed", "kept"])


def repeated_windows(docs: DataFrame, folder: str, window: int = 50) -> tuple[DataFrame, DataFrame]:
    """Two frames for documents (id, text).

    The first has a row per document: id, n_words, digest (SHA-256 of all its words
    joined by spaces) and ``copy``, whether an earlier document has the same words.
    The second has the documents that lose part of their words: id, n_removed, kept.
    """
    spark = docs.sparkSession
    small_batches(spark)

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    summary = stored("summary", docs.mapInArrow(_summary, "id long, key long, n_words long, digest binary"))
    places = shared_anchors(docs, lambda words: cover_anchors(words, window - PERIOD + 1))
    texts = stored("texts", texts_with_places(docs, places, summary))
    found = by_hash(texts.mapInArrow(lambda b: _windows(b, window), ROW), after_first)
    starts = stored("starts", found.groupBy(F.col("owner").alias("id")).agg(F.collect_list("place").alias("starts")))
    trimmed = texts.select("id", "text").join(starts, "id").mapInArrow(lambda b: _trim(b, window), "id long, n_removed long, kept binary")
    first = first_texts(summary).select(F.col("owner").alias("key"), F.col("id").alias("first"))
    whole = summary.join(first, "key", "left").select("id", "n_words", "digest", (F.col("id") > F.col("first")).alias("copy"))
    return whole, trimmed


def repeated_window_report(spark: SparkSession, folder: str, window: int = 50) -> DataFrame:
    """Per document: its words, how many an earlier document's windows cover, and a digest of the kept ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    whole, trimmed = repeated_windows(docs, new_location(spark, "repeated_windows"), window)
    gone = F.col("copy") & (F.col("n_words") >= window)
    digests = trimmed.select("id", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    return whole.join(digests, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(gone, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"),
    )
