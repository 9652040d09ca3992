"""Passages of 50 words or more that several documents hold, by the suffixes around shared minimisers.

Of each run of 31 short word windows, the one with the smallest hash is a minimiser.
Equal passages choose equal minimisers, so only suffixes that start up to 30 words
before a minimiser of several texts can begin a shared passage.  Those suffixes are
grouped by their first 50 words: where a group has several documents, each of them
shares these words.  Every document of a group counts, however often one document
repeats the passage, and overlapping passages are joined.

Documents of one batch that share a suffix are settled there, and one of them meets
the other batches, so a passage in a third of all documents does not burden one task.
Documents with equal words repeat each other whole.  Null and empty texts hold no
passage.  The first words are compared by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm.passages import dealt_by_hash, group_bounds, in_several, shared_anchors, text_keys, texts_with_places, whole_groups
from rinkhouse.llm.words import Words, find_words, slices, small_batches
from rinkhouse.session import new_location

#: Words of a short window, and windows of which the smallest is chosen; they add up to one more than a passage.
START, CHOICE = 20, 31
PASSAGE = START + CHOICE - 1

_SUFFIX = "hash long, owner long, place long, settled boolean, end long, other long"
_SPAN = "id long, start long, end long, other long"


def _running(values: np.ndarray, pick: np.ufunc, n: int, fill: int) -> np.ndarray:
    """``pick`` over each value and the n - 1 after it."""
    out, width = np.append(values, np.full(n, fill, np.uint64)), 1
    while width < n:
        step = min(width, n - width)
        out[:-step] = pick(out[:-step], out[step:])
        width += step
    return out[: len(values)]


def minimisers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a kept suffix starts, and the hash of its first words."""
    full, starts = words.window_starts(PASSAGE), words.window_starts(START)
    hashes = np.full(len(words.hashes), 2**64 - 1, np.uint64)
    hashes[starts] = words.window_hashes(starts, START)
    least = np.zeros(len(hashes), np.uint64)
    least[full] = _running(hashes, np.minimum, CHOICE, 2**64 - 1)[full]
    chosen = _running(least[::-1], np.maximum, CHOICE, 0)[::-1] == hashes
    at = starts[chosen[starts]]
    return at, hashes[at]


def _partners(owner: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The smallest other owner in each row's group; owners ascend within groups, and a lone owner gets no valid one."""
    least = owner[bounds[:-1]][group]
    second = np.minimum.reduceat(np.where(owner > least, owner, np.iinfo(np.int64).max), bounds[:-1])
    return np.where(owner > least, least, second[group])


def _joined(owner: np.ndarray, start: np.ndarray, end: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping or touching spans of an owner as one; of their other documents the smallest."""
    order = np.lexsort((start, owner))
    owner, start, end, other = owner[order], start[order], end[order], other[order]
    apart = np.repeat(np.arange(len(b := group_bounds(owner)) - 1), np.diff(b)) * (end.max() + 1)
    new = np.ones(len(owner), bool)
    new[1:] = (start + apart)[1:] > np.maximum.accumulate(end + apart)[:-1]
    at = np.flatnonzero(new)
    return owner[at], start[at], np.maximum.reduceat(end, at), np.minimum.reduceat(other, at)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes near shared minimisers; those that another document of the batch shares are settled and joined to passages."""
    names = [f.split()[0] for f in _SUFFIX.split(", ")]

    def rows(hashes: np.ndarray, owner: np.ndarray, start: np.ndarray, settled: bool, end: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
        columns = [hashes.view(np.int64), owner, start, np.full(len(owner), settled), end, other]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    for batch in batches:
        parts, ids = [], batch["id"].to_numpy()
        for a, b, data, offsets in slices(batch["text"]):
            words = find_words(data, offsets)
            places = batch["places"].slice(a, b - a)
            first = np.repeat(words.first[:-1], pc.list_value_length(places).to_numpy(zero_copy_only=False))
            at = first + places.flatten().to_numpy()
            size = len(words.hashes) + 1
            near = np.cumsum(np.bincount(np.maximum(at - CHOICE + 1, first), minlength=size) - np.bincount(at + 1, minlength=size))
            start = words.window_starts(PASSAGE)
            start = start[near[start] > 0]
            row = np.searchsorted(words.first, start, "right") - 1
            parts.append((words.window_hashes(start, PASSAGE), ids[a + row], start - words.first[row]))
        if not parts:
            continue
        hashes, owner, place = map(np.concatenate, zip(*parts, strict=True))
        if not len(hashes):
            continue
        order = np.lexsort((place, owner, hashes))
        hashes, owner, place = hashes[order], owner[order], place[order]
        bounds = group_bounds(hashes)
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        shared = in_several(bounds, owner, group)
        if shared.any():
            known = _joined(*(x[shared] for x in (owner, place, place + PASSAGE, _partners(owner, bounds, group))))
            yield rows(np.arange(len(known[0])), *known[:2], True, *known[2:])
        meets = ~shared
        meets[bounds[:-1]] = True
        yield rows(hashes[meets], owner[meets], place[meets], False, place[meets] + PASSAGE, owner[meets])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settled passages, and the first words of suffixes that several documents share."""
    for batch in whole_groups(batches):
        keep = batch["settled"].to_numpy(zero_copy_only=False).copy()
        owner, other = batch["owner"].to_numpy(), batch["other"].to_numpy().copy()
        open_rows = np.flatnonzero(~keep)
        if len(open_rows):
            bounds = group_bounds(batch["hash"].to_numpy()[open_rows])
            group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            keep[open_rows] = in_several(bounds, owner[open_rows], group)
            other[open_rows] = _partners(owner[open_rows], bounds, group)
        columns = [batch["owner"], batch["place"], batch["end"], pa.array(other)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "start", "end", "other"]).filter(pa.array(keep))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The joined spans of each document."""
    for batch in batches:
        if len(batch):
            owner = np.repeat(batch["id"].to_numpy(), pc.list_value_length(batch["spans"]).to_numpy(zero_copy_only=False))
            spans = batch["spans"].flatten()
            found = _joined(owner, *(spans.field(n).to_numpy() for n in ("start", "end", "other")))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["id", "start", "end", "other"])


def repeated_passages(docs: DataFrame, folder: str) -> DataFrame:
    """Passages of documents (id, text) that another document holds too: id, start and end word, other.

    ``other`` is the smallest id found to share some of the passage.
    """
    spark = docs.sparkSession
    small_batches(spark)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(w := find_words(d, o), text_keys(w)) for _, _, d, o in slices(batch["text"])]
            if found:
                columns = [batch["id"], *(pa.array(np.concatenate(c)) for c in ([k for _, k in found], [w.counts for w, _ in found]))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "n_words"])

    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    docs.mapInArrow(keys, "id long, key long, n_words long").write.parquet(f"{folder}/summary")
    summary = spark.read.schema("id long, key long, n_words long").parquet(f"{folder}/summary")
    texts = texts_with_places(docs, shared_anchors(docs, minimisers), summary)
    spans = dealt_by_hash(texts.mapInArrow(_suffixes, _SUFFIX)).mapInArrow(_shared, _SPAN)
    parts = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end", "other")).alias("spans")).mapInArrow(_passages, _SPAN)

    copies = summary.filter(F.col("n_words") >= PASSAGE).groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    other = F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(F.col("first"))
    whole = summary.join(copies, "key").select("id", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"), other.alias("other"))
    return whole.union(parts.join(copies.select(F.col("first").alias("id")), "id", "left_anti"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that documents share: doc_id, first word, end word, another document with it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    found = repeated_passages(docs, new_location(spark, "repeated_passages"))
    return found.select(F.col("id").alias("doc_id"), F.col("start").alias("start_word"), F.col("end").alias("end_word"), F.col("other").alias("other_doc_id"))
