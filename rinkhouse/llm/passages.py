"""Places that texts share, found by hashes in one shuffle that no frequent hash can burden.

Rows with equal hashes must meet, but a hash may stand in a third of all texts.
So each batch first settles what it can by itself and sends one text's rows for a
hash; what it has settled travels by document instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.words import Words, find_words, slices

ROW = "hash long, owner long, place long, settled boolean"
_NAMES = ["hash", "owner", "place", "settled"]


def rows(hashes: np.ndarray, owner: np.ndarray, place: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
    columns = [hashes.view(np.int64), owner.astype(np.int64, copy=False), place.astype(np.int64, copy=False), settled]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _NAMES)


def group_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end."""
    return np.concatenate(([0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [len(sorted_values)]))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by hash, cut so that equal hashes stand in one batch."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        batch = table.to_batches()[0] if len(table) else batch
        hashes = batch["hash"].to_numpy()
        last = int(np.searchsorted(hashes, hashes[-1])) if len(hashes) else 0
        held = batch.slice(last)
        if last:
            yield batch.slice(0, last)
    if held is not None and len(held):
        yield held


def dealt_by_hash(found: DataFrame) -> DataFrame:
    """Open rows of a hash together and in order; settled rows go anywhere."""
    meeting = F.when(F.col("settled"), F.xxhash64("owner", "place")).otherwise(F.col("hash"))
    return found.repartition(meeting).sortWithinPartitions("hash", "owner")


def by_hash(found: DataFrame, judge: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(owner, place) of settled rows and of those that ``judge`` picks among all rows of a hash.

    ``judge`` gets bounds of groups of equal hashes, the owners in ascending order
    within each, and the group of each row.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            settled = batch["settled"].to_numpy(zero_copy_only=False)
            keep = settled.copy()
            open_rows = np.flatnonzero(~settled)
            if len(open_rows):
                bounds = group_bounds(batch["hash"].to_numpy()[open_rows])
                group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                keep[open_rows] = judge(bounds, batch["owner"].to_numpy()[open_rows], group)
            yield batch.select(["owner", "place"]).filter(pa.array(keep))

    return dealt_by_hash(found).mapInArrow(pick, "owner long, place long")


def in_several(bounds: np.ndarray, owner: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Rows whose hash has more than one owner."""
    return (owner[bounds[:-1]] != owner[bounds[1:] - 1])[group]


def after_first(bounds: np.ndarray, owner: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Rows whose hash has a smaller owner."""
    return owner > owner[bounds[:-1]][group]


def text_keys(words: Words) -> np.ndarray:
    """One number for the whole word sequence of each row; 0 without words."""
    keys = np.zeros(len(words.counts), np.int64)
    some = words.counts > 0
    keys[some] = words.window_hashes(words.first[:-1][some], words.counts[some]).view(np.int64)
    return keys


def shared_anchors(docs: DataFrame, anchors: Callable[[Words], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Places at which different texts (id, text) have an anchor in common: owner (the text's key) and place (a word).

    ``anchors`` gives the words at which anchors start, ascending, and their hashes.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, _, data, offsets in slices(batch["text"]):
                words = find_words(data, offsets)
                at, hashes = anchors(words)
                row = np.searchsorted(words.first, at, "right") - 1
                parts.append((hashes, text_keys(words)[row], at - words.first[row]))
            if not parts:
                continue
            hashes, owner, place = map(np.concatenate, zip(*parts, strict=True))
            order = np.lexsort((place, owner, hashes))
            hashes, owner, place = hashes[order], owner[order], place[order]
            new = np.ones(len(order), bool)  # copies of a text in one batch give the same rows
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]) | (place[1:] != place[:-1])
            hashes, owner, place = hashes[new], owner[new], place[new]
            if len(hashes):
                bounds = group_bounds(hashes)
                group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                shared = in_several(bounds, owner, group)
                yield rows(hashes, owner, place, shared)
                # One owner of each shared hash also meets the other batches.
                first = np.flatnonzero(shared[bounds[:-1]])
                yield rows(hashes[bounds[first]], owner[bounds[first]], place[bounds[first]], np.zeros(len(first), bool))

    return by_hash(docs.select("text").mapInArrow(find, ROW), in_several)


def first_texts(summary: DataFrame) -> DataFrame:
    """Smallest id of each text: owner (the text's key) and id, from (id, key)."""
    return summary.groupBy(F.col("key").alias("owner")).agg(F.min("id").alias("id"))


def texts_with_places(docs: DataFrame, places: DataFrame, summary: DataFrame) -> DataFrame:
    """(id, text, places) of one document for each text that has shared places."""
    marked = places.groupBy("owner").agg(F.collect_set("place").alias("places"))
    return docs.join(marked.join(first_texts(summary), "owner").select("id", "places"), "id").dropDuplicates(["id"])
