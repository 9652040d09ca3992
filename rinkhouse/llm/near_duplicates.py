"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Two documents are linked if their sets of word shingles overlap by ``percent`` of
their union or more.  Documents with equal sets count as one from the start.  The
others get 120 minima of hashed shingles: bands of four minima put candidates into
common buckets, and the low four bits of every minimum, packed into a signature,
estimate the overlap of two candidates by counting bits, less what equal bits by
chance add.  A pair at the limit shares no bucket with a probability below 1e-6.

Buckets are never expanded into pairs.  Each member is first compared with one
member that a hash picks for the bucket, which joins most copies.  Buckets that
still hold several components are then searched for links between them, in tiles
of bounded size, so a group may hold any share of all documents.

A document without words has an empty set and is linked with nothing.  A document
with a null id joins the component of an equal set, but is not compared with near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm.components import connected_components
from rinkhouse.llm.words import find_words, slices, small_batches
from rinkhouse.session import new_location

BANDS, ROWS, BITS = 30, 4, 4
#: How far below the limit an estimate may lie: six of its standard deviations.
SLACK = 0.2
#: Documents on either side of a tile.
TILE_A, TILE_B = 256, 1024

_MINIMA = BANDS * ROWS
_FACTORS = np.random.default_rng(7).integers(0, 2**31, _MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SKETCH = "id long, n_shingles long, key_a long, key_b long, bands array<long>, signature array<long>"


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; A-Z count as a-z."""
    for a, b, data, offsets in slices(column):
        found = find_words(data, offsets, lower=True)
        start = found.window_starts(words)
        hashes = found.window_hashes(start, words)
        cuts = np.searchsorted(start, found.first)
        for i, n in enumerate(found.counts):
            if 0 < n < words:
                yield found.window_hashes(found.first[i : i + 1], n)
            else:
                yield np.unique(hashes[cuts[i] : cuts[i + 1]])


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["id"].fill_null(0).to_numpy()
        keys = np.zeros((len(ids), 3), np.int64)
        minima = np.full((len(ids), _MINIMA), 2**32 - 1, np.uint32)
        for i, shingles in enumerate(shingle_sets(batch["text"], words)):
            if len(shingles):
                sums = shingles.sum(), (shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum()
                keys[i] = len(shingles), *np.array(sums).view(np.int64)
                for part in np.array_split(shingles.astype(np.uint32), 1 + len(shingles) // 4096):
                    minima[i] = np.minimum(minima[i], (part[:, None] * _FACTORS).min(0))
            else:
                keys[i] = 0, ids[i], batch["id"][i].as_py() is None  # a set of its own
        bands = (minima[:, ::2].astype(np.uint64) << np.uint64(32) | minima[:, 1::2]).reshape(len(ids) * BANDS, ROWS // 2)
        band = np.tile(np.arange(BANDS, dtype=np.uint64), len(ids))
        for part in bands.T:
            band = (band ^ part) * np.uint64(0x9E3779B97F4A7C15)
            band ^= band >> np.uint64(29)
        low = (minima * np.uint32(0x85EBCA6B) >> np.uint32(13)).astype(np.uint8) & np.uint8(2**BITS - 1)
        packed = np.zeros((len(ids), 64), np.uint8)
        packed[:, : _MINIMA // 2] = low[:, ::2] << 4 | low[:, 1::2]
        lists = [
            pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * width, pa.int32()), pa.array(flat))
            for width, flat in ((BANDS, band.view(np.int64)), (8, packed.view(np.int64).ravel()))
        ]
        yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, keys.T), *lists], ["id", "n_shingles", "key_a", "key_b", "bands", "signature"])


def estimated_overlap(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed signatures."""

    def unequal(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        return F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 2)).bitwiseAND(F.lit(0x1111111111111111)))

    equal = 1 - F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda s, x: s + x) / _MINIMA
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def _confirmed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(shingle_sets(batch["text_a"], words), shingle_sets(batch["text_b"], words), strict=True):
            both = _overlap(x, y)
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _tile_links(tile: pa.Table, words: int, percent: int) -> pa.Table:
    """Links between the searching and the searched documents of a tile: one for each document and component."""
    ids, component = tile["id"].to_numpy(), tile["component"].to_numpy()
    searching = tile["searching"].to_numpy()
    sets = [s for chunk in tile["text"].chunks for s in shingle_sets(chunk, words)]
    sizes = np.array([len(s) for s in sets])
    left, right = np.flatnonzero(searching), np.flatnonzero(~searching)
    out = {"a": [], "b": []}
    if len(left) and len(right):
        hashes = np.concatenate([sets[i] for i in left])
        owner = np.repeat(np.arange(len(left)), sizes[left])
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        for j in right:
            low, high = np.searchsorted(hashes, sets[j], "left"), np.searchsorted(hashes, sets[j], "right")
            n = high - low
            place = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            both = np.bincount(owner[place], minlength=len(left))
            linked = 100 * both >= percent * (sizes[left] + sizes[j] - both)
            for i in left[linked & (component[left] != component[j])]:
                out["a"].append(ids[i])
                out["b"].append(ids[j])
    links = pa.table(out, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    if len(links):
        other = dict(zip(ids.tolist(), component.tolist(), strict=True))
        first = {(a, other[b]): i for i, (a, b) in enumerate(zip(*(c.to_pylist() for c in links.columns), strict=True))}
        links = links.take(list(first.values()))
    return links


def near_duplicates(docs: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of each document (id, text): id, n_shingles, component_id, the smallest id that links lead to.

    Intermediate tables go to ``folder``.
    """
    spark = docs.sparkSession
    small_batches(spark)

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    sketches = stored("sketches", docs.mapInArrow(lambda b: _sketches(b, words), _SKETCH))
    same = ["n_shingles", "key_a", "key_b"]
    first = F.min(F.struct("id", "bands", "signature")).alias("first")
    sets = stored("sets", sketches.filter("id is not null").groupBy(*same).agg(first).select(*same, "first.*"))

    in_bands = sets.filter("n_shingles > 0").select("id", F.explode("bands").alias("band"))
    picked = F.min(F.struct(F.xxhash64("id", "band").alias("order"), "id"))["id"]
    buckets = in_bands.groupBy("band").agg(picked.alias("picked"), F.count("*").alias("n")).filter("n > 1")
    members = stored("members", in_bands.join(buckets.drop("n"), "band"))
    texts = stored("texts", docs.join(members.select("id").distinct(), "id").dropDuplicates(["id"]))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("signature").alias(f"s_{name}"))

    def text(name: str) -> DataFrame:
        return texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))

    pairs = members.filter("id <> picked").select(F.greatest("id", "picked").alias("a"), F.least("id", "picked").alias("b")).distinct()
    likely = pairs.join(side("a"), "a").join(side("b"), "b").filter(
        (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & (estimated_overlap(F.col("s_a"), F.col("s_b")) >= percent / 100 - SLACK)
    )
    compared = likely.select("a", "b").join(text("a"), "a").join(text("b"), "b")
    links = stored("links", compared.mapInArrow(lambda b: _confirmed(b, words, percent), "a long, b long"))
    found = connected_components(links, f"{folder}/first")

    component = F.coalesce("component", "id").alias("component")
    placed = members.select("band", "id").join(found, "id", "left").select("band", "id", component)
    shares = placed.groupBy("band", "component").count()
    main = shares.groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n"))
    mixed = placed.join(main.filter("n > 1").drop("n"), "band").select("main", "id", "component").distinct()
    mixed = stored("mixed", mixed.withColumn("searching", F.col("component") != F.col("main")))
    tiles = mixed.groupBy("main").agg(
        F.ceil(F.count_if("searching") / TILE_A).cast("int").alias("n_a"), F.ceil(F.count("*") / TILE_B).cast("int").alias("n_b")
    )
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    dealt = mixed.join(tiles, "main")
    # Every document is searched; those outside the main component search as well.
    searched = dealt.select("main", "id", "component", F.lit(False).alias("searching"), F.explode(F.sequence(F.lit(0), F.col("n_a") - 1)).alias("i"), (spread % F.col("n_b")).alias("j"))
    searching = dealt.filter("searching").select("main", "id", "component", "searching", (spread % F.col("n_a")).alias("i"), F.explode(F.sequence(F.lit(0), F.col("n_b") - 1)).alias("j"))
    rows = searched.withColumn("i", F.col("i").cast("long")).union(searching.withColumn("j", F.col("j").cast("long"))).join(texts, "id")
    more = rows.groupBy("main", "i", "j").applyInArrow(lambda t: _tile_links(t, words, percent), "a long, b long")
    found = connected_components(links.union(stored("more", more)), f"{folder}/last")

    classes = sets.join(found, "id", "left").select(*same, component.alias("component_id"))
    return sketches.select("id", *same).join(classes, same, "left").select("id", "n_shingles", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document by 3-word shingles that overlap by 85 %; one document of each is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    found = near_duplicates(docs, new_location(spark, "near_duplicates"), words=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
