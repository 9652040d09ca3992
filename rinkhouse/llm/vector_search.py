"""Exact top-k search by inner product over a pivot-distance index.

With one more component that makes all vectors equally long, the largest inner
product is the smallest distance.  The index keeps each vector with its nearest
pivot and its distance from it, sorted by both.  A search takes the annuli around
a pivot from the query's own distance outwards and leaves out, by the triangle
inequality, each annulus that cannot hold anything better than the k-th best so
far.  Bounds only skip work: results are exact, ties going to the smaller id.

Components are integers, floor(scale * x).  Vectors that are null, or hold a null
or non-finite component, take no part; shorter vectors count as padded with
zeros.  Queries are searched in blocks of a fixed size against every row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.session import new_location

PIVOTS = 64
#: Vectors that give each query its first bound; a fixed number, so the driver can hold them.
REFERENCES = 2048
QUERY_BLOCK = 4096
ANNULUS = 512


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as float64, padded with zeros."""
    flat, offsets = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    lengths = np.diff(offsets)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width).astype(np.float64)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(flat)) - np.repeat(offsets[:-1] - offsets[0], lengths)] = flat
    return out


def _distances(rows: np.ndarray, pivots: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    """Distances from pivots after all but queries got the component that makes them ``longest``."""
    squares, own = (pivots**2).sum(1), (rows**2).sum(1)
    extra = np.sqrt(np.maximum(longest - squares, 0))
    lift = 0 if query else np.sqrt(np.maximum(longest - own, 0))[:, None] * extra
    return np.sqrt(np.maximum(own[:, None] * query + longest * (2 - query) - 2 * (rows @ pivots.T + lift), 0))


class TopK:
    """The k best (score, id) of each query so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer vectors, their ids ascending, to the chosen queries."""
        score = self.vectors[rows] @ vectors.T
        score[self.ids[rows][:, None] == ids] = -np.inf
        if len(ids) > self.k:  # among equal scores the first, so the smallest id, comes first
            place = np.argsort(-score, axis=1, kind="stable")[:, : self.k]
            score, ids = np.take_along_axis(score, place, 1), ids[place]
        else:
            ids = np.broadcast_to(ids, score.shape)
        score = np.concatenate((self.score[rows], score), 1)
        ids = np.where(score == -np.inf, np.iinfo(np.int64).max, np.concatenate((self.found[rows], ids), 1))
        best = np.lexsort((ids, -score), axis=-1)[:, : self.k]
        self.score[rows], self.found[rows] = np.take_along_axis(score, best, 1), np.take_along_axis(ids, best, 1)


class PivotIndex:
    """Vectors (id, vector) sorted by nearest pivot and distance, in a written table."""

    def __init__(self, vectors: DataFrame, folder: str):
        spark = vectors.sparkSession
        size = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
        self.longest, self.width = vectors.agg(F.max(size), F.max(F.size("vector"))).first()
        self.rows = None
        if self.longest is None:
            return
        sample = vectors.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).toArrow().combine_chunks()
        self.known_ids = sample["id"].to_numpy()
        self.known = _matrix(pa.concat_arrays(sample["vector"].chunks), self.width)
        self.pivots = np.unique(self.known, axis=0)
        self.pivots = self.pivots[np.random.default_rng(0).permutation(len(self.pivots))[:PIVOTS]]
        pivots, longest, width = self.pivots, self.longest, self.width

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                far = _distances(_matrix(batch["vector"], width), pivots, longest)
                cell = far.argmin(1)
                near = pa.array(far[np.arange(len(cell)), cell])
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(cell, pa.int32()), near], ["id", "vector", "cell", "radius"])

        placed = vectors.select("id", "vector").mapInArrow(assign, "id long, vector array<double>, cell int, radius double")
        placed.repartitionByRange("cell", "radius", "id").sortWithinPartitions("cell", "radius", "id").write.parquet(folder)
        self.rows = spark.read.schema("id long, vector array<double>, cell int, radius double").parquet(folder)

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> DataFrame:
        """Best rows of each task for one block of queries: query_id, vec_id, score."""
        first = TopK(ids, vectors, k)
        order = np.argsort(self.known_ids, kind="stable")
        first.add(np.arange(len(ids)), self.known_ids[order], self.known[order])
        pivots, longest, width = self.pivots, self.longest, self.width
        shared = self.rows.sparkSession.sparkContext.broadcast((ids, vectors, first.score[:, -1]))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, vectors, floor = shared.value
            best, own = TopK(ids, vectors, k), (vectors**2).sum(1)
            away = _distances(vectors, pivots, longest, query=True)
            for batch in batches:
                cell, radius = batch["cell"].to_numpy(), batch["radius"].to_numpy()
                rows, at = _matrix(batch["vector"], width), batch["id"].to_numpy()
                cuts = np.unique(np.concatenate((np.arange(0, len(cell), ANNULUS), np.flatnonzero(np.diff(cell)) + 1, [len(cell)])))
                middle = np.median(away, axis=0)[cell[cuts[:-1]]]
                for i in np.argsort(np.abs(radius[cuts[:-1]] - middle)):  # outwards from the queries' distance
                    a, b = cuts[i], cuts[i + 1]
                    gap = np.maximum(radius[a] - away[:, cell[a]], away[:, cell[a]] - radius[b - 1])
                    least = np.maximum(floor, best.score[:, -1])
                    # A score s lies at the distance sqrt(own + longest - 2 s); a hair of slack covers rounding.
                    reach = np.sqrt(np.maximum(own + longest - 2 * least, 0))
                    chosen = np.flatnonzero(gap <= reach * (1 + 1e-9) + 1e-3)
                    if len(chosen):
                        order = a + np.argsort(at[a:b], kind="stable")
                        best.add(chosen, at[order], rows[order])
            query, place = np.nonzero((best.score >= floor[:, None]) & (best.score > -np.inf))
            yield pa.RecordBatch.from_pydict(
                {"query_id": ids[query], "vec_id": best.found[query, place], "score": best.score[query, place].astype(np.int64)}
            )

        return self.rows.mapInArrow(scan, "query_id long, vec_id long, score long")


def whole_vectors(vectors: DataFrame, id_column: str, column: str, scale: int = 256) -> DataFrame:
    """(id, vector) with components floor(scale * x), for the rows that take part."""

    def odd(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)

    usable = F.col(column).isNotNull() & F.col(id_column).isNotNull() & ~F.exists(column, odd)
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.filter(usable).select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """The k best other vectors of each query: query_id, rank, vec_id, score.

    Both frames have (id, vector).  ``folder`` takes the index.
    """
    spark, index = vectors.sparkSession, PivotIndex(vectors, folder)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    if index.rows is not None:
        least = None
        while True:  # the next block of queries by id
            block = queries if least is None else queries.filter(F.col("id") > least)
            block = block.dropDuplicates(["id"]).orderBy("id").limit(QUERY_BLOCK).toArrow().combine_chunks()
            if not len(block):
                break
            ids, column = block["id"].to_numpy(), pa.concat_arrays(block["vector"].chunks)
            found = found.union(index.search(ids, _matrix(column, index.width), k))
            least = int(ids[-1])
            if len(block) < QUERY_BLOCK:
                break
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k embeddings with the highest inner product, for every embedding whose id is divisible by 50."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(vectors, vectors.filter(F.col("id") % 50 == 0), new_location(spark, "vectors"), k)
