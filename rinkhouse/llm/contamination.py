"""Benchmark items inside documents, up to a budget of edits, by counting shared q-grams.

An item of m bytes that stands in a text with at most e edits leaves m - q + 1 - q*e
of its q-grams whole, on diagonals that differ by e at most.  Texts are cut into cells
as long as the item, and only where a cell has half of this number are q-grams counted
in overlapping bands of diagonals.  Bands that reach the number are aligned.  The
alignment stays within the band and gives the exact number of edits.  A-Z count as a-z;
positions are bytes of the text, the end exclusive.

A run of equal signs gives a cell one q-gram, however long it is, so separator lines and
indented code cost no more than prose.  Items under ``2 * Q`` bytes allow no edits and
are found where they stand as whole words.

Each item is reported once for each row that holds it, with the fewest edits and, among
equal ones, the first place.  Repeated rows are searched one by one; repeated items count
once.  Null and empty texts hold nothing, and items that are null or empty stand nowhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm.words import LOWER, group_starts, slices, small_batches, span_hashes

Q = 8
#: Edits allowed for each byte of an item.
EDIT_RATE = 0.1
#: Bytes of items that are searched together.
BLOCK_BYTES = 32 << 20

_FACTOR, _SHIFT, _ONE = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - 22), 1 << 40
#: Candidates aligned at once, and pairs of a q-gram and an item that are counted at once.
_TOGETHER, _PAIRS = 256, 1 << 21
_FOUND = "array<struct<item_id:long,start:long,end:long,edits:long>>"
#: Bytes of words: digits, letters and all signs beyond ASCII.
_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _grams(data: np.ndarray) -> np.ndarray:
    """The Q bytes from each place, as one integer."""
    out = np.zeros(max(len(data) - Q + 1, 0), np.uint64)
    for k in range(Q):
        out |= data[k : k + len(out)].astype(np.uint64) << np.uint64(8 * k)
    return out


def _expanded(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The places first, first + 1, ... of each run of n."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


class Cells:
    """Finds the cells of a text that share enough q-grams with items of about one length."""

    def __init__(self, size: int, items: np.ndarray, texts: list[np.ndarray], least: np.ndarray):
        self.size, self.least = size, least
        grams = [np.unique(_grams(texts[i]), return_counts=True) for i in items]
        gram, places = (np.concatenate([g[k] for g in grams]) for k in (0, 1))
        item = np.repeat(items, [len(g[0]) for g in grams])
        order = np.argsort(gram, kind="stable")
        self.item, self.places = item[order], places[order]
        first = group_starts(gram[order])
        self.grams, self.first = gram[order][first], np.append(first, len(order))

    def strong(self, grams: np.ndarray, at: np.ndarray, row: np.ndarray) -> Iterator[np.ndarray]:
        """(item, row, cell) of the cells with half of the q-grams that an item must keep."""
        gram = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[gram] == grams
        gram, row, cell = gram[known], row[known], at[known] // self.size
        if not len(gram):
            return
        first = group_starts(row, cell)
        row, cell, group = row[first], cell[first], np.repeat(np.arange(len(first)), np.diff(np.append(first, len(gram))))
        group, gram = np.divmod(np.unique(group * len(self.grams) + gram), len(self.grams))
        n = self.first[gram + 1] - self.first[gram]
        bounds = np.append(group_starts(group), len(group))
        total = np.append(0, np.cumsum(n))[bounds]
        a = 0
        while a < len(bounds) - 1:
            b = max(a + 1, int(np.searchsorted(total, total[a] + _PAIRS, "right")) - 1)
            part = slice(bounds[a], bounds[b])
            hit = _expanded(self.first[gram[part]], n[part])
            pair = np.stack((self.item[hit], np.repeat(group[part], n[part])))
            order = np.lexsort(pair)
            pair = pair[:, order]
            start = group_starts(*pair)
            item, where = pair[:, start]
            enough = 2 * np.add.reduceat(self.places[hit][order], start) >= self.least[item]
            yield np.stack((item, row[where], cell[where]))[:, enough]
            a = b


class Items:
    """Benchmark items with an index of their q-grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.texts = ids, [LOWER[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.budget = np.minimum((EDIT_RATE * sizes).astype(np.int64), (sizes - Q) // Q)
        self.least = sizes - Q + 1 - Q * self.budget
        long = np.flatnonzero(sizes >= 2 * Q)
        # A place of an item is at most as long as a cell, so it lies in two neighbouring ones.
        size = 1 << np.ceil(np.log2(np.maximum(sizes + self.budget, 1))).astype(np.int64)
        self.cells = [Cells(int(s), long[size[long] == s], self.texts, self.least) for s in np.unique(size[long])]
        self.maybe = np.zeros(1 << 22, bool)
        for cells in self.cells:
            self.maybe[(cells.grams * _FACTOR) >> _SHIFT] = True
        self.short = {}
        for n in np.unique(sizes[(sizes > 0) & (sizes < 2 * Q)]).tolist():
            own = np.flatnonzero(sizes == n)
            joined = np.concatenate([self.texts[i] for i in own])
            hashes = span_hashes(joined, n * np.arange(len(own)), n * np.arange(1, len(own) + 1))
            order = np.argsort(hashes, kind="stable")
            self.short[n] = hashes[order], own[order]

    def find(self, text: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Row, item, start, end and edits of the best place of each item in each row."""
        text = LOWER[text]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        waiting: list[tuple[int, int, int]] = []
        for item, row, low in self._bands(text, offsets, best):
            waiting.append((item, row, low))
            if len(waiting) == _TOGETHER:
                self._align(text, offsets, waiting, best)
                waiting = []
        if waiting:
            self._align(text, offsets, waiting, best)
        return [(r, i, start, end, edits) for (r, i), (edits, start, end) in best.items()] + self._whole_words(text, offsets)

    def _align(self, text: np.ndarray, offsets: np.ndarray, bands: list[tuple[int, int, int]], best: dict) -> None:
        item, row, low = np.array(bands).T
        step = self.budget[item] + 1
        found = align([self.texts[i] for i in item], [text[offsets[r] : offsets[r + 1]] for r in row], low, low + 2 * step, step - 1)
        for r, i, one in zip(row.tolist(), item.tolist(), found, strict=True):
            if one and one < best.get((r, i), (math.inf,)):
                best[r, i] = one

    def _bands(self, text: np.ndarray, offsets: np.ndarray, best: dict) -> Iterator[tuple[int, int, int]]:
        """Item, row and first diagonal of each band with enough q-grams, in order of place for each item and row."""
        grams = _grams(text)
        at = np.flatnonzero(self.maybe[(grams * _FACTOR) >> _SHIFT])
        row = np.searchsorted(offsets, at, "right") - 1
        at, row = at[at + Q <= offsets[row + 1]], row[at + Q <= offsets[row + 1]]
        for cells in self.cells:
            strong = np.concatenate([np.zeros((3, 0), np.int64), *cells.strong(grams[at], at, row)], 1)
            item, rows, cell = strong = strong[:, np.lexsort(strong[::-1])]
            follows = np.zeros(len(cell), bool)
            follows[1:] = (item[1:] == item[:-1]) & (rows[1:] == rows[:-1]) & (cell[1:] == cell[:-1] + 1)
            low = np.maximum((cell - ~follows) * cells.size, offsets[rows])
            high = np.minimum((cell + 2) * cells.size, offsets[rows + 1])
            last = -1
            for i, r, a, b in zip(*(x.tolist() for x in (item, rows, low, high)), strict=True):
                if best.get((r, i), (1,))[0] == 0:
                    continue  # no later place is better
                if i != last:
                    last, signs, own = i, np.bincount(self.texts[i], minlength=256), _grams(self.texts[i])
                    places = np.argsort(own, kind="stable")
                    own = own[places]
                # Each sign that the text lacks is an edit.
                if np.maximum(signs - np.bincount(text[a:b], minlength=256), 0).sum() <= self.budget[i]:
                    for diagonal in _full_bands(own, places, grams[a : b - Q + 1], int(self.budget[i]) + 1, self.least[i]):
                        yield i, r, a - int(offsets[r]) + diagonal

    def _whole_words(self, text: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """The first place of each short item in each row where no letter or digit of a word adjoins it."""
        out = []
        if self.short:
            edge = np.ones(len(text) + 1, bool)
            edge[1:-1] = ~(_WORD[text[1:]] & _WORD[text[:-1]])
            edge[offsets] = True
        for n, (hashes, items) in self.short.items():
            start = np.flatnonzero(edge[: max(len(edge) - n, 0)] & edge[n:])
            row = np.searchsorted(offsets, start, "right") - 1
            start, row = start[start + n <= offsets[row + 1]], row[start + n <= offsets[row + 1]]
            found = span_hashes(text, start, start + n)
            low, high = (np.searchsorted(hashes, found, side) for side in ("left", "right"))
            pairs = np.stack((np.repeat(row, high - low), items[_expanded(low, high - low)]))
            place = np.repeat(start - offsets[row], high - low)
            (row, item), first = np.unique(pairs, axis=1, return_index=True)
            out += [(r, i, a, a + n, 0) for r, i, a in zip(row.tolist(), item.tolist(), place[first].tolist(), strict=True)]
        return out


def _full_bands(own: np.ndarray, places: np.ndarray, grams: np.ndarray, step: int, least: int) -> list[int]:
    """First diagonals of the bands, two steps wide, in which ``least`` places of an item have their q-gram in the text.

    ``own`` holds the item's q-grams in order and ``places`` where they stand.  Within a
    stretch of one step, equal q-grams of the text count once; a stretch can lie on two
    steps of diagonals, so its q-grams count for every band that either belongs to.
    """
    first = np.minimum(np.searchsorted(own, grams), len(own) - 1)
    at = np.flatnonzero(own[first] == grams)
    stretches = len(grams) // step + 1
    first, stretch = np.divmod(np.unique(first[at] * stretches + at // step), stretches)
    n = np.searchsorted(own, own[first], "right") - first
    place = places[_expanded(first, n)]
    band = (np.repeat(stretch, n) * step - place) // step
    shift = len(own) // step + 3
    keys = np.unique(np.concatenate([(band + k + shift) * len(own) + place for k in (-1, 0, 1)]))
    return ((np.flatnonzero(np.bincount(keys // len(own)) >= least) - shift) * step).tolist()


def align(
    items: list[np.ndarray], texts: list[np.ndarray], low: np.ndarray, high: np.ndarray, budget: np.ndarray
) -> list[tuple[int, int, int] | None]:
    """Fewest edits, start and end of each item in its text on diagonals from ``low`` to below ``high``, if within the budget.

    A path with e edits keeps to e + 1 diagonals, so one band holds it whole.
    """
    width = high - low
    most, long = int(width.max()), np.array([len(t) for t in items])
    signs = np.full((len(items), int(long.max())), 257, np.int16)
    padded = np.full((len(items), signs.shape[1] + most), 256, np.int16)  # no byte equals what stands outside the text
    for i, (item, text) in enumerate(zip(items, texts, strict=True)):
        signs[i, : len(item)] = item
        a, b = max(0, int(low[i])), min(len(text), int(low[i]) + padded.shape[1])
        if a < b:
            padded[i, a - low[i] : b - low[i]] = text[a:b]
    ends = np.array([len(t) for t in texts])[:, None]
    column, slope, wall = low[:, None] + np.arange(most), np.arange(most) * _ONE, np.int64(1 << 61)
    outside = np.arange(most) >= width[:, None]
    # Each cell holds its edits and, below them, where its path began.
    cell = np.where((column < 0) | (column > ends) | outside, wall, np.arange(most))
    live = np.arange(len(items))
    out: list[tuple[int, int, int] | None] = [None] * len(items)
    for i in range(signs.shape[1]):
        new = cell + _ONE * (padded[:, i : i + most] != signs[:, i : i + 1])
        new[:, :-1] = np.minimum(new[:, :-1], cell[:, 1:] + _ONE)
        new = np.minimum.accumulate(new - slope, 1) + slope
        column += 1
        new[(column < 0) | (column > ends) | outside] = wall
        cell = new
        for k in np.flatnonzero(long[live] == i + 1):
            end = int(cell[k].argmin())
            edits, begin = divmod(int(cell[k, end]), _ONE)
            if edits <= budget[live[k]]:
                out[live[k]] = edits, int(low[live[k]]) + begin, int(column[k, end])
        if i % 16 == 15:  # go on with those that can still end within their budget
            on = (long[live] > i + 1) & (cell.min(1) // _ONE <= budget[live])
            if not on.any():
                break
            if not on.all():
                live, signs, padded, ends, column, outside, cell = (x[on] for x in (live, signs, padded, ends, column, outside, cell))
    return out


def contamination_finder(items: DataFrame):
    """A function of a text column that gives the items (id, text) found in it: item_id, start, end, edits."""
    small_batches(items.sparkSession)
    items = items.filter("id is not null and text is not null").select(F.col("id").cast("long").alias("id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    finders = []
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).orderBy("id", "text").collect()
        finders.append(_finder(items.sparkSession.sparkContext.broadcast(([r.id for r in rows], [r.text for r in rows]))))

    def find(text: Column | str) -> Column:
        return F.concat(F.array().cast(_FOUND), *(f(text) for f in finders))

    return find


def _finder(shared):
    index: list[Items] = []

    @F.arrow_udf(_FOUND)
    def find(column: pa.Array) -> pa.Array:
        if not index:
            index.append(Items(*shared.value))
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for a, _, data, offsets in slices(column):
            for row, item, start, end, edits in index[0].find(data, offsets):
                out[a + row].append({"item_id": index[0].ids[item], "start": start, "end": end, "edits": edits})
        whole = pa.struct([(name, pa.int64()) for name in ("item_id", "start", "end", "edits")])
        return pa.array(out, pa.list_(whole))

    return find.asNondeterministic()  # else a filter on what is found searches the texts twice


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document: doc_id, item_id, start, end, edits."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", contamination_finder(items)("text").alias("found")).select("doc_id", F.inline("found"))
