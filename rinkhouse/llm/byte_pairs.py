"""Byte-level BPE encoding and decoding by merge replay over a batch's vocabulary.

The different words of a slice of texts are laid out as one row of tokens.  An
index leads from each mergeable pair, named by the rank of what it makes, to its
places; the lowest rank is applied to all words at once, and only the pairs
beside a merge are looked up again.  Within a word merges run leftmost first, so
the ids are those of one-word-at-a-time encoding.

A null text counts as empty and has no tokens; decoding gives back exactly the
text's bytes.  Texts are never cut: a slice holds whole rows.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm.words import slices, small_batches, span_hashes

_SHIFT = np.uint64(64 - 18)
_NONE = np.int32(2**31 - 1)
#: Bytes of text whose vocabulary is encoded at once.
BATCH_BYTES = 8 << 20
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kind = {"L": _LETTER, "N": _NUMBER}
    out = np.fromiter((kind.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8)
    out[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return out


def word_starts(data: np.ndarray, offsets: np.ndarray, join_space: bool = True) -> np.ndarray:
    """Bytes at which the words of the rows start.

    A word is an English contraction ending ('s, 't, 're, 've, 'm, 'll, 'd), or a
    run of letters, numbers or other signs with the one space before it, or white
    space, whose last sign stands alone where a word follows.  Without
    ``join_space`` white space stays apart and each number sign is a word.
    """
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(points)
    row = np.zeros(n + 4, bool)  # where a row starts; the places after the end are white space in rows of their own
    row[np.searchsorted(lead, offsets)] = True
    row[n:] = True
    kind = np.full(n + 4, _SPACE, np.uint8)
    kind[:n] = _classes()[points]
    start = row.copy()
    start[1:] |= kind[1:] != kind[:-1]
    if join_space:
        space = kind == _SPACE
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~row[1:])
        start[last] = True
        start[last[points[last] == 32] + 1] = False
    else:
        start |= kind == _NUMBER
    sign = np.zeros(n + 4, np.uint32)
    sign[:n] = points
    quote = np.flatnonzero(start & (sign == ord("'")))
    one, two = sign[quote + 1], sign[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~row[quote + 1]
    long = np.zeros(len(quote), bool)
    for pair in ("re", "ve", "ll"):
        long |= (one == ord(pair[0])) & (two == ord(pair[1]))
    long &= ~row[quote + 1] & ~row[quote + 2]
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    return lead[start[:n]]


class Ranks:
    """A rank file: token bytes by id, and the rank that each pair of ids merges into."""

    def __init__(self, content: bytes):
        rank = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())}
        self.byte = np.array([rank[bytes([b])] for b in range(256)], np.int32)
        size = max(rank.values()) + 1
        tokens = [b""] * size
        pairs = {}
        for token, r in rank.items():
            tokens[r] = token
            for cut in range(1, len(token)):
                left, right = rank.get(token[:cut]), rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = r
        self.size = size
        self.tables = []  # a key lies in the first table in which its place was free
        keys, made = np.array(list(pairs), np.uint64), np.array(list(pairs.values()), np.int32)
        while len(keys):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables) * 0x51ED27)
            place = (keys * factor) >> _SHIFT
            taken, first = np.unique(place, return_index=True)
            held, gives = np.full(1 << 18, 2**64 - 1, np.uint64), np.full(1 << 18, _NONE, np.int32)
            held[taken], gives[taken] = keys[first], made[first]
            self.tables.append((factor, held, gives))
            keys, made = np.delete(keys, first), np.delete(made, first)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens])
        self.lengths = np.diff(self.ends, prepend=0)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank that each pair merges into, or the largest integer."""
        key = (left.astype(np.int64) * self.size + right).astype(np.uint64)
        out = np.full(len(key), _NONE, np.int32)
        for factor, held, gives in self.tables:
            place = (key * factor) >> _SHIFT
            hit = held[place] == key
            out[hit] = gives[place[hit]]
        return out


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> Ranks:
    return Ranks(content)


def encode_words(data: np.ndarray, lengths: np.ndarray, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, whose bytes follow one another in ``data``, and each word's offset in them."""
    word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    n = len(word)
    token = ranks.byte[data]
    after = np.arange(1, n + 1, dtype=np.int32)
    before = np.arange(-1, n - 1, dtype=np.int32)
    alive = np.ones(n, bool)
    pair = np.full(n + 1, _NONE, np.int32)  # rank of the pair that starts at each place; the last stands for "none"
    inner = np.flatnonzero(word[1:] == word[:-1])
    pair[inner] = ranks.rank_of(token[inner], token[inner + 1])

    runs: list[np.ndarray] = []  # rank and place in one integer; each run is sorted and less than half as long as the one before

    def index(at: np.ndarray) -> None:
        """Enter pairs under their ranks."""
        keys = (pair[at].astype(np.int64) << 32) | at
        keys = np.sort(keys[pair[at] != _NONE])
        while runs and len(runs[-1]) < 2 * len(keys):
            keys = np.sort(np.concatenate((runs.pop(), keys)))
        if len(keys):
            runs.append(keys)

    def lowest() -> tuple[int, np.ndarray]:
        """Take the lowest rank and its places out of the index."""
        r = min(int(run[0]) for run in runs) >> 32
        found = []
        for i, run in enumerate(runs):
            if run[0] >> 32 == r:
                cut = int(np.searchsorted(run, (r + 1) << 32))
                found.append(run[:cut])
                runs[i] = run[cut:]
        runs[:] = [run for run in runs if len(run)]
        return r, (found[0] if len(found) == 1 else np.concatenate(found)) & 0xFFFFFFFF

    def together(r: int, at: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which places of a rank merge at once, and which wait.

        Of places that overlap every other one merges, from the left.  If a merge makes a
        pair of a lower rank, that pair goes first, so the places after it in the word wait.
        """
        number = np.arange(len(at))
        overlaps = np.concatenate(([False], after[at[:-1]] == at[1:])) & later
        merged = (number - np.maximum.accumulate(np.where(overlaps, 0, number))) % 2 == 0
        several = later | np.append(later[1:], False)
        some = np.flatnonzero(merged & several)
        here, gone = at[some], after[at[some]]
        lower = np.zeros(len(some), bool)
        beyond = after[gone]
        inside = np.flatnonzero(beyond < n)
        inside = inside[word[beyond[inside]] == word[here[inside]]]
        made = np.full(len(inside), r, token.dtype)
        lower[inside] = ranks.rank_of(made, token[beyond[inside]]) < r
        left = before[here]
        inside = np.flatnonzero(left >= 0)
        inside = inside[word[left[inside]] == word[here[inside]]]
        joins = np.concatenate(([False], beyond[:-1] == here[1:]))  # its left neighbour has just merged as well
        made = np.full(len(inside), r, token.dtype)
        lower[inside] |= ranks.rank_of(np.where(joins[inside], r, token[left[inside]]), made) < r
        if not lower.any():
            return merged, np.zeros(len(at), bool)
        low = np.zeros(len(at) + 1, np.int64)
        low[some + 1] = lower
        low = np.cumsum(low)[:-1]  # lower pairs made by earlier places, in this word since its first place
        waits = low > low[np.maximum.accumulate(np.where(later, 0, number))]
        return merged & ~waits, waits

    index(inner)
    while runs:
        r, at = lowest()
        at = np.sort(at[pair[at] == r])
        if not len(at):
            continue
        if len(at) > 1:
            at = at[np.concatenate(([True], at[1:] != at[:-1]))]
        later = np.zeros(len(at), bool)
        np.equal(word[at[1:]], word[at[:-1]], out=later[1:])
        if later.any():
            merged, waits = together(r, at, later)
            index(at[waits])
            at = at[merged]
        gone = after[at]
        token[at] = r
        alive[gone] = False
        pair[gone] = _NONE
        beyond = after[gone]
        after[at] = beyond
        right = at[beyond < n]
        before[after[right]] = right
        right = right[word[after[right]] == word[right]]
        pair[at] = _NONE
        pair[right] = ranks.rank_of(token[right], token[after[right]])
        left = before[at]
        ok = left >= 0
        left = left[ok][word[left[ok]] == word[at[ok]]]
        pair[left] = ranks.rank_of(token[left], token[after[left]])
        index(np.concatenate((left, right)))
    counts = np.bincount(word[alive], minlength=len(lengths))
    return token[alive], np.concatenate(([0], np.cumsum(counts)))


def gather(offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the chosen ranges one after another, and where each range ends among them."""
    start, length = offsets[chosen], offsets[chosen + 1] - offsets[chosen]
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length), ends


def encode_texts(column: pa.Array, ranks: Ranks) -> pa.Array:
    """Token ids of each text."""
    out = []
    for a, b, _, _ in slices(column, BATCH_BYTES):
        data, hashes, start, length, per_row, done = [], [], [], [], [], 0
        for _, _, part, offsets in slices(column[a:b]):
            at = word_starts(part, offsets)
            ends = np.append(at[1:], len(part))
            data.append(part)
            hashes.append(span_hashes(part, at, ends))
            start.append(at + done)
            length.append(ends - at)
            per_row.append(np.diff(np.searchsorted(at, offsets)))
            done += len(part)
        _, first, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        length = np.concatenate(length)[first]
        start = np.concatenate(start)[first]
        ends = np.cumsum(length)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)
        ids, offsets = encode_words(np.concatenate(data)[place], length, ranks)
        place, ends = gather(offsets, number)
        cuts = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(np.concatenate(per_row))))]
        out.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids[place], pa.int32())))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))


def decode_ids(column: pa.ListArray, ranks: Ranks) -> pa.Array:
    """Bytes of each list of ids; null for a null list."""
    ids = column.flatten().to_numpy(zero_copy_only=False)
    place, ends = gather(np.concatenate(([0], ranks.ends)), ids)
    per_row = np.diff(column.offsets.to_numpy())
    cuts = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(per_row)))]
    data = ranks.data[place]
    offsets = pa.array(cuts, pa.int32())
    plain = pa.Array.from_buffers(pa.binary(), len(column), [None, offsets.buffers()[1], pa.py_buffer(data)])
    return pa.compute.if_else(column.is_valid(), plain, None)


def codec(spark: SparkSession, rank_file: str):
    """Two functions of a column: text to an array of ids, and an array of ids to bytes.

    The rank file is read once, where this is called; its few hundred kilobytes
    go to the executors as a broadcast.
    """
    small_batches(spark)
    with open(rank_file, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        return encode_texts(text, _ranks(content.value))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, _ranks(content.value))

    return encode, decode


def _joined(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), " ")


def token_round_trip(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Per document: the number of tokens and digests of its ids and of the bytes they decode to.

    The file is by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode, decode = codec(spark, rank_file)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = docs.select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", "ids", decode("ids").alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(_joined(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
