"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

The last token of a word's encoding fixes the encoding of all before it, so a
state needs only the unfinished tokens that may still end ahead, each with the
token before it and the count up to there.  A transition carries the number of
tokens that its byte adds; another number holds where the byte ends the word.
States are compiled when first reached.

Text is run in chunks of equal length, all at once.  A word start resets the
state, so the state map of a chunk that holds one is constant; a scan then hands
each chunk's last state to the unfinished word at the start of the next.

The vocabulary file is that of a BPE with an end-of-word suffix over lower-cased,
NFC-normalised text.  A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm.byte_pairs import word_starts
from rinkhouse.llm.words import slices, small_batches

#: Bytes that one lane runs through.
CHUNK = 96
#: Transitions kept before the machine is compiled afresh; this bounds memory and changes no count.
MOST_TRANSITIONS = 2_000_000
_FREE = np.uint64(2**64 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _byte_signs() -> list[str]:
    """The sign that stands for each byte: itself where printable, else the next one from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Transducer:
    """Counts tokens of words fed byte by byte; state 0 stands before a word."""

    def __init__(self, content: str):
        file = json.loads(content)
        model = file["model"]
        self.end = model["end_of_word_suffix"]
        self.special = re.compile("|".join(re.escape(t["content"]) for t in file["added_tokens"]) or "(?!)")
        self.tokens = set(model["vocab"])
        self.merges = {tuple(m): rank for rank, m in enumerate(model["merges"])}
        self.open = {t[:n] for t in self.tokens for n in range(1, len(t.removesuffix(self.end)) + 1)}
        self.signs = _byte_signs()
        self.fits: dict[tuple[str, str], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self.states = [(("", "", 0),)]
        self.number = {self.states[0]: 0}
        self._table(1 << 16)

    def _table(self, size: int) -> None:
        self.used, self.shift = 0, np.uint64(64 - size.bit_length() + 1)
        self.keys, self.goes = np.full(size, _FREE), np.zeros(size, np.int32)
        self.adds, self.ends = np.zeros(size, np.int8), np.zeros(size, np.int8)

    def _split(self, token: str) -> list[str]:
        plain = token.removesuffix(self.end)
        return [*plain[:-1], plain[-1] + token[len(plain) :]]

    def _fit(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when merged by rank."""
        known = self.fits.get((left, right))
        if known is None:
            parts, edge = self._split(left), len(self._split(left)) - 1
            parts += self._split(right)
            find = self.merges.get
            while len(parts) > 2:
                ranks = [find(p, len(self.merges)) for p in zip(parts, parts[1:], strict=False)]
                i = ranks.index(min(ranks))
                if i == edge or ranks[i] == len(self.merges):
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                edge -= i < edge
            known = self.fits[left, right] = len(parts) == 2 and (left, right) not in self.merges
        return known

    def _step(self, state: int, byte: int) -> tuple[int, int, int]:
        """Next state, tokens added, and tokens added if the word ends here."""
        sign, added, last, final, ahead = self.signs[byte], 0, "", 0, []
        for part, before, count in self.states[state]:
            longer = part + sign
            if not last and longer in self.tokens and (not before or self._fit(before, longer)):
                last, added = longer, count + 1
            if not final and longer + self.end in self.tokens and (not before or self._fit(before, longer + self.end)):
                final = count + 1
            if longer in self.open:
                ahead.append((longer, before, count))
        new = (*((part, before, count - added) for part, before, count in ahead), ("", last, 0))
        if new not in self.number:
            self.number[new] = len(self.states)
            self.states.append(new)
        return self.number[new], added, final

    def _place(self, key: np.ndarray) -> np.ndarray:
        """Where each key lies in the table, or the free place where it belongs."""
        place = ((key * _FACTOR) >> self.shift).astype(np.int64)
        rest = np.flatnonzero((self.keys[place] != key) & (self.keys[place] != _FREE))
        while len(rest):
            place[rest] = (place[rest] + 1) & (len(self.keys) - 1)
            held = self.keys[place[rest]]
            rest = rest[(held != key[rest]) & (held != _FREE)]
        return place

    def _compile(self, keys: np.ndarray) -> None:
        keys = np.unique(keys)
        rows = np.array([self._step(key >> 8, key & 255) for key in keys.tolist()])
        while 2 * (self.used + len(keys)) > len(self.keys):
            old, full = (self.keys, self.goes, self.adds, self.ends), self.keys != _FREE
            self._table(2 * len(self.keys))
            self._put(*(column[full] for column in old))
        self._put(keys, *rows.T)

    def _put(self, keys: np.ndarray, goes: np.ndarray, adds: np.ndarray, ends: np.ndarray) -> None:
        self.used += len(keys)
        while len(keys):
            at, one = np.unique(self._place(keys), return_index=True)
            self.keys[at], self.goes[at], self.adds[at], self.ends[at] = keys[one], goes[one], adds[one], ends[one]
            keys, goes, adds, ends = (np.delete(x, one) for x in (keys, goes, adds, ends))

    def _run(self, data, first, last, begin, end, state, counts) -> np.ndarray:
        """Run lanes from ``begin`` to ``end``, write the count of each byte, and return their last states."""
        order = np.argsort(begin - end, kind="stable")
        begin, left, state = begin[order], (end - begin)[order], state[order]
        for k in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -k))
            at = begin[:live] + k
            now = np.where(first[at], 0, state[:live])
            key = (now.astype(np.uint64) << np.uint64(8)) | data[at]
            place = self._place(key)
            new = self.keys[place] == _FREE
            if new.any():
                self._compile(key[new])
                place = self._place(key)
            state[:live] = self.goes[place]
            counts[at] = np.where(last[at], self.ends[place], self.adds[place])
        out = np.empty_like(state)
        out[order] = state
        return out

    def count(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Tokens that each byte adds; ``first`` marks the bytes that start a word."""
        counts = np.zeros(len(data), np.int64)
        if not len(data):
            return counts
        if self.used > MOST_TRANSITIONS:
            self._clear()
        last = np.append(first[1:], True)
        begin = np.arange(0, len(data), CHUNK)
        end = np.minimum(begin + CHUNK, len(data))
        word = np.append(np.flatnonzero(first), len(data))
        word = np.minimum(word[np.searchsorted(word, begin)], end)
        state = self._run(data, first, last, word, end, np.zeros(len(begin), np.int32), counts)
        known = word < end
        todo = np.flatnonzero(word > begin)
        while len(todo):
            ready = known[todo - 1]
            now = todo[ready]
            reached = self._run(data, first, last, begin[now], word[now], state[now - 1], counts)
            through = ~known[now]
            state[now[through]] = reached[through]
            known[now] = True
            todo = todo[~ready]
        return counts


@lru_cache(maxsize=1)
def _transducer(content: str) -> Transducer:
    return Transducer(content)


def _plain(text: str) -> str:
    """NFC and lower case, sign by sign."""
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def count_tokens(column: pa.Array, machine: Transducer) -> np.ndarray:
    """Number of tokens of each text; a special token's string counts as that token."""
    out = np.zeros(len(column), np.int64)
    for a, b, _, _ in slices(column):
        rows = []
        for i, text in enumerate((x.as_py() or "" for x in column[a:b]), a):
            if machine.special.search(text):
                text, out[i] = machine.special.subn(" ", text)
            rows.append(_plain(text).encode())
        data = np.frombuffer(b"".join(rows), np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
        starts = word_starts(data, offsets, join_space=False)
        white = _white_words(data, starts)
        inside = np.repeat(~white, np.diff(np.append(starts, len(data))))
        first = np.zeros(len(data), bool)
        first[starts] = True
        sums = np.zeros(len(data) + 1, np.int64)
        sums[1:][inside] = machine.count(data[inside], first[inside])
        sums = np.cumsum(sums)
        out[a:b] += sums[offsets[1:]] - sums[offsets[:-1]]
    return out


def _white_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which words are white space, by their first sign."""
    white = _WHITE[data[starts]]
    for i in np.flatnonzero(data[starts] >= 0xC2):
        if data[starts[i]] in (0xC2, 0xE1, 0xE2, 0xE3):
            sign = data[starts[i] : starts[i] + (2 if data[starts[i]] == 0xC2 else 3)].tobytes().decode()
            white[i] = sign in "\x85\xa0     　" or " " <= sign <= " "
    return white


def token_counter(spark: SparkSession, vocabulary_file: str):
    """A function of a text column that gives its number of tokens."""
    small_batches(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(text: pa.Array) -> pa.Array:
        return pa.array(count_tokens(text, _transducer(content.value)), pa.int64())

    return count


def token_budget_report(spark: SparkSession, folder: str, vocabulary_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Per document: its UTF-8 bytes, its tokens, and whether they exceed the limit.

    The file is by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_counter(spark, vocabulary_file)("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
