"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network reads a text in segments of equal length, forwards and backwards,
and gives every byte a probability for each language; a document's probabilities
are the means over all of its bytes.  It is trained here, in numpy, by
backpropagation through time on a bounded sample of labelled texts.

A text that is null or has no letter is ``und`` with score 0, and so is every text
if no labelled text exists.  Texts are read whole, whatever their length.  Repeated
rows are judged one by one; of equally likely languages the first by name wins.

Every label is learned, however rare.  Only the training sample is bounded: about
``TEXTS_PER_LANGUAGE`` texts of each language, ``LETTERS_PER_TEXT`` letters from each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm.words import slices, small_batches

UNKNOWN = "und"
#: Labelled texts of each language that train the network, and the letters taken from each.
TEXTS_PER_LANGUAGE = 600
LETTERS_PER_TEXT = 1500
#: Segments read side by side, fewer when many languages make the probabilities large.
UNITS, SEGMENT, LANES = 8, 128, 2048


def _gates(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next state from input sums x (3 units, lanes) and state h; also both gates and the candidate."""
    n = len(h)
    g = u @ h
    gate = x[: 2 * n] + g[: 2 * n]
    gate *= np.float32(0.5)
    np.tanh(gate, out=gate)
    gate *= np.float32(0.5)
    gate += np.float32(0.5)
    new = gate[:n] * g[2 * n :]
    new += x[2 * n :]
    np.tanh(new, out=new)
    after = h - new
    after *= gate[n:]
    after += new
    return after, gate, new, g[2 * n :]


@dataclass
class Network:
    """Weights: per direction the byte table (3 units, 256) and the state matrix (3 units, units), then the output."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 1) -> Network:
        rng = np.random.default_rng(seed)
        shapes = {"xf": (3 * UNITS, 256), "uf": (3 * UNITS, UNITS), "xb": (3 * UNITS, 256), "ub": (3 * UNITS, UNITS)}
        shapes |= {"v": (len(languages), 2 * UNITS), "c": (len(languages), 1)}
        return cls(languages, {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()})

    def _states(self, data: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """States (steps, units, lanes) of one direction over data (steps, lanes)."""
        table, u = self.weights["x" + side], self.weights["u" + side]
        out = np.empty((len(data), UNITS, data.shape[1]), np.float32)
        h = np.zeros(out.shape[1:], np.float32)
        for t in range(len(data)) if side == "f" else range(len(data) - 1, -1, -1):
            before = h
            h, gate, new, part = _gates(np.take(table, data[t], axis=1), h, u)
            out[t] = h
            if trace is not None:
                trace.append((t, before, gate, new, part))
        return out

    def label(self, data: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (steps, languages, lanes) of every position, and the joined states."""
        f, b = traces or (None, None)
        states = np.concatenate((self._states(data, "f", f), self._states(data, "b", b)), 1)
        p = self.weights["v"] @ states
        p += self.weights["c"]
        p -= p.max(1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(1, keepdims=True)
        return p, states

    def gradients(self, data: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of all positions, back through time."""
        traces: tuple[list, list] = ([], [])
        p, states = self.label(data, traces)
        p[:, language, np.arange(len(language))] -= 1
        p /= data.size
        grads = {"v": np.einsum("tlb,tsb->ls", p, states), "c": p.sum((0, 2))[:, None]}
        down = self.weights["v"].T @ p
        for side, trace, part in (("f", traces[0], down[:, :UNITS]), ("b", traces[1], down[:, UNITS:])):
            u = self.weights["u" + side]
            table, du = np.zeros((256, 3 * UNITS), np.float32), np.zeros_like(u)
            dh = np.zeros(part.shape[1:], np.float32)
            for t, before, gate, new, candidate in reversed(trace):
                dh = dh + part[t]
                r, z = gate[:UNITS], gate[UNITS:]
                dn = dh * (1 - z) * (1 - new * new)
                dz = dh * (before - new) * z * (1 - z)
                dr = dn * candidate * r * (1 - r)
                through = np.concatenate((dr, dz, dn * r))
                du += through @ before.T
                np.add.at(table, data[t], np.concatenate((dr, dz, dn)).T)
                dh = dh * z + u.T @ through
            grads |= {"x" + side: table.T, "u" + side: du}
        return grads


def fit(texts: list[str], labels: list[str], steps: int = 500, seed: int = 1) -> Network:
    """Train on segments drawn evenly from the languages, by Adam."""
    net, rng = Network.fresh(sorted(set(labels)), seed), np.random.default_rng(seed)
    length, lanes = 64, 192
    by_language = []
    for language in net.languages:
        joined = " ".join(t for t, own in zip(texts, labels, strict=True) if own == language).encode()
        by_language.append(np.frombuffer(joined.ljust(length + 1), np.uint8))
    mean = {k: np.zeros_like(w) for k, w in net.weights.items()}
    square = {k: np.zeros_like(w) for k, w in net.weights.items()}
    for step in range(1, steps + 1):
        language = rng.integers(0, len(by_language), lanes)
        start = [rng.integers(0, len(by_language[i]) - length) for i in language]
        data = np.stack([by_language[i][a : a + length] for i, a in zip(language, start, strict=True)], 1)
        rate = 0.02 * (1 - step / (steps + 1))
        for k, g in net.gradients(data, language).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            unbiased = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            net.weights[k] = (net.weights[k] - rate * unbiased).astype(np.float32)
    return net


def document_probabilities(column: pa.Array, net: Network) -> np.ndarray:
    """Mean probabilities (documents, languages) over all bytes of each text."""
    out = np.zeros((len(column), len(net.languages)))
    width = max(1, LANES * 32 // max(32, len(net.languages)))
    for a, b, data, offsets in slices(column):
        length = np.diff(offsets)
        parts = -(-length // SEGMENT)
        row = np.repeat(np.arange(b - a), parts)
        start = offsets[row] + SEGMENT * (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts))
        padded = np.append(data, np.full(SEGMENT, 32, np.uint8))
        for lanes in np.array_split(np.arange(len(row)), -(-len(row) // width) or 1):
            if not len(lanes):
                continue
            at = start[lanes] + np.arange(SEGMENT)[:, None]
            inside = at < offsets[row[lanes] + 1]
            p, _ = net.label(np.where(inside, padded[at], np.uint8(32)))
            p *= inside[:, None]
            np.add.at(out, a + row[lanes], p.sum(0).T)
        out[a:b] /= np.maximum(length, 1)[:, None]
    return out


def labelled_sample(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """About ``TEXTS_PER_LANGUAGE`` excerpts of each language of (id, text, lang), chosen by a hash of the id."""
    labelled = labelled.filter("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return [], []
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, TEXTS_PER_LANGUAGE / r["count"]))))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    room = F.greatest(F.length("text") - LETTERS_PER_TEXT, F.lit(1))
    excerpt = F.substr("text", (F.pmod(F.hash("id"), room) + 1).cast("int"), F.lit(LETTERS_PER_TEXT))
    chosen = labelled.filter(chance < share[F.col("lang")]).select("id", excerpt.alias("text"), "lang")
    rows = sorted(chosen.limit(2 * TEXTS_PER_LANGUAGE * len(counts)).collect(), key=str)
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def language_detector(labelled: DataFrame):
    """Train on labelled texts (id, text, lang); returns a function of a text column giving struct (lang, score)."""
    small_batches(labelled.sparkSession)
    texts, labels = labelled_sample(labelled)
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not texts:
        return lambda text: unknown
    net = fit(texts, labels, steps=max(500, 5 * len(set(labels))))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(text: pa.Array) -> pa.Array:
        p = document_probabilities(text, net)
        best = p.argmax(1)
        score = np.minimum(p[np.arange(len(p)), best], 1.0)
        return pa.StructArray.from_arrays([pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    def detect(text: Column | str) -> Column:
        text = F.col(text) if isinstance(text, str) else text
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)

    return detect


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a checksum of their id, are held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    detect = language_detector(docs.filter(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), detect("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
