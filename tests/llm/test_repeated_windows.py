"""Removed words against a search of every window, on texts made up for the test."""

import hashlib
import random

from rinkhouse.llm.repeated_windows import COVER, PERIOD, repeated_window_report


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def expected(texts):
    first, out = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = [False] * len(words)
        for a in range(len(words) - 49):
            if first.setdefault(tuple(words[a : a + 50]), i) < i:
                gone[a : a + 50] = [True] * 50
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        out[i] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_equals_every_window(spark, tmp_path):
    rng = random.Random(6)

    def words(n):
        return [rng.choice("abcdefghij") + str(rng.randrange(50)) for _ in range(n)]

    passages = [words(n) for n in (49, 50, 51, 70, 120, 400)]
    texts = {}
    for _ in range(400):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(passages)
            a = rng.choice([0, 0, rng.randrange(len(passage))])
            parts += [passage[a:] if rng.random() < 0.7 else words(rng.randrange(60))]
        texts[rng.randrange(10**9)] = rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)
    same = rng.choice(list(texts.values()))
    for text in (same, same, "", None, " ", "a", "a", "x " * 300, "x " * 200, "É" * 3, " ".join(passages[5] * 30)):
        texts[rng.randrange(10**9)] = text
    rows = [(i, t, 0, "p") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, key int, places string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_window_report(spark, str(tmp_path)).collect()}
    assert got == expected(texts)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert repeated_window_report(spark, str(tmp_path)).count() == 0
