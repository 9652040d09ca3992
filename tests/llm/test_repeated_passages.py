"""Passages against a search of every window, on texts made up for the test."""

import random
from collections import defaultdict

import pytest

from rinkhouse.llm.repeated_passages import repeated_passage_report


def expected(texts):
    holders = defaultdict(set)
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    for i, w in words.items():
        for a in range(len(w) - 49):
            holders[tuple(w[a : a + 50])].add(i)
    return {(i, k) for i, w in words.items() for a in range(len(w) - 49) if len(holders[tuple(w[a : a + 50])]) > 1 for k in range(a, a + 50)}


@pytest.mark.parametrize("vocabulary", [500, 10**7])
def test_covers_the_words_of_all_shared_windows(spark, tmp_path, vocabulary):
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]

    passages = [words(n) for n in (49, 50, 51, 70, 120, 400)]
    texts = {}
    for _ in range(400):
        parts = [p for _ in range(rng.randrange(1, 4)) for p in (rng.choice(passages), words(rng.randrange(1, 60)))]
        texts[rng.randrange(10**9)] = " ".join(w for p in parts for w in p)
    same = rng.choice(list(texts.values()))
    for text in (same, same, "", None, " ", "a", "a", "x " * 300, "x " * 200, " ".join(words(30_000))):
        texts[rng.randrange(10**9)] = text
    rows = [(i, t, "p") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, places string").write.parquet(f"{tmp_path}/documents.parquet")
    got = repeated_passage_report(spark, str(tmp_path)).collect()
    covered = {(r.doc_id, k) for r in got for k in range(r.start_word, r.end_word)}
    want = expected(texts)
    assert not want - covered and not {d for d, _ in covered} - {d for d, _ in want}
    assert len(covered - want) < 0.01 * len(want)
    assert all(r.other_doc_id != r.doc_id and r.end_word - r.start_word >= 50 for r in got)


def test_a_document_that_repeats_a_passage_hides_no_partner(spark, tmp_path):
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(10**7)}" for _ in range(n)]

    passage = words(60)
    often = " ".join(w for _ in range(100) for w in words(40) + passage)
    texts = {1: often, 2: " ".join(words(40) + passage + words(40)), 3: " ".join(words(500))}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = repeated_passage_report(spark, str(tmp_path)).collect()
    assert {(r.doc_id, k) for r in got for k in range(r.start_word, r.end_word)} == expected(texts)
    assert {(r.doc_id, r.other_doc_id) for r in got} == {(1, 2), (2, 1)}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert repeated_passage_report(spark, str(tmp_path)).count() == 0
