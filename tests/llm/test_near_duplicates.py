"""Components against all pairs of full sets, on texts made up for the test."""

import random

from rinkhouse.llm.near_duplicates import near_duplicate_report


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components(sets):
    ids = sorted(sets)
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}


def test_equals_all_pairs(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = ["w%d" % i for i in range(3000)] + ["É", "ß"]
    texts = {}

    def add(text):
        texts[rng.randrange(10**9)] = text

    for _ in range(60):
        add(" ".join(rng.choices(vocabulary, k=rng.randrange(1, 90))))
    base = rng.choices(vocabulary, k=120)
    for _ in range(420):  # a chain of copies near the limit
        copy = list(base)
        for _ in range(rng.randrange(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        add("  ".join(copy))
    for text in ("", None, " \n", "one two", "One TWO", "one", "é", "a b c", "a b c a b c", " "):
        add(text)
        add(text)
    rows = [(i, t, 0) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, component int").write.parquet(f"{tmp_path}/documents.parquet")
    sets = {i: shingles(t) for i, t in texts.items()}
    want = {(i, len(sets[i]), c, i == c) for i, c in components(sets).items()}
    got = {tuple(r) for r in near_duplicate_report(spark, str(tmp_path)).collect()}
    assert got == want


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert near_duplicate_report(spark, str(tmp_path)).count() == 0
