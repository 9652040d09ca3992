"""Groups of equal texts against a dictionary of texts, on rows made up for the test."""

import hashlib
import random

from rinkhouse.llm.exact_duplicates import START, exact_duplicate_report, exact_duplicates


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    out = []
    for i, text in rows:
        group = groups[text or ""]
        keep = max((x for x in group if x is not None), default=None)
        out.append((i, keep, len(group), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def test_equals_a_dictionary_of_texts(spark, tmp_path):
    rng = random.Random(2)
    long = "é" * START
    texts = [None, "", " ", "a", "A", "ab", "ba", "é", "é", long + "x", long + "y", long, long + "xy" * 40000, "\u0000"]
    rows = [(i, rng.choice(texts)) for i in range(400)] + [(i, "hot") for i in range(400, 700)]
    rows += [(i, f"text {i}") for i in range(700, 800)]
    spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, key string, bucket int").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    got = sorted((tuple(r) for r in exact_duplicate_report(spark, str(tmp_path)).collect()), key=str)
    assert got == expected(rows)


def test_null_and_repeated_ids(spark):
    rows = [(None, "x"), (None, "x"), (None, "y"), (5, "y"), (7, "z"), (7, "z"), (7, "w")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), digests=True)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)


def test_only_texts_with_a_shared_start_are_hashed_whole(spark):
    rows = [(1, "aa"), (2, "bb"), (3, "ccc"), (4, "aa"), (5, "s" * START + "1"), (6, "s" * START + "2")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id for r in got.collect() if r.text_sha256} == {1, 4, 5, 6}


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
