"""Each stage on documents made up for the test."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_every_decision_takes_effect(spark, tmp_path):
    rng = random.Random(3)

    def sentence(n=80):
        return " ".join(rng.choice("the of and with from this".split()) + str(rng.randrange(10**6)) for _ in range(n))

    item, base = sentence(20), sentence(200)
    texts = {i: sentence() for i in range(10, 40)}
    texts |= {1: None, 2: "12 --", 3: base, 4: base + " more", 5: "a " + item, 6: "the mail is me@example.org now", 7: base}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(8, sentence(), None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(10, 40)) | {3, 6, 8}
    assert got[8].lang == "en"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert library.decode(list(got[6].token_ids)) == "the mail is [EMAIL] now"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_documents_stay_when_no_language_is_labelled(spark, tmp_path):
    rows = [(1, "the first text", None), (2, "another one", None), (3, "12 --", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.identify_language(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == rows[:2]


def test_one_copy_stays_of_repeated_and_of_missing_ids(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(200)) for _ in range(5))
    rows = [(1, a), (1, a), (None, a + " more"), (None, b), (None, b), (None, b + " more"), (2, c), (2, d), (3, d), (4, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert sorted(i for i, _ in got if i) == [1, 2, 3, 4] and len(got) == 5
    assert {(1, a), (2, c), (3, d), (4, e)} < set(got)
    assert {t for i, t in got if i is None} <= {b, b + " more"}
