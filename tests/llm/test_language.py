"""Gradients against differences, and accuracy on held-out sentences made up for the test."""

import random

import numpy as np

from rinkhouse.llm.language import Network, labelled_sample, language_report

WORDS = {
    "en": "the of and with that this from which there would about other were their then these".split(),
    "de": "der die und nicht mit auch eine sich für über schon zwischen möchte während ich wird".split(),
    "fr": "le la et pour dans une qui sur avec être après très même où ça déjà les nous vous".split(),
}


def test_gradients_equal_differences():
    net, rng = Network.fresh(["a", "b", "c"]), np.random.default_rng(0)
    net.weights = {k: w.astype(np.float64) for k, w in net.weights.items()}
    data, language = rng.integers(0, 256, (9, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    for name, grad in net.gradients(data, language).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (1e-2, -1e-2):
            weights = {k: w.copy() for k, w in net.weights.items()}
            weights[name][at] += step
            p, _ = Network(net.languages, weights).label(data)
            losses.append(-np.log(p[:, language, np.arange(5)]).mean())
        assert abs((losses[0] - losses[1]) / 2e-2 - grad[at]) < 1e-3 * abs(grad[at]) + 1e-5


def test_held_out_accuracy_and_odd_texts(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        lang = rng.choice(list(WORDS))
        rows.append((i, " ".join(rng.choices(WORDS[lang], k=rng.randrange(4, 60))), lang, "x"))
    rows += [(601, None, "en", None), (602, "", "en", None), (603, "12 -- 7", None, None), (604, " ".join(WORDS["en"] * 4000), None, None), (604, " ".join(WORDS["en"]), None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    got = language_report(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    truth = {i: lang for i, _, lang, _ in rows[:600]}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 80 and sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    last = {(r.doc_id, r.lang_pred) for r in got if r.doc_id > 600}
    assert last == {(601, "und"), (602, "und"), (603, "und"), (604, "en")}
    assert all(0 <= r.score <= 1 for r in got)


def test_no_rows_and_no_labels(spark, tmp_path):
    for name, rows in (("none", []), ("bare", [(1, "the", None)])):
        spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert [r.lang_pred for r in language_report(spark, f"{tmp_path}/{name}").collect()] == ["und"] * len(rows)


def test_every_label_is_learned(spark):
    rows = [(i, "word " * 9, f"l{i % 250}") for i in range(500)] + [(500, "rare", "only once")]
    _, labels = labelled_sample(spark.createDataFrame(rows, "id long, text string, lang string"))
    assert set(labels) == {lang for _, _, lang in rows}
