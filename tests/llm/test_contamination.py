"""Found items against a full alignment of every item with every text, made up for the test."""

import random
import time

from rinkhouse.llm.contamination import EDIT_RATE, contamination_report


def fewest_edits(item, text):
    """Edits that turn the item into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_equals_full_alignment(spark, tmp_path):
    rng = random.Random(9)

    def letters(n):
        return "".join(rng.choice("abcdefghij klmnop") for _ in range(n))

    items = {i: letters(rng.randrange(60, 140)) for i in range(12)} | {20: "short", 21: "É" * 30}
    texts = {}
    for i in range(150):
        part = list(rng.choice(list(items.values())))
        for _ in range(rng.randrange(0, 18)):
            k = rng.randrange(len(part))
            part[k : k + 1] = rng.choice([[], [rng.choice("xyz")], [part[k], "q"]])
        part = "".join(part)
        texts[i] = letters(rng.randrange(80)) * rng.randrange(2) + rng.choice([part, part.upper(), letters(99)]) + letters(rng.randrange(80))
    texts |= {200: None, 201: "", 202: "short", 203: letters(50_000) + items[3]}
    spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, item_id int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*items.items(), (None, "x" * 50), (30, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {(r.doc_id, r.item_id): r.edits for r in contamination_report(spark, str(tmp_path)).collect()}
    assert got.pop((203, 3)) == 0 and got.pop((202, 20)) == 0
    want = {}
    for i, item in items.items():
        low = "".join(c.lower() if c < "\x7f" else c for c in item).encode()
        for d, text in texts.items():
            if text and d < 200 and len(low) >= 16:
                edits = fewest_edits(low, "".join(c.lower() if c < "\x7f" else c for c in text).encode())
                if edits <= min(int(EDIT_RATE * len(low)), (len(low) - 8) // 8):
                    want[d, i] = edits
    assert got == want and len(want) > 30


def test_no_items_or_documents(spark, tmp_path):
    for name, docs, items in (("a", [], [(1, "x" * 50)]), ("b", [(1, "x" * 50)], [])):
        spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        assert contamination_report(spark, f"{tmp_path}/{name}").count() == 0


def test_repetitive_texts_stay_cheap(spark, tmp_path):
    """A long separator line meets items that are mostly indentation."""
    items = {i: "".join(f"{' ' * 12}value_{i}_{k} = {k * i}\n" for k in range(40)) for i in range(100)}
    texts = {1: " " * 1_000_000, 2: "=" * 1_000_000, 3: " " * 50_000 + items[7] + " " * 50_000, 4: "ab" * 200_000}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    start = time.monotonic()
    got = {(r.doc_id, r.item_id): (r.start, r.edits) for r in contamination_report(spark, str(tmp_path)).collect()}
    assert got.pop((3, 7)) == (50_000, 0) and {d for d, _ in got} <= {3}
    assert time.monotonic() - start < 60


def test_short_items_stand_as_whole_words(spark, tmp_path):
    texts = {1: "Go home, now", 2: "gone home", 3: "x-go-y", 4: "home", 5: "été", 6: "étét", 7: None, 8: "go go"}
    items = {1: "go", 2: "home", 3: "Été", 4: "", 5: "GO"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {(r.doc_id, r.item_id, r.start) for r in contamination_report(spark, str(tmp_path)).collect()}
    assert got == {(1, 1, 0), (1, 5, 0), (1, 2, 3), (2, 2, 5), (3, 1, 2), (3, 5, 2), (4, 2, 0), (8, 1, 0), (8, 5, 0)}
