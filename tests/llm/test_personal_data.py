"""Spans against the same rules written with Python's re, on rows made up for the test."""

import random
import re
import time

from pyspark.sql import functions as F

from rinkhouse.llm.personal_data import personal_data_report, personal_spans, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            out.append((m.start(), order, m.end(), kind))
    return sorted(out)


def test_base_spans_equal_the_plain_rules(spark):
    rng = random.Random(4)
    bits = ["4111 1111 1111 1111", "4111-1111-1111-1112", "a@b.c", "x.y@z", "@", ".", "1.2.3.4", "999.1.2.3.4", " ", "-", "+", "+1 (555) 010-0199", "é", "😀", "_d@e.f", "00255.0.0.1", "12", "7", "a", "\n", "+49"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 14))) for _ in range(1500)]
    texts += ["", "9" * 5000, "a" * 5000 + "@", "4111111111111111 " * 3]
    rows = [(i, t) for i, t in enumerate(texts)] + [(-1, None), (0, texts[0])]
    found = spark.createDataFrame(rows, "id int, text string").select("text", personal_spans(F.col("text")).alias("s"))
    for text, spans in found.collect():
        base = [(s.start, s.order, s.end, s.kind) for s in spans if s.order < 4]
        assert base == expected(text or ""), text


def test_checksums_and_context_decide_the_added_kinds(spark):
    texts = {
        "pay to GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 now": [],
        "number 123-45-6789": [],
        "his SSN is 123-45-6789": ["ssn"],
    }
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_spans(F.col("text")).alias("s"))
    assert {t: [x.kind for x in s] for t, s in found.collect()} == texts


def test_an_iban_ends_where_its_country_says(spark):
    # Published sample numbers in sentences made up for the test.
    texts = {
        "ES9121000418450200051332 BIC CAIXESBB": "[IBAN] BIC CAIXESBB",
        "AT611904300234573201 EUR 50": "[IBAN] EUR 50",
        "AT61 1904 3002 3457 3201 BANK 7": "[IBAN] BANK 7",
        "ES9121000418450200051332 GB82 WEST 1234 5698 7654 32 NOW": "[IBAN] [IBAN] NOW",
        "DE89370400440532013000 NO9386011117947": "[IBAN] [IBAN]",
        "ES9121000418450200051333 BIC": "ES9121000418450200051333 BIC",
    }
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_spans(F.col("text")).alias("s"))
    assert dict(found.select("text", redacted(F.col("text"), F.col("s"))).collect()) == texts


def test_redaction_replaces_spans_and_nothing_else(spark):
    texts = {"é a@b.c, 1.2.3.4!": "é [EMAIL], [IP]!", "a@1.2.3.4": "[EMAIL]", "clean": "clean", "": "", None: None}
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_spans(F.col("text")).alias("s"))
    assert dict(found.select("text", redacted(F.col("text"), F.col("s"))).collect()) == texts


def test_report_has_a_row_per_document(spark, tmp_path):
    schema = "doc_id long, text string, spans string"
    spark.createDataFrame([(1, "a@b.c", "x"), (2, None, "x"), (2, None, "x")], schema).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {tuple(r)[:5] + (r.spans,) for r in personal_data_report(spark, str(tmp_path)).collect()}
    assert rows == {(1, 1, 0, 0, 0, "email:0:5"), (2, 0, 0, 0, 0, "")}
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert personal_data_report(spark, f"{tmp_path}/none").count() == 0


def test_many_matches_in_one_text(spark):
    """A list of addresses, made up for the test, beside signs of two and four bytes."""
    found = [f"é😀 name{i}@host.com" for i in range(20_000)]
    text, want, at = "\n".join(found), [], 0
    for one in found:
        want.append((at + 3, at + len(one)))
        at += len(one) + 1
    start = time.monotonic()
    row = spark.createDataFrame([(text,)], "text string").select("text", personal_spans(F.col("text")).alias("spans"))
    got = row.select("spans", redacted(F.col("text"), F.col("spans")).alias("clean")).first()
    assert [(s.start, s.end) for s in got.spans] == want
    assert got.clean == "\n".join(["é😀 [EMAIL]"] * len(found))
    assert time.monotonic() - start < 60
