"""Archives read back against what was written, on pages made up for the test."""

import hashlib
import io
import zipfile

from rinkhouse.llm.archives import archive_round_trip, stored_members


def test_round_trip_keeps_payloads_and_links_copies(spark, tmp_path):
    long, odd = "é" * 700, "\r\n\r\n<html>\x00" * 200
    rows = [(1, "http://a", long), (2, None, long), (3, "u v\n", "short"), (4, "", "short"), (5, "x", None), (6, "x", ""), (9, "x", long), (7, "x", odd), (7, "x", odd)]
    schema = "page_id long, url string, html string, payload int"
    spark.createDataFrame([(*r, 0) for r in rows], schema).write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted((tuple(r) for r in archive_round_trip(spark, str(tmp_path)).collect()), key=str)
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        first = max((p for p, _, h in rows if h == html)) if len(data) >= 1000 else page
        kind = "response" if first == page else "revisit"
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), kind, None if first == page else first))
    assert got == sorted(want, key=str)


def test_no_pages_give_no_records(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_round_trip(spark, str(tmp_path)).count() == 0


def test_directories_with_and_without_zip64(monkeypatch):
    for limit in (1 << 31, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        file = io.BytesIO(b"")
        with zipfile.ZipFile(file, "w") as package:
            package.comment = b"a comment"
            for i in range(5):
                package.writestr(f"é{i}", b"content" * (i + 1))
            package.writestr("squeezed", b"x" * 99, zipfile.ZIP_DEFLATED)
        data = file.getvalue()
        assert (b"PK\x06\x06" in data) == (limit == 10)
        found = stored_members(lambda at, n: data[at : at + n], len(data))
        assert {k: data[a : a + n] for k, (a, n) in found.items()} == {f"é{i}": b"content" * (i + 1) for i in range(5)}
