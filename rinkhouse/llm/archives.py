"""Web archives in ZIP packages: written by tasks, read back by byte ranges.

Each task that writes makes one ZIP package of two stored members: the WARC
records, each compressed by itself, and an index of blocks of records.  A reader
needs only the end of the package: the central directory (plain or ZIP64) leads
to the index, the index to ranges of records, and each range is one read.  Nothing
is extracted, and the ranges of one package are read by many tasks.

A package has a new name for every attempt to write it, and only the names that
finished tasks report are read, so lost executors and repeated tasks leave no
doubled records.  A null payload counts as empty; repeated rows give repeated
records; a null id is kept as null.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.llm.words import small_batches
from rinkhouse.session import new_location

RECORDS, INDEX = "archive/records.warc.gz", "indexes/blocks.json"
#: Uncompressed bytes of records after which a block of the index ends.
BLOCK_BYTES = 4 << 20
#: Payloads shorter than this are always stored.
LEAST_REVISIT = 1000

PAGE = "page_id long, url string, payload binary, refers_to long, made_at string"
RECORD = "page_id long, record_type string, refers_to long, url string, stated_bytes long, stated_digest string, payload binary"


def mark_revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Add ``refers_to`` to pages (page_id, url, payload): the largest page_id with the same payload, if another."""
    keyed = pages.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    kept = (
        keyed.filter(F.col("size") >= least)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "size", "first_id")
    )
    other = F.col("first_id") != F.col("page_id")
    return keyed.join(kept, ["digest", "size"], "left").select(
        "page_id", "url", "payload", F.when(other, F.col("first_id")).alias("refers_to")
    )


def _record(page_id, url, payload, refers_to, made_at) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": made_at,
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode()
    return b"WARC/1.1\r\n" + lines + b"\r\n" + http + payload + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])

    def number(name: str) -> int | None:
        digits = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    kind = fields["WARC-Type"]
    return (
        number("WARC-Record-ID"), kind, number("WARC-Refers-To"), fields.get("WARC-Target-URI"),
        int(stated["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload if kind == "response" else None,
    )


def _pack(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write one package of a task's pages and return its place."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.zip")
    blocks, at, begun, size, n = [], 0, 0, 0, 0
    out = package = member = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if package is None:
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path)
                package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                member = package.open(RECORDS, "w", force_zip64=True)
            record = _record(*row)
            squeeze = zlib.compressobj(1, wbits=31)
            at += member.write(squeeze.compress(record) + squeeze.flush())
            size, n = size + len(record), n + 1
            if size >= BLOCK_BYTES:
                blocks.append((begun, at - begun))
                begun, size = at, 0
    if package is None:
        return
    if at > begun:
        blocks.append((begun, at - begun))
    member.close()
    package.writestr(INDEX, json.dumps(blocks))
    package.close()
    out.close()
    yield pa.RecordBatch.from_pydict({"name": [path.rpartition("/")[2]], "records": [n]})


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (``PAGE``) as packages in ``folder``; returns their names and numbers of records."""
    spark = pages.sparkSession
    small_batches(spark)
    written = pages.mapInArrow(lambda batches: _pack(batches, f"{folder}/packages"), "name string, records long")
    written.write.parquet(f"{folder}/finished")
    return spark.read.schema("name string, records long").parquet(f"{folder}/finished")


def stored_members(read: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member of a ZIP package; ``read`` takes a position and a length."""
    begin = max(0, size - 65_557)
    tail = read(begin, size - begin)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of a ZIP directory found")
    n, length, start = struct.unpack("<HLL", tail[end + 10 : end + 20])
    if n == 0xFFFF or 0xFFFFFFFF in (length, start):
        locator = read(begin + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("no ZIP64 locator before the end of the directory")
        n, length, start = struct.unpack("<QQQ", read(struct.unpack("<Q", locator[8:16])[0], 56)[32:56])
    directory, at, members = read(start, length), 0, {}
    for _ in range(n):
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, plain, name, extra, note = struct.unpack("<LLHHH", directory[at + 20 : at + 34])
        where, = struct.unpack("<L", directory[at + 42 : at + 46])
        title = directory[at + 46 : at + 46 + name].decode()
        more, wide = directory[at + 46 + name : at + 46 + name + extra], b""
        while len(more) >= 4:
            kind, long = struct.unpack("<HH", more[:4])
            wide = more[4 : 4 + long] if kind == 1 else wide
            more = more[4 + long :]
        # ZIP64 sizes follow in this order, each only where the plain field is full.
        for field in ("plain", "packed", "where"):
            if {"plain": plain, "packed": packed, "where": where}[field] == 0xFFFFFFFF:
                value, wide = struct.unpack("<Q", wide[:8])[0], wide[8:]
                plain, packed, where = (value if field == f else v for f, v in (("plain", plain), ("packed", packed), ("where", where)))
        if method == 0:
            local = read(where, 30)
            members[title] = (where + 30 + sum(struct.unpack("<HH", local[26:30])), packed)
        at += 46 + name + extra + note
    return members


def _blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in batch["name"].to_pylist():
            store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
            with store.open_input_file(path) as file:
                members = stored_members(lambda at, n, f=file: f.read_at(n, at), file.size())
                blocks = json.loads(file.read_at(members[INDEX][1], members[INDEX][0]))
            starts = [members[RECORDS][0] + a for a, _ in blocks]
            yield pa.RecordBatch.from_pydict({"name": [name] * len(blocks), "start": starts, "size": [n for _, n in blocks]})


def _records(batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
            with store.open_input_file(path) as file:
                data = file.read_at(size, start)
            rows = []
            while data:
                unpack = zlib.decompressobj(wbits=31)
                rows.append(_parse(unpack.decompress(data)))
                data = unpack.unused_data
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Records (``RECORD``) of the named packages in ``folder``; a revisit has no payload of its own."""
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in RECORD.split(", ")])
    place = f"{folder}/packages"
    blocks = packages.select("name").mapInArrow(lambda b: _blocks(b, place), "name string, start long, size long")
    parallel = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(parallel).mapInArrow(lambda b: _records(b, place, schema), RECORD)


def archive_round_trip(spark: SparkSession, folder: str, made_at: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """Archive every page, read the archives back, and state each page's payload, record type and original."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    place = new_location(spark, "archives")
    packages = write_packages(mark_revisits(pages).withColumn("made_at", F.lit(made_at)), place)
    response = F.col("record_type") == "response"
    return read_packages(packages, place).select(
        "page_id",
        F.when(response, F.octet_length("payload")).otherwise(F.col("stated_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("stated_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
