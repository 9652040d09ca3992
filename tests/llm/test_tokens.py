"""Token ids and counts against the tokenizers' own libraries, on texts made up for the test."""

import base64
import hashlib
import os
import random
import time

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from rinkhouse.llm.byte_pairs import Ranks, encode_words, token_round_trip
from rinkhouse.llm.token_counts import token_budget_report

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BITS = ["a", "th", "the", " ", "  ", "\n", "1", "23", "é", "é", "😀", "'s", "'l", "'ll", "s", "ve", "r", "'", "!", "===", "\x1c", "\x85", "​", "İ", "Σ", "日本", "abab", "\t", "<|endoftext|>", "\xa0"]


@pytest.fixture(scope="module")
def texts(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = ["".join(rng.choices(BITS, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["", "a" * 3000, " " * 3000, "xyzzy" * 400, None, texts[0], "the cat " * 30_000]
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{folder}/none/documents.parquet")
    return folder, dict(rows)


def test_ids_and_decoded_bytes(spark, texts):
    folder, rows = texts
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(file, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in token_round_trip(spark, folder, file).collect():
        ids = library.encode_ordinary(rows[r.doc_id] or "")
        digest = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = hashlib.sha256((rows[r.doc_id] or "").encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest, decoded), rows[r.doc_id]
    assert token_round_trip(spark, f"{folder}/none", file).count() == 0


def test_counts(spark, texts):
    folder, rows = texts
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    got = {r.doc_id: tuple(r)[1:] for r in token_budget_report(spark, folder, file).collect()}
    for (doc, text), encoded in zip(rows.items(), library.encode_batch([t or "" for t in rows.values()], add_special_tokens=False), strict=True):
        n = len(encoded.ids)
        assert got[doc] == (len((text or "").encode()), n, n > 2048), text
    assert token_budget_report(spark, f"{folder}/none", file).count() == 0


def test_long_repetitive_words_merge_like_the_library():
    """Words in which one pair occurs many times, overlaps, or makes pairs of a lower rank when merged."""
    content = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(7)
    short = [t for t in ranks if len(t) <= 8 and t.isascii()]
    words = [rng.choice([b"=", b"ab", b"aab", b" ", b"00", b"in", b"the", "é".encode()]) * rng.randrange(1, 90) for _ in range(1500)]
    words += [bytes(rng.choices(b"the an", k=rng.randrange(1, 60))) for _ in range(1500)]
    words += [b"".join(rng.choices(short, k=rng.randrange(1, 12))) for _ in range(3000)]
    words += [b"=" * 20_000, b"ab" * 20_000]
    ids, offsets = encode_words(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words]), Ranks(content))
    for word, a, b in zip(words, offsets, offsets[1:], strict=False):
        assert ids[a:b].tolist() == library.encode_ordinary(word.decode()), word[:60]


def test_a_megabyte_of_one_sign_takes_seconds():
    ranks = Ranks(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    start = time.process_time()
    for word in (b"=" * 1_000_000, b"ab" * 500_000):
        encode_words(np.frombuffer(word, np.uint8), np.array([len(word)]), ranks)
    assert time.process_time() - start < 30
