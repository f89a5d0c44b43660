"""Token files against ids encoded and counted plainly."""

import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from formwatch.llm import token_files
from formwatch.session import run_dir

NAME = "<|endoftext|>"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    made = Tokenizer.from_file(token_files.default_tokenizer_file())
    made.encode_special_tokens = True
    return made


def plain(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_words_encode_like_whole_texts(tokenizer, monkeypatch):
    rnd = random.Random(11)
    monkeypatch.setattr(token_files, "CACHED_WORDS", 300)
    encoder = token_files.WordEncoder(token_files.default_tokenizer_file())
    alphabet = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "\x1f", "\x85", "\xa0", "\u2003", "\u200b", "\u3000", "é",
                "日本", "'s", "1", "?!", NAME, "\x00", "😀"]
    for _ in range(3000):
        text = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12)))
        ids = encoder.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 2}H", ids)) == plain(tokenizer, text)[:-1], repr(text)


def test_long_texts_are_cut_without_a_trace(tokenizer, monkeypatch):
    import re
    monkeypatch.setattr(token_files, "SEGMENT", 50)
    monkeypatch.setattr(token_files, "_CUT", re.compile(token_files._CUT.pattern.replace(str(1 << 18), "50")))
    encoder = token_files.WordEncoder(token_files.default_tokenizer_file())
    for text in ("some words and more  \n of them, " * 40, "x" * 400, "ab " * 30 + "y" * 200 + "  z "):
        ids = encoder.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 2}H", ids)) == plain(tokenizer, text)[:-1]


def test_round_trip(spark, tokenizer):
    """Shuffled and odd rows, some with a shared or missing id, over several parts."""
    rnd = random.Random(3)
    texts = {i: " ".join(rnd.choice(["one", "två", "3", "\n"]) for _ in range(rnd.randint(0, 80)))
             for i in range(0, 900, 3)}
    rows = [*texts.items(), (6, "again"), (6, None), (None, "no id"), (-5, ""), (10**12, "word " * 90_000), (9, NAME)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit("clash"))
    folder = run_dir(spark, "test-token-files")
    parts = token_files.write_token_files(docs, folder, part_bytes=60_000)
    assert parts.count() > 3
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["id"] for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    start, expected = 0, {}
    for i, text in rows:
        expected.setdefault(i, []).append(plain(tokenizer, text))
    for row in found:
        ids = list(struct.unpack(f"<{row['n_tokens']}I", row["tokens"]))
        expected[row["id"]].remove(ids)
        assert row["start"] == start
        start += len(ids)
    assert not any(expected.values())


def test_no_documents(spark):
    folder = run_dir(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id string, text string"), folder)
    read = token_files.read_token_files(spark, folder)
    assert read.count() == 0 and read.schema["id"].dataType.simpleString() == "string"


def test_export(spark, odd, tokenizer):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    found = token_files.export_documents(spark, odd)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    ids = [(r["doc_id"], plain(tokenizer, r["text"])) for r in docs]
    sums = sorted((i, len(x), zlib.crc32(struct.pack(f"<{len(x)}I", *x))) for i, x in ids)
    rows = sorted(found.collect(), key=lambda r: r["start"])
    assert sorted((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows) == sums
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
