"""The queries over whole tables against plain versions, on tables with odd rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from formwatch.llm import (byte_bpe, domain_score, licence_scan, mixture, neighbours, quality_rules,
                           repeated_passages, secret_scan, simhash, toxicity)
from formwatch.llm.batches import beside_own
from tests.llm.test_text_operators import covered, plain_fingerprint, words


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd):
    """(doc_id, text) of every row; ids and texts may repeat."""
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return [(r["doc_id"], r["text"]) for r in rows]


def assert_rows(frame, columns, expected):
    """``expected`` holds the leading columns of every row; rows may come in any order."""
    assert frame.columns[:len(columns)] == columns
    found = [tuple(r)[:len(columns)] for r in frame.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_token_digests(spark, odd, texts):
    with open(byte_bpe.default_rank_file(), "rb") as file:
        ranks = byte_bpe.parse_ranks(file)
    pattern = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ids = [(i, t or "", known.encode_ordinary(t or "")) for i, t in texts]
    assert_rows(byte_bpe.tokenize_documents(spark, odd), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                [(i, len(x), sha(" ".join(map(str, x))), sha(t)) for i, t, x in ids])


def test_quality_verdicts(spark, odd, texts):
    def measures(text):
        own = words(text)
        seen = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        lines = [x for x in (text or "").split("\n") if words(x)]
        repeats = len(covered(own, 8, lambda w: seen[w] > 1))
        return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), repeats, len(own) < 20 or 100 * repeats > 30 * len(own))
    rated = quality_rules.rate_documents(spark, odd)
    assert_rows(rated, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
                [(i, *measures(t)) for i, t in texts])
    assert rated.columns[7] == "kept" and rated.where("kept and base_failed").count() == 0


def test_cleaned_texts(spark, odd, texts):
    seen = Counter(tuple(own[i:i + 35]) for _, t in texts for own in [words(t)] for i in range(len(own) - 34))
    expected = []
    for i, text in texts:
        own = words(text)
        gone = covered(own, 35, lambda w: seen[w] > 1)
        expected.append((i, len(own), len(gone), sha(" ".join(w for j, w in enumerate(own) if j not in gone))))
    assert_rows(repeated_passages.clean_documents(spark, odd), ["doc_id", "n_words", "n_removed", "kept_sha256"], expected)


def test_near_duplicate_groups(spark, odd, texts):
    prints = [(i, plain_fingerprint(t)) for i, t in texts]
    values = sorted({p for _, p in prints})
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for n, a in enumerate(values):
        for b in values[n + 1:]:
            if (a ^ b).bit_count() <= 2:
                parent[root(b)] = root(a)
    lowest = {}
    for i, p in prints:
        lowest[root(p)] = min(i, lowest.get(root(p), i))
    assert_rows(simhash.group_near_duplicates(spark, odd), ["doc_id", "fingerprint", "component_id"],
                [(i, f"{p:016x}", lowest[root(p)]) for i, p in prints])


def test_secret_spans(spark, odd, texts):
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    expected = []
    for i, text in texts:
        spans = sorted((m.start(), order, m.end()) for order, (_, pattern, group, least) in enumerate(rules)
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        counts = Counter(order for _, order, _ in spans)
        expected.append((i, counts[0], counts[1], counts[2],
                         sha(",".join(f"{rules[o][0]}:{a}:{b}" for a, o, b in spans))))
    assert sum(e[1] + e[2] + e[3] for e in expected) > 0
    assert_rows(secret_scan.scan_documents(spark, odd), ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], expected)


def test_mix_in_order_of_training(spark, odd, texts):
    found = mixture.mix_documents(spark, odd)
    assert found.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    rows = found.collect()
    assert sorted((r["doc_id"], r["size"]) for r in rows) == sorted((i, len(words(t))) for i, t in texts)
    first = [(not r["positions"], (r["positions"] or [0])[0], r["doc_id"]) for r in rows]
    assert first == sorted(first) and all(r["taken"] <= 2 * r["size"] for r in rows)


def test_positions_follow_the_schedule(spark):
    """The area under a source's weight up to a position is its share of words up to there."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"),
                                   F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"))

    def positions(*weights):
        rows = mixture.mix(docs, weights=(3,), schedules={3: weights}, budget=1.0).where("size > 0").collect()
        return sorted((v["position"], v["words"]) for r in rows for v in r["visits"])
    time = np.linspace(0, 1, 20_001)
    for weights in ((1.0, 1.0, 1.0), (3.0, 1.0, 0.0)):
        area = np.cumsum(np.interp(time, [0, 0.5, 1], weights))
        found = positions(*weights)
        total = sum(n for _, n in found)
        reached = 0
        for position, n in found:
            middle = np.interp((reached + n / 2) / total, area / area[-1], time)
            assert position == pytest.approx(middle, abs=1e-3 if weights[-1] else 2e-2)
            reached += n
    assert positions(3.0, 1.0, 0.0) != positions(1.0, 1.0, 1.0)


def test_neighbours(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    good = {r["vec_id"]: np.array(r["embedding"], dtype=float) for r in rows
            if r["embedding"] is not None and None not in r["embedding"] and np.isfinite(r["embedding"]).all()
            and any(r["embedding"])}
    found = neighbours.search_embeddings(spark, odd)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    ranked, hits = {}, []
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        assert r["score"] == pytest.approx(np.linalg.norm(good[r["query_id"]] - good[r["vec_id"]]), rel=1e-12)
        ranked.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(ranked) == {i for i in good if i % 100 == 0}
    for query, ids in ranked.items():
        near = sorted((np.linalg.norm(good[query] - v), i) for i, v in good.items() if i != query)[:10]
        hits.append(len({i for _, i in near} & set(ids)) / 10)
    assert np.mean(hits) >= 0.9


def test_scores(spark, odd, texts):
    scored = domain_score.score_documents(spark, odd)
    assert scored.columns == ["doc_id", "n_words", "target_loss", "background_loss", "difference"]
    assert sorted(r["doc_id"] for r in scored.collect()) == sorted(i for i, _ in texts)
    toxic = toxicity.score_documents(spark, odd)
    assert toxic.columns == ["doc_id", "held_out", "score", "predicted"]
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in toxic.collect())
    assert licence_scan.scan_documents(spark, odd).columns == ["doc_id", "licence", "whole_text", "n_lines"]


def test_pipeline(spark, odd):
    given = spark.read.parquet(f"{odd}/documents.parquet")
    result = corpus_pipeline.run(spark, odd)
    assert result.columns == [c for c in given.columns if c != "text"] + ["training_order", "token_ids"]
    rows = result.orderBy("training_order").collect()
    decoder = byte_bpe.Decoder(byte_bpe.parse_ranks(open(byte_bpe.default_rank_file(), "rb")))
    read = {r["doc_id"]: decoder.to_bytes(np.array(r["token_ids"], dtype=np.int32)).decode() for r in rows}
    kept = {r["doc_id"] for r in quality_rules.rate_documents(spark, odd).where("kept").collect()}
    assert read and set(read) <= kept and max(Counter(r["doc_id"] for r in rows).values()) <= 4
    assert all(len(read[r["doc_id"]]) == r["n_chars"] for r in rows)
    assert not any(secret_scan.Scanner().scan([t.encode() for t in read.values()]))


CLASHING = ["n_words", "kept", "size", "target", "visits", "fingerprint", "component_id", "secrets", "found", "failed_rules"]


def test_stages_leave_own_columns_alone(spark):
    """Columns named like those made on the way keep their values; ``n_chars`` may be missing."""
    text = "The plain words of this text are many and they all belong to the same old story of the sea. " * 2
    docs = spark.createDataFrame([(i, f"{text} {i} " + "more and other words " * i, "a") for i in range(3)],
                                 "doc_id long, text string, source string")
    docs = docs.withColumns({c: F.lit(f"own {c}") for c in CLASHING})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, "")
        assert rows.columns == docs.columns, name
        assert all(r[c] == f"own {c}" for r in rows.collect() for c in CLASHING), name
    assert beside_own(docs, ["kept"], lambda d: d.withColumn("kept", F.lit(1)).limit(1)).collect()[0]["kept"] == "own kept"


def test_invalid_and_repetitive_texts(spark, monkeypatch):
    """Bytes that are no UTF-8 read as replacement signs, and time follows a text's length."""
    bad = F.concat(F.unhex(F.lit("ff41e2")), F.lit(" some words").cast("binary")).cast("string")
    docs = spark.range(2).select(F.col("id").alias("doc_id"), bad.alias("text"), F.lit("a").alias("source"))
    targets = docs.select("doc_id").limit(0)
    model = toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    for made in (secret_scan.mask_secrets(docs), repeated_passages.remove_repeats(docs), toxicity.score_texts(docs, model),
                 byte_bpe.encode_texts(docs, byte_bpe.default_rank_file()), domain_score.score_texts(docs, targets)):
        assert made.count() == len(made.collect()) == 2
    assert licence_scan.find_licences(docs, licence_scan.known_digests(spark)).collect() == []
    long = b"eyJabcdefgh" * 200_000
    assert secret_scan.Scanner().scan([long, b"x " + long[:22] + b".eyJabcdefgh.abc"]) == [[], [("jwt", 2, 40)]]
