"""Each text operator against a plain version, on small rows that include odd ones."""

import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from formwatch.llm import (byte_bpe, domain_score, licence_scan, mixture, quality_rules,
                           repeated_passages, secret_scan, simhash, toxicity)
from formwatch.session import stored, work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, score string, fingerprint string"


def made_up_texts():
    """Invented texts: copies, near copies, repeats, NULL, empty, short and long."""
    rnd = random.Random(5)
    words = ["the", "of", "and", "Straße", "año", "to", "it's", "x1", "run", "over"]
    texts = [" ".join(rnd.choice(words) for _ in range(n)) for n in (0, 1, 2, 34, 35, 36, 60, 90, 400)]
    base = [f"w{i}" for i in range(120)]
    texts += [" ".join(base), " ".join(base), " ".join([*base[:60], "changed", *base[61:]])]
    texts += ["same line\nsame line\n\n other | line #\r\n" * 3, "a " * 50, "\t\x0b \n", None, "", "é" * 3000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], 7, "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def covered(text_words, size, is_repeated):
    return {j for i in range(len(text_words) - size + 1)
            if is_repeated(tuple(text_words[i:i + size])) for j in range(i, i + size)}


def test_quality_measures(docs, nothing):
    rows = quality_rules.apply_rules(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        own = words(row["text"])
        seen = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        lines = [x for x in (row["text"] or "").split("\n") if words(x)]
        assert (row["n_words"], row["word_chars"]) == (len(own), sum(map(len, own)))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered(own, 8, lambda w: seen[w] > 1))
        assert row["kept"] == (not row["failed_rules"])
    assert quality_rules.apply_rules(nothing).count() == 0


def test_repeated_passages(docs, nothing):
    rows = repeated_passages.remove_repeats(docs).collect()
    seen = Counter(tuple(own[i:i + 35]) for own in (words(r["text"]) for r in rows)
                   for i in range(len(own) - 34))
    for row in rows:
        own = words(row["text"])
        gone = covered(own, 35, lambda w: seen[w] > 1)
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert row["kept_text"] == " ".join(w for i, w in enumerate(own) if i not in gone)
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_a_common_phrase_is_no_repeated_passage(spark):
    """Half a million different windows around one phrase of eight words stay."""
    phrase = " ".join(f"common{i}" for i in range(8))
    made = F.concat(*[F.concat(F.lit("l"), F.col("id"), F.lit(f"x{i} ")) for i in range(27)], F.lit(phrase + " "),
                    *[F.concat(F.lit("r"), F.col("id"), F.lit(f"x{i} ")) for i in range(27)])
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), made.alias("text"), F.lit("clash").alias("found"))
    cleaned = repeated_passages.remove_repeats(docs)
    assert cleaned.agg(F.sum("n_removed")).first()[0] == 0
    twice = docs.union(docs.where("doc_id < 5").withColumn("doc_id", F.col("doc_id") - 10))
    gone = repeated_passages.remove_repeats(twice).where("n_removed = n_words").select("doc_id").collect()
    assert sorted(r[0] for r in gone) == [-10, -9, -8, -7, -6, 0, 1, 2, 3, 4]


def plain_fingerprint(text):
    own = (text or "").encode().lower().decode().encode().split()
    if not own:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[i:i + 3]), 42) for i in range(max(1, len(own) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    text = dict(enumerate(made_up_texts()))
    assert all(r["fingerprint"] % (1 << 64) == plain_fingerprint(text[r["doc_id"]]) for r in rows)
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[10] == group[9] == 9
    assert group[15] == group[16] == group[0] == 0      # texts without words
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_of_each_group_stays(spark):
    """Different texts stay, whether their ids are missing or shared."""
    base = [f"w{i}" for i in range(300)]
    rows = [(None, " ".join(base)), (None, "an entirely different text"), (3, " ".join(base)),
            (4, "two texts"), (4, "under one id"), (4, "under one id"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted({t or "" for _, t in rows})
    assert simhash.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_every_close_pair_is_linked(spark):
    rnd = random.Random(3)
    values = {0}
    for _ in range(300):
        old = rnd.choice(sorted(values))
        values.add(old ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) ^ (rnd.random() < 0.3) << 9)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))
    roots = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    for (a,) in signed:
        for (b,) in signed:
            if (a ^ b).bit_count() <= 2 and a != b:
                assert roots.get(a, a) == roots.get(b, b)


def test_encoding_equals_the_library(docs, nothing):
    path = byte_bpe.default_rank_file()
    with open(path, "rb") as file:
        ranks = byte_bpe.parse_ranks(file)
    pattern = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoder, rnd = byte_bpe.Encoder(ranks), random.Random(1)
    for letters in ("ab", "the in", " \n\tx", "éñ日本 ", "😀 1'll"):
        for _ in range(300):
            text = "".join(rnd.choice(letters) for _ in range(rnd.randint(0, 50)))
            assert encoder.encode(text).tolist() == known.encode_ordinary(text)
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path, part_ids=3).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in rows)
    assert byte_bpe.encode_texts(nothing, path).count() == 0


def test_secrets(spark, nothing):
    # Made-up credentials, none of them real.
    texts = ["API_KEY = 'abcdefghijkl' é token:short password=\"aaaaaaaaaaaaaaa\"", "AKIA" + "B" * 14,
             "AKIA" + "B" * 13, "ab" * 8 + "g" + "0" * 15, None, "", "secret=secret=abcdefghijklm"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]]
             for r in secret_scan.find_secrets(docs).collect()}
    assert found == {0: [("assign", 0, 23), ("assign", 39, 64)], 1: [("access", 0, 18)], 2: [],
                     3: [("hex", 0, 16)], 4: [], 5: [], 6: [("assign", 0, 27)]}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[1] == "[secret]" and masked[4] is None and masked[2] == texts[2]
    assert secret_scan.trigram_query(r"[0-9a-f]{16,}") == []
    assert secret_scan.find_secrets(nothing).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    mixed = mixture.mix(docs)
    rows = mixed.collect()
    assert all(0 <= r["taken"] <= 2 * r["size"] == 2 * len(words(r["text"])) for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixture.mix(docs.repartition(5)).collect()))
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 1
        assert own[0]["target"] <= 2 * own[0]["source_size"]
    assert abs(sum({r["source"]: r["target"] for r in rows}.values())
               - 1.5 * sum(r["size"] for r in rows)) < 1e-6
    assert mixture.mix(nothing).count() == 0


def test_training_order_survives_storage(spark):
    """Later files hold longer texts, so they are read first."""
    rnd = random.Random(7)
    rows = [(i, "word " * rnd.randint(5, 3000), "abc"[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        mixed = stored(mixture.in_training_order(spark, docs, ""), "mixed")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(mixed.inputFiles()) > 3
    tokens = stored(byte_bpe.to_tokens(spark, mixed, ""), "tokens")
    visits = [(v["position"], r["doc_id"]) for r in mixture.mix(docs).collect()
              for v in r["visits"] if 2 * v["words"] >= r["size"]]
    assert len({p for p, _ in visits}) == len(visits)
    assert [r["doc_id"] for r in tokens.orderBy("training_order").collect()] == [d for _, d in sorted(visits)]


def test_entire_licences(spark):
    texts = {p.stem: p.read_text(encoding="utf-8") for p in licence_scan.TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only",
            "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"} <= set(texts)
    apache = texts["Apache-2.0"]
    rows = [(n.split("_")[0], "Copyright (c) 2021 Nobody\n" + t.upper()) for n, t in texts.items()]
    rows += [("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2021 Nobody")),
             ("Apache-2.0", apache[:apache.index("APPENDIX")]),
             ("BSD-3-Clause", "BSD 3-Clause License\n\n" + texts["BSD-3-Clause"]),
             ("BSD-3-Clause", texts["BSD-3-Clause"].replace("the copyright holder nor", "Nobody Ltd. nor"))]
    franklin = re.compile(r"51 Franklin Street, Fifth Floor, Boston,\s+MA\s+02110-1301,?\s+USA")
    for name in ("GPL-2.0-only", "LGPL-2.1-only"):
        assert franklin.search(texts[name])
        rows.append((name, franklin.sub("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", texts[name])))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    found = licence_scan.find_licences(docs, licence_scan.known_digests(spark)).where("whole_text").collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(i, n) for i, (n, _) in enumerate(rows)]


def test_licences(spark, nothing):
    wrapped = licence_scan.MIT.upper().replace(",", " ,").replace(" ", "\n")
    texts = ["MIT Licence\n\nCopyright (c) 2020 Nobody\n" + wrapped, "Some text\n released under the MIT licence",
             "The MIT licence was discussed.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = licence_scan.known_digests(spark)
    rows = licence_scan.find_licences(docs, known).collect()
    assert {(r["doc_id"], r["licence"], r["whole_text"], r["n_lines"]) for r in rows} == {
        (0, "MIT", True, 0), (1, "MIT", False, 1)}
    assert licence_scan.find_licences(nothing, known).count() == 0


def losses_by_hand(texts):
    """Target minus background loss of (text, in_target) pairs, counted plainly."""
    split = [(words((t or "").lower()), own) for t, own in texts]
    vocabulary = len({w for ws, _ in split for w in ws})

    def losses(chosen):
        single = Counter(w for ws in chosen for w in ws)
        pairs = Counter(p for ws in chosen for p in zip(ws, ws[1:]))
        total = sum(single.values()) + vocabulary
        for ws, _ in split:
            loss = 0.0
            for before, word in zip([None, *ws], ws):
                chance = (single[word] + 1) / total
                if single[before]:
                    chance = 0.7 * pairs[before, word] / single[before] + 0.3 * chance
                loss -= math.log(chance)
            yield loss / max(1, len(ws))
    both = losses([ws for ws, own in split if own]), losses([ws for ws, _ in split])
    return [a - b for a, b in zip(*both)]


def test_language_model_losses(docs, nothing):
    clashing = docs.withColumn("difference", F.lit("clash"))
    targets = docs.where("doc_id % 3 = 0").select("doc_id")
    rows = docs.collect()
    expected = losses_by_hand([(r["text"], r["doc_id"] % 3 == 0) for r in rows])
    # One block, several, and several that write to few ranges at first.
    for size, fan_out in ((1 << 30, 1024), (500, 1024), (500, 8)):
        found = domain_score.score_texts(clashing, targets, block_bytes=size, fan_out=fan_out).collect()
        assert (sorted((r["doc_id"], round(r["difference"], 9) + 0.0) for r in found)
                == sorted((r["doc_id"], round(x, 9) + 0.0) for r, x in zip(rows, expected)))
        assert {r["source"] for r in found} == {"a", "b", None}
    assert domain_score.score_texts(nothing, targets).count() == 0


def test_exchanged_word_counts_grow_slower_than_the_square(spark):
    """Four times the texts, in blocks of the same size."""
    def exchanged(texts):
        docs = spark.range(texts).selectExpr("id as doc_id", "concat('some words ', repeat(id, 20)) as text")
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] // texts * 10
        assert domain_score.score_texts(docs, docs.limit(3), block_bytes=size, fan_out=8).count() == texts
        runs = Path(work_dir(spark, "runs").removeprefix("file:")).glob("word-counts-*")
        return spark.read.parquet(str(max(runs, key=lambda p: p.stat().st_mtime_ns))).count()
    few, many = exchanged(200), exchanged(800)
    assert few > 100 and many < 10 * few


def test_toxicity_on_held_out_texts(spark, nothing):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = (toxicity.score_documents(spark, folder).join(labels, "doc_id").join(languages, "doc_id")
            .where("held_out").collect())
    harmless = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(harmless) <= 0.005 * len(harmless)
    for lang in ("en", "fr", "de", "es"):
        toxic = [r["predicted"] for r in rows if r["toxic"] == 1 and r["lang"] == lang]
        assert sum(toxic) >= 0.75 * len(toxic) > 0
    model = toxicity.train(nothing, labels.limit(0))
    assert toxicity.score_texts(nothing, model).count() == 0
