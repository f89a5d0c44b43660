"""Cross-entropy difference between a target and a background language model.

Both models are interpolated bigram models of the same form over one shared
vocabulary. A document's score is its mean loss per word under the target model
minus that under the background model: the lower, the more it reads like the
target. Every distinct word and pair of the collection keeps a counter of its
own. Documents are dealt into blocks; a block counts its own words and sends the
counts on by ranges of word keys. Each range adds up what all blocks sent and
answers every block in the order in which it asked. No task and no broadcast ever
holds the whole model.

With very many blocks, sending each range a row of its own would take the square of
their number. Counts then travel in two steps: wide ranges first, where groups of
blocks are added up, and from there to the narrow ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.llm.batches import SLICE_ROWS, read_table
from formwatch.llm.word_hashes import FACTOR, hash_words, mix_bits
from formwatch.session import stored

BLOCK_BYTES = 16 << 20      # text scored together
FAN_OUT = 1 << 14           # most ranges to which a block writes directly
BIGRAM_SHARE = 0.7


def grams_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text's words (even) and of its neighbouring pairs (odd)."""
    one = np.uint64(1)
    pairs = mix_bits(words[:-1] * FACTOR + words[1:])
    return (words & ~one).view(np.int64), (pairs | one).view(np.int64)


def _hashed(texts: pa.ChunkedArray):
    """The word hashes of each text, a bounded number of texts at a time."""
    for first in range(0, len(texts), SLICE_ROWS):
        part = texts.slice(first, SLICE_ROWS).cast(pa.binary()).to_pylist()
        yield from hash_words([t and t.lower() for t in part])


def _distinct(hashed: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and pairs of many texts in ascending order, and their counts."""
    keys = [k for words in hashed for k in grams_of(words)]
    return np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *keys]), return_counts=True)


def pack(values: np.ndarray) -> bytes:
    """Unsigned numbers as planes: all lowest bytes, then all second ones, and so on.

    Empty high planes are left out. Planes compress far better than numbers do.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8)[1:].reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    values[:, :data[0]] = planes.T
    return values.view("<u8").ravel()


def _split(keys: np.ndarray, ranges: int, first: int = 0, count: int | None = None) -> np.ndarray:
    """Where ascending keys pass from one of ``count`` neighbouring ranges to the next.

    The ranges are numbered from ``first``, out of ``ranges`` equal parts of all keys.
    """
    number = (((keys >> 32) + (1 << 31)) * ranges) >> 32
    return np.cumsum(np.bincount(number - first, minlength=count or ranges))[:-1]


def _packed(keys: np.ndarray, everywhere: np.ndarray, target: np.ndarray, ends: np.ndarray) -> dict[str, list]:
    """Keys, as steps from one to the next, and their counts, one entry for each range."""
    return {"grams": [pack(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys.view(np.uint64), ends)],
            "everywhere": [pack(c) for c in np.split(everywhere, ends)],
            "target": [pack(c) for c in np.split(target, ends)]}


def _ask(texts: pa.Table, near: pa.Table, id_col: str, text_col: str, ranges: int) -> pa.Table:
    """The counts of one block, a row for each range of keys."""
    hashed = list(_hashed(texts[text_col]))
    keys, everywhere = _distinct(hashed)
    is_target = pc.is_in(texts[id_col], near["target_id"].combine_chunks()).to_pylist()
    own, count = _distinct([w for w, t in zip(hashed, is_target, strict=True) if t])
    target = np.zeros(len(keys), dtype=np.int64)
    target[np.searchsorted(keys, own)] = count
    return pa.table({
        "block": np.full(ranges, texts["__block"][0].as_py(), dtype=np.int64), "range": np.arange(ranges),
        **_packed(keys, everywhere, target, _split(keys, ranges))})


def _grams(table: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(unpack(k), dtype=np.uint64).view(np.int64) for k in table["grams"].to_pylist()]


def _added(table: pa.Table, name: str, place: np.ndarray, size: int) -> np.ndarray:
    """Counts of all rows added up by the place of their keys."""
    counts = np.concatenate([unpack(c) for c in table[name].to_pylist()])
    return np.bincount(place, counts, minlength=size).astype(np.int64)


def _answer(table: pa.Table) -> pa.Table:
    """Add up one range of keys over all blocks; every block's counts become the sums.

    Each answer also carries the range's number of distinct words, of all words
    and of words in target texts.
    """
    keys = _grams(table)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    is_word = known & 1 == 0
    answers = {"__block": table["block"], "range": table["range"]}
    totals = [int(is_word.sum())]
    for name in ("everywhere", "target"):
        sums = _added(table, name, place, len(known))
        totals.append(int(sums[is_word].sum()))
        answers[name] = [pack(part) for part in np.split(sums[place], ends)]
    return pa.table({**answers, "totals": [totals] * len(keys)})


def _pass_on(key: tuple, table: pa.Table, wide: int, narrow: int) -> pa.Table:
    """Add up one wide range over a group of blocks, which then asks like a single block."""
    number, group = (k.as_py() for k in key)
    known, place = np.unique(np.concatenate(_grams(table)), return_inverse=True)
    ends = _split(known, wide * narrow, number * narrow, narrow)
    return pa.table({
        "block": np.full(narrow, group, dtype=np.int64), "range": number * narrow + np.arange(narrow),
        **_packed(known, *(_added(table, n, place, len(known)) for n in ("everywhere", "target")), ends)})


def _hand_back(asked: pa.Table, answered: pa.Table) -> pa.Table:
    """Deal the sums that a group of blocks got for a wide range to its blocks."""
    keys = _grams(asked)
    known = np.unique(np.concatenate(keys))
    answered = answered.sort_by("range")
    answers = {"__block": asked["block"], "range": asked["range"]}
    for name in ("everywhere", "target"):
        sums = np.concatenate([unpack(c) for c in answered[name].to_pylist()])
        answers[name] = [pack(sums[np.searchsorted(known, k)]) for k in keys]
    totals = np.sum(answered["totals"].to_pylist(), axis=0).tolist()
    return pa.table({**answers, "totals": [totals] * len(keys)})


_ASKED = "block long, range long, grams binary, everywhere binary, target binary"
_ANSWERED = "__block long, range long, everywhere binary, target binary, totals array<long>"


def _exchange(ask, blocks: int, fan_out: int) -> DataFrame:
    """The sums that each block asked for; ``ask(n)`` gives the counts of all blocks in n ranges."""
    ranges = 2 * blocks
    if ranges <= fan_out:
        return ask(ranges).groupBy("range").applyInArrow(lambda t: _answer(t), _ANSWERED)
    wide = math.isqrt(ranges - 1) + 1
    narrow = -(-ranges // wide)
    asked = stored(ask(wide).withColumn("group", F.col("block") % (math.isqrt(blocks - 1) + 1)), "word-counts")
    passed = asked.groupBy("range", "group").applyInArrow(
        lambda key, table: _pass_on(key, table, wide, narrow), _ASKED)
    answered = (passed.groupBy("range").applyInArrow(lambda t: _answer(t), _ANSWERED)
                .withColumn("wide", F.floor(F.col("range") / narrow)))
    return asked.groupBy("range", "group").cogroup(answered.groupBy("wide", "__block")).applyInArrow(
        lambda own, sums: _hand_back(own, sums), _ANSWERED)


def mean_losses(single: np.ndarray, pairs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Mean negative log probability per word, one for each model; 0 for no words.

    ``single`` and ``pairs`` hold a row of counts per model, for the words of a
    text and its pairs; ``totals`` is each model's number of words plus the size
    of the vocabulary.
    """
    if not single.shape[1]:
        return np.zeros(len(totals))
    chance = (single + 1.0) / totals[:, None]
    before = single[:, :-1]
    follows = pairs / np.maximum(before, 1)
    chance[:, 1:] = np.where(before > 0, BIGRAM_SHARE * follows + (1 - BIGRAM_SHARE) * chance[:, 1:],
                             chance[:, 1:])
    return -np.log(chance).mean(axis=1)


def score_texts(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """Add ``n_words``, ``target_loss``, ``background_loss`` and their ``difference``.

    The target model counts the texts whose id is in ``targets``, the background
    model all texts. NULL and empty texts score 0 throughout; a NULL id is never
    a target. Columns with the names of new ones are replaced; one row comes back
    for each row.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    # Both uses below share one shuffle of the texts. Only ids are joined to the targets.
    dealt = docs.withColumn("__block", F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)))
    near = (dealt.select(F.col("__block").alias("near_block"), F.col(id_col).alias("target_id"))
            .join(targets.select(F.col(id_col).alias("target_id")).distinct(), "target_id").distinct())
    answers = _exchange(lambda ranges: dealt.groupBy("__block").cogroup(near.groupBy("near_block")).applyInArrow(
        lambda texts, ids: _ask(texts, ids, id_col, text_col, ranges), _ASKED), blocks, fan_out)

    new = {"n_words": T.LongType(), "target_loss": T.DoubleType(), "background_loss": T.DoubleType(),
           "difference": T.DoubleType()}
    kept = [f for f in docs.schema.fields if f.name not in new]
    names = [f.name for f in kept]

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("range")
        table = np.stack([np.concatenate([unpack(c) for c in known[name].to_pylist()])
                          for name in ("everywhere", "target")])
        vocabulary, *words = np.sum(known["totals"].to_pylist(), axis=0)
        totals = np.array(words, dtype=np.float64) + vocabulary
        hashed = list(_hashed(rows[text_col]))
        keys = _distinct(hashed)[0]
        lengths, losses = [], []
        for first in range(0, len(hashed), SLICE_ROWS):
            part = hashed[first:first + SLICE_ROWS]
            # Looking up sorted keys, each once, spares most of the memory's waiting time.
            asked_for, place = np.unique(np.concatenate([k for w in part for k in grams_of(w)]),
                                         return_inverse=True)
            counts, done = table[:, np.searchsorted(keys, asked_for)], 0
            for n in map(len, part):
                own = counts[:, place[done:done + n + max(n - 1, 0)]]
                done += own.shape[1]
                lengths.append(n)
                losses.append(mean_losses(own[:, :n], own[:, n:], totals))
        background, near = np.array(losses, dtype=np.float64).reshape(-1, 2).T
        return pa.table([*(rows[n] for n in names), pa.array(lengths, pa.int64()), pa.array(near),
                         pa.array(background), pa.array(near - background)], names=[*names, *new])

    schema = T.StructType(kept + [T.StructField(n, t) for n, t in new.items()])
    return dealt.groupBy("__block").cogroup(answers.groupBy("__block")).applyInArrow(score, schema)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much every document reads like those labelled as good."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    good = read_table(spark, source_dir, "labels").where("quality = 1")
    return score_texts(docs, good).drop("text")
