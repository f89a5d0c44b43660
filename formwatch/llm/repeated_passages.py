"""Remove passages that also stand elsewhere in the collection.

A passage counts as repeated when a window of 35 words occurs twice, in one
document or in two. Windows are not shuffled one by one. Each belongs to the
smallest hash among the 8-word runs inside it, so equal windows always share it,
and neighbouring windows with the same one travel as one row. Rows whose smallest
hash occurs once are dropped early; identical rows are counted before windows
are compared, so a passage copied thousands of times costs little more than one
copied twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.llm.batches import SLICE_ROWS, add_columns, read_table
from formwatch.llm.word_hashes import hash_words, mix_bits, power
from formwatch.session import stored

WINDOW = 35
ANCHOR = 8          # words in the runs whose smallest hash windows are filed under
MOST_TOGETHER = 28  # windows in one row
SPREAD = 64         # parts for the rows of a very common key


def _runs(values: np.ndarray, length: int, factor_power: int = 1) -> np.ndarray:
    """Order-dependent hashes of all runs of ``length`` values, by doubling."""
    done, size = None, 0
    step, width = values, 1
    while length:
        if length & 1:
            if done is None:
                done, size = step, width
            else:
                count = len(done) - width
                done = done[:count] + step[size:size + count] * power(factor_power * size)
                size += width
        length >>= 1
        if length:
            step = step[:-width] + step[width:] * power(factor_power * width)
            width *= 2
    return done


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchor_places(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The anchors of a text's windows, once for each place where one stands."""
    if len(words) < window:
        return np.zeros(0, dtype=np.uint64)
    width = window - ANCHOR + 1
    runs = mix_bits(_runs(words, ANCHOR))
    # A run is an anchor if it equals the highest anchor of the windows around it.
    highest = ~_lowest(~np.pad(_lowest(runs, width), width - 1), width)
    return runs[runs == highest]


def window_groups(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """File the windows of one text.

    Returns the groups' first positions, their anchors (the smallest hashes) and
    every window's hash. Anchor and hash, 64 bits each, tell windows apart.
    """
    if len(words) < window:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.uint64, np.uint64))
    count = len(words) - window + 1
    # Padding keeps the doubling steps inside the array for short texts.
    padded = np.concatenate([words, np.zeros(2 * window, dtype=np.uint64)])
    whole = mix_bits(_runs(padded, window))[:count]
    anchors = _lowest(mix_bits(_runs(words, ANCHOR)), window - ANCHOR + 1)[:count]
    new = np.flatnonzero(np.diff(anchors)) + 1
    edges = np.concatenate([[0], new, [count]])
    firsts = np.concatenate([np.arange(a, b, MOST_TOGETHER) for a, b in zip(edges[:-1], edges[1:],
                                                                           strict=True)])
    return firsts, anchors[firsts], whole


def _file_windows(docs: DataFrame, window: int, anchors_only: bool) -> DataFrame:
    """Rows of (key, anchor, first, windows), or only anchors with their numbers."""
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                hashed = hash_words(part.column(1).to_pylist())
                if anchors_only:
                    places = np.concatenate([anchor_places(w, window) for w in hashed])
                    values, counts = np.unique(places.view(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)],
                                                     ["anchor", "n"])
                    continue
                filed = [window_groups(w, window) for w in hashed]
                anchors = np.concatenate([f[1] for f in filed]).view(np.int64)
                keys = part.column(0).take(pa.array(np.repeat(
                    np.arange(len(filed)), [len(f[0]) for f in filed])))
                firsts = np.concatenate([f[0] for f in filed])
                sizes = np.concatenate([np.diff(f[0], append=len(f[2])) for f in filed])
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                hashes = np.concatenate([f[2] for f in filed]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(anchors), pa.array(firsts.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes))],
                    ["key", "anchor", "first", "windows"])

    schema = ("anchor long, n long" if anchors_only
              else "key long, anchor long, first int, windows array<long>")
    return docs.select("key", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def _join_spread(rows: DataFrame, table: DataFrame, key: str, *more: str) -> DataFrame:
    """Join ``rows`` to a table with one row per key, where ``n`` counts the key's rows.

    Keys with more than a thousandth of all rows, so fewer than a thousand of them,
    are spread over parts by document.
    """
    total = table.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = [r[key] for r in table.where(F.col("n") > total / 1000).select(key).collect()]
    is_common, zero = F.col(key).isin(common), F.lit(0).cast("long")
    parts = F.when(is_common, F.sequence(zero, F.lit(SPREAD - 1).cast("long"))).otherwise(F.array(zero))
    return (rows.withColumn("part", F.when(is_common, F.pmod(F.xxhash64("key", "first"), F.lit(SPREAD))).otherwise(zero))
            .join(table.drop("n").withColumn("part", F.explode(parts)), [key, *more, "part"]).drop("part"))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the repeated windows of ``docs`` (key, text).

    Returns (key, found), ``found`` being an array of (first, size, offsets):
    ``size`` windows from word ``first`` on, all of them repeated if ``offsets``
    is NULL and else only those at the offsets.
    """
    shared = stored(_file_windows(docs, window, True).groupBy("anchor").agg(F.sum("n").alias("n"))
                    .where("n > 1"), "anchors")
    filed = stored(_join_spread(_file_windows(docs, window, False), shared, "anchor")
                   .withColumn("group", F.xxhash64("anchor", "windows")), "passages")
    # One row per distinct group, however often it was copied.
    groups = stored(filed.groupBy("group", "anchor", "windows").agg(F.count("*").alias("n")), "passages")
    each = groups.select("group", "anchor", "n", F.posexplode("windows").alias("at", "hash"))
    again = each.groupBy("anchor", "hash").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    partly = (each.where("n = 1").join(again, ["anchor", "hash"])
              .groupBy("group", "anchor").agg(F.collect_list("at").alias("offsets")))
    known = stored(groups.where("n > 1").select("group", "anchor", F.lit(None).cast("array<int>").alias("offsets"), "n")
                   .union(partly.withColumn("n", F.lit(1))), "repeated")
    again = filed.select("key", "first", F.size("windows").alias("size"), "group", "anchor")
    return (_join_spread(again, known, "group", "anchor")
            .groupBy("key").agg(F.collect_list(F.struct("first", "size", "offsets")).alias("found")))


def _kept(text: bytes | None, found: list[dict] | None, window: int) -> tuple[int, int, str]:
    words = (text or b"").split()
    if not found:
        return len(words), 0, b" ".join(words).decode("utf-8", "replace")
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for part in found:
        if part["offsets"] is None:
            change[part["first"]] += 1
            change[part["first"] + part["size"] + window - 1] -= 1
        else:
            at = part["first"] + np.array(part["offsets"])
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
    stay = np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()
    return len(words), len(words) - len(stay), b" ".join([words[i] for i in stay]).decode("utf-8", "replace")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (kept words, single spaces).

    Every copy of a repeated window is removed, the first included. Rows that
    repeat an id count as documents of their own. A NULL text has no words; texts
    shorter than a window stay as they are.
    """
    keyed = docs.withColumn("__key", F.xxhash64(id_col, text_col))
    texts = keyed.select(F.col("__key").alias("key"), F.col(text_col).alias("text"))
    found = repeated_windows(texts, window).select(F.col("key").alias("__key"), F.col("found").alias("__found"))
    both = keyed.join(found, "__key", "left").withColumn(
        "__both", F.struct(F.col(text_col).cast("binary").alias("text"), F.col("__found").alias("found"))
    ).drop("__found", "__key")

    def start():
        def compute(rows):
            kept = [_kept(r["text"], r["found"], window) for r in rows]
            return [list(column) for column in zip(*kept, strict=True)]
        return compute
    return add_columns(both, "__both", {
        "n_words": (T.LongType(), pa.int64()), "n_removed": (T.LongType(), pa.int64()),
        "kept_text": (T.StringType(), pa.string())}, start).drop("__both")


def clean_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    cleaned = remove_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
