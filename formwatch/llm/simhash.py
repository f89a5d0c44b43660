"""SimHash near-duplicates found with covering bit masks.

Each text becomes one 64-bit fingerprint. Two fingerprints within the allowed
distance must agree on all bits of at least one mask, so grouping by masked
value misses no pair. Inside a group, links are not made pair by pair: every
fingerprint also visits the values half the distance away, and fingerprints that
meet at one value are linked to the smallest of them. A value has few such
visitors whatever the size of the group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.llm.batches import add_columns, read_table
from formwatch.llm.components import connected_components
from formwatch.session import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 without words.

    A bit is set when it is set in over half the hashes of the word shingles,
    repeats included. A text shorter than one shingle is a single shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for first in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans[first:first + HASHES_AT_ONCE]],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the column ``fingerprint``, a signed long."""
    def start():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]
    return add_columns(docs, text_col, {"fingerprint": (T.LongType(), pa.int64())}, start)


def _signed(bits: set[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def covering_masks(max_distance: int) -> list[set[int]]:
    """Bit sets such that any ``max_distance`` bits all miss one of them.

    Every bit gets a nonzero vector of ``max_distance + 1`` binary digits, and
    every nonzero vector v one mask: the bits whose vector has an odd product
    with v. The vectors of ``max_distance`` bits leave some v with even products.
    """
    size = 1 << (max_distance + 1)
    return [{b for b in range(BITS) if ((1 + b % (size - 1)) & v).bit_count() % 2}
            for v in range(1, size)]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Link distinct fingerprints so that near ones fall into one component.

    ``prints`` has one column ``fingerprint`` without repeats. Returns edges
    (a, b): each joins two values at most ``max_distance`` bits apart, or two
    that are both within half of it from a common value.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = covering_masks(max_distance)
    free = [sorted(set(range(BITS)) - m) for m in masks]
    steps = [[_signed(set(c)) for k in range(max_distance // 2 + 1) for c in combinations(f, k)]
             for f in free]
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(_signed(m)).alias("mask"))
                       for i, m in enumerate(masks)])
    keyed = (prints.select("fingerprint", F.explode(tables).alias("t"))
             .select("fingerprint", "t.table",
                     F.col("fingerprint").bitwiseAND(F.col("t.mask")).alias("key")))
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    # A literal per table keeps the steps out of the shuffled rows.
    step = F.coalesce(*[F.when(F.col("table") == i, F.array(*map(F.lit, s)))
                        for i, s in enumerate(steps)])
    met = (keyed.join(shared, ["table", "key"])
           .select("fingerprint", "table", F.explode(step).alias("step"))
           .groupBy("table", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("met"))
           .agg(F.collect_set("fingerprint").alias("visitors"))
           .where(F.size("visitors") > 1))
    return (met.select(F.explode("visitors").alias("a"), F.array_min("visitors").alias("b"))
            .where("a <> b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by small differences.

    Returns (id, fingerprint, component_id), one row per input row;
    ``component_id`` is the smallest id in the group. Texts without words share
    the fingerprint 0 and form a group like any other. NULL ids take part but
    never name a group that has another id.
    """
    prints = stored(add_fingerprints(docs.select(id_col, text_col), text_col, shingle_words)
                    .select(id_col, "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("low")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")))
    names = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group.

    Rows are told apart by id and text, so different texts under one id, or
    without an id, are judged one by one. Exact repeats of a row count once.
    """
    keyed = docs.withColumn("__row", F.struct(F.xxhash64("doc_id", "text"), F.xxhash64("text", F.lit(1), "doc_id")))
    groups = near_duplicates(keyed, id_col="__row")
    first = groups.where("__row = component_id").select("__row")
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
