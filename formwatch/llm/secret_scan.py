"""Secret scans driven by a trigram inverted index.

Each rule's regular expression is read for the trigrams that any match must
contain. A block of documents is indexed by the trigrams that some rule asks
for; a rule's postings are intersected and only the documents left are searched.
Rules without mandatory trigrams, such as long hexadecimal runs, search every
document. The index ignores the case of A-Z, so it can only admit too many.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.llm.batches import add_columns, read_table

MASK = "[secret]"
MAX_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", group=2, min_length=12),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    # The length is part of the pattern: shorter runs are too many to list first.
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
SERVICE_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    # Starting only where a token starts keeps long runs of such characters linear.
    SecretRule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
DEFAULT_RULES = BASE_RULES + SERVICE_RULES


def _choices(item) -> set[str] | None:
    """The strings one parsed element can match, lower case; None if too many."""
    op, arg = item
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.IN:
        found = set()
        for kind, value in arg:
            if kind is ops.LITERAL:
                found.add(chr(value).lower())
            elif kind is ops.RANGE and value[1] - value[0] < MAX_STRINGS:
                found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
            else:
                return None
        return found if len(found) <= 8 else None
    if op is ops.SUBPATTERN:
        return _strings(arg[-1])
    if op is ops.BRANCH:
        parts = [_strings(branch) for branch in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.MAX_REPEAT and arg[1] == 1:
        inner = _strings(arg[2])
        return inner if inner is None or arg[0] else inner | {""}
    return {""} if op is ops.AT else None


def _strings(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _choices(item)
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[list[set[bytes]]]:
    """Trigrams that every match contains: all of the clauses, each met by one
    of its sets of trigrams. An empty list asks for nothing."""
    clauses, run = [], {""}

    def close():
        texts = [s.encode() for s in run]
        if all(len(t) >= 3 for t in texts):
            clauses.append([{t[i:i + 3] for i in range(len(t) - 2)} for t in texts])

    for item in parser.parse(pattern):
        more = _choices(item)
        if more is not None and len(run) * len(more) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        close()
        run = more if more is not None else {""}
    close()
    return clauses


class Scanner:
    """Searches blocks of UTF-8 texts with a fixed set of rules."""

    def __init__(self, rules=DEFAULT_RULES):
        self._rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern))
                       for r in rules]
        asked = sorted({t for _, _, q in self._rules for c in q for s in c for t in s})
        self._slot = {t: i for i, t in enumerate(asked)}
        self._asked = np.full(1 << 24, -1, dtype=np.int16)
        for trigram, i in self._slot.items():
            self._asked[int.from_bytes(trigram, "big")] = i

    def _postings(self, texts: list[bytes]) -> list[set[int]]:
        """For each trigram asked for, the texts of the block that contain it."""
        joined = b"\0\0".join(texts).lower()
        data = np.frombuffer(joined, dtype=np.uint8)
        if len(data) < 3:
            return [set() for _ in self._slot]
        codes = data[:-2].astype(np.int32) << 8
        codes |= data[1:-1]
        codes <<= 8
        codes |= data[2:]
        slots = self._asked[codes]
        at = np.flatnonzero(slots >= 0)
        ends = np.cumsum([len(t) + 2 for t in texts])
        postings: list[set[int]] = [set() for _ in self._slot]
        found = np.unique(slots[at].astype(np.int64) * len(texts)
                          + np.searchsorted(ends, at, side="right"))
        for slot, text in zip((found // len(texts)).tolist(), (found % len(texts)).tolist(),
                              strict=True):
            postings[slot].add(text)
        return postings

    def scan(self, texts: list[bytes | None]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of every secret, by start and then rule order.

        Positions count code points and ``end`` is exclusive. Matches of one rule
        do not overlap; those of different rules may.
        """
        raw = [t or b"" for t in texts]
        postings = self._postings(raw)
        decoded: dict[int, str] = {}
        found: list[list[tuple[int, int, int]]] = [[] for _ in raw]
        for order, (rule, pattern, query) in enumerate(self._rules):
            left = set(range(len(raw)))
            for clause in query:
                left &= set().union(*(set.intersection(*(postings[self._slot[t]] for t in s))
                                      for s in clause))
            for i in left:
                text = decoded.get(i)
                if text is None:
                    text = decoded[i] = raw[i].decode("utf-8", "replace")
                found[i] += [(m.start(), order, m.end()) for m in pattern.finditer(text)
                             if m.end(rule.group) - m.start(rule.group) >= rule.min_length]
        return [[(self._rules[o][0].kind, a, b) for a, o, b in sorted(spans)] for spans in found]


def find_secrets(docs: DataFrame, rules=DEFAULT_RULES, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end); empty for NULL or clean texts."""
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    arrow = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def start():
        scanner = Scanner(rules)
        return lambda texts: [[[{"kind": k, "start": a, "end": b} for k, a, b in spans]
                               for spans in scanner.scan(texts)]]
    return add_columns(docs, text_col, {"secrets": (T.ArrayType(span), pa.list_(arrow))}, start)


def mask_secrets(docs: DataFrame, rules=DEFAULT_RULES, text_col: str = "text",
                 mask: str = MASK) -> DataFrame:
    """Replace every secret in the text by ``mask``, overlapping ones by a single mask."""
    def hide(text: bytes | None, spans) -> str | None:
        if text is None or not spans:
            return None if text is None else text.decode("utf-8", "replace")
        whole, parts, done = text.decode("utf-8", "replace"), [], 0
        for _, first, last in spans:
            if first >= done:
                parts += [whole[done:first], mask]
            done = max(done, last)
        return "".join([*parts, whole[done:]])

    def start():
        scanner = Scanner(rules)
        return lambda texts: [[hide(t, s) for t, s in zip(texts, scanner.scan(texts), strict=True)]]
    masked = add_columns(docs, text_col, {text_col: (T.StringType(), pa.string())}, start)
    return masked.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    kinds = [r.kind for r in BASE_RULES]
    counts = [_count(kind) for kind in kinds]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask the secrets in every text; ``n_chars``, if there, counts its characters again."""
    masked = mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)
