"""Byte-level BPE as a finite-state transducer that is built while it runs.

The greedy merge order of BPE has a local description: a token sequence is the
encoding of its bytes exactly when each neighbouring pair is the encoding of its
own bytes. So the encoding of every prefix of a text follows from shorter ones,
and a left-to-right machine can write a token as soon as all continuations that
the vocabulary still allows agree on it. ``MergeTransducer`` keeps those
continuations as its state and creates states and moves when a text first needs
them.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.llm.batches import add_columns, read_table, stored_order

# Contractions, words, numbers, other signs, and white space that leaves its
# last character to the word behind it. White space is Unicode's property.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_STATES = 200_000
MAX_CACHED_PIECES = 200_000
CACHED_PIECE_LENGTH = 64


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class _State(dict):
    """Maps a byte to the next state and the tokens written on the way."""

    __slots__ = ("threads", "final", "_extend")

    def __init__(self, threads: tuple, extend):
        self.threads, self._extend = threads, extend
        # The thread without a started token holds what is left to write at the end.
        self.final = next(pending for begun, _, pending in threads if not begun)

    def __missing__(self, byte: int) -> tuple[_State, tuple[int, ...]]:
        move = self[byte] = self._extend(self, byte)
        return move


class MergeTransducer:
    """Encodes pieces of bytes; ``ranks`` must hold every single byte.

    A thread is (bytes of a token begun, last complete token, tokens not yet
    written). The thread with no begun token always exists, once.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        # States share these objects, which keeps them small.
        self._open = {b: b for b in {t[:n] for t in ranks for n in range(1, len(t))}}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._max_states = max_states
        self._reset()

    def _reset(self) -> None:
        self._start = _State(((b"", -1, ()),), self._extend)
        self._states = {self._start.threads: self._start}

    def _merged(self, piece: bytes, stop: int = 1) -> list[int]:
        """Merge the lowest rank, leftmost first, until ``stop`` parts or no merge is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > stop:
            rank, at = min((self._ranks.get(parts[i] + parts[i + 1], 1 << 60), i)
                           for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self._ranks[p] for p in parts]

    def _halves_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self._halves:
            parts = self._merged(self._bytes[token], 2)
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def _follows(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes stand side by side.

        Merges are undone from the last to the first. The tokens join if the
        parts facing each other have a merge that comes before the one undone;
        of two equal merges the left one comes first.
        """
        ranks, names, before = self._ranks, self._bytes, 1 << 60
        while left >= 0:
            if ranks.get(names[left] + names[right], before) < before:
                return False
            of_left, of_right = self._halves_of(left), self._halves_of(right)
            if of_left and (left > right or not of_right):
                before, left = left, of_left[1]
            elif of_right:
                before, right = right + 1, of_right[0]
            else:
                break
        return True

    def _extend(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        threads, complete = [], None
        for begun, last, pending in state.threads:
            token = begun + bytes((byte,))
            if complete is None:
                rank = self._ranks.get(token)
                if rank is not None and self._follows(last, rank):
                    complete = (b"", rank, (*pending, rank))
            begun = self._open.get(token)
            if begun is not None:
                threads.append((begun, last, pending))
        threads.append(complete)
        written, n = complete[2], 0
        if len(threads) == 1:
            n = len(written)
        else:
            while n < len(written) and all(t[2][n:n + 1] == written[n:n + 1] for t in threads):
                n += 1
        key = tuple((begun, last, pending[n:]) for begun, last, pending in threads)
        if len(self._states) >= self._max_states:
            self._reset()
        target = self._states.get(key)
        if target is None:
            target = self._states[key] = _State(key, self._extend)
        return target, written[:n]

    def encode(self, piece: bytes) -> list[int]:
        state, out = self._start, []
        for byte in piece:
            state, written = state[byte]
            if written:
                out += written
        out += state.final
        return out


class _Pieces(dict):
    """The ids of short pieces as packed integers, worked out when first asked for."""

    def __init__(self, transducer: MergeTransducer):
        self._encode = transducer.encode

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._encode(piece.encode())).tobytes()
        if len(piece) <= CACHED_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Encodes whole texts, each piece of the split pattern by itself."""

    def __init__(self, ranks: dict[bytes, int]):
        self._pieces = _Pieces(MergeTransducer(ranks))
        self._split = regex.compile(SPLIT_PATTERN)

    def encode(self, text: str) -> np.ndarray:
        packed = b"".join(map(self._pieces.__getitem__, self._split.findall(text)))
        return np.frombuffer(packed, dtype=np.int32)


class Decoder:
    """Looks up the bytes of many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._lengths = np.zeros(max(tokens) + 1, dtype=np.int64)
        self._lengths[list(tokens)] = [len(t) for t in tokens.values()]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), dtype=np.uint8)

    def to_bytes(self, ids: np.ndarray) -> bytes:
        lengths = self._lengths[ids]
        shift = self._starts[ids] - (np.cumsum(lengths) - lengths)
        return self._bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()

    def stream(self, parts: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode ids that arrive in parts.

        A token may end inside a character, so an incremental UTF-8 decoder holds
        back unfinished bytes until the next part. Bytes that are not UTF-8 become
        the replacement character.
        """
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for part in parts:
            yield decoder.decode(self.to_bytes(part))
        yield decoder.decode(b"", final=True)


def read_ranks(spark: SparkSession, path: str):
    """Broadcast a rank file's lines; such a file holds about a megabyte."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


_PER_PROCESS: dict = {}


def _once(key, make):
    """Keep a worker process's machine between tasks of the same vocabulary."""
    if key not in _PER_PROCESS:
        _PER_PROCESS.clear()
        _PER_PROCESS[key] = make()
    return _PER_PROCESS[key]


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``; a NULL or empty text has none. Special tokens are plain text."""
    ranks = read_ranks(docs.sparkSession, rank_file)

    def start():
        # The machine holds many small objects that stay; look through them rarely.
        gc.set_threshold(200_000, 20, 20)
        encoder = _once(("encode", hash(ranks.value)),
                        lambda: Encoder(parse_ranks(ranks.value.splitlines())))

        def encode(texts):
            ids = [encoder.encode((t or b"").decode("utf-8", "replace")) for t in texts]
            ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))]
        return encode

    return add_columns(docs, text_col, {
        "token_ids": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32()))}, start)


def decode_ids(encoded: DataFrame, rank_file: str, ids_col: str = "token_ids",
               part_ids: int = 1 << 16) -> DataFrame:
    """Add ``decoded``, the text of the ids; NULL ids give an empty text."""
    ranks = read_ranks(encoded.sparkSession, rank_file)

    def start():
        decoder = Decoder(parse_ranks(ranks.value.splitlines()))

        def decode(ids):
            parts = (ids[i:i + part_ids] for i in range(0, len(ids), part_ids))
            return "".join(decoder.stream(parts))

        def compute(rows):
            none = np.zeros(0, dtype=np.int32)
            return [[decode(r.values.to_numpy() if r.is_valid else none) for r in rows]]
        return compute

    return add_columns(encoded, ids_col, {"decoded": (T.StringType(), pa.string())}, start)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of its decoded text."""
    path = default_rank_file()
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, path).drop("text"), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def to_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace every text by its token ids.

    ``docs`` is a stored table. Its order is kept in ``training_order``, since
    rows are not read in the order in which they were stored.
    """
    placed = docs.withColumn("training_order", stored_order())
    return encode_texts(placed, default_rank_file()).drop("text")
