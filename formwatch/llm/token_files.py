"""Token ids as flat binary files that training code can map into memory.

A data set is cut into parts by ascending document id. Each part has

- ``tokens-N.bin``: the ids of its documents one after another, as little-endian
  unsigned integers of 16 bits, or of 32 if the vocabulary needs them;
- ``offsets-N.bin``: 64-bit integers, the place in that file at which each
  document starts, and one more for the end;
- ``documents-N.arrow``: the ids of the documents, in the same order.

The table ``parts`` lists them with the number of documents and tokens before
each part. These bases are prefix sums, so parts are written independently and
still have places in the whole data set.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from array import array
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.llm.batches import read_table, slices
from formwatch.session import run_dir, stored

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
PART_BYTES = 1 << 28        # text in a part, for documents of ordinary size
LEAST_PART_BYTES = 1 << 22
CACHED_WORDS = 400_000
CACHED_LENGTH = 64
SEGMENT = 1 << 18           # characters of a long text split at once

# Unicode's white space. The tokenizer never joins what stands before white
# space to it, so texts may be cut there and every word be encoded once.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CUT = re.compile(rf"(?s).{{0,{SEGMENT}}}[^{_SPACE}](?=[{_SPACE}])|.+")


class _Words(dict):
    """Encodings by word; a missing one is taken from ``older`` or made."""

    def __init__(self, make: Callable[[str], bytes], older: dict[str, bytes]):
        self._make, self._older = make, older

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._make(word)
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids


class WordEncoder:
    """Encode texts with a tokenizer file, each word once while it is remembered."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # The names of special tokens are ordinary text in a document.
        self._tokenizer.encode_special_tokens = True
        self._code = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self._code).itemsize
        self._words = _Words(self._encode_word, {})

    def pack(self, ids: list[int]) -> bytes:
        packed = array(self._code, ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def _encode_word(self, word: str) -> bytes:
        return self.pack(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if len(self._words) > CACHED_WORDS:     # words still in use come back from the older ones
            self._words = _Words(self._encode_word, dict(self._words))
        parts = [text] if len(text) <= SEGMENT else (m[0] for m in _CUT.finditer(text))
        return b"".join([b"".join(map(self._words.__getitem__, _WORD.findall(p))) for p in parts])


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python process."""
    return WordEncoder(tokenizer_file)


def _write_part(folder: str, tokenizer_file: str,
                end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode and write the sorted documents of one task; report the part, if it has any."""
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end, width = encoder.pack([end_id]), encoder.width
        number = TaskContext.get().partitionId()
        # Another attempt at the same part writes files of its own.
        name = f"{number:06d}-{uuid.uuid4().hex[:8]}"
        files, path = FileSystem.from_uri(folder)
        documents = tokens = 0
        with ExitStack() as open_files:
            for batch in stream:
                if not documents and batch.num_rows:
                    token_file, offset_file, id_file = (
                        open_files.enter_context(files.open_output_stream(f"{path}/{kind}-{name}.{ending}"))
                        for kind, ending in (("tokens", "bin"), ("offsets", "bin"), ("documents", "arrow")))
                    offset_file.write(np.zeros(1, dtype="<i8").tobytes())
                    ids = open_files.enter_context(
                        pa.ipc.new_file(id_file, pa.schema([("id", batch.column(0).type)])))
                for part in slices(batch, 1):
                    made = [encoder.encode((t or b"").decode("utf-8", "replace")) + end
                            for t in part.column(1).to_pylist()]
                    token_file.write(b"".join(made))
                    ends = tokens + np.cumsum([len(m) // width for m in made], dtype="<i8")
                    offset_file.write(ends.tobytes())
                    tokens = int(ends[-1])
                    ids.write_batch(pa.RecordBatch.from_arrays([part.column(0)], ["id"]))
                    documents += part.num_rows
        if documents:
            yield pa.RecordBatch.from_pylist([{"part": number, "name": name, "width": width,
                                               "documents": documents, "tokens": tokens}])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID,
                      part_bytes: int = PART_BYTES) -> DataFrame:
    """Encode all texts and write them below ``folder``; returns the table of parts.

    ``folder`` must be one that all executors reach. Documents stand in
    ascending order of ``id_col``, NULL first; rows that share an id all stay. Each
    ends with ``end_id``; a NULL or empty text has nothing else.
    """
    spark = docs.sparkSession
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(-(-total // part_bytes), min(4 * spark.sparkContext.defaultParallelism,
                                             -(-total // LEAST_PART_BYTES)), 1)
    # Rows with one id may fill more than a part. Rows alike in id and text can
    # change places without a trace.
    order = [F.asc_nulls_first("id"), F.xxhash64("text"), F.monotonically_increasing_id()]
    written = stored(
        texts.repartitionByRange(parts, *order).sortWithinPartitions(*order[:2])
        .mapInArrow(_write_part(folder, tokenizer_file or default_tokenizer_file(), end_id),
                    "part long, name string, width long, documents long, tokens long"), "token-parts")
    # One short row for each part.
    rows = sorted(written.collect(), key=lambda r: r["part"])
    bases = [[0, *accumulate(r[c] for r in rows)][:-1] for c in ("documents", "tokens")]
    index = spark.createDataFrame(
        [(*r, document, token) for r, document, token in zip(rows, *bases, strict=True)],
        "part long, name string, width long, documents long, tokens long, first_document long, first_token long")
    index.withColumn("id", F.lit(None).cast(docs.schema[id_col].dataType)).coalesce(1).write.parquet(
        f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts").drop("id")


def _map_file(files: FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat file as an array, mapped into memory where the file system allows."""
    if isinstance(files, LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype=dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a data set: ``id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the tokens of all documents before it. ``tokens`` holds the
    ids as little-endian unsigned 32-bit integers.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    count = max(1, parts.count())

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        for row in (r for batch in stream for r in batch.to_pylist()):
            tokens = _map_file(files, f"{path}/tokens-{row['name']}.bin", f"<u{row['width']}")
            offsets = _map_file(files, f"{path}/offsets-{row['name']}.bin", "<i8")
            first = 0
            with files.open_input_file(f"{path}/documents-{row['name']}.arrow") as file:
                ids = pa.ipc.open_file(file)
                for batch in map(ids.get_batch, range(ids.num_record_batches)):
                    done = first + batch.num_rows
                    while first < done:
                        # As many documents as fit into a slice, at least one.
                        last = int(np.searchsorted(offsets, offsets[first] + (1 << 20), "right")) - 1
                        last = min(max(last, first + 1), done)
                        part = offsets[first:last + 1]
                        data = tokens[part[0]:part[-1]].astype("<u4")
                        ends = ((part - part[0]) * 4).astype(np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).slice(first - done + batch.num_rows, last - first),
                             pa.array(part[:-1] + row["first_token"]), pa.array(np.diff(part)),
                             pa.Array.from_buffers(pa.binary(), last - first,
                                                   [None, pa.py_buffer(ends), pa.py_buffer(data)])],
                            ["id", "start", "n_tokens", "tokens"])
                        first = last

    schema = T.StructType([parts.schema["id"], T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])
    return parts.drop("id").repartitionByRange(count, "part").mapInArrow(run, schema)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def export_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files; place, length and checksum of each, read back from them."""
    folder = run_dir(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents").select("doc_id", "text"), folder)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
