"""Shared pieces: table readers and Arrow columns computed on bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.sources.raw import table_path

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"

# Rows and bytes handed to Python code at once, so that a task never holds the
# Python objects of a whole Arrow batch.
SLICE_ROWS = 256
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def stored_order() -> Column:
    """Where a row stands in a stored table: part, file of the part, row of the file.

    Spark numbers the parts of a sorted table in order but reads them in another,
    so sorting by this column brings the order back. It can only be asked of rows
    just read from Parquet.
    """
    def number(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long"), F.lit(0))
    return F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def slices(batch: pa.RecordBatch, column: int, rows: int = 4096,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch after ``rows`` rows, or where a text or list column has filled ``size`` bytes."""
    values = batch.column(column)
    if pa.types.is_struct(values.type):     # its first field counts
        values = values.field(0)
    if pa.types.is_list(values.type):
        lengths = pc.multiply(pc.list_value_length(values), 8)
    else:
        lengths = pc.binary_length(values)
    lengths = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = min(max(int(np.searchsorted(ends, before + size, "right")), first + 1), first + rows)
        yield batch.slice(first, last - first)
        first = last


def words_of(text: Column) -> Column:
    """The words of a text; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def beside_own(docs: DataFrame, made: Iterable[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step``, which adds columns, and return only the columns of ``docs``.

    Columns that share a name with one of those ``made`` on the way are set aside.
    """
    aside = {c: f"__own_{c}" for c in docs.columns if c in set(made)}
    out = step(docs.withColumnsRenamed(aside))
    return out.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def add_columns(df: DataFrame, source: str, fields: dict[str, tuple[T.DataType, pa.DataType]],
                start: Callable[[], Callable[[list], list[list]]]) -> DataFrame:
    """Append columns that Python code computes from one column.

    ``start`` runs once per task and returns the function that turns a list of
    values of ``source`` into one list or Arrow array per new column. Strings
    arrive as UTF-8 bytes and lists as an Arrow array. Other columns pass through; one with a new column's name is replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in fields]
    schema = T.StructType(kept + [T.StructField(n, t[0]) for n, t in fields.items()])
    names = [f.name for f in schema.fields]
    positions = [i for i, f in enumerate(df.schema.fields) if f.name not in fields]
    at = df.columns.index(source)
    arrow_types = [t[1] for t in fields.values()]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in stream:
            for part in slices(batch, at, SLICE_ROWS):
                values = part.column(at)
                if pa.types.is_string(values.type):
                    values = values.cast(pa.binary())
                made = compute(values if pa.types.is_list(values.type) else values.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in positions]
                    + [v if isinstance(v, pa.Array) else pa.array(v, t)
                       for v, t in zip(made, arrow_types, strict=True)], names)

    return df.mapInArrow(run, schema)
