"""CSV that reads back exactly what was written.

Spark's default CSV options trim outer spaces and read an empty string back as
NULL. These options keep text byte for byte (spaces, tabs, quotes, commas, line
breaks, Unicode) and write NULL as the conventional ``\\N`` marker so that an
empty string stays distinct from a missing value. A text that equals the marker
gets one more backslash in the file, which reading removes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL_MARKER = "\\N"
# A file whose texts may hold line breaks is read by one task.
ROWS_PER_FILE = 500_000

WRITE_OPTIONS = {
    "header": "true",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def _change_texts(df: DataFrame, pattern: str, change: Callable[[Column], Column]) -> DataFrame:
    """Apply ``change`` to the values of text columns that match ``pattern``."""
    columns = {f.name: F.col(f"`{f.name}`") for f in df.schema.fields}
    return df.select([
        F.when(columns[f.name].rlike(pattern), change(columns[f.name])).otherwise(columns[f.name]).alias(f.name)
        if isinstance(f.dataType, StringType) else columns[f.name] for f in df.schema.fields])


def _escape_marker(df: DataFrame) -> DataFrame:
    return _change_texts(df, r"\A\\+N\z", lambda text: F.concat(F.lit("\\"), text))


def _unescape_marker(df: DataFrame) -> DataFrame:
    return _change_texts(df, r"\A\\{2,}N\z", lambda text: F.substr(text, F.lit(2)))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header into a new folder.

    To replace a table's CSV, write a new version and commit it (see
    :mod:`formwatch.sources.tables`) rather than deleting the old files.
    """
    _escape_marker(df).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv`, binding columns by header name.

    With ``enforceSchema`` off, the header is checked against the schema's
    names, so a file whose columns are in another order is still read right,
    and a malformed value fails the read instead of becoming NULL.
    """
    return _unescape_marker(spark.read.options(**READ_OPTIONS).schema(schema).csv(path))


def whole_number(text: Column, name: str) -> Column:
    """Parse an id that may be spelled as a float (``7`` or ``7.0``) into a long.

    Empty or missing text is NULL. Anything else that is not a whole number
    fails the job with a message naming the column.
    """
    parsed = text.try_cast("double")
    # Digits are read as such, since a double cannot hold every long.
    digits = F.regexp_extract(text, r"^\s*([+-]?\d+)(?:\.0*)?\s*$", 1).try_cast("long")
    bad = text.isNotNull() & digits.isNull() & (parsed.isNull() | (parsed != F.floor(parsed)))
    return F.when(bad, F.raise_error(F.concat(
        F.lit(f"column {name} holds a value that is not a whole number: "), text))
    ).otherwise(F.coalesce(digits, parsed.try_cast("long")))


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType,
                       float_ids: list[str] | None = None,
                       null_value: str = NULL_MARKER) -> DataFrame:
    """Read a raw CSV export by header name with declared types.

    Columns listed in ``float_ids`` may be spelled as floats by the exporting
    tool; they are read as text and converted with :func:`whole_number`. The
    header decides the column order, so any order is accepted. ``null_value``
    is the text that stands for NULL (empty for most foreign exports).
    """
    float_ids = set(float_ids or [])
    options = {**READ_OPTIONS, "nullValue": null_value}
    header = spark.read.options(**options).option("inferSchema", "false").csv(path).columns
    wanted = {f.name: f for f in schema.fields}
    missing = [n for n in wanted if n not in header]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    text_schema = StructType([
        wanted[n] if n in wanted and n not in float_ids else StructField(n, StringType(), True)
        for n in header])
    # Only texts can hold line breaks; without them a large file is read in parts.
    has_text = any(isinstance(f.dataType, StringType) and f.name not in float_ids for f in text_schema)
    raw = spark.read.options(**options).option("multiLine", has_text).schema(text_schema).csv(path)
    if null_value == NULL_MARKER:
        raw = _unescape_marker(raw)
    return raw.select([
        (whole_number(F.col(f.name), f.name) if f.name in float_ids else F.col(f.name))
        .cast(f.dataType).alias(f.name) for f in schema.fields])


# What a field must look like to fit a type, in the order in which types are tried.
_FORMS = {
    "long": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z",
    "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?\z",
}
_CASTS = {"long": "long", "double": "double", "timestamp": "timestamp_ntz"}


@dataclass(frozen=True)
class DetectedColumn:
    """A column of a CSV file: its fields that are neither NULL nor empty, and a type they all fit."""

    name: str
    filled: int
    data_type: str


def detect_types(texts: DataFrame) -> list[DetectedColumn]:
    """The first of long, double and timestamp that all filled fields of a column fit, else string.

    All rows are read, once. What is known of a column is how many fields fit
    each type; such counts add up over any parts of the file. Outer white space
    makes a field text, and a column without filled fields is text too.
    """
    counts = []
    for i, name in enumerate(texts.columns):
        field = F.col(f"`{name}`")
        filled = field != ""
        counts.append(F.count_if(filled).alias(f"filled_{i}"))
        counts += [F.count_if(filled & field.rlike(form) & field.try_cast(_CASTS[kind]).isNotNull()).alias(f"{kind}_{i}")
                   for kind, form in _FORMS.items()]
    row = texts.agg(*counts).first()
    return [DetectedColumn(name, row[f"filled_{i}"], next(
        (kind for kind in _FORMS if row[f"filled_{i}"] and row[f"{kind}_{i}"] == row[f"filled_{i}"]), "string"))
        for i, name in enumerate(texts.columns)]


def read_csv_detected(spark: SparkSession, path: str,
                      null_value: str = NULL_MARKER) -> tuple[DataFrame, list[DetectedColumn]]:
    """Read a CSV file with a header and no declared schema; also returns what was detected.

    Every filled field keeps its value. An empty field is NULL in a column that is
    not text.
    """
    texts = spark.read.options(**{**READ_OPTIONS, "nullValue": null_value}).option("inferSchema", "false").csv(path)
    columns = detect_types(texts)
    if null_value == NULL_MARKER:
        texts = _unescape_marker(texts)
    return texts.select([
        F.col(f"`{c.name}`") if c.data_type == "string"
        else F.nullif(F.col(f"`{c.name}`"), F.lit("")).cast(_CASTS[c.data_type]).alias(c.name)
        for c in columns]), columns
