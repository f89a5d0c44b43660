"""Composite string keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(first: Column | str, second: Column | str, sep: str = "_") -> Column:
    """``first`` and ``second`` as decimal text joined by ``sep``.

    Ids are cast to long first so that no float spelling such as ``7.0`` or
    ``1.2345678E7`` leaks into the key, and a NULL part becomes empty text.
    """
    def part(c: Column | str) -> Column:
        c = c if isinstance(c, Column) else F.col(c)
        return F.coalesce(c.cast("long").cast("string"), F.lit(""))
    return F.concat(part(first), F.lit(sep), part(second))
