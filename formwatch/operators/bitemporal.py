"""As-of lookups over two times: when something held, and when it was known.

The snapshot in force at an event may have arrived after it. What was known then
is the latest snapshot in the entity's order, up to a position, that had been
loaded by a given time. Listing all earlier snapshots of every event would grow
with their product. Instead, the positions before an event are covered by blocks
of 1, 2, 4, ... snapshots, one for each binary digit that is set. In a block
ordered by loading time, the answer is a running maximum, so each event and each
snapshot appears a logarithmic number of times.

Positions are cut into chunks. An event that finds nothing in its own chunk looks
up the latest earlier chunk with a snapshot loaded in time, in the same way, and
then searches that one. So no task holds the whole history of a busy entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from formwatch.session import stored

CHUNK = 1 << 16
_PART = ["_key", "_chunk"]


def _search(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``_found``: the item with the highest ``_at`` up to the query's, loaded by ``_time``.

    Both have ``_key``, ``_chunk``, ``_at`` (from 0) and ``_time``; items have
    ``_item``, a struct that starts with their position, and queries ``_query``.
    """
    # Only complete blocks with an even number are ever asked for.
    held = items.withColumn("_size", F.count("*").over(W.partitionBy(*_PART))).withColumn("_level", F.explode(F.expr(
        "filter(sequence(0, 40), b -> shiftright(_at, b) % 2 = 0"
        " AND shiftleft(shiftright(_at, b) + 1L, b) <= _size)"))).withColumn("_block", F.expr("shiftright(_at, _level)"))
    asked = queries.withColumn("_level", F.explode(F.expr(
        "filter(sequence(0, 40), b -> shiftright(_at + 1L, b) % 2 = 1)"))).withColumn(
        "_block", F.expr("shiftright(_at + 1L, _level) - 1L"))
    columns = [*_PART, "_level", "_block", "_time"]
    both = (held.select(*columns, F.lit(0).alias("_kind"), "_item")
            .unionByName(asked.select(*columns, F.lit(1).alias("_kind"), "_query"), allowMissingColumns=True))
    known = (W.partitionBy(*_PART, "_level", "_block").orderBy("_time", "_kind")
             .rowsBetween(W.unboundedPreceding, 0))
    return (both.withColumn("_item", F.max("_item").over(known)).where("_kind = 1")
            .groupBy("_query").agg(F.max("_item").alias("_found")))


def latest_known(events: DataFrame, items: DataFrame, *, event_key: str, upto: str, known_at: str,
                 item_key: str, position: str, loaded_at: str, payload: list[str], prefix: str = "",
                 chunk: int = CHUNK) -> DataFrame:
    """Every event with the latest item of its key that was known at the time.

    Items have positions 1, 2, ... within their key. An event gets the ``payload``
    of the item with the highest position up to ``upto`` whose ``loaded_at`` is not
    after ``known_at``, or NULLs if there is none; also if any of the event's three
    values is NULL. Events must be distinct. Payload columns are returned as
    ``prefix + name``.
    """
    def chunked(place: Column) -> dict[str, Column]:
        return {"_chunk": F.floor(place / chunk).cast("long"), "_at": (place % chunk).cast("long")}

    placed = (items.select(F.col(item_key).alias("_key"), (F.col(position) - 1).alias("_place"),
                           F.col(loaded_at).alias("_time"), F.struct(position, *payload).alias("_item"))
              .where("_time is not null").withColumns(chunked(F.col("_place"))))
    queries = events.select(F.struct(*events.columns).alias("_query"), F.col(event_key).alias("_key"),
                            (F.greatest(F.col(upto), F.lit(0)) - 1).alias("_place"), F.col(known_at).alias("_time"))
    asked = queries.where("_place >= 0 and _key is not null and _time is not null").withColumns(
        chunked(F.col("_place")))
    first = stored(_search(asked, placed), "known-in-chunk")

    # Whole chunks are items too: their time is that of their first loading.
    chunks = (placed.groupBy("_key", F.col("_chunk").alias("_at")).agg(F.min("_time").alias("_time"))
              .withColumns({"_chunk": F.lit(0).cast("long"), "_item": F.struct(F.col("_at").alias("chunk"))}))
    query = F.col("_query")
    open_ = (first.where("_found is null").select(
        "_query", query[event_key].alias("_key"), query[known_at].alias("_time"),
        (F.floor((query[upto] - 1) / chunk).cast("long") - 1).alias("_at"), F.lit(0).cast("long").alias("_chunk"))
        .where("_at >= 0"))
    earlier = (_search(open_, chunks).where("_found is not null").select(
        "_query", query[event_key].alias("_key"), query[known_at].alias("_time"),
        F.col("_found.chunk").alias("_chunk"), F.lit(chunk - 1).cast("long").alias("_at")))
    found = first.where("_found is not null").union(_search(earlier, placed))
    out = [F.col(f"_found.{c}").alias(prefix + c) for c in payload]
    return (queries.select("_query").join(found, "_query", "left")
            .select("_query.*", *out))
