"""As-of and history joins between events and dated snapshots.

An as-of join attaches to each event the snapshot of the same key that was in
force at the event's time: the latest one dated on or before it. Written as a
join plus "keep the latest", it first produces every (event, earlier snapshot)
pair, which grows with events times snapshots per key. Here both inputs are
instead unioned, ordered per key by time with snapshots before events at equal
times, and the last snapshot seen is carried forward: one shuffle, no join.

Hot keys are split into time buckets like entity histories (see
:mod:`formwatch.operators.history`); each bucket inherits the last snapshot of
the buckets before it through a small carry table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwatch.operators.history import (BUCKET, DEFAULT_SPLIT, HotEntities, HotSplit, _HOT,
                                         assign_buckets, find_hot, history_context)
from formwatch.session import stored

PAIR_BLOCK = 1000       # snapshots that meet an event at once

_KEY = "_k"
_TIME = "_t"
_KIND = "_kind"      # 0 for snapshots, 1 for events: snapshots win ties on time
_TIE = "_tie"
_EVENT = "_event"
_SNAP = "_snap"


def asof_join(events: DataFrame, snapshots: DataFrame, *, event_key: str, event_time: str,
              snap_key: str, snap_time: str, snap_tie: str, payload: list[str],
              split: HotSplit = DEFAULT_SPLIT, prefix: str = "",
              hot: HotEntities | None = None, keep_buckets: bool = False) -> DataFrame:
    """Every event row with ``payload`` columns of its as-of snapshot.

    Backward and inclusive: the snapshot with the latest ``snap_time`` on or
    before ``event_time``, the highest ``snap_tie`` winning among equal times;
    a struct column breaks ties by its fields in turn.
    Event rows are all kept; payload columns are NULL when no snapshot
    qualifies, including for NULL keys and NULL times. The payload is taken
    from the chosen snapshot as a whole, so a NULL in it stays NULL rather than
    falling back to an older snapshot's value. Snapshot and event times must
    have the same type. Payload columns are returned as ``prefix + name``.
    ``hot`` passes hot keys found once upstream. With ``keep_buckets`` the
    result keeps the ``_bucket`` and ``_hot`` columns and its hash partitioning
    by (key, bucket), so a following history over the same key and event time
    (see :func:`formwatch.operators.history.history_context` with
    ``bucketed=True``) needs no further shuffle.
    """
    ev_cols = events.columns
    snap_struct = F.struct(*[F.col(c).alias(c) for c in payload])
    ev = events.select(
        F.col(event_key).alias(_KEY), F.col(event_time).alias(_TIME),
        F.lit(1).alias(_KIND), F.lit(None).cast(snapshots.schema[snap_tie].dataType).alias(_TIE),
        F.struct(*[F.col(c) for c in ev_cols]).alias(_EVENT),
        F.lit(None).cast(snap_struct_type(snapshots, payload)).alias(_SNAP))
    sn = (snapshots.where(F.col(snap_key).isNotNull() & F.col(snap_time).isNotNull())
          .select(F.col(snap_key).alias(_KEY), F.col(snap_time).alias(_TIME),
                  F.lit(0).alias(_KIND), F.col(snap_tie).alias(_TIE),
                  F.lit(None).cast(events.select(F.struct(*[F.col(c) for c in ev_cols])).schema[0].dataType).alias(_EVENT),
                  snap_struct.alias(_SNAP)))
    rows = ev.unionByName(sn)
    hot = hot if hot is not None else find_hot(rows, _KEY, _TIME, split)
    both, has_hot = assign_buckets(rows, _KEY, _TIME, split, hot)
    parts = [_KEY, BUCKET]
    order = [F.col(_TIME).asc_nulls_first(), F.col(_KIND), F.col(_TIE)]
    running = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("_last", F.last(_SNAP, ignorenulls=True).over(running))
    if has_hot:
        seen = _inherit_last(seen, hot)
    chosen = seen.where(F.col(_KIND) == 1)
    events_out = [F.col(_KEY).alias(c) if c == event_key else F.col(f"{_EVENT}.{c}").alias(c)
                  for c in ev_cols]
    extra = [F.col(BUCKET), F.col(_HOT)] if keep_buckets else []
    return chosen.select(*events_out, *[F.col(f"_last.{c}").alias(prefix + c) for c in payload],
                         *extra)


def snap_struct_type(snapshots: DataFrame, payload: list[str]):
    return snapshots.select(F.struct(*[F.col(c) for c in payload])).schema[0].dataType


def _inherit_last(seen: DataFrame, hot: HotEntities) -> DataFrame:
    """For hot keys, fill ``_last`` from the last snapshot of earlier buckets.

    One aggregate over the hot rows gives every (key, bucket) with the last
    snapshot inside it (NULL for buckets holding only events); a window over
    that small table carries the latest one forward to later buckets.
    """
    is_snap = F.col(_KIND) == 0
    per_bucket = (hot.rows_in(seen, _KEY).groupBy(_KEY, BUCKET)
                  .agg(F.max_by(F.when(is_snap, F.col(_SNAP)),
                                F.when(is_snap, F.struct(F.col(_TIME), F.col(_TIE)))).alias("_bl")))
    earlier = Window.partitionBy(_KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(_KEY, BUCKET, F.last("_bl", ignorenulls=True).over(earlier).alias("_cl"))
    joined = seen.join(carry, on=[_KEY, BUCKET], how="left")
    return joined.withColumn("_last", F.coalesce(F.col("_last"), F.col("_cl"))).drop("_cl")


def history_pairs(events: DataFrame, snapshots: DataFrame, *, event_key: str, event_time: str,
                  snap_key: str, snap_time: str, snap_tie: str, snap_id: str,
                  split: HotSplit = DEFAULT_SPLIT, hot: HotEntities | None = None,
                  block: int = PAIR_BLOCK) -> DataFrame:
    """Every event paired with every snapshot of its key dated on or before it.

    The qualifying snapshots of an event are exactly the first ``s`` of its key
    in (time, tie) order, where ``s`` is the position of its as-of snapshot.
    Snapshots travel in blocks of ``block`` ids. An event meets the blocks up to
    that position, and pairs are listed only after the join, so they are never
    shuffled, and a hot key's work is spread over its blocks.
    An event with no qualifying snapshot gives one row with a NULL snapshot.
    Snapshots must be distinct by ``snap_id``.
    """
    # Numbered once and stored: both the as-of positions and the blocks read it,
    # so the snapshots are shuffled and windowed a single time.
    numbered = stored(history_context(
        snapshots.where(F.col(snap_key).isNotNull() & F.col(snap_time).isNotNull())
        .select(*dict.fromkeys([snap_key, snap_time, snap_tie, snap_id])),
        snap_key, [snap_time, snap_tie], snap_id, split=split, prefix="_p_", hot=hot),
        "snapshot_positions")
    positioned = asof_join(events, numbered.withColumnRenamed("_p_seq", "_pos"),
                           event_key=event_key, event_time=event_time, snap_key=snap_key,
                           snap_time=snap_time, snap_tie=snap_tie, payload=["_pos"], split=split,
                           hot=hot)
    place = F.col("_p_seq") - 1
    blocks = numbered.groupBy(F.col(snap_key).alias(event_key), F.floor(place / block).alias("_block")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_p_seq", F.col(snap_id).alias("id")))),
                    lambda s: s["id"]).alias("_ids"))
    met = positioned.withColumn("_block", F.explode_outer(F.when(F.col("_pos").isNotNull(), F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_pos") - 1) / block)))))
    own = F.slice("_ids", F.lit(1), F.least(F.lit(block), F.col("_pos") - F.col("_block") * block).cast("int"))
    return met.join(blocks, [event_key, "_block"], "left").select(*events.columns, F.explode_outer(own).alias("snapshot_id"))
