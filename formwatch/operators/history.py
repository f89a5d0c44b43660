"""Ordered entity histories that stay balanced when one entity is huge.

A window partitioned by entity puts every row of an entity into one task. When
one entity holds a large share of all rows (a very active player, a bot user),
that task dominates the job and may not fit in memory. These operators
therefore split the history of each *hot* entity into consecutive time buckets,
compute the window locally inside each (entity, bucket), and carry the few
values a bucket needs from the buckets before and after it: the number of
earlier rows, the last few values, the next few values and running moments.

Entities below ``HotSplit.hot_rows`` keep a single bucket, so for them the plan
is one exchange and one sort, exactly like a plain window. Only hot entities
pay for the small carry table, which is broadcast behind a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwatch.functions.dates import epoch_day

BUCKET = "_bucket"
_HOT = "_hot"


@dataclass(frozen=True)
class HotSplit:
    """When and how finely to split a hot entity's history.

    hot_rows: an entity with more rows than this is split into time buckets.
    bucket_rows: target number of rows per bucket of a hot entity.
    max_hot_entities: the hot-entity table is broadcast only up to this size.
    """

    hot_rows: int = 1_000_000
    bucket_rows: int = 250_000
    max_hot_entities: int = 100_000


DEFAULT_SPLIT = HotSplit()


@dataclass(frozen=True)
class HotEntities:
    """Entities to split, with the bucket width in days of each.

    ``table`` has columns ``entity`` (renamed to the caller's key on use),
    ``_width``, and ``_first`` and ``_last``, the buckets its rows lie between;
    ``count`` is its number of rows, known when it was found. ``keys`` lists the
    entities unless they are too many to broadcast.
    """

    table: DataFrame | None
    count: int
    keys: tuple | None = None

    @property
    def empty(self) -> bool:
        return self.table is None or self.count == 0

    def rows_in(self, df: DataFrame, entity: str) -> DataFrame:
        """The hot entities' rows of a frame with buckets.

        A filter on the entity itself, unlike one on ``_hot``, is applied before the
        windows and shuffles that made ``df``, so ordinary rows don't pass them again.
        """
        return df.where(F.col(_HOT) if self.keys is None else F.col(entity).isin(*self.keys))


def find_hot(activity: DataFrame, entity: str, time_col: str,
             split: HotSplit = DEFAULT_SPLIT) -> HotEntities:
    """Entities of ``activity`` with more than ``split.hot_rows`` rows, and their widths.

    ``activity`` may be any cheap frame whose rows per entity bound the rows of
    the frames to be split (for example raw line-up slots instead of the
    appearances derived from them): counts only choose bucket widths, so an
    upper bound is enough. Widths aim at ``bucket_rows`` rows per bucket. One
    job finds them; there are at most (rows / hot_rows) entries, which are
    collected so that later steps don't count all rows anew.
    """
    day = epoch_day(time_col)
    stats = activity.groupBy(F.col(entity).alias("entity")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(day).alias("_d0"), F.max(day).alias("_d1"))
    hot = (stats.where((F.col("_n") > F.lit(split.hot_rows)) & F.col("entity").isNotNull())
           .select("entity", F.greatest(
               F.lit(1).cast("long"),
               F.ceil((F.col("_d1") - F.col("_d0") + F.lit(1)) * F.lit(split.bucket_rows)
                      / F.col("_n")).cast("long")).alias("_width"), "_d0", "_d1")
           .select("entity", "_width", F.floor(F.col("_d0") / F.col("_width")).cast("long").alias("_first"),
                   F.floor(F.col("_d1") / F.col("_width")).cast("long").alias("_last")))
    found = hot.limit(split.max_hot_entities + 1).collect()
    if len(found) > split.max_hot_entities:
        return HotEntities(hot, hot.count())
    table = activity.sparkSession.createDataFrame(found, hot.schema) if found else None
    return HotEntities(table, len(found), tuple(r["entity"] for r in found))


def assign_buckets(df: DataFrame, entity: str, time_col: str,
                   split: HotSplit = DEFAULT_SPLIT,
                   hot: HotEntities | None = None) -> tuple[DataFrame, bool]:
    """Add the ``_bucket`` column; return the frame and whether any entity is hot.

    Buckets are ``floor(epoch_day / width)`` with a per-entity width chosen so a
    bucket holds about ``bucket_rows`` rows; they grow with time, so ordering by
    (bucket, time) equals ordering by time. Ordinary entities get bucket 0.
    Rows with a NULL time sort first and land in the first bucket. Without a
    precomputed ``hot``, hot entities are found from ``df`` itself.
    """
    day = epoch_day(time_col)
    if hot is None:
        hot = find_hot(df, entity, time_col, split)
    if hot.empty:
        return df.withColumns({BUCKET: F.lit(0).cast("long"), _HOT: F.lit(False)}), False
    table = hot.table.select(F.col("entity").alias(entity), "_width")
    side = F.broadcast(table) if hot.count <= split.max_hot_entities else table
    bucketed = (df.join(side, on=entity, how="left")
                .withColumn(BUCKET, F.coalesce(F.floor(day / F.col("_width")).cast("long"),
                                               F.lit(0).cast("long")))
                .withColumn(_HOT, F.col("_width").isNotNull())
                .drop("_width"))
    return bucketed, True


def spread_over_buckets(table: DataFrame, entity: str, hot: HotEntities,
                        split: HotSplit = DEFAULT_SPLIT) -> DataFrame:
    """Repeat each row of a table with one row per entity for every bucket of its entity.

    Bucketed rows can then be joined to it on (entity, ``_bucket``), which keeps
    a hot entity's rows apart and reuses their partitioning.
    """
    zero = F.lit(0).cast("long")
    if hot.empty:
        return table.withColumn(BUCKET, zero)
    spans = hot.table.select(F.col("entity").alias(entity), "_first", "_last")
    side = F.broadcast(spans) if hot.count <= split.max_hot_entities else spans
    # Rows without a time lie in bucket 0.
    buckets = F.when(F.col("_first").isNull(), F.array(zero)).otherwise(
        F.array_union(F.sequence("_first", "_last"), F.array(zero)))
    return table.join(side, entity, "left").withColumn(BUCKET, F.explode(buckets)).drop("_first", "_last")


def _element(arr: Column, index: Column) -> Column:
    """1-based array element, NULL when the index is out of range."""
    index = index.cast("int")
    return F.when(index >= 1, F.try_element_at(arr, F.greatest(index, F.lit(1))))


def history_context(df: DataFrame, entity: str, order: list[str], value: str, *,
                    lags: int = 0, leads: int = 0, past_moments: bool = False,
                    distinct_on: str | None = None, split: HotSplit = DEFAULT_SPLIT,
                    prefix: str = "h_", hot: HotEntities | None = None,
                    bucketed: bool = False, keep_buckets: bool = False) -> DataFrame:
    """Add context from each entity's history, ordered by ``order`` (time first).

    Adds ``{prefix}seq`` (1-based position), ``{prefix}lag_k`` for k <= ``lags``
    (the value k rows earlier, NULL when there is no such row; a NULL value is
    returned as is, never skipped), ``{prefix}lead_k`` for k <= ``leads``, and
    with ``past_moments`` the count, mean and sample deviation of the non-NULL
    values of all strictly earlier rows. ``distinct_on`` names a column whose
    repeated values are copies of one row; they are removed after the shuffle
    that the window needs anyway. Rows with a NULL entity form one history.
    ``hot`` passes hot entities found once upstream (see :func:`find_hot`).
    With ``bucketed``, ``df`` already carries ``_bucket`` and ``_hot`` assigned
    from ``hot`` on the same time column (as an as-of join can return them),
    and keeps that partitioning: the window then reuses it. ``keep_buckets`` keeps
    ``_bucket`` in the result for joins that follow.
    """
    if bucketed:
        if hot is None:
            raise ValueError("a pre-bucketed frame needs the hot entities it was bucketed with")
        work, has_hot = df, not hot.empty
        kept = [c for c in df.columns if c not in (BUCKET, _HOT)]
    else:
        hot = hot if hot is not None else find_hot(df, entity, order[0], split)
        work, has_hot = assign_buckets(df, entity, order[0], split, hot)
        kept = list(df.columns)
    # A constant bucket among the keys would keep the steps below from sharing one shuffle.
    parts = [entity, BUCKET] if has_hot or bucketed else [entity]
    if distinct_on:
        # As many parts as the session sets: small ones would be merged until a task
        # has to hold and sort millions of rows.
        count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # _hot is a function of the entity; as a key it lets the hot-row filter
        # of the carry step pass below this deduplication.
        work = work.repartition(count, *parts).dropDuplicates([*parts, *([_HOT] if has_hot else []), distinct_on])
    w = Window.partitionBy(*parts).orderBy(*order)
    whole = Window.partitionBy(*parts)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    v = F.col(value)
    local = {"_r": F.row_number().over(w).cast("long")}
    if leads or has_hot:
        local["_nl"] = F.count(F.lit(1)).over(whole)
    for k in range(1, lags + 1):
        local[f"_lag{k}"] = F.lag(v, k).over(w)
    for k in range(1, leads + 1):
        local[f"_lead{k}"] = F.lead(v, k).over(w)
    if past_moments:
        local["_pc"] = F.count(v).over(before)
        local["_pm"] = F.avg(v).over(before)
        local["_pv"] = F.var_samp(v).over(before)
    rows = work.withColumns(local)

    if has_hot:
        rows = _attach_carry(rows, hot.rows_in(work, entity), entity, order, value, lags, leads, past_moments)
    else:
        rows = rows.withColumn("_rb", F.lit(0).cast("long"))

    r = F.col("_r")
    out = {f"{prefix}seq": F.col("_rb") + r}
    for k in range(1, lags + 1):
        carried = (_element(F.col("_tail"), F.size("_tail") - (F.lit(k) - r))
                   if has_hot else F.lit(None).cast(df.schema[value].dataType))
        out[f"{prefix}lag_{k}"] = F.when(r > k, F.col(f"_lag{k}")).otherwise(carried)
    for k in range(1, leads + 1):
        carried = (_element(F.col("_head"), F.lit(k) - (F.col("_nl") - r))
                   if has_hot else F.lit(None).cast(df.schema[value].dataType))
        out[f"{prefix}lead_{k}"] = F.when(r + k <= F.col("_nl"), F.col(f"_lead{k}")).otherwise(carried)
    if past_moments:
        out.update(_combine_moments(has_hot, prefix))
    kept += [BUCKET] if keep_buckets else []
    helper = [c for c in rows.columns if c.startswith("_") and c not in kept]
    return rows.withColumns(out).drop(*helper)


def _attach_carry(rows: DataFrame, hot_rows: DataFrame, entity: str, order: list, value: str,
                  lags: int, leads: int, past_moments: bool) -> DataFrame:
    """Join to each row of a hot entity what its bucket inherits from neighbours.

    The bucket summaries are computed from the hot rows alone, filtered before
    any shuffle, so ordinary entities are shuffled only once (for ``rows``).
    """
    v = F.col(value)
    local = Window.partitionBy(entity, BUCKET).orderBy(*order)
    hot_rows = hot_rows.withColumns({
        "_r": F.row_number().over(local),
        "_nl": F.count(F.lit(1)).over(Window.partitionBy(entity, BUCKET))})
    pair = F.struct(F.col("_r").alias("r"), v.alias("v"))
    aggs = [F.count(F.lit(1)).alias("_bn")]
    if lags:
        aggs.append(F.transform(F.sort_array(F.collect_list(
            F.when(F.col("_r") > F.col("_nl") - F.lit(lags), pair))), lambda x: x["v"]).alias("_bt"))
    if leads:
        aggs.append(F.transform(F.sort_array(F.collect_list(
            F.when(F.col("_r") <= F.lit(leads), pair))), lambda x: x["v"]).alias("_bh"))
    if past_moments:
        aggs += [F.count(v).alias("_bc"), F.avg(v).alias("_bm"),
                 F.coalesce(F.var_samp(v) * (F.count(v) - 1), F.lit(0.0)).alias("_b2")]
    summary = hot_rows.groupBy(entity, BUCKET).agg(*aggs)

    wb = Window.partitionBy(entity).orderBy(BUCKET)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = {"_rb": F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).cast("long")}
    if lags:
        tails = F.flatten(F.collect_list("_bt").over(wb.rowsBetween(-lags, -1)))
        carry["_tail"] = F.slice(tails, F.greatest(F.size(tails) - F.lit(lags) + 1, F.lit(1)),
                                 lags)
    if leads:
        heads = F.flatten(F.collect_list("_bh").over(wb.rowsBetween(1, leads)))
        carry["_head"] = F.slice(heads, 1, leads)
    if past_moments:
        # Means are taken from a value near them, so that squares stay small
        # and an even history has no deviation.
        near = F.min("_bm").over(Window.partitionBy(entity))
        n = F.sum("_bc").over(earlier)
        off = F.col("_bm") - F.col("_near")
        shift = F.sum(F.col("_bc") * off).over(earlier) / n
        m2 = (F.sum("_b2").over(earlier) + F.sum(F.col("_bc") * off * off).over(earlier)
              - n * shift * shift)
        summary, mean = summary.withColumn("_near", near), F.col("_near") + shift
        carry.update({"_cc": F.coalesce(n, F.lit(0)).cast("long"), "_cm": mean,
                      "_c2": F.greatest(m2, F.lit(0.0))})
    carried = summary.select(entity, BUCKET, *[c.alias(k) for k, c in carry.items()])
    joined = rows.join(carried, on=[entity, BUCKET], how="left")
    return joined.withColumn("_rb", F.coalesce(F.col("_rb"), F.lit(0).cast("long")))


def _combine_moments(has_hot: bool, prefix: str) -> dict[str, Column]:
    """Merge carried and local moments of earlier rows (Chan et al.'s formula)."""
    nl = F.col("_pc")
    if not has_hot:
        return {f"{prefix}past_count": nl.cast("long"),
                f"{prefix}past_mean": F.col("_pm"),
                f"{prefix}past_sd": F.sqrt(F.col("_pv"))}
    nc = F.coalesce(F.col("_cc"), F.lit(0))
    n = nc + nl
    ml = F.col("_pm")
    mc = F.col("_cm")
    m2l = F.coalesce(F.col("_pv") * (nl - 1), F.lit(0.0))
    m2c = F.coalesce(F.col("_c2"), F.lit(0.0))
    delta = ml - mc
    mean = (F.when(nc == 0, ml).when(nl == 0, mc)
            .otherwise(mc + delta * nl / n))
    m2 = (F.when(nc == 0, m2l).when(nl == 0, m2c)
          .otherwise(m2c + m2l + delta * delta * nc * nl / n))
    return {f"{prefix}past_count": n.cast("long"),
            f"{prefix}past_mean": F.when(n > 0, mean),
            f"{prefix}past_sd": F.when(n > 1, F.sqrt(m2 / (n - 1)))}


def mean_of(values: list[Column]) -> Column:
    """Mean of the non-NULL columns among ``values``, oldest first; NULL if none."""
    count = None
    total = None
    for c in values:
        present = F.when(c.isNotNull(), 1).otherwise(0)
        count = present if count is None else count + present
        total = F.coalesce(c, F.lit(0.0)) if total is None else total + F.coalesce(c, F.lit(0.0))
    return F.when(count > 0, total / count)


def decline_flag(current: Column, previous: Column) -> Column:
    """1 when a previous value exists and the current one is strictly lower, else 0."""
    return F.when(current < previous, 1).otherwise(0).cast("int")
