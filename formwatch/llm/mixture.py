"""Mix sources to target weights along a curriculum.

Every source has a budget of words and a weight that changes over the training
run. The area under its weight, scaled to its budget, is the number of words it
has delivered by any moment. Documents of a source stand in a fixed random
order; the running number of words before a document, read backwards through
that curve, gives its position in training. Running numbers come from small
hash buckets, so a source with most of the rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from formwatch.llm.batches import beside_own, read_table, words_of

BUCKET_ROWS = 4096
LEAST_BUCKETS = 64
PASSES = 2
BUDGET = 1.5

# Weight of a source's words at the start, middle and end of training, by the
# source's target weight: the heaviest sources come early and the lightest late.
SCHEDULES = {3: (1.5, 1.0, 0.5), 1: (0.5, 1.0, 1.5), 2: (1.0, 1.0, 1.0)}


def share_budget(sources: DataFrame, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """Add ``target`` to a table of sources (``source_size``, ``weight``).

    Targets follow the weights and sum to ``budget`` times all sizes. No target
    exceeds ``passes`` times its source; what is over is shared again by weight.
    The table has one row per source, few enough for one task.
    """
    ordered = W.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = ordered.rowsBetween(W.unboundedPreceding, -1)
    after = ordered.rowsBetween(0, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    full = passes * F.col("source_size")
    # If the sources before this one are full, this is the level the rest reach;
    # the true level is the highest.
    level = ((budget * F.sum("source_size").over(everything)
              - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(after))
    return (sources.withColumn("__level", level)
            .withColumn("target", F.least(full.cast("double"),
                                          F.max("__level").over(everything) * F.col("weight")))
            .drop("__level"))


def _progress(delivered: Column, schedule: Column) -> Column:
    """The moment (0 to 1) at which a share ``delivered`` of a source is reached.

    ``schedule`` holds weights at equal steps of time, straight lines between.
    """
    steps = F.size(schedule) - 1
    areas = F.transform(F.sequence(F.lit(1), steps),
                        lambda i: (F.get(schedule, i - 1) + F.get(schedule, i)) / 2)
    total = F.aggregate(areas, F.lit(0.0), lambda a, x: a + x)
    start = F.struct(F.lit(0.0).alias("time"), (delivered * total).alias("left"), F.lit(0).alias("i"))

    def step(state, area):
        first, last = F.get(schedule, state["i"]), F.get(schedule, state["i"] + 1)
        left = F.least(state["left"], area)
        root = F.sqrt(F.greatest(first * first + 2 * left * (last - first), F.lit(0.0)))
        part = F.coalesce(F.try_divide(2 * left, first + root), F.lit(0.0))
        spent = F.when(state["left"] >= area, F.lit(1.0)).otherwise(part)
        return F.struct((state["time"] + spent).alias("time"), (state["left"] - left).alias("left"),
                        (state["i"] + 1).alias("i"))
    return F.aggregate(areas, start, step, lambda s: s["time"] / steps)


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights=(3, 1, 2), schedules=None, budget: float = BUDGET) -> DataFrame:
    """Add to every document its share of the mix.

    New columns: ``size`` (words), ``source_size``, ``target`` (the source's
    words in the mix), ``taken`` (this document's words in the mix, up to twice
    its size) and ``visits``, an array of (position, words) with the training
    position from 0 to 1 and the words taken there. ``weights`` go round the
    sources in code point order, NULL last. A text without words takes nothing.
    The order within a source depends on ids and sizes only, so reruns agree.
    """
    schedules = schedules or SCHEDULES
    weight = F.get(F.array(*map(F.lit, weights)),
                   (F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights))
    curve = F.coalesce(*[F.when(F.col("weight") == w, F.array(*map(F.lit, schedules[w])))
                         for w in sorted(set(weights))])
    # Enough buckets that each has few rows, even if one source has them all.
    buckets = max(LEAST_BUCKETS, docs.count() // BUCKET_ROWS)
    sized = docs.withColumns({
        "size": F.size(words_of(F.col(text_col))).cast("long"),
        "__source": F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")),
        "__bucket": F.pmod(F.xxhash64(id_col), F.lit(buckets)),
    })
    sums = sized.groupBy("__source", "__bucket").agg(F.sum("size").alias("__sum"))
    sources = (sums.groupBy("__source").agg(F.sum("__sum").alias("source_size"))
               .withColumn("source", F.when(F.col("__source") != "", F.col("__source"))))
    targets = (share_budget(sources.withColumn("weight", weight), budget)
               .select("__source", "source_size", "target", curve.alias("__curve")))
    earlier = W.partitionBy("__source").orderBy("__bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = (sums.withColumn("__offset", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)))
               .drop("__sum").join(targets, "__source"))
    inside = (W.partitionBy("__source", "__bucket").orderBy(F.xxhash64(id_col, F.lit(1)), id_col, "size")
              .rowsBetween(W.unboundedPreceding, -1))
    clash = [c for c in ("source_size", "target", "taken", "visits") if c in docs.columns]
    placed = (sized.drop(*clash).join(offsets, ["__source", "__bucket"])
              .withColumn("__before", F.col("__offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))))

    def visit(number: int) -> Column:
        first = F.col("__before") + number * F.col("source_size")
        words = F.greatest(F.lit(0).cast("long"),
                           F.least(F.col("size"), F.floor("target").cast("long") - first))
        middle = F.coalesce(F.try_divide(first + words / 2, F.col("target")), F.lit(0.0))
        return F.struct(_progress(middle, F.col("__curve")).alias("position"), words.alias("words"))

    visits = F.filter(F.array(*map(visit, range(PASSES))), lambda v: v["words"] > 0)
    return (placed.withColumn("visits", visits)
            .withColumn("taken", F.aggregate("visits", F.lit(0).cast("long"), lambda a, v: a + v["words"]))
            .drop("__source", "__bucket", "__offset", "__before", "__curve"))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and when in training.

    ``positions`` has the moments (0 to 1) of the document's visits. Rows are sorted
    by the first of them, then by id; documents that are not taken come last.
    """
    mixed = mix(read_table(spark, source_dir, "documents").select("doc_id", "source", "text"))
    positions = F.col("visits.position")
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", positions.alias("positions"))
            .orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id"))


def in_training_order(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay the mix out in training order, a document once per visit.

    A text is never cut: a visit that takes less than half of it is left out.
    """
    def lay_out(own: DataFrame) -> DataFrame:
        visits = mix(own).select("*", F.explode("visits").alias("__visit")).where("2 * __visit.words >= size")
        return visits.orderBy("__visit.position", "doc_id")
    return beside_own(docs, ("size", "source_size", "target", "taken", "visits"), lay_out)
