"""Windows over a range of days.

Rows are first counted per entity and day. What a window then has to order is one
row for each day on which the entity was active, so even the busiest entity fills
no more than a calendar, and none has to be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from formwatch.functions.dates import epoch_day

DAY = "_day"


def active_days(rows: DataFrame, entity: str, day_col: str, ranges: dict[str, tuple[int, int]],
                **measures: Column) -> DataFrame:
    """One row per entity and day with rows: how many fall into each range around it.

    ``ranges`` maps a column name to its first and last day relative to the row's
    own, both included. Also returns ``on_day`` (rows that day), ``previous_day``
    (the entity's last active day before, NULL for the first), ``_day`` (days since
    1970) and the aggregates ``measures``. Rows without a day are left out.
    """
    days = (rows.withColumn(DAY, epoch_day(day_col)).where(F.col(DAY).isNotNull()).groupBy(entity, DAY)
            .agg(F.count("*").alias("on_day"), *[c.alias(n) for n, c in measures.items()]))
    order = W.partitionBy(entity).orderBy(DAY)
    counted = {name: F.coalesce(F.sum("on_day").over(order.rangeBetween(first, last)), F.lit(0)).cast("long")
               for name, (first, last) in ranges.items()}
    return days.withColumns({"previous_day": F.lag(DAY).over(order), **counted})
