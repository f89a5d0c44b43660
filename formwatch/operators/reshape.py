"""Reshaping wide records into one row per participant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.functions.context import AWAY, HOME
from formwatch.functions.dates import day_of
from formwatch.schemas import AWAY_SLOTS, HOME_SLOTS

LINEUP_SIDES = {HOME: HOME_SLOTS, AWAY: AWAY_SLOTS}


def unpivot_slots(df: DataFrame, keep: list[str], sides: dict[str, list[str]] = LINEUP_SIDES,
                  side_col: str = "side", slot_col: str = "slot",
                  member_col: str = "player_id") -> DataFrame:
    """One row per slot column: ``keep`` columns, side tag, 1-based slot and member.

    Empty slots stay as rows with a NULL member. All sides are unpivoted in one
    pass over the input, with no shuffle.
    """
    entries = [
        F.struct(F.lit(side).alias(side_col), F.lit(k).cast("int").alias(slot_col),
                 F.col(column).cast("long").alias(member_col))
        for side, columns in sides.items() for k, column in enumerate(columns, start=1)
    ]
    return df.select(*keep, F.inline(F.array(*entries)))


def lineup_slots(match_raw: DataFrame) -> DataFrame:
    """Every match's 22 line-up slots as rows (match_id, side, slot, player_id).

    Redelivered match rows are collapsed first, so each match id gives exactly
    22 rows.
    """
    matches = match_raw.select("id", *HOME_SLOTS, *AWAY_SLOTS).dropDuplicates(["id"])
    return (unpivot_slots(matches, [F.col("id").alias("match_id")])
            .select("match_id", "side", "slot", "player_id"))


def appearances(match_raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (match_id, player_id) over the non-empty line-up slots.

    A player listed in several slots of one match appears once, on the home side
    if any home slot holds them. Redelivered match rows are identical copies, so
    grouping by (match, player) removes them in the same aggregation, which is
    combined map-side before the single shuffle. ``extra`` names match columns
    carried along (any copy's value).
    """
    extra = extra or []
    slots = (unpivot_slots(match_raw, [F.col("id").alias("match_id"),
                                       day_of("date").alias("match_date"), *extra])
             .where(F.col("player_id").isNotNull()))
    grouped = slots.groupBy("match_id", "player_id").agg(
        F.min(F.when(F.col("side") == HOME, 0).otherwise(1)).alias("_away"),
        F.max("match_date").alias("match_date"),
        *[F.max(c).alias(c) for c in extra])
    return grouped.select(
        "match_id", "player_id", "match_date",
        F.when(F.col("_away") == 0, F.lit(HOME)).otherwise(F.lit(AWAY)).alias("position"),
        *extra)
