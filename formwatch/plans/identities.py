"""People who are registered under several player ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.functions.dates import day_of
from formwatch.sources.raw import read_raw

SPREAD = 16     # parts over which the rows of one person are spread


def comparable_name(name: Column) -> Column:
    """A name in upper case with single spaces; NULL if nothing is left.

    The collation takes composed and decomposed letters as equal but tells accents
    and hyphens apart.
    """
    spaced = F.trim(F.regexp_replace(name, r"(?U)\s+", " "))
    return F.collate(F.upper(F.nullif(spaced, F.lit(""))), "UNICODE")


def same_person(player_raw: DataFrame, spread: int = SPREAD) -> DataFrame:
    """Each registration with its person: the smallest player id of the same name and birthday.

    A row without a birthday or a name is a person of its own. A placeholder that
    many players share is grouped like any name, its rows spread over tasks.
    """
    rows = player_raw.select("id", F.col("player_api_id").alias("player_id"), day_of("birthday").alias("_born"),
                             comparable_name(F.col("player_name")).alias("_name"),
                             F.pmod(F.xxhash64("id"), F.lit(spread)).alias("_part"))
    people = (rows.where("_born is not null and _name is not null").groupBy("_born", "_name")
              .agg(F.min("player_id").alias("person_id"), F.count("*").alias("registrations"))
              .where("registrations > 1")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)).cast("array<long>"))))
    return (rows.join(people, ["_born", "_name", "_part"], "left")
            .select("id", "player_id", F.coalesce("person_id", "player_id").alias("person_id"),
                    F.coalesce("registrations", F.lit(1)).cast("long").alias("registrations")))


def player_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which registrations belong to one person, so that their careers can count as one."""
    return same_person(read_raw(spark, source_dir, "player_raw"))


PLAYER_IDENTITIES_SQL = r"""
WITH p AS (
  SELECT id, player_api_id AS player_id, CAST(birthday AS DATE) AS born,
         upper(nfc_normalize(trim(regexp_replace(player_name, '\s+', ' ', 'g')))) AS name
  FROM player_raw),
k AS (SELECT *, CASE WHEN born IS NULL OR COALESCE(name, '') = '' THEN id END AS alone FROM p)
SELECT id, player_id, min(player_id) OVER w AS person_id, count(*) OVER w AS registrations
FROM k WINDOW w AS (PARTITION BY born, name, alone)
"""
