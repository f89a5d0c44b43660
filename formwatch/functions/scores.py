"""The weighted performance score and the skill defaults it relies on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights of the performance score, in the order the terms are added.
SCORE_WEIGHTS = [
    ("rating", 2.0),
    ("finishing", 1.5),
    ("shot_power", 1.0),
    ("dribbling", 1.5),
    ("short_passing", 1.0),
    ("long_passing", 1.5),
    ("acceleration", 1.0),
    ("stamina", 1.0),
]
# The weighted sum is divided by SCORE_DIVISOR and multiplied by SCORE_SCALE.
# The weights add up to 10.5, so the score runs from 0 to 105 and is not clamped.
SCORE_DIVISOR = 1000.0
SCORE_SCALE = 100.0

# Values used for a missing skill: 65 for the overall rating, 50 for the others,
# and 0 for a missing career volatility.
RATING_DEFAULT = 65.0
SKILL_DEFAULT = 50.0
SKILL_DEFAULTS = {
    "rating": RATING_DEFAULT,
    "finishing": SKILL_DEFAULT,
    "shot_power": SKILL_DEFAULT,
    "dribbling": SKILL_DEFAULT,
    "short_passing": SKILL_DEFAULT,
    "long_passing": SKILL_DEFAULT,
    "acceleration": SKILL_DEFAULT,
    "stamina": SKILL_DEFAULT,
    "aggression": SKILL_DEFAULT,
}
VOLATILITY_DEFAULT = 0.0


def weighted_score(columns: dict[str, Column] | None = None,
                   weights: list[tuple[str, float]] = SCORE_WEIGHTS,
                   divisor: float = SCORE_DIVISOR, scale: float = SCORE_SCALE) -> Column:
    """Weighted sum of skills, divided by ``divisor`` and scaled by ``scale``.

    The terms are added left to right in ``weights`` order with double
    arithmetic, so results are reproducible to the last bit.
    """
    columns = columns or {}
    total = None
    for name, weight in weights:
        term = F.lit(weight) * columns.get(name, F.col(name)).cast("double")
        total = term if total is None else total + term
    return total / F.lit(divisor) * F.lit(scale)


def with_defaults(df: DataFrame, defaults: dict[str, float]) -> DataFrame:
    """Replace NULLs column by column with the given defaults, in one projection."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(value).cast("double"))
                           for name, value in defaults.items()})
