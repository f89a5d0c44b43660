"""Match context from one side's point of view."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME = "home"
AWAY = "away"


def _c(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def is_home(side: Column | str) -> Column:
    """1 for the home side, 0 otherwise (a NULL side counts as away)."""
    return F.when(_c(side) == F.lit(HOME), 1).otherwise(0).cast("int")


def own_goals(side: Column | str, home_goals: Column | str, away_goals: Column | str) -> Column:
    return F.when(_c(side) == F.lit(HOME), _c(home_goals)).otherwise(_c(away_goals))


def opponent_goals(side: Column | str, home_goals: Column | str,
                   away_goals: Column | str) -> Column:
    return F.when(_c(side) == F.lit(HOME), _c(away_goals)).otherwise(_c(home_goals))


def side_perspective(side: Column | str, home_goals: Column | str,
                     away_goals: Column | str) -> dict[str, Column]:
    """Own goals, opponent goals, margin, home flag and win flag of one side.

    NULL goals give NULL goal columns and a win flag of 0; a draw is not a win.
    """
    own = own_goals(side, home_goals, away_goals)
    opp = opponent_goals(side, home_goals, away_goals)
    return {
        "is_home": is_home(side),
        "own_goals": own,
        "opp_goals": opp,
        "goal_difference": own - opp,
        "team_won": F.when(own > opp, 1).otherwise(0).cast("int"),
    }


def match_result(goals_for: Column | str, goals_against: Column | str) -> Column:
    """'win', 'draw' or 'loss' from one team's view; NULL when goals are missing."""
    gf, ga = _c(goals_for), _c(goals_against)
    return (F.when(gf > ga, F.lit("win")).when(gf == ga, F.lit("draw"))
            .when(gf < ga, F.lit("loss")))
