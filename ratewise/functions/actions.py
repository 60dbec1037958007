"""Implicit ratings of job-site actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Implicit rating of each job-site action; the names must match exactly
# (case and surrounding blanks matter), anything else has no score.
ACTION_SCORES = {"applyJob": 5.0, "saveJob": 3.0, "viewJob": 2.0, "viewCust": 1.0}


def action_score(action: Column) -> Column:
    """5 / 3 / 2 / 1 for the four known actions, NULL for anything else (NULL included)."""
    expr = None
    for name, score in ACTION_SCORES.items():
        expr = (F.when if expr is None else expr.when)(action == F.lit(name), F.lit(score))
    return expr.otherwise(F.lit(None).cast("double"))


def action_group(action: Column) -> Column:
    """The action itself when it is one of the four known names, else 'other'."""
    return F.when(action.isin(*ACTION_SCORES), action).otherwise(F.lit("other"))
