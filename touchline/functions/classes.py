"""Derived measures and class labels of the match and team reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_match_goals(home: Column, away: Column) -> Column:
    """Sum of both scores, a missing score counting as 0; never null."""
    return F.coalesce(home, F.lit(0.0)) + F.coalesce(away, F.lit(0.0))


def team_class(total_goals: Column, super_above: float = 10, soccer_above: float = 5) -> Column:
    """'super team' over 10 goals, 'soccer team' over 5, else 'average team' (null too)."""
    return (
        F.when(total_goals > super_above, "super team")
        .when(total_goals > soccer_above, "soccer team")
        .otherwise("average team")
    )


def time_importance(num_incidents: Column, high_above: int = 5, medium_above: int = 2) -> Column:
    """'high importance' over 5 incidents, 'medium importance' over 2, else 'low importance'."""
    return (
        F.when(num_incidents > high_above, "high importance")
        .when(num_incidents > medium_above, "medium importance")
        .otherwise("low importance")
    )
