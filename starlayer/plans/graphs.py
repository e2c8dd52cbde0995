"""Graphs of clubs: who played whom, and who beat whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.graph import connected_components, random_walk_scores
from starlayer.session import materialize


def played_components(valid: DataFrame) -> DataFrame:
    """Per club: the smallest club name in its connected group of opponents, and the group's size.

    ``valid`` may hold several deliveries of a match; only who met whom counts.
    """
    clean = materialize(valid.select("home_team", "away_team").distinct(), "fixtures")
    teams = clean.select(F.col("home_team").alias("v")).unionByName(clean.select(F.col("away_team").alias("v")))
    edges = clean.select(F.col("home_team").alias("src"), F.col("away_team").alias("dst"))
    comp = connected_components(teams, edges)
    sizes = materialize(comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "sizes")
    return comp.join(sizes, "component").select(F.col("v").alias("team"), "component", "component_size")


def win_rank(clean: DataFrame, damping: float = 0.85) -> DataFrame:
    """Random-walk score per club over the graph of wins (loser -> winner, one per win)."""
    clean = materialize(clean.select("home_team", "away_team", "home_goals", "away_goals"), "results")
    teams = clean.select(F.col("home_team").alias("v")).unionByName(clean.select(F.col("away_team").alias("v")))
    decisive = clean.filter(F.col("home_goals") != F.col("away_goals"))
    home_won = F.col("home_goals") > F.col("away_goals")
    edges = decisive.select(
        F.when(home_won, F.col("away_team")).otherwise(F.col("home_team")).alias("src"),
        F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("dst"),
        F.lit(1.0).alias("weight"),
    )
    scores = random_walk_scores(teams, edges, damping=damping)
    return scores.select(F.col("v").alias("team"), "score")
