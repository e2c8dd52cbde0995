"""Who led the league table, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.sequence import split_by_size
from starlayer.plans import sqltext
from starlayer.plans.form import sequence_matches
from starlayer.plans.season_stats import team_rows
from starlayer.session import materialize


def league_leaders(clean: DataFrame) -> DataFrame:
    """One row per season and run of successive match days with the same leader.

    A club's standing changes only on its own match days and then holds until its
    next one. As points never fall, a standing can lead only while no club has
    more points, which few standings ever do; only these are spread over the
    days that they last. Windows hold one club's or one season's days.
    """
    rows = team_rows(sequence_matches(clean)).select("season", "team", "match_date", "points", "goals", (F.col("goals") - F.col("goals_taken")).alias("diff"))
    small, large = split_by_size(rows, "team")
    so_far = Window.partitionBy("season", "team").orderBy("match_date")

    def daily(rows: DataFrame) -> DataFrame:
        own_days = rows.groupBy("season", "team", "match_date").agg(*(F.sum(c).alias(c) for c in ("points", "diff", "goals")))
        return own_days.select(
            "season", "team", "match_date", *(F.sum(c).over(so_far).alias(c) for c in ("points", "diff", "goals")), F.lead("match_date").over(so_far).alias("next")
        )

    standings = materialize(daily(small.repartition("season", "team")).unionAll(daily(large)), "daily_standings")
    in_season = Window.partitionBy("season").orderBy("match_date")
    days = materialize(
        standings.groupBy("season", "match_date").agg(F.max("points").alias("most")).select(
            "season", "match_date", F.row_number().over(in_season).alias("day"), F.max("most").over(in_season).alias("most")
        ),
        "match_days",
    )
    last_with = days.groupBy("season", F.col("most").alias("points")).agg(F.max("day").alias("last"))
    until = days.select("season", F.col("match_date").alias("next"), (F.col("day") - 1).alias("before_next"))
    leading = (
        standings.join(days, ["season", "match_date"])
        .filter("points = most")
        .join(last_with, ["season", "points"])
        .join(until, ["season", "next"], "left")
        .withColumn("day", F.explode(F.sequence("day", F.least("last", F.coalesce("before_next", "last")))))
    )
    # A struct's smallest value is the first club of the table.
    first = F.min(F.struct(-F.col("diff"), -F.col("goals"), "team", "points")).alias("first")
    leaders = leading.groupBy("season", "day").agg(first).select("season", "day", "first.team", "first.points")
    by_day = Window.partitionBy("season").orderBy("day")
    changes = leaders.withColumn("new", (~F.col("team").eqNullSafe(F.lag("team").over(by_day))).cast("int"))
    reigns = changes.withColumn("reign", F.sum("new").over(by_day)).join(days.select("season", "day", "match_date"), ["season", "day"])
    return reigns.groupBy("season", "reign", "team").agg(
        F.min("match_date").alias("led_from"), F.max("match_date").alias("led_to"), F.count("*").alias("match_days"), F.max("points").alias("points")
    ).select(F.col("season").cast("int"), F.col("reign").cast("int"), "team", "led_from", "led_to", F.col("match_days").cast("int"), F.col("points").cast("int"))


LEAGUE_LEADERS_SQL = sqltext.CLEAN_TEAM_ROWS + """,
days AS (SELECT DISTINCT year(match_date) AS season, match_date FROM clean),
tables AS (
  SELECT d.season, d.match_date, p.team, sum(p.points) AS points,
         row_number() OVER (PARTITION BY d.season, d.match_date
                            ORDER BY sum(p.points) DESC, sum(p.goals - p.goals_taken) DESC, sum(p.goals) DESC, p.team) AS place
  FROM days d JOIN team_points p ON year(p.match_date) = d.season AND p.match_date <= d.match_date
  GROUP BY d.season, d.match_date, p.team),
leaders AS (
  SELECT *, coalesce(team <> lag(team) OVER (PARTITION BY season ORDER BY match_date), true) AS opens FROM tables WHERE place = 1),
reigns AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY season ORDER BY match_date) AS reign FROM leaders)
SELECT CAST(season AS INTEGER) AS season, CAST(reign AS INTEGER) AS reign, team, min(match_date) AS led_from, max(match_date) AS led_to,
       CAST(count(*) AS INTEGER) AS match_days, CAST(max(points) AS INTEGER) AS points
FROM reigns GROUP BY season, reign, team"""
