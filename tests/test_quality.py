"""Quality reports on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from starlayer.plans.quality import link_issue, unknown_team_refs
from pyspark.sql import functions as F


def test_unknown_names_match_loosely(spark):
    # made-up clubs; refs use a decomposed accent, lower case, a trailing space and a defunct club
    teams = spark.createDataFrame([("Águia",), ("Boreal",)], "team string")
    standings = spark.createDataFrame([("Águia ",), ("Boreal",), ("Fantasma",)], "team string")
    results = spark.createDataFrame(
        [("boreal", "Boreal", dt.datetime(2020, 1, 1))], "home_team string, away_team string, received_at timestamp_ntz"
    )
    logos = spark.createDataFrame([("Águia",), ("águia",)], "time string")
    got = {(r.source, r.name): (r.rows, r.normalized_match)
           for r in unknown_team_refs(teams, standings, results, logos).collect()}
    assert got == {
        ("standings", "Águia "): (1, "Águia"),
        ("standings", "Fantasma"): (1, None),
        ("home", "boreal"): (1, "Boreal"),
        ("logos", "águia"): (1, "Águia"),
    }


def test_link_issues(spark):
    links = [None, "ftp://x/a.png", "https:///a.png", "https://x/a b.png", "https://x/" + "a" * 2050,
             "http://x/a.png"]
    df = spark.createDataFrame([(x,) for x in links], "link string")
    got = [r[0] for r in df.select(link_issue(F.col("link"))).collect()]
    assert got == ["missing", "scheme", "scheme", "whitespace", "too_long", None]
