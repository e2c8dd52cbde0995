"""Match validation and merging: laws that hold for any cutoff."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starlayer import jobs
from starlayer.plans import matches, season_stats
from tests.conftest import rows_of, same_bag


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "match_results.parquet"))


@pytest.mark.parametrize("cutoff", ["2003-01-01", "2010-06-15", "2015-01-01", "2030-01-01"])
def test_merge_equals_clean_for_any_cutoff(raw, cutoff):
    at = F.lit(cutoff).cast("timestamp_ntz")
    first = matches.clean_matches(raw.filter(F.col("received_at") < at))
    merged = matches.merge_matches(first, raw.filter(F.col("received_at") >= at))
    assert same_bag(rows_of(merged), rows_of(matches.clean_matches(raw)))
    again = matches.merge_matches(merged, raw.filter(F.col("received_at") >= at))
    assert same_bag(rows_of(again), rows_of(merged))


def test_quarantine_plus_valid_is_input(raw):
    checked = matches.with_reason(raw)
    assert checked.count() == raw.count()
    assert matches.quarantine(raw).count() + checked.filter("reason IS NULL").count() == raw.count()


def test_invalid_rows_never_win(spark):
    rows = [
        ("01-02-2020", "A", "B", "1", "0", "f1", "2020-02-02 00:00:00"),
        ("01-02-2020", "A", "B", "x", "0", "f2", "2020-03-01 00:00:00"),
        ("01-02-2020", "A", "B", "2", "0", "f0", "2020-02-02 00:00:00"),
        ("01-02-2020", "C", "C", "1", "1", "f1", "2020-02-02 00:00:00"),
        ("31-02-2020", "D", "E", "1", "1", "f1", "2020-03-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "date string, home_team string, away_team string, home_score string, "
                                     "away_score string, source_file string, received_at string")
    df = df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    out = matches.clean_matches(df).collect()
    assert [(r.home_team, r.home_goals, r.source_file) for r in out] == [("A", 2, "f0")]


def test_approx_estimates_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    clean = jobs.match_results_clean(spark, folder)
    rows = season_stats.team_rows(clean)
    exact = {r[0]: r[1] for r in rows.groupBy("team").agg(F.count_distinct("opponent")).collect()}
    est = {r.team: r.opponents_est for r in jobs.approx_distinct_opponents(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - exact[t]) <= 0.2 * exact[t] for t in exact)
    quant = jobs.approx_goal_quantiles(spark, folder).collect()
    goals = clean.select(F.year("match_date").alias("s"), (F.col("home_goals") + F.col("away_goals")).alias("g"))
    by_season = {}
    for r in goals.collect():
        by_season.setdefault(r.s, []).append(r.g)
    for q in quant:
        g = sorted(by_season[q.season])
        n = len(g)
        assert q.matches == n
        for value, p in ((q.median_goals, 0.5), (q.p90_goals, 0.9)):
            lo = sum(1 for x in g if x < value)
            hi = sum(1 for x in g if x <= value)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_latest_of_a_stored_table_is_that_of_ranking_all_rows(spark, scratch_dir):
    # Made-up matches: one delivered once, one corrected, one delivered twice in the same file.
    rows = [("2020-01-01", "A", "B", 1, 0, "f1", 1), ("2020-01-02", "A", "B", 1, 0, "f1", 1), ("2020-01-02", "A", "B", 2, 2, "f2", 2),
            ("2020-01-03", "C", "D", 0, 0, "f1", 1), ("2020-01-03", "C", "D", 0, 0, "f1", 1)]
    typed = spark.createDataFrame(rows, "d string, home_team string, away_team string, home_goals int, away_goals int, source_file string, n int")
    valid = typed.selectExpr("CAST(d AS DATE) AS match_date", "* EXCEPT (d, n)", "make_timestamp_ntz(2020, 2, n, 0, 0, 0) AS received_at")
    found = matches.latest_of_stored(valid).collect()
    assert sorted(found) == sorted(matches.latest_per_match(valid).collect()) and len(found) == 3
