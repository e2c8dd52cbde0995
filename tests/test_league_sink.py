"""The live league table over deliveries that correct each other within one batch."""

from __future__ import annotations

from starlayer.streaming.results import LeagueTableSink


def test_all_deliveries_are_stored_and_the_latest_counts(spark, scratch_dir):
    batch = spark.sql("""SELECT date'2020-01-01' AS match_date, home_team, 'Z' AS away_team, goals AS home_goals, 1 AS away_goals, received_at
        FROM VALUES ('A', 0, timestamp_ntz'2020-01-03'), ('A', 2, timestamp_ntz'2020-01-02'), ('B', 1, timestamp_ntz'2020-01-02')
        AS t(home_team, goals, received_at)""")
    sink = LeagueTableSink(scratch_dir)
    sink(batch, 0)
    assert {r.team: (r.played, r.points) for r in sink.table(spark).collect()} == {"A": (1, 0), "B": (1, 1), "Z": (2, 4)}
    assert spark.read.parquet(f"{scratch_dir}/matches").count() == 3
