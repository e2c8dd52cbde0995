"""Jobs that were stopped, files with old dates and other rare events. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starlayer.functions.parse import lenient_int, year_to_date
from starlayer.operators.checks import catalog_audit, readback_check
from starlayer.plans import matches, season_stats
from starlayer.plans.warehouse import RawInputs, bronze_teams
from starlayer.sources.tables import catalog_table_schema, save_catalog_table
from starlayer.streaming import results as streams

RAW = "date string, home_team string, away_team string, home_score string, away_score string, source_file string, received_at timestamp_ntz"
CLEAN = "match_date date, home_team string, away_team string, home_goals int, away_goals int, source_file string, received_at timestamp_ntz"


def deliver(spark, landing, name, rows, day):
    """One arriving file whose date is ``day``."""
    before = set(os.listdir(landing)) if os.path.exists(landing) else set()
    full = [(*r, name, day) for r in rows]
    spark.createDataFrame(full, RAW).coalesce(1).write.mode("append").parquet(landing)
    for file in set(os.listdir(landing)) - before:
        os.utime(f"{landing}/{file}", (day.timestamp(), day.timestamp()))


@pytest.fixture
def database(spark, scratch_dir):
    name = f"t_{os.path.basename(scratch_dir).replace('-', '_')}".lower()
    before = spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/{name}.db'")
    spark.catalog.setCurrentDatabase(name)
    yield f"{scratch_dir}/{name}.db"
    spark.catalog.setCurrentDatabase(before)


def test_files_with_old_dates_are_ingested_after_a_restart(spark, scratch_dir):
    landing, table, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "table", "checkpoint"))
    deliver(spark, landing, "new", [("01-06-2020", "A", "B", "1", "0")], dt.datetime(2020, 6, 2))
    streams.ingest_results(spark, landing, table, checkpoint).awaitTermination()
    deliver(spark, landing, "old", [("01-01-2020", "A", "C", "2", "2")], dt.datetime(2020, 1, 2))
    streams.ingest_results(spark, landing, table, checkpoint).awaitTermination()
    assert sorted(r.source_file for r in spark.read.parquet(table).collect()) == ["new", "old"]


def test_league_table_takes_corrections_and_survives_an_unreadable_log(spark, scratch_dir):
    landing, root, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "state", "checkpoint"))

    def run():
        query, sink = streams.stream_league_table(spark, landing, root, checkpoint)
        query.awaitTermination()
        return {(r.season, r.team): (r.played, r.goals, r.points) for r in sink.table(spark).collect()}

    deliver(spark, landing, "f1", [("01-06-2020", "A", "B", "1", "0"), ("01-06-2021", "A", "B", "0", "0")], dt.datetime(2021, 6, 2))
    first = run()
    assert first == {(2020, "A"): (1, 1, 3), (2020, "B"): (1, 0, 0), (2021, "A"): (1, 0, 1), (2021, "B"): (1, 0, 1)}
    deliver(spark, landing, "f2", [("01-06-2020", "A", "B", "1", "2"), ("01-06-2020", "A", "B", "x", "9")], dt.datetime(2021, 7, 1))
    corrected = {**first, (2020, "A"): (1, 1, 0), (2020, "B"): (1, 2, 3)}
    assert run() == corrected
    log = next(f"{root}/commits/{f}" for f in os.listdir(f"{root}/commits") if f.endswith(".json"))
    os.chmod(log, 0)
    try:
        if not os.access(log, os.R_OK):
            with pytest.raises(Exception):
                streams.LeagueTableSink(root).table(spark)
    finally:
        os.chmod(log, 0o644)
    assert run() == corrected


def test_a_log_that_cannot_be_read_stops_the_batch(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/commits")
    with open(f"{scratch_dir}/commits/part-0.json.gz", "w") as log:
        log.write("not compressed at all")
    with pytest.raises(Exception):
        streams.LeagueTableSink(scratch_dir).table(spark)
    assert not os.path.exists(f"{scratch_dir}/league")


def test_publishing_where_files_of_another_session_lie(spark, database):
    spark.range(5).write.parquet(f"{database}/dim_x")
    for _ in range(2):
        save_catalog_table(spark.createDataFrame([(1, "a")], "k int, v string"), "dim_x")
        assert [tuple(r) for r in spark.table("dim_x").collect()] == [(1, "a")]
    assert spark.read.parquet(f"{database}/dim_x").count() == 5
    save_catalog_table(spark.range(1), "dim_y")
    assert spark.catalog.getTable("dim_y").tableType == "MANAGED"


def test_audit_tells_absent_tables_and_mere_views(spark, database):
    save_catalog_table(spark.range(3), "there")
    spark.range(9).createOrReplaceTempView("only_viewed")
    found = [tuple(r) for r in catalog_audit(spark, ["there", "absent", "only_viewed"]).collect()]
    assert sorted(found) == [("absent", False, None), ("only_viewed", False, None), ("there", True, 3)]
    assert catalog_table_schema(spark, "only_viewed") is None


def test_readback_counts_missing_and_surplus_rows(spark):
    written = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, "c")], "a int, b string")
    stored = spark.createDataFrame([(1, None), (2, "b"), (2, "b"), (2, "b"), (4, "d")], "a int, b string")
    assert tuple(readback_check("t", written, stored).first()) == ("t", 4, 5, 2, 3)
    assert tuple(readback_check("t", written, written).first()) == ("t", 4, 4, 0, 0)


def test_a_final_line_break_is_no_number_or_year(spark):
    df = spark.createDataFrame([("7\n",), ("7.5\n",), ("2020\n",), ("7.5",), ("2020",)], "t string")
    rows = df.select(lenient_int("t").alias("n"), year_to_date("t").alias("y")).collect()
    assert [(r.n, r.y) for r in rows] == [(None, None)] * 3 + [(7, None), (2020, dt.date(2020, 1, 1))]


def test_scores_near_the_limit_do_not_stop_statistics(spark):
    top = 2**31 - 1
    clean = spark.createDataFrame([(dt.date(2020, 5, 4), "A", "B", top, top - 1, "f", None)], CLEAN)
    assert season_stats.goals_by_month(clean).first().goals == 2 * top - 1
    assert season_stats.weekday_profile(clean).first().avg_goals == 2 * top - 1
    assert season_stats.biggest_wins(clean).first().margin == 1
    names = ["vitorias", "empates", "derrotas", "partidas", "pontos", "gols", "gols_sofridos", "saldo_de_gols"]
    row = spark.createDataFrame([(dt.date(2020, 1, 1), "A", 1, top, top, top, 1, 1, top, -top, 5)],
                                "ano date, time string, colocacao int, " + ", ".join(f"{n} int" for n in names))
    assert sorted(r.check_name for r in season_stats.consistency_failures(row).collect()) == ["games", "goal_diff", "points"]


def test_a_delivery_replaces_only_its_season(spark, scratch_dir):
    table = f"{scratch_dir}/matches"

    def merge(rows):
        matches.merge_into_table(table, spark.createDataFrame(rows, RAW))
        return {(r.match_date.year, r.home_team): r.home_goals for r in matches.stored_matches(spark, table).collect()}

    day = dt.datetime(2021, 1, 1)
    assert merge([("01-05-2019", "A", "B", "1", "0", "f", day), ("01-05-2020", "A", "B", "2", "0", "f", day)]) == {(2019, "A"): 1, (2020, "A"): 2}
    before = set(os.listdir(f"{table}/season=2019"))
    later = [("01-05-2020", "A", "B", "3", "0", "g", day + dt.timedelta(1)), ("02-05-2020", "C", "B", "4", "0", "g", day)]
    expected = {(2019, "A"): 1, (2020, "A"): 3, (2020, "C"): 4}
    assert merge(later) == merge(later) == expected
    assert set(os.listdir(f"{table}/season=2019")) == before


def test_results_from_files_feed_the_match_rules(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/results")
    with open(f"{scratch_dir}/results/rodada 1.csv", "w") as f:
        f.write("date;home_team;away_team;home_score;away_score\n01-02-2020;A;B;1;0\n")
    with open(f"{scratch_dir}/teams.csv", "w") as f:
        f.write("Team,acronym\nA,AAA\n")
    raw = RawInputs.from_csv(spark, *(f"{scratch_dir}/{x}" for x in ("teams.csv", "teams.csv", "results", "teams.csv")))
    row = matches.clean_matches(raw.results).first()
    assert (row.home_goals, row.source_file) == (1, "rodada 1.csv") and row.received_at.year >= 2020
    assert bronze_teams(raw.teams).columns[0] == "time"
