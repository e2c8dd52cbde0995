"""Layer tables and catalog tables: round trips and refused writes."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from starlayer.sources.files import UnknownHeader, csv_scan, csv_scan_by_name, csv_scan_tagged
from starlayer.sources.tables import (
    SchemaMismatch,
    TableStore,
    catalog_table_schema,
    count_stored,
    from_footers,
    overwrite_keep_schema,
    save_catalog_table,
    table_scan,
    write_parts,
)
from starlayer.sources.versions import Versions


def test_round_trip_keeps_values_and_types(spark, scratch_dir):
    store = TableStore(scratch_dir)
    df = spark.createDataFrame(
        [(dt.date(1895, 1, 1), 7, "Águia", dt.datetime(2020, 1, 2, 3, 4, 5, 678901))],
        "d date, i int, s string, t timestamp_ntz",
    )
    back = store.replace(df, "bronze", "t")
    assert back.dtypes == df.dtypes
    assert back.collect() == df.collect()


def test_keep_schema_refuses_other_types(spark, scratch_dir):
    path = f"{scratch_dir}/gold/x"
    overwrite_keep_schema(spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(SchemaMismatch):
        overwrite_keep_schema(spark.createDataFrame([("1",)], "a string"), path)
    assert table_scan(spark, path).collect()[0]["a"] == 1


def test_a_table_can_be_replaced_from_itself(spark, scratch_dir):
    store = TableStore(scratch_dir)
    stored = store.replace(spark.createDataFrame([(1,)], "a int"), "silver", "x")
    assert store.replace(stored.withColumn("a", F.col("a") + 1), "silver", "x").collect()[0]["a"] == 2
    assert stored.collect()[0]["a"] == 1  # those who opened the table before read on


def test_a_write_that_stops_leaves_the_old_rows(spark, scratch_dir):
    store = TableStore(scratch_dir)
    store.replace(spark.range(3), "silver", "x")
    with pytest.raises(Exception):
        store.replace(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("other")), "silver", "x")
    assert store.read(spark, "silver", "x").count() == 3
    spark.range(5).write.parquet(Versions(spark, store.path("silver", "x")).new_folder())  # written whole, not yet switched to
    assert store.read(spark, "silver", "x").count() == 3


def test_parts_have_versions_of_their_own(spark, scratch_dir):
    write_parts(spark.range(11), scratch_dir, F.when(F.col("id") < 10, "b").otherwise("a"))
    write_parts(spark.range(20, 22), scratch_dir, F.lit("a"))
    assert sorted(r.id for r in table_scan(spark, scratch_dir).collect()) == [*range(10), 20, 21]
    versions = Versions(spark, scratch_dir)
    assert len(versions.history("a")) == 2 and versions.superseded() == []  # the first folder still holds part b
    with pytest.raises(ValueError):
        versions.switch(versions.new_folder(), "a/b")
    with pytest.raises(FileExistsError):
        versions.switch(versions.current()["a"], "a")


def test_two_sessions_publish_the_same_table(scratch_dir):
    """Each session has a catalog of its own, kept in memory, over one warehouse folder."""
    script = """
import sys
from pyspark.sql import SparkSession
from starlayer.sources.tables import save_catalog_table, read_catalog_table
folder, n = sys.argv[1], int(sys.argv[2])
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", folder).getOrCreate())
save_catalog_table(spark.range(n), "shared")
table = read_catalog_table(spark, "shared")
print("published", flush=True)
sys.stdin.readline()
print(table.count(), spark.table("shared").count(), spark.catalog.getTable("shared").tableType, flush=True)
"""
    sessions = []
    for n in (3, 5):
        session = subprocess.Popen([sys.executable, "-c", script, f"{scratch_dir}/warehouse", str(n)],
                                   stdin=subprocess.PIPE, stdout=subprocess.PIPE, text=True)
        sessions.append(session)
        assert session.stdout.readline() == "published\n"
    said = [session.communicate("\n", timeout=120)[0] for session in sessions]
    assert said == ["3 3 MANAGED\n", "5 5 MANAGED\n"]


def test_catalog_publish_refuses_schema_change(spark, scratch_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_catalog LOCATION '{scratch_dir}/db'")
    spark.catalog.setCurrentDatabase("t_catalog")
    try:
        save_catalog_table(spark.createDataFrame([(1, "a")], "k int, v string"), "dim_x")
        save_catalog_table(spark.createDataFrame([(2, "b")], "k int, v string"), "dim_x")
        assert spark.table("t_catalog.dim_x").collect()[0]["k"] == 2
        with pytest.raises(SchemaMismatch):
            save_catalog_table(spark.createDataFrame([(2, 3)], "k int, v int"), "dim_x")
        spark.createDataFrame([(1,)], "z int").createOrReplaceTempView("only_a_view")
        assert catalog_table_schema(spark, "only_a_view") is None
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_footers_tell_rows_and_nulls(spark, scratch_dir):
    rows = [(1, None, "a"), (None, None, None), (3, None, "x" * 10_000)]
    for i, some in enumerate((rows, rows[:2], [])):
        path = f"{scratch_dir}/{i}"
        overwrite_keep_schema(spark.createDataFrame(some, "`n n` int, `rows` date, s string"), path)
        nulls = {c: sum(r[k] is None for r in some) for k, c in enumerate(("n n", "rows", "s"))}
        assert count_stored(spark, path) == (len(some), nulls)
    before = spark.conf.get("spark.sql.sources.useV1SourceList")
    with from_footers(spark):
        plan = table_scan(spark, f"{scratch_dir}/1").agg(F.count("s"))._jdf.queryExecution().toString()
    assert "PushedAggregation: [COUNT(s)]" in plan and spark.conf.get("spark.sql.sources.useV1SourceList") == before


def test_files_are_read_by_their_own_headers(spark, scratch_dir):
    """Clubs and scores are made up for this test."""
    files = {
        "a 1+%.csv": "home;away;goals\nA;B;1\nC;D;\n",
        "b[x].csv": "\ufeffAway;home;other;goals\n" + "B;A;x;2\n" * 3,
        "c.csv": 'goals,"home",stadium,visitor\n3,"A, B",,C\n',
        "d.csv": "visitor;home\nB;A\n",
        "empty.csv": "",
    }
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    columns = {"home": [], "away": ["visitor"], "goals": []}
    found = csv_scan_by_name(spark, folder, columns, required=["home", "away"])
    assert found.columns == ["home", "away", "goals", "source_file"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [("A", "B", "1", "a 1+%.csv"), ("C", "D", None, "a 1+%.csv"), *[("A", "B", "2", "b[x].csv")] * 3, ("A, B", "C", "3", "c.csv"), ("A", "B", None, "d.csv")],
        key=repr,
    )
    with pytest.raises(UnknownHeader, match="d.csv"):
        csv_scan_by_name(spark, folder, columns, required=["goals"])
    with pytest.raises(Exception):  # one layout is expected here
        csv_scan_tagged(spark, folder, columns=["home", "away", "goals"]).collect()


def test_a_folder_of_some_layouts_is_listed_and_not_each_file(spark, scratch_dir):
    """Clubs are made up for this test."""
    for name, text in {"a.csv": "home;away\nA;B\n", "b.csv": "home;away\nC;D\n", "c.csv": "away;home\nF;E\n"}.items():
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    found = csv_scan_by_name(spark, scratch_dir, {"home": [], "away": []})
    assert sorted(map(tuple, found.collect())) == [("A", "B", "a.csv"), ("C", "D", "b.csv"), ("E", "F", "c.csv")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("InMemoryFileIndex(1 paths)") == 2 and "(2 paths)" not in plan


def test_csv_scan_keeps_text(spark, scratch_dir):
    path = f"{scratch_dir}/clubs.csv"
    # made-up clubs for the test, with a quoted comma, a quote, a line break and spaces
    with open(path, "w", encoding="utf-8") as f:
        f.write('team,full_name,founded\n')
        f.write('Aurora,"Aurora, Clube ""Regatas""", 1895\n')
        f.write('Águia,"Linha\nDois",\n')
    rows = csv_scan(spark, path).collect()
    assert [tuple(r) for r in rows] == [
        ("Aurora", 'Aurora, Clube "Regatas"', " 1895"),
        ("Águia", "Linha\nDois", None),
    ]
