"""Lasting keys and releases. All rows are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlayer.operators.registry import KeyRegistry
from starlayer.plans import star_loads
from starlayer.sources.tables import table_scan
from starlayer.sources.versions import Versions

USED = "dimension string, value string, load int"


def keys(registry):
    return {(r.dimension, r.value): r.key for r in registry.members().collect()}


def test_only_new_members_get_keys(spark, scratch_dir):
    registry = KeyRegistry(spark, f"{scratch_dir}/keys")
    assert keys(registry) == {}
    first = spark.createDataFrame([("club", "b", 2), ("club", "z", 1), ("club", "Á", 2), ("club", "b", 3), ("club", None, 1), ("state", "b", 1)], USED)
    registry.add(first)
    known = {("club", "z"): 1, ("club", "b"): 2, ("club", "Á"): 3, ("state", "b"): 1}
    assert keys(registry) == known
    registry.add(first)
    assert keys(registry) == known and len(Versions(spark, registry.path).current()) == 1
    registry.add(spark.createDataFrame([("club", "a", 4), ("club", "z", 4), ("region", "x", 4)], USED))
    assert keys(registry) == {**known, ("club", "a"): 4, ("region", "x"): 1}


@pytest.fixture
def rows(spark):
    made = [("N", "AA", "Aurora", "u/1", 2020, 1), ("N", "AA", "Aurora", "u/1", 2021, 2), ("S", "BB", "Boreal", "u/2", 2021, 1), ("C", "AB", "Ágil", "u/0", 2022, 1)]
    columns = "regiao string, estado string, time string, link string, year int, colocacao int"
    missing = [c for c in star_loads.FACT_COLUMNS if c not in star_loads.KEYED and c not in ("time", "ano", "colocacao")]
    df = spark.createDataFrame(made, columns).withColumn("ano", F.make_date("year", F.lit(1), F.lit(1))).drop("year")
    return df.withColumns({c: F.lit(None).cast("int") for c in missing})


def test_a_new_season_renumbers_and_rewrites_nothing(spark, scratch_dir, rows):
    def load(root, *seasons):
        for condition in seasons:
            star_loads.load_seasons(rows.filter(condition), KeyRegistry(spark, f"{root}/keys"), f"{root}/fact")
        return {(r.ano.year, r.time): tuple(r) for r in table_scan(spark, f"{root}/fact").collect()}

    root = f"{scratch_dir}/a"
    before = load(root, "year(ano) < 2022")
    folders = Versions(spark, f"{root}/fact").current()
    after = load(root, "year(ano) = 2022")
    assert {k: v for k, v in after.items() if k[0] < 2022} == before and len(after) == 4
    assert {k: v for k, v in Versions(spark, f"{root}/fact").current().items() if k != "2022"} == folders
    assert load(root, "year(ano) = 2022") == load(root, "year(ano) = 2021") == after
    assert load(f"{scratch_dir}/b", "year(ano) = 2020", "year(ano) = 2021", "year(ano) = 2022") == after
    assert after[2022, "Ágil"][:5] == (3, 3, 3, 3, 3)  # region, season, state, club and logo are all new


def test_readers_switch_to_a_whole_release(spark, scratch_dir):
    class Build:
        def __init__(self, n, fails=None):
            self.n, self.fails = n, fails

        def gold(self, name):
            if name == self.fails:
                raise RuntimeError("stopped")
            return spark.range(self.n)

    releases = Versions(spark, f"{scratch_dir}/star")
    first = star_loads.publish_release(Build(2), releases)
    with pytest.raises(RuntimeError):
        star_loads.publish_release(Build(3, fails="df_fato"), releases)
    assert releases.current() == {"all": first}
    star_loads.publish_release(Build(4), releases)
    report = star_loads.release_report(spark, releases).collect()
    assert {(r.release, r.row_count, r.current) for r in report} == {(1, 2, False), (2, 4, True)} and len(report) == 14
