"""Repeated names are stored once in a file, however many there are."""

from __future__ import annotations

import glob
import os

from starlayer.sources.tables import TableStore


def test_many_long_names_are_stored_once(spark, scratch_dir):
    names = spark.range(200_000).coalesce(1).selectExpr("sha2(string(id % if(id < 40000, 10000, 40000)), 256) AS name")
    TableStore(scratch_dir).replace(names, "gold", "names")
    assert sum(os.path.getsize(f) for f in glob.glob(f"{scratch_dir}/**/*.parquet", recursive=True)) < 2_500_000
