"""Intermediate tables in the shared folder."""

from __future__ import annotations

import glob

import pytest

from starlayer.session import Rounds, materialize, shared_dir, temporary_tables


def _tables(spark, label):
    root = shared_dir(spark).removeprefix("file:")
    return glob.glob(f"{root}/materialized/{label}-*") + glob.glob(f"{root}/{label}-*/*")


def test_a_block_deletes_only_its_own_tables(spark):
    before = materialize(spark.range(3), "kept")
    outside = Rounds(spark, "kept_rounds")
    with temporary_tables(spark):
        rounds = Rounds(spark, "gone")
        inner = rounds.write(materialize(spark.range(5), "gone"))
        with temporary_tables(spark):
            materialize(spark.range(1), "gone")
            assert len(_tables(spark, "gone")) == 3
        assert len(_tables(spark, "gone")) == 2
        result = outside.write(inner)
    assert _tables(spark, "gone") == []
    assert before.count() == 3 and result.count() == 5


def test_a_failed_block_leaves_nothing(spark):
    with pytest.raises(ZeroDivisionError), temporary_tables(spark):
        materialize(spark.range(5), "failed")
        1 / 0
    assert _tables(spark, "failed") == []


def test_rounds_keep_the_last_two(spark):
    rounds = Rounds(spark, "walk")
    df = spark.range(2)
    for _ in range(4):
        df = rounds.write(df)
    assert len(_tables(spark, "walk")) == 2 and df.count() == 2
