"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from starlayer import jobs
from starlayer.plans import matches, warehouse
from tests.conftest import duck_rows, rows_of
ORDERED = {
    "dim_season_sorted": warehouse.DIM_SEASON_SORTED_SQL,
    "preview_fact_rows": warehouse.PREVIEW_FACT_ROWS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_job_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols, expect = duck_rows(folder, ORDERED[name])
    assert df.columns == cols
    assert rows_of(df) == expect
