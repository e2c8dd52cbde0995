"""Streaming jobs on small made-up arrival files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from starlayer.streaming import results as streams


def _write(folder: str, name: str, rows: list[tuple], arrived: dt.datetime) -> None:
    cols = ["date", "home_team", "away_team", "home_score", "away_score", "source_file", "received_at"]
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)},
                     schema=pa.schema([(c, pa.string()) for c in cols[:6]] + [("received_at", pa.timestamp("us"))]))
    path = f"{folder}/{name}.parquet"
    pq.write_table(table, path)
    stamp = arrived.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_daily_goals_drop_rows_after_the_day_closes(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    t0 = dt.datetime(2020, 1, 1)
    # made-up deliveries: day 1 and 2 on time, then days 20 and 21 move the watermark past
    # day 1 in two batches, then a late row for day 1 (dropped) and one for day 19 (counted)
    _write(landing, "f1", [("01-01-2020", "A", "B", "1", "2", "f1", t0),
                           ("02-01-2020", "C", "D", "0", "0", "f1", t0)], t0)
    _write(landing, "f2", [("20-01-2020", "A", "C", "3", "1", "f2", t0 + dt.timedelta(days=20))],
           t0 + dt.timedelta(days=20))
    _write(landing, "f2b", [("21-01-2020", "A", "D", "0", "0", "f2b", t0 + dt.timedelta(days=21))],
           t0 + dt.timedelta(days=20, hours=12))
    _write(landing, "f3", [("01-01-2020", "E", "F", "4", "4", "f3", t0 + dt.timedelta(days=21)),
                           ("19-01-2020", "E", "B", "1", "x", "f3", t0 + dt.timedelta(days=21)),
                           ("19-01-2020", "B", "F", "2", "0", "f3", t0 + dt.timedelta(days=21))],
           t0 + dt.timedelta(days=21))
    # one more file far ahead closes every earlier day
    _write(landing, "f4", [("01-06-2020", "A", "D", "0", "1", "f4", t0 + dt.timedelta(days=160))],
           t0 + dt.timedelta(days=160))
    q = streams.stream_daily_goals(spark, landing, f"{scratch_dir}/table", f"{scratch_dir}/ckpt",
                                   lateness="7 days", files_per_batch=1)
    q.awaitTermination()
    got = {r.match_day: (r.matches, r.goals) for r in spark.read.parquet(f"{scratch_dir}/table").collect()}
    assert got[dt.date(2020, 1, 1)] == (1, 3)
    assert got[dt.date(2020, 1, 2)] == (1, 0)
    assert got[dt.date(2020, 1, 19)] == (1, 2)
    assert got[dt.date(2020, 1, 20)] == (1, 4)
    assert got[dt.date(2020, 1, 21)] == (1, 0)
    assert dt.date(2020, 6, 1) not in got
