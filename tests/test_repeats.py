"""Only rows that may repeat are shuffled whole."""

from __future__ import annotations

from starlayer.operators.repeats import split_repeated
from starlayer.plans import matches


def test_single_rows_are_told_from_repeated_ones(spark):
    rows = [(i, f"n{i}") for i in range(500)] + [(None, "x"), (None, "x"), (7, "n7")]
    once, others = split_repeated(spark.createDataFrame(rows, "a int, b string"), ["a", "b"])
    single, repeated = ([tuple(r) for r in df.collect()] for df in (once, others))
    assert sorted(single + repeated, key=repr) == sorted(rows, key=repr)
    assert not {(None, "x"), (7, "n7")} & set(single)
    assert len(single) > 480


def test_single_deliveries_of_a_match_are_not_ranked(spark, monkeypatch):
    ranked, rank = [], matches.latest_per_match
    monkeypatch.setattr(matches, "latest_per_match", lambda valid: ranked.append(valid.count()) or rank(valid))
    raw = spark.sql("""SELECT '01-02-2020' AS date, concat('H', id % 200) AS home_team, 'A' AS away_team, string(id) AS home_score,
                       '0' AS away_score, 'f' AS source_file, timestamp_ntz'2020-02-02' AS received_at FROM range(201)""")
    got = {r.home_team: r.home_goals for r in matches.clean_matches(raw).collect()}
    assert got == {f"H{i}": i or 200 for i in range(200)}
    assert 2 <= ranked[0] < 20


def test_merging_ranks_only_matches_delivered_again(spark, scratch_dir, monkeypatch):
    def raw(first: int, last: int, score: str):
        return spark.sql(f"""SELECT '01-02-2020' AS date, concat('H', id) AS home_team, 'A' AS away_team, '{score}' AS home_score,
                             '0' AS away_score, 'f{score}' AS source_file, timestamp_ntz'2020-02-0{score}' AS received_at FROM range({first}, {last})""")

    table = f"{scratch_dir}/matches"
    matches.merge_into_table(table, raw(0, 200, "2"))
    ranked, rank = [], matches.latest_per_match
    monkeypatch.setattr(matches, "latest_per_match", lambda valid: ranked.append(valid.count()) or rank(valid))
    matches.merge_into_table(table, raw(199, 400, "3"))
    got = {r.home_team: r.home_goals for r in matches.stored_matches(spark, table).collect()}
    assert got == {f"H{i}": 2 if i < 199 else 3 for i in range(400)}
    assert 2 <= ranked[-1] < 20
