"""The warehouse on a small invented league, through every layer."""

from __future__ import annotations

import datetime as dt

import pytest

from starlayer.plans import warehouse as wh
from starlayer.sources.tables import TableStore

# A small invented league; an empty field is NULL.
TEAMS = """team,acronym,full_name,founded,stadium,city,state,region
Aurora,AUR,"Aurora, Clube de Regatas",1895,Arena Um,Porto Claro,RJ,Sudeste
Boreal,BOR,Boreal FC,1910,,Vila Alta,SP,Sudeste
Boreal,BOR,Boreal FC,1910,,Vila Alta,SP,Sudeste
Cometa,COM,Cometa EC,unknown,Arena Tres,Serra Fria,RS,Sul
Duna,DUN,Duna AC,1931,Arena Quatro,Praia Longa,BA,
Zenite,ZEN,Zenite SC,1950,Arena Cinco,Campo Novo,PR,Sul
Águia,AGU,Águia FC,1982,Arena Seis,Rio Manso,PA,Norte
"""
STANDINGS = """season,place,team,points,played,won,draw,loss,goals,goals_taken,goals_diff
2020,1,Aurora,7,3,2,1,0,6,2,4
2020,2,Boreal,4,3,1,1,1,3,3,0
2020,2,Boreal,4,3,1,1,1,3,3,0
2020,3,Cometa,n/a,3,1,0,2,2,4,-2
2020,4,Duna,2,3,0,2,1,1,3,-2
2021,1,Águia,9.0,3,3,0,0,7,1,+6
2021,2,Aurora,6,3,2,0,1,4,3,1
2021,3,Zenite,3,3,1,0,2,2,4,-2
2021,4,Fantasma,0,3,0,0,3,0,5,-5
,1,Boreal,3,1,1,0,0,1,0,1
"""
RESULTS = """date;home_team;away_team;home_score;away_score
15-08-2021;Aurora;Águia;1;2
03-01-2020;Boreal;Cometa;0;0
31-02-2021;Zenite;Aurora;1;3
5-8-2021;Duna;Boreal;;x
"""
LOGOS = """time,link
Aurora,https://img.example.com/a.png
Boreal,https://img.example.com/b.png
Boreal,https://img.example.com/b.png
Cometa,https://img.example.com/c1.png
Cometa,https://img.example.com/c2.png
Duna,https://img.example.com/d.png
Zenite,
Águia,https://img.example.com/a.png
"""

D20, D21 = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
FACT = [
    (3, 2, 4, 1, 2, "Aurora", D20, 1, 7, 2, 0, 1, 6, 2, 4, 3),
    (3, 2, 6, 2, 3, "Boreal", D20, 2, 4, 1, 1, 1, 3, 3, 0, 3),
    (3, 2, 6, 2, 3, "Boreal", D20, 2, 4, 1, 1, 1, 3, 3, 0, 3),
    (4, 2, 5, 3, 4, "Cometa", D20, 3, None, 1, 2, 0, 2, 4, -2, 3),
    (4, 2, 5, 3, 5, "Cometa", D20, 3, None, 1, 2, 0, 2, 4, -2, 3),
    (2, 3, 2, 6, 2, "Águia", D21, 1, 9, 3, 0, 0, 7, 1, 6, 3),
    (3, 3, 4, 1, 2, "Aurora", D21, 2, 6, 2, 1, 0, 4, 3, 1, 3),
]


@pytest.fixture
def build(spark, scratch_dir):
    files = {}
    for name, text in (("teams", TEAMS), ("standings", STANDINGS), ("results", RESULTS), ("logos", LOGOS)):
        files[name] = f"{scratch_dir}/{name}.csv"
        with open(files[name], "w", encoding="utf-8") as f:
            f.write(text)
    raw = wh.RawInputs.from_csv(spark, files["teams"], files["standings"], files["results"], files["logos"])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_league LOCATION '{scratch_dir}/catalog'")
    spark.catalog.setCurrentDatabase("t_league")
    yield wh.Warehouse(spark, raw, TableStore(f"{scratch_dir}/layers"))
    spark.catalog.setCurrentDatabase("default")
    spark.sql("DROP DATABASE t_league CASCADE")


def test_dimensions(build):
    assert sorted(tuple(r) for r in build.gold("dim_times").collect()) == [
        ("Aurora", 1), ("Boreal", 2), ("Cometa", 3), ("Duna", 4), ("Zenite", 5), ("Águia", 6)]
    assert sorted({(r.regiao, r.sk_regiao) for r in build.gold("dim_localizacao_regiao").collect()}) == [
        ("Norte", 2), ("Sudeste", 3), ("Sul", 4)]
    assert sorted({(r.estado, r.sk_estado) for r in build.gold("dim_localizacao_estado").collect()}) == [
        ("BA", 1), ("PA", 2), ("PR", 3), ("RJ", 4), ("RS", 5), ("SP", 6)]
    logos = sorted({(r.link.rsplit("/", 1)[1], r.sk_logos) for r in build.gold("dim_logos").collect()})
    assert logos == [("a.png", 2), ("b.png", 3), ("c1.png", 4), ("c2.png", 5), ("d.png", 6)]
    assert build.gold("dim_logos").count() == 6
    assert sorted(build.gold("dim_tempo").collect(), key=lambda r: r.sk_ano) == [
        (None, 1), (D20, 2), (D21, 3)]


def test_fact_and_publish(build):
    fact = build.gold("df_fato")
    assert fact.columns == wh.FACT_COLUMNS
    assert sorted(map(tuple, fact.collect()), key=repr) == sorted(FACT, key=repr)
    assert build.publish("df_fato").count() == 6
    assert build.publish("df_times").count() == 6


def test_silver_types_and_dates(build):
    dates = [r.data for r in build.silver("results").collect()]
    assert dates == [dt.date(2021, 8, 15), dt.date(2020, 1, 3), None, None]
    s = build.silver("standings")
    assert dict(s.dtypes)["pontos"] == "int" and dict(s.dtypes)["ano"] == "date"
    assert build.gold("df_resultados").count() == 4
    assert "data" in build.gold("df_resultados").columns


def test_full_refresh_is_repeatable(spark, build):
    first = sorted(map(tuple, build.full_refresh().collect()))
    assert dict(first) == {"df_fato": 6, "df_times": 6, "dim_estado": 6, "dim_logo": 6,
                           "dim_regiao": 5, "dim_tempo": 3, "dim_times": 6}
    again = wh.Warehouse(spark, build.raw, build.store)
    assert sorted(map(tuple, again.full_refresh().collect())) == first
    tables = {t.name for t in spark.catalog.listTables("t_league")}
    assert {"dim_times", "df_times", "dim_estado", "dim_regiao", "dim_tempo", "dim_logo", "df_fato"} <= tables
    assert "df_resultados" not in tables


def test_command_line_refresh(spark, scratch_dir, capsys):
    from starlayer.refresh import main

    paths = {}
    for name, text in (("teams", TEAMS), ("standings", STANDINGS), ("results", RESULTS), ("logos", LOGOS)):
        paths[name] = f"{scratch_dir}/{name}.csv"
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write(text)
    try:
        main(["--teams", paths["teams"], "--standings", paths["standings"], "--results", paths["results"],
              "--logos", paths["logos"], "--root", f"{scratch_dir}/wh", "--database", "t_cli"])
        assert spark.table("t_cli.df_fato").count() == 6
        assert "df_fato" in capsys.readouterr().out
    finally:
        spark.catalog.setCurrentDatabase("default")
        spark.sql("DROP DATABASE IF EXISTS t_cli CASCADE")
