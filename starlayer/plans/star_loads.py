"""Ways of loading the star other than rebuilding it: season by season, and as whole releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.conform import dedup_rows, dedup_stored_rows
from starlayer.operators.keys import distinct_pairs, star_join
from starlayer.operators.profile import row_counts
from starlayer.operators.registry import KeyRegistry
from starlayer.plans import sqltext
from starlayer.plans.warehouse import CATALOG_TABLES, FACT_COLUMNS, Warehouse
from starlayer.session import materialize
from starlayer.sources.tables import table_scan, write_parts
from starlayer.sources.versions import Versions

#: The fact's keys and the columns whose values they stand for.
KEYED = {"sk_regiao": "regiao", "sk_estado": "estado", "sk_times": "time", "sk_logos": "link", "sk_ano": "ano"}


def star_rows(standings: DataFrame, teams: DataFrame, logos: DataFrame) -> DataFrame:
    """The distinct rows of the standings fact, with region, state and logo link in place of keys."""
    attributes = [distinct_pairs(teams, "time", "regiao"), distinct_pairs(teams, "time", "estado"), distinct_pairs(logos, "time", "link")]
    rows = star_join(standings.filter("ano is not null"), [(pairs.dropna(), "time") for pairs in attributes])
    measures = [c for c in FACT_COLUMNS if c not in KEYED and c not in KEYED.values()]
    return dedup_rows(rows.select(*KEYED.values(), *measures))


def load_seasons(rows: DataFrame, keys: KeyRegistry, fact: str) -> None:
    """Add the seasons of ``rows`` to the fact stored at ``fact``, each as a part of its own.

    Unknown members of the five dimensions get lasting keys, earlier seasons
    first. Other seasons' rows aren't touched; loading a season again replaces
    its rows by the same ones.
    """
    rows = materialize(rows, "season_rows")
    members = F.explode(F.array(*(
        F.struct(F.lit(key).alias("dimension"), F.col(c).cast("string").alias("value"), F.col("ano").alias("load")) for key, c in KEYED.items()
    )))
    keys.add(rows.select(members.alias("m")).select("m.*"))
    kinds = dict(rows.dtypes)
    keyed = star_join(rows, [(keys.keys(key, c, key, kinds[c]), c) for key, c in KEYED.items()])
    write_parts(keyed.select(*FACT_COLUMNS), fact, F.date_format("ano", "yyyy"))


def publish_release(build: Warehouse, releases: Versions) -> str:
    """Write the seven star tables as one release and switch readers to it in one step; returns its folder."""
    folder = releases.new_folder()
    for name, gold in CATALOG_TABLES.items():
        dedup_stored_rows(build.gold(gold)).write.parquet(f"{folder}/{name}")
    releases.switch(folder)
    return folder


def released_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven tables of one release; open them together to see no mixture."""
    return {name: spark.read.parquet(f"{folder}/{name}") for name in CATALOG_TABLES}


def release_report(spark: SparkSession, releases: Versions) -> DataFrame:
    """(release, table_name, row_count, current) for every stored release, numbered from 1."""
    folders = releases.history()
    reports = [
        row_counts(released_tables(spark, folder)).select(
            F.lit(number).alias("release"), "table_name", "row_count", F.lit(number == len(folders)).alias("current")
        )
        for number, folder in enumerate(folders, 1)
    ]
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report


def _lasting_keys_sql() -> str:
    """Members ranked by the first season that uses them, then by value."""
    keys = [
        f"""{key}_keys AS (
  SELECT v, CAST(row_number() OVER (ORDER BY since, v) AS INTEGER) AS {key}
  FROM (SELECT {c} AS v, min(ano) AS since FROM star_rows GROUP BY {c}) m)"""
        for key, c in KEYED.items()
    ]
    joins = "\n".join(f"JOIN {key}_keys ON s.{c} = {key}_keys.v" for key, c in KEYED.items())
    return (
        sqltext.WAREHOUSE
        + """,
star_rows AS (
  SELECT DISTINCT r.regiao, e.estado, l.link, s.*
  FROM silver_standings s
  JOIN dim_region r ON s.time = r.time
  JOIN dim_state e ON s.time = e.time
  JOIN dim_logo l ON s.time = l.time
  WHERE s.ano IS NOT NULL),
"""
        + ",\n".join(keys)
        + f"\nSELECT {', '.join(c if c in KEYED else 's.' + c for c in FACT_COLUMNS)}\nFROM star_rows s\n{joins}"
    )


STAR_LOAD_BY_SEASON_SQL = _lasting_keys_sql()


def _release_counts_sql(number: int, condition: str) -> str:
    tables = {
        "dim_times": "dim_team", "dim_regiao": "dim_region", "dim_estado": "dim_state", "dim_logo": "dim_logo",
        "dim_tempo": f"(SELECT DISTINCT ano FROM silver_standings WHERE {condition}) x",
        "df_fato": f"(SELECT DISTINCT * FROM fact WHERE {condition}) x", "df_times": "(SELECT DISTINCT * FROM silver_teams) x",
    }
    return "\nUNION ALL ".join(
        f"SELECT {number} AS release, '{name}' AS table_name, count(*) AS row_count, {str(number == 2).lower()} AS current FROM {source}"
        for name, source in tables.items()
    )


STAR_RELEASES_SQL = (
    sqltext.WAREHOUSE
    + "\n"
    + _release_counts_sql(1, "ano IS NULL OR ano < (SELECT max(ano) FROM silver_standings)")
    + "\nUNION ALL "
    + _release_counts_sql(2, "true")
)
