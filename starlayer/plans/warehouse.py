"""The league warehouse: raw files to bronze, silver, gold and the catalog.

Bronze renames the raw columns to the warehouse names and keeps every value as
text. Silver types them without ever failing or dropping a row. Gold builds
five keyed dimensions (club, region, state, logo, season) and the standings
fact, and copies the typed clubs and match results. Publishing removes
whole-row repeats from seven gold tables and saves them in the catalog.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starlayer.functions.parse import lenient_score, parse_day_month_year
from starlayer.operators.checks import watched
from starlayer.operators.conform import cast_integers, dedup_stored_rows, rename_columns, years_to_dates
from starlayer.operators.keys import dense_key, distinct_pairs, distinct_values, key_lookup_join, star_join
from starlayer.operators.profile import row_counts
from starlayer.sources.files import csv_scan, csv_scan_by_name
from starlayer.sources.tables import TableStore, read_catalog_table, save_catalog_table
from starlayer.plans import sqltext

# Warehouse column names for the raw clubs file, in file order.
TEAMS_RENAMES = {
    "team": "time",
    "acronym": "sigla",
    "full_name": "nome_completo",
    "founded": "ano_de_fundacao",
    "stadium": "estadio",
    "city": "cidade",
    "state": "estado",
    "region": "regiao",
}
# Warehouse column names for the raw standings file, in file order.
STANDINGS_RENAMES = {
    "season": "ano",
    "place": "colocacao",
    "team": "time",
    "points": "pontos",
    "played": "partidas",
    "won": "vitorias",
    "draw": "empates",
    "loss": "derrotas",
    "goals": "gols",
    "goals_taken": "gols_sofridos",
    "goals_diff": "saldo_de_gols",
}
# Warehouse column names for the raw match results file, in file order.
RESULTS_RENAMES = {
    "date": "data",
    "home_team": "time_casa",
    "away_team": "time_visitante",
    "home_score": "gols_casa",
    "away_score": "gols_visitante",
}
# Other names under which result files may have these columns, and those that no file may lack.
RESULTS_NAMES = {raw: [renamed] for raw, renamed in RESULTS_RENAMES.items()}
RESULTS_REQUIRED = ["date", "home_team", "away_team"]
# Standings measures typed as integers in silver.
STANDINGS_MEASURES = [
    "pontos",
    "partidas",
    "colocacao",
    "vitorias",
    "empates",
    "derrotas",
    "gols",
    "gols_sofridos",
    "saldo_de_gols",
]
# Columns of the standings fact, in published order.
FACT_COLUMNS = [
    "sk_regiao",
    "sk_ano",
    "sk_estado",
    "sk_times",
    "sk_logos",
    "time",
    "ano",
    "colocacao",
    "pontos",
    "vitorias",
    "derrotas",
    "empates",
    "gols",
    "gols_sofridos",
    "saldo_de_gols",
    "partidas",
]

# Layer table names of the four inputs in bronze and silver.
LAYER_NAMES = {"teams": "times", "standings": "brasileirao", "results": "resultados", "logos": "logos"}
# Gold table names.
GOLD_TABLES = [
    "dim_times",
    "dim_localizacao_regiao",
    "dim_localizacao_estado",
    "dim_tempo",
    "dim_logos",
    "df_fato",
    "df_times",
    "df_resultados",
]
# Catalog table name -> the gold table it publishes.
CATALOG_TABLES = {
    "dim_times": "dim_times",
    "df_times": "df_times",
    "dim_estado": "dim_localizacao_estado",
    "dim_regiao": "dim_localizacao_regiao",
    "dim_tempo": "dim_tempo",
    "dim_logo": "dim_logos",
    "df_fato": "df_fato",
}


@dataclass(frozen=True)
class RawInputs:
    """The four raw inputs as parsed text: clubs, standings, results and logos."""

    teams: DataFrame
    standings: DataFrame
    results: DataFrame
    logos: DataFrame

    @classmethod
    def from_csv(cls, spark: SparkSession, teams: str, standings: str, results: str, logos: str) -> RawInputs:
        """Raw delimited files separated by ','; results also by ';', with columns in any order.

        ``results`` is a file or a folder of delivered files. Each row carries the
        name of its file and, as its arrival time, when that file was stored.
        """
        return cls(
            csv_scan(spark, teams),
            csv_scan(spark, standings, multiline=False),
            csv_scan_by_name(spark, results, RESULTS_NAMES, required=RESULTS_REQUIRED, arrival_column="received_at"),
            csv_scan(spark, logos, multiline=False),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> RawInputs:
        """Already parsed raw inputs stored as teams, standings, match_results, team_logos."""

        def load(name: str) -> DataFrame:
            return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")

        return cls(load("teams"), load("standings"), load("match_results"), load("team_logos"))


# ---------------------------------------------------------------- bronze


def bronze_teams(raw: DataFrame) -> DataFrame:
    """Clubs with warehouse column names; values stay text, further columns pass through."""
    return rename_columns(raw, TEAMS_RENAMES)


def bronze_standings(raw: DataFrame) -> DataFrame:
    """Standings with warehouse column names, all values text."""
    return rename_columns(raw, STANDINGS_RENAMES)


def bronze_results(raw: DataFrame) -> DataFrame:
    """Match results with warehouse column names; delivery columns pass through."""
    return rename_columns(raw, RESULTS_RENAMES)


def bronze_logos(raw: DataFrame) -> DataFrame:
    """Logos unchanged; the raw header already uses the warehouse names."""
    return raw


def ingest_results_archive(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Load a folder of result files of any layout into the bronze results table, tagged by file, and read it back."""
    lines = csv_scan_by_name(spark, folder, RESULTS_NAMES, required=RESULTS_REQUIRED)
    return store.replace(bronze_results(lines), "bronze", LAYER_NAMES["results"])


# ---------------------------------------------------------------- silver


def silver_teams(bronze: DataFrame) -> DataFrame:
    """The founding year becomes 1 January of that year; other columns unchanged."""
    return years_to_dates(bronze, ["ano_de_fundacao"])


def silver_standings(bronze: DataFrame) -> DataFrame:
    """Nine measures as int and the season as 1 January, in one projection."""
    return years_to_dates(cast_integers(bronze, STANDINGS_MEASURES), ["ano"])


def silver_results(bronze: DataFrame) -> DataFrame:
    """Match day parsed as dd-MM-yyyy (month read as a month) and both scores as int; '.5' and '.' count as 0."""
    return bronze.withColumns(
        {
            "data": parse_day_month_year("data"),
            "gols_casa": lenient_score("gols_casa"),
            "gols_visitante": lenient_score("gols_visitante"),
        }
    )


def silver_logos(bronze: DataFrame) -> DataFrame:
    """Logos unchanged."""
    return bronze


# ---------------------------------------------------------------- gold


def dim_team(teams: DataFrame) -> DataFrame:
    """(time, sk_times): one row per distinct club name, keyed 1..N in binary name order."""
    return dense_key(distinct_values(teams, "time"), ["time"], "sk_times")


def attribute_dimension(df: DataFrame, entity: str, value: str, key: str) -> DataFrame:
    """Distinct (entity, value) pairs carrying the dense key of their value.

    Values, NULL included, are numbered first; pairs with a NULL value then
    drop out in the join, so key 1 may go unused.
    """
    keys = dense_key(distinct_values(df, value), [value], key)
    return key_lookup_join(distinct_pairs(df, entity, value), keys, value)


def dim_region(teams: DataFrame) -> DataFrame:
    """(regiao, time, sk_regiao) for each distinct club and region."""
    return attribute_dimension(teams, "time", "regiao", "sk_regiao")


def dim_state(teams: DataFrame) -> DataFrame:
    """(estado, time, sk_estado) for each distinct club and state."""
    return attribute_dimension(teams, "time", "estado", "sk_estado")


def dim_logo(logos: DataFrame) -> DataFrame:
    """(link, time, sk_logos) for each distinct club and link."""
    return attribute_dimension(logos, "time", "link", "sk_logos")


def dim_season(standings: DataFrame) -> DataFrame:
    """(ano, sk_ano): one row per season present, keyed in date order, NULL first."""
    return dense_key(distinct_values(standings, "ano"), ["ano"], "sk_ano")


def fact_standings(
    standings: DataFrame,
    team: DataFrame,
    region: DataFrame,
    state: DataFrame,
    logo: DataFrame,
    season: DataFrame,
) -> DataFrame:
    """Standings keyed by club, region, state, logo and season.

    Inner joins: rows with an unknown club, a NULL season or a club without
    region, state or logo drop out; a club with several regions, states or
    logos yields a row per combination.
    """
    joined = star_join(
        standings, [(team, "time"), (region, "time"), (state, "time"), (logo, "time"), (season, "ano")]
    )
    return joined.select(*FACT_COLUMNS)


# ---------------------------------------------------------------- orchestration


@dataclass
class Warehouse:
    """One warehouse build: each stage is written once and read back from storage.

    Stages call their inputs on demand, so asking for a gold table writes the
    bronze and silver tables it depends on first. Later stages read the stored
    tables, so every dimension is computed once and its keys are fixed.
    """

    spark: SparkSession
    raw: RawInputs
    store: TableStore
    catalog_fmt: str = "parquet"
    #: Measure what is written to bronze and silver while it is written.
    watch: bool = False
    _done: dict = field(default_factory=dict)
    written: dict = field(default_factory=dict)
    contents: dict = field(default_factory=dict)

    def _memo(self, key: str, build):
        if key not in self._done:
            self._done[key] = build()
        return self._done[key]

    def _write(self, df: DataFrame, layer: str, source: str) -> DataFrame:
        self.written[(layer, source)] = df
        if not self.watch:
            return self.store.replace(df, layer, LAYER_NAMES[source])
        seen, tell = watched(df)
        stored = self.store.replace(seen, layer, LAYER_NAMES[source])
        self.contents[(layer, source)] = tell()
        return stored

    def bronze(self, source: str) -> DataFrame:
        """Stored bronze table for 'teams', 'standings', 'results' or 'logos'."""

        def build():
            raw = getattr(self.raw, source)
            df = {"teams": bronze_teams, "standings": bronze_standings,
                  "results": bronze_results, "logos": bronze_logos}[source](raw)
            return self._write(df, "bronze", source)

        return self._memo(f"bronze/{source}", build)

    def silver(self, source: str) -> DataFrame:
        """Stored silver table for one input."""

        def build():
            df = {"teams": silver_teams, "standings": silver_standings,
                  "results": silver_results, "logos": silver_logos}[source](self.bronze(source))
            return self._write(df, "silver", source)

        return self._memo(f"silver/{source}", build)

    def gold(self, name: str) -> DataFrame:
        """Stored gold table by its gold name (see GOLD_TABLES)."""

        def build():
            builders = {
                "dim_times": lambda: dim_team(self.silver("teams")),
                "dim_localizacao_regiao": lambda: dim_region(self.silver("teams")),
                "dim_localizacao_estado": lambda: dim_state(self.silver("teams")),
                "dim_logos": lambda: dim_logo(self.silver("logos")),
                "dim_tempo": lambda: dim_season(self.silver("standings")),
                "df_fato": lambda: fact_standings(
                    self.silver("standings"),
                    self.gold("dim_times"),
                    self.gold("dim_localizacao_regiao"),
                    self.gold("dim_localizacao_estado"),
                    self.gold("dim_logos"),
                    self.gold("dim_tempo"),
                ),
                "df_times": lambda: self.silver("teams"),
                "df_resultados": lambda: self.silver("results"),
            }
            df = builders[name]()
            return self.store.replace_keep_schema(df, "gold", name)

        return self._memo(f"gold/{name}", build)

    def publish(self, catalog_name: str) -> DataFrame:
        """Publish one gold table as a catalog table without whole-row repeats."""

        def build():
            df = dedup_stored_rows(self.gold(CATALOG_TABLES[catalog_name]))
            save_catalog_table(df, catalog_name, self.catalog_fmt)
            return read_catalog_table(self.spark, catalog_name)

        return self._memo(f"catalog/{catalog_name}", build)

    def build_gold(self) -> None:
        for name in GOLD_TABLES:
            self.gold(name)

    def full_refresh(self) -> DataFrame:
        """Rebuild every layer in order and report the published row counts."""
        for source in ("teams", "standings", "results", "logos"):
            self.bronze(source)
        for source in ("teams", "standings", "results", "logos"):
            self.silver(source)
        self.build_gold()
        published = {name: self.publish(name) for name in CATALOG_TABLES}
        return row_counts(published)

    def gold_row_counts(self) -> DataFrame:
        """Exact row counts of the five dimensions and the fact as built in gold."""
        names = ["dim_times", "dim_localizacao_regiao", "dim_localizacao_estado", "dim_tempo", "dim_logos", "df_fato"]
        rows = []
        for name in names:
            self.gold(name)
            rows.append((name, self.store.count(self.spark, "gold", name)[0]))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def bronze_nulls(self, source: str) -> dict[str, int]:
        """NULLs by column of a stored bronze table."""
        self.bronze(source)
        return self.store.count(self.spark, "bronze", LAYER_NAMES[source])[1]


def use_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at a given location if needed and make it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    spark.catalog.setCurrentDatabase(name)


# Reference SQL for the warehouse tables, over the raw tables.
DIM_TEAM_SQL = sqltext.WAREHOUSE + "\nSELECT time, sk_times FROM dim_team"
DIM_REGION_SQL = sqltext.WAREHOUSE + "\nSELECT regiao, time, sk_regiao FROM dim_region"
DIM_STATE_SQL = sqltext.WAREHOUSE + "\nSELECT estado, time, sk_estado FROM dim_state"
DIM_LOGO_SQL = sqltext.WAREHOUSE + "\nSELECT link, time, sk_logos FROM dim_logo"
DIM_SEASON_SQL = sqltext.WAREHOUSE + "\nSELECT ano, sk_ano FROM dim_season"
DIM_SEASON_SORTED_SQL = sqltext.WAREHOUSE + "\nSELECT ano, sk_ano FROM dim_season ORDER BY ano ASC NULLS FIRST"
FACT_STANDINGS_SQL = sqltext.WAREHOUSE + "\nSELECT * FROM fact"
PUBLISHED_FACT_SQL = sqltext.WAREHOUSE + "\nSELECT DISTINCT * FROM fact"
GOLD_TEAMS_SQL = "WITH " + sqltext.SILVER_TEAMS + "\nSELECT * FROM silver_teams"
PUBLISHED_TEAMS_SQL = "WITH " + sqltext.SILVER_TEAMS + "\nSELECT DISTINCT * FROM silver_teams"
GOLD_RESULTS_SQL = "WITH " + sqltext.SILVER_RESULTS + "\nSELECT * FROM silver_results"
BRONZE_TEAMS_SQL = "WITH " + sqltext.BRONZE_TEAMS + "\nSELECT * FROM bronze_teams"
BRONZE_STANDINGS_SQL = "WITH " + sqltext.BRONZE_STANDINGS + "\nSELECT * FROM bronze_standings"
BRONZE_RESULTS_SQL = "WITH " + sqltext.BRONZE_RESULTS + "\nSELECT * FROM bronze_results"
BRONZE_LOGOS_SQL = "SELECT time, link FROM team_logos"
SILVER_TEAMS_SQL = GOLD_TEAMS_SQL
SILVER_STANDINGS_SQL = "WITH " + sqltext.SILVER_STANDINGS + "\nSELECT * FROM silver_standings"
SILVER_RESULTS_SQL = GOLD_RESULTS_SQL
SILVER_LOGOS_SQL = BRONZE_LOGOS_SQL
PUBLISHED_DIM_TEAM_SQL = DIM_TEAM_SQL
PUBLISHED_DIM_REGION_SQL = DIM_REGION_SQL
PUBLISHED_DIM_STATE_SQL = DIM_STATE_SQL
PUBLISHED_DIM_SEASON_SQL = DIM_SEASON_SQL
PUBLISHED_DIM_LOGO_SQL = DIM_LOGO_SQL
FULL_REFRESH_SQL = sqltext.WAREHOUSE + """
SELECT 'dim_times' AS table_name, count(*) AS row_count FROM dim_team
UNION ALL SELECT 'dim_regiao', count(*) FROM dim_region
UNION ALL SELECT 'dim_estado', count(*) FROM dim_state
UNION ALL SELECT 'dim_tempo', count(*) FROM dim_season
UNION ALL SELECT 'dim_logo', count(*) FROM dim_logo
UNION ALL SELECT 'df_fato', count(*) FROM (SELECT DISTINCT * FROM fact) f
UNION ALL SELECT 'df_times', count(*) FROM (SELECT DISTINCT * FROM silver_teams) t"""
GOLD_ROW_COUNTS_SQL = sqltext.WAREHOUSE + """
SELECT 'dim_times' AS table_name, count(*) AS row_count FROM dim_team
UNION ALL SELECT 'dim_localizacao_regiao', count(*) FROM dim_region
UNION ALL SELECT 'dim_localizacao_estado', count(*) FROM dim_state
UNION ALL SELECT 'dim_tempo', count(*) FROM dim_season
UNION ALL SELECT 'dim_logos', count(*) FROM dim_logo
UNION ALL SELECT 'df_fato', count(*) FROM fact"""
PREVIEW_FACT_ROWS_SQL = sqltext.WAREHOUSE + """
SELECT * FROM fact
ORDER BY time ASC NULLS FIRST, ano ASC NULLS FIRST, sk_regiao ASC NULLS FIRST, sk_estado ASC NULLS FIRST,
         sk_logos ASC NULLS FIRST, sk_times ASC NULLS FIRST, sk_ano ASC NULLS FIRST,
         colocacao ASC NULLS FIRST, pontos ASC NULLS FIRST, vitorias ASC NULLS FIRST,
         derrotas ASC NULLS FIRST, empates ASC NULLS FIRST, gols ASC NULLS FIRST,
         gols_sofridos ASC NULLS FIRST, saldo_de_gols ASC NULLS FIRST, partidas ASC NULLS FIRST
LIMIT 20"""
