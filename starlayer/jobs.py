"""Runnable jobs: each takes a session and the folder holding the raw inputs.

The folder holds the four parsed raw inputs as ``teams``, ``standings``,
``match_results`` and ``team_logos`` tables. Each job builds what it needs
below a fresh folder inside the session's shared checkpoint folder, and
returns its result as a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starlayer.functions.parse import year_to_date
from starlayer.operators.checks import catalog_audit as audit_catalog
from starlayer.operators.checks import preview_rows, readback_check as compare_readback
from starlayer.operators.checks import typing_report as type_report
from starlayer.operators.conform import sort_rows
from starlayer.operators.registry import KeyRegistry
from starlayer.plans import form as form_plan
from starlayer.plans import graphs as graph_plan
from starlayer.plans import leaders, match_facts
from starlayer.plans import matches as match_plan
from starlayer.plans import quality as quality_plan
from starlayer.plans import season_stats as stats_plan
from starlayer.plans import star_loads
from starlayer.plans import warehouse as wh
from starlayer.session import materialize, new_work_root
from starlayer.sources.tables import TableStore, table_scan
from starlayer.sources.versions import Versions


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One parsed raw input table of the source folder."""
    return spark.read.format(fmt).load(f"{source_dir.rstrip('/')}/{name}.{fmt}")


def new_warehouse(spark: SparkSession, source_dir: str, watch: bool = False) -> wh.Warehouse:
    """A warehouse build over the raw inputs of a folder, in a fresh work folder."""
    root = new_work_root(spark, "warehouse")
    return wh.Warehouse(spark, wh.RawInputs.from_tables(spark, source_dir), TableStore(root), watch=watch)


# ------------------------------------------------------------ bronze / silver


def bronze_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw clubs renamed to warehouse names, written to bronze and read back."""
    return new_warehouse(spark, source_dir).bronze("teams")


def bronze_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw standings renamed, written to bronze and read back."""
    return new_warehouse(spark, source_dir).bronze("standings")


def bronze_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw match results renamed, written to bronze and read back."""
    return new_warehouse(spark, source_dir).bronze("results")


def bronze_logos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw logos written to bronze unchanged and read back."""
    return new_warehouse(spark, source_dir).bronze("logos")


def silver_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clubs with the founding year typed, written to silver and read back."""
    return new_warehouse(spark, source_dir).silver("teams")


def silver_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standings with measures and season typed, written to silver and read back."""
    return new_warehouse(spark, source_dir).silver("standings")


def silver_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match results with date and scores typed, written to silver and read back."""
    return new_warehouse(spark, source_dir).silver("results")


def silver_logos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logos copied to silver and read back."""
    return new_warehouse(spark, source_dir).silver("logos")


# ------------------------------------------------------------ gold


def dim_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Club dimension, stored as gold dim_times."""
    return new_warehouse(spark, source_dir).gold("dim_times")


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region dimension, stored as gold dim_localizacao_regiao."""
    return new_warehouse(spark, source_dir).gold("dim_localizacao_regiao")


def dim_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """State dimension, stored as gold dim_localizacao_estado."""
    return new_warehouse(spark, source_dir).gold("dim_localizacao_estado")


def dim_logo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logo dimension, stored as gold dim_logos."""
    return new_warehouse(spark, source_dir).gold("dim_logos")


def dim_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season dimension, stored as gold dim_tempo."""
    return new_warehouse(spark, source_dir).gold("dim_tempo")


def dim_season_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The season dimension in ascending season order, for viewing."""
    return sort_rows(new_warehouse(spark, source_dir).gold("dim_tempo"), ["ano"])


def fact_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standings fact keyed by the five dimensions, stored as gold df_fato."""
    return new_warehouse(spark, source_dir).gold("df_fato")


def gold_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed clubs copied to gold df_times."""
    return new_warehouse(spark, source_dir).gold("df_times")


def gold_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed match results copied to gold df_resultados."""
    return new_warehouse(spark, source_dir).gold("df_resultados")


def gold_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the gold dimensions and fact before publishing."""
    return new_warehouse(spark, source_dir).gold_row_counts()


def preview_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 fact rows under a fixed total order."""
    fact = new_warehouse(spark, source_dir).gold("df_fato")
    order = ["time", "ano", "sk_regiao", "sk_estado", "sk_logos", "sk_times", "sk_ano",
             "colocacao", "pontos", "vitorias", "derrotas", "empates", "gols",
             "gols_sofridos", "saldo_de_gols", "partidas"]
    return preview_rows(fact, order, 20)


# ------------------------------------------------------------ catalog


def _publish(spark: SparkSession, source_dir: str, catalog_name: str) -> DataFrame:
    return new_warehouse(spark, source_dir).publish(catalog_name)


def publish_dim_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog table dim_times without whole-row repeats."""
    return _publish(spark, source_dir, "dim_times")


def publish_dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog table dim_regiao without whole-row repeats."""
    return _publish(spark, source_dir, "dim_regiao")


def publish_dim_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog table dim_estado without whole-row repeats."""
    return _publish(spark, source_dir, "dim_estado")


def publish_dim_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog table dim_tempo without whole-row repeats."""
    return _publish(spark, source_dir, "dim_tempo")


def publish_dim_logo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog table dim_logo without whole-row repeats."""
    return _publish(spark, source_dir, "dim_logo")


def publish_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog table df_fato without whole-row repeats."""
    return _publish(spark, source_dir, "df_fato")


def publish_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog table df_times without whole-row repeats."""
    return _publish(spark, source_dir, "df_times")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every layer from the raw inputs and report published row counts."""
    return new_warehouse(spark, source_dir).full_refresh()


def catalog_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse, then check the seven catalog tables and count their rows."""
    build = new_warehouse(spark, source_dir)
    for name in wh.CATALOG_TABLES:
        build.publish(name)
    return audit_catalog(spark, list(wh.CATALOG_TABLES))


def star_releases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star without its latest season, then with it, as two releases, and count both releases' rows."""
    raw = wh.RawInputs.from_tables(spark, source_dir)
    season = year_to_date("season")
    latest = raw.standings.agg(F.max(season)).first()[0]
    earlier = raw.standings.filter(F.coalesce(season < F.lit(latest), F.lit(True)))
    root = new_work_root(spark, "releases")
    releases = Versions(spark, f"{root}/star")
    for number, standings in enumerate((earlier, raw.standings), 1):
        build = wh.Warehouse(spark, replace(raw, standings=standings), TableStore(f"{root}/layers{number}"))
        star_loads.publish_release(build, releases)
    return star_loads.release_report(spark, releases)


def star_load_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star's past seasons, then the latest one on top, with keys that last; returns the stored fact."""
    rows = materialize(
        star_loads.star_rows(_silver_standings(spark, source_dir), _silver_teams(spark, source_dir), read_source(spark, source_dir, "team_logos")),
        "star_rows",
    )
    root = new_work_root(spark, "star-loads")
    keys, fact = KeyRegistry(spark, f"{root}/keys"), f"{root}/fact"
    latest = rows.agg(F.max("ano")).first()[0]
    for seasons in (F.col("ano") < F.lit(latest), F.col("ano") == F.lit(latest)):
        star_loads.load_seasons(rows.filter(seasons), keys, fact)
    return table_scan(spark, fact)


# ------------------------------------------------------------ checks


def readback_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written versus rows stored for the eight bronze and silver tables."""
    build = new_warehouse(spark, source_dir, watch=True)
    parts = []
    for layer in ("bronze", "silver"):
        for source in ("teams", "standings", "results", "logos"):
            stored = getattr(build, layer)(source)
            key = (layer, source)
            parts.append(compare_readback(f"{layer}_{source}", build.written[key], stored, build.contents[key]))
    return _union(parts)


def bronze_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column of the four bronze tables, one row per column."""
    build = new_warehouse(spark, source_dir)
    rows = [(f"bronze_{s}", c, n) for s in ("teams", "standings", "results", "logos") for c, n in build.bronze_nulls(s).items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, null_count bigint")


def results_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count per column of the bronze results, as one wide row."""
    nulls = new_warehouse(spark, source_dir).bronze_nulls("results")
    return spark.createDataFrame([tuple(nulls.values())], StructType([StructField(c, LongType()) for c in nulls]))


def typing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types and NULL counts before and after silver typing, per column, as measured while both layers were written."""
    build = new_warehouse(spark, source_dir, watch=True)
    parts = []
    for source in ("teams", "standings", "results", "logos"):
        build.silver(source)
        parts.append(type_report(spark, source, build.contents[("bronze", source)], build.contents[("silver", source)]))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ match results


def _raw_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "match_results")


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_plan.clean_matches(_raw_results(spark, source_dir))


def match_results_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid current match results: one latest valid delivery per match."""
    return _clean(spark, source_dir)


def results_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes failing result rows with reasons to a quarantine table and only valid
    rows to the silver results table; returns the stored quarantine."""
    raw = _raw_results(spark, source_dir)
    store = TableStore(new_work_root(spark, "results-quarantine"))
    checked = match_plan.with_reason(raw)
    valid_raw = checked.filter(F.col("reason").isNull()).select(*match_plan.RAW_COLUMNS)
    store.replace(wh.silver_results(wh.bronze_results(valid_raw)), "silver", "resultados")
    return store.replace(match_plan.quarantine(raw), "quarantine", "resultados")


def standings_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes standings rows that cannot be typed, with the failing column, and returns them."""
    store = TableStore(new_work_root(spark, "standings-quarantine"))
    q = quality_plan.standings_quarantine(read_source(spark, source_dir, "standings"))
    return store.replace(q, "quarantine", "brasileirao")


def match_results_exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match results without rows repeating another in every column."""
    return match_plan.exact_dedup(_raw_results(spark, source_dir))


def fixture_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ordered (home, away) pairing delivered, with its row count."""
    return match_plan.fixture_pairs(_raw_results(spark, source_dir))


def dim_fixture_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense ordered bigint keys for all distinct home-away pairings."""
    return match_plan.fixture_keys(_raw_results(spark, source_dir))


def dim_match_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match-day dimension over the typed results, keyed in date order."""
    silver = wh.silver_results(wh.bronze_results(_raw_results(spark, source_dir)))
    return match_plan.match_date_dimension(silver)


def silver_results_legacy_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Original day-minute-year date reading beside the corrected one."""
    return match_plan.legacy_dates(wh.bronze_results(_raw_results(spark, source_dir)))


def results_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: rows, valid rows, match-day span and arrival span."""
    return match_plan.file_audit(_raw_results(spark, source_dir))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season: rows, rows arriving more than seven days after the match, longest delay."""
    return match_plan.late_arrivals(_raw_results(spark, source_dir))


# The moment splitting the initial load from the merged deliveries.
MERGE_CUTOFF = "2015-01-01 00:00:00"


def results_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads results received before the cutoff, then merges later deliveries as upserts."""
    raw = _raw_results(spark, source_dir)
    table = f"{new_work_root(spark, 'results-merge')}/matches"
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp_ntz")
    match_plan.merge_into_table(table, raw.filter(F.col("received_at") < cutoff))
    match_plan.merge_into_table(table, raw.filter(F.col("received_at") >= cutoff))
    return match_plan.stored_matches(spark, table)


# ------------------------------------------------------------ season statistics


def standings_from_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season standings per club computed from the match results."""
    return stats_plan.standings_from_results(_clean(spark, source_dir))


def season_ranking_recomputed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places within each season from the computed standings."""
    return stats_plan.season_ranking(stats_plan.standings_from_results(_clean(spark, source_dir)))


def home_away_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home and away matches and points per club and season."""
    return stats_plan.home_away_split(_clean(spark, source_dir))


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record of every pair of clubs that met, regardless of venue."""
    return stats_plan.head_to_head(_clean(spark, source_dir))


def goals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches, results and goals per calendar month."""
    return stats_plan.goals_by_month(_clean(spark, source_dir))


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches, average goals and home-win share per ISO weekday."""
    return stats_plan.weekday_profile(_clean(spark, source_dir))


def biggest_wins_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most lopsided wins of each season."""
    return stats_plan.biggest_wins(_clean(spark, source_dir), 10)


def busiest_clubs_top20(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty clubs with the most matches and their share of all matches."""
    return stats_plan.busiest_clubs(_clean(spark, source_dir), 20)


def approx_frequent_clubs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clubs taking part in at least one percent of all matches."""
    return stats_plan.frequent_clubs(_clean(spark, source_dir), 0.01)


def approx_distinct_opponents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of different opponents per club."""
    return stats_plan.distinct_opponents(_clean(spark, source_dir))


def approx_goal_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of goals per match, per season."""
    return stats_plan.goal_quantiles(_clean(spark, source_dir))


def _silver_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.silver_standings(wh.bronze_standings(read_source(spark, source_dir, "standings")))


def _silver_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.silver_teams(wh.bronze_teams(read_source(spark, source_dir, "teams")))


def title_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clubs placed first in each season of the published standings."""
    return stats_plan.title_winners(_silver_standings(spark, source_dir))


def season_participation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each club's first and last season and the seasons missing between them."""
    return stats_plan.participation_gaps(_silver_standings(spark, source_dir))


def points_pivot_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points per club, one column per season 2003 to 2024."""
    return stats_plan.points_pivot(_silver_standings(spark, source_dir))


def standings_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standings rows whose games, points or goal difference contradict each other."""
    return stats_plan.consistency_failures(_silver_standings(spark, source_dir))


def standings_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(season, team) pairs with several standings rows, and whether they agree."""
    return stats_plan.duplicate_keys(read_source(spark, source_dir, "standings"))


def standings_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published standings against standings computed from match results."""
    computed = stats_plan.standings_from_results(_clean(spark, source_dir))
    return stats_plan.reconciliation(_silver_standings(spark, source_dir), computed)


# ------------------------------------------------------------ club sequences


def cumulative_points_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each club's running points total through each season, by match day."""
    return form_plan.cumulative_points(_clean(spark, source_dir))


def rolling_form_last5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points over each match and the club's four previous matches."""
    return form_plan.rolling_form(_clean(spark, source_dir), 5)


def unbeaten_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each club's longest run of matches without defeat."""
    return form_plan.unbeaten_streaks(_clean(spark, source_dir))


def played_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of clubs linked by the matches they played."""
    checked = match_plan.with_reason(_raw_results(spark, source_dir))
    return graph_plan.played_components(checked.filter(F.col("reason").isNull()))


def win_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random-walk score of each club over the graph of wins."""
    return graph_plan.win_rank(_clean(spark, source_dir))


# ------------------------------------------------------------ data quality


def unknown_team_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Club names in standings, results or logos that match no club exactly."""
    return quality_plan.unknown_team_refs(
        read_source(spark, source_dir, "teams"), read_source(spark, source_dir, "standings"),
        _raw_results(spark, source_dir), read_source(spark, source_dir, "team_logos"),
    )


def team_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clubs with several states, regions or logo links."""
    return quality_plan.attribute_conflicts(
        read_source(spark, source_dir, "teams"), read_source(spark, source_dir, "team_logos")
    )


def logo_link_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each club's logo links with the first problem found, if any."""
    return quality_plan.logo_link_check(read_source(spark, source_dir, "team_logos"))


def shared_stadiums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stadiums listed as home ground by more than one club."""
    return quality_plan.shared_stadiums(read_source(spark, source_dir, "teams"))


def region_state_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clubs per region and state, with region subtotals and a total."""
    return quality_plan.region_state_rollup(_silver_teams(spark, source_dir))


def _star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Silver inputs, the five dimensions and the fact, computed without writing."""
    teams = _silver_teams(spark, source_dir)
    standings = _silver_standings(spark, source_dir)
    logos = read_source(spark, source_dir, "team_logos")
    star = {
        "teams": teams,
        "standings": standings,
        "dim_team": wh.dim_team(teams),
        "dim_region": wh.dim_region(teams),
        "dim_state": wh.dim_state(teams),
        "dim_logo": wh.dim_logo(logos),
        "dim_season": wh.dim_season(standings),
    }
    star["fact"] = wh.fact_standings(standings, star["dim_team"], star["dim_region"], star["dim_state"],
                                     star["dim_logo"], star["dim_season"])
    return star


def fact_dropped_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed standings rows that yield no fact row, with the reason."""
    teams = _silver_teams(spark, source_dir)
    logos = read_source(spark, source_dir, "team_logos")
    return quality_plan.fact_dropped_standings(
        _silver_standings(spark, source_dir), teams, teams.filter("regiao is not null"),
        teams.filter("estado is not null"), logos.filter("link is not null"))


def region_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clubs, fact rows and points of the published fact per region and season."""
    s = _star(spark, source_dir)
    return quality_plan.region_season_summary(s["fact"].dropDuplicates(), s["dim_region"].dropDuplicates())


def club_age_at_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each club's age at every season it appears in the published fact."""
    dropped = fact_dropped_standings(spark, source_dir).select("time", "ano").distinct()
    named = _silver_standings(spark, source_dir).select("time", "ano").distinct()
    return quality_plan.club_age_at_season(named.join(dropped, ["time", "ano"], "left_anti").filter("ano is not null"),
                                           _silver_teams(spark, source_dir))


# ------------------------------------------------------------ match facts


def fact_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current matches keyed by club, season and match day, stored as gold df_partidas."""
    build = new_warehouse(spark, source_dir)
    days = match_plan.match_date_dimension(build.silver("results"))
    facts = match_facts.fact_matches(_clean(spark, source_dir), build.gold("dim_times"), build.gold("dim_tempo"), days)
    return build.store.replace_keep_schema(facts, "gold", "df_partidas")


def match_result_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every score each match was recorded with, and from when to when it stood."""
    return match_facts.result_history(_raw_results(spark, source_dir))


def club_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile per club over all four tables, whatever the spelling of its name."""
    return match_facts.club_profiles(
        read_source(spark, source_dir, "teams"), _silver_standings(spark, source_dir),
        _raw_results(spark, source_dir), read_source(spark, source_dir, "team_logos"))


def club_season_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One flat row per club and season for reports, stored as gold df_relatorio."""
    report = match_facts.club_season_report(
        read_source(spark, source_dir, "teams"), _silver_standings(spark, source_dir), read_source(spark, source_dir, "team_logos"))
    return TableStore(new_work_root(spark, "report")).replace_keep_schema(report, "gold", "df_relatorio")


def league_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each season's leaders, and from when to when they led."""
    return leaders.league_leaders(_clean(spark, source_dir))


# ------------------------------------------------------------ models


def team_strength_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attack and defence strengths per club and season (independent Poisson model)."""
    from starlayer.plans import models

    return models.team_strengths(_clean(spark, source_dir))


def match_outcome_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out match outcome probabilities from both clubs' prior form."""
    from starlayer.plans import models

    return models.outcome_model(_clean(spark, source_dir))


# ------------------------------------------------------------ reference SQL of the check jobs

# Per input: the raw table and, per column, its warehouse name, raw name and silver type.
_RAW = {
    "teams": ("teams", [(w, r, "date" if w == "ano_de_fundacao" else "string") for r, w in wh.TEAMS_RENAMES.items()]),
    "standings": ("standings", [(w, r, "date" if w == "ano" else ("string" if w == "time" else "int"))
                                for r, w in wh.STANDINGS_RENAMES.items()]),
    "results": ("match_results", [(wh.RESULTS_RENAMES.get(r, r), r, t) for r, t in (
        ("date", "date"), ("home_team", "string"), ("away_team", "string"), ("home_score", "int"),
        ("away_score", "int"), ("source_file", "string"), ("received_at", "timestamp_ntz"))]),
    "logos": ("team_logos", [("time", "time", "string"), ("link", "link", "string")]),
}


def _silver_expr(raw: str, typ: str) -> str:
    from starlayer.plans import sqltext

    if typ == "int":
        return sqltext.lenient_score(raw) if raw.endswith("_score") else sqltext.lenient_int(raw)
    if typ == "date":
        return sqltext.day_month_year(raw) if raw == "date" else sqltext.year_date(raw)
    return raw


def _null_profile_sql() -> str:
    parts = []
    for name, (table, cols) in _RAW.items():
        for w, r, _ in cols:
            parts.append(f"SELECT 'bronze_{name}' AS table_name, '{w}' AS column_name, "
                         f"count(*) FILTER (WHERE {r} IS NULL) AS null_count FROM {table}")
    return "\nUNION ALL ".join(parts)


def _typing_report_sql() -> str:
    parts = []
    for name, (table, cols) in _RAW.items():
        for w, r, typ in cols:
            bronze_type = "timestamp_ntz" if typ == "timestamp_ntz" else "string"
            silver = _silver_expr(r, typ)
            parts.append(
                f"SELECT '{name}' AS table_name, '{w}' AS column_name, '{bronze_type}' AS bronze_type, "
                f"'{typ}' AS silver_type, count(*) FILTER (WHERE {r} IS NULL) AS bronze_nulls, "
                f"count(*) FILTER (WHERE {silver} IS NULL) AS silver_nulls, "
                f"count(*) FILTER (WHERE {silver} IS NULL) - count(*) FILTER (WHERE {r} IS NULL) AS lost_values "
                f"FROM {table}")
    return "\nUNION ALL ".join(parts)


BRONZE_NULL_PROFILE_SQL = _null_profile_sql()
RESULTS_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {r} IS NULL) AS {w}" for w, r, _ in _RAW["results"][1]
) + " FROM match_results"
TYPING_REPORT_SQL = _typing_report_sql()
READBACK_CHECK_SQL = "\nUNION ALL ".join(
    f"SELECT '{layer}_{name}' AS table_name, count(*) AS expected_rows, count(*) AS stored_rows, "
    f"CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS surplus_rows FROM {table}"
    for layer in ("bronze", "silver") for name, (table, _) in _RAW.items()
)
CATALOG_AUDIT_SQL = wh.sqltext.WAREHOUSE + """
SELECT 'dim_times' AS table_name, true AS present, count(*) AS row_count FROM dim_team
UNION ALL SELECT 'df_times', true, count(*) FROM (SELECT DISTINCT * FROM silver_teams) t
UNION ALL SELECT 'dim_estado', true, count(*) FROM dim_state
UNION ALL SELECT 'dim_regiao', true, count(*) FROM dim_region
UNION ALL SELECT 'dim_tempo', true, count(*) FROM dim_season
UNION ALL SELECT 'dim_logo', true, count(*) FROM dim_logo
UNION ALL SELECT 'df_fato', true, count(*) FROM (SELECT DISTINCT * FROM fact) f"""
