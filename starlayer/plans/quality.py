"""Data-quality reports on the league inputs and the star schema.

They explain what the warehouse does with dirty data: names that match no
club, clubs with conflicting attributes (the cause of fact row
multiplication), standings rows that produce no fact row, malformed links.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starlayer.plans import sqltext
from starlayer.session import ship_by_value

# Longest accepted logo link, in characters.
MAX_LINK_LENGTH = 2048


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (composed accents)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


ship_by_value(__name__)


def loose_name(name) -> F.Column:
    """A club name trimmed of spaces, in NFC form and lower case."""
    return F.lower(nfc(F.trim(name)))


def unknown_team_refs(teams: DataFrame, standings: DataFrame, results: DataFrame,
                      logos: DataFrame) -> DataFrame:
    """Club names in standings, results or logos that match no club exactly.

    Names are counted per source first, so the Python normalisation runs once
    per distinct unknown name, never per row.
    """
    refs = (
        standings.select(F.lit("standings").alias("source"), F.col("team").alias("name"))
        .unionByName(results.select(F.lit("home").alias("source"), F.col("home_team").alias("name")))
        .unionByName(results.select(F.lit("away").alias("source"), F.col("away_team").alias("name")))
        .unionByName(logos.select(F.lit("logos").alias("source"), F.col("time").alias("name")))
    )
    counted = refs.groupBy("source", "name").agg(F.count(F.lit(1)).alias("rows"))
    clubs = teams.select(F.col("team").alias("name")).distinct()
    unknown = counted.join(clubs, on="name", how="left_anti")
    loose_clubs = clubs.groupBy(loose_name(F.col("name")).alias("key")).agg(
        F.min("name").alias("normalized_match")
    )
    keyed = unknown.withColumn("key", loose_name(F.col("name")))
    return keyed.join(loose_clubs, on="key", how="left").select("source", "name", "rows", "normalized_match")


def attribute_conflicts(teams: DataFrame, logos: DataFrame) -> DataFrame:
    """Clubs with more than one distinct state, region or logo link."""
    t = teams.groupBy(F.col("team").alias("time")).agg(
        F.count_distinct("state").alias("n_states"), F.count_distinct("region").alias("n_regions")
    )
    lg = logos.groupBy("time").agg(F.count_distinct("link").alias("n_links"))
    j = t.join(lg, "time", "full_outer")
    out = j.select(
        "time",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_states", "n_regions", "n_links")]
    )
    return out.filter((F.col("n_states") > 1) | (F.col("n_regions") > 1) | (F.col("n_links") > 1))


def link_issue(link) -> F.Column:
    """First problem of a logo link: 'missing', 'scheme', 'whitespace', 'too_long', or NULL."""
    return (
        F.when(link.isNull(), F.lit("missing"))
        .when(~link.rlike(r"^https?://[^/]"), F.lit("scheme"))
        .when(link.rlike(r"[ \t\r\n]"), F.lit("whitespace"))
        .when(F.length(link) > MAX_LINK_LENGTH, F.lit("too_long"))
    )


def logo_link_check(logos: DataFrame) -> DataFrame:
    """Each distinct (club, link) with whether the link is usable and why not."""
    pairs = logos.select("time", "link").distinct()
    issue = link_issue(F.col("link"))
    return pairs.select("time", "link", issue.isNull().alias("ok"), issue.alias("issue"))


def fact_dropped_standings(standings: DataFrame, team: DataFrame, region: DataFrame,
                           state: DataFrame, logo: DataFrame) -> DataFrame:
    """Typed standings rows that yield no fact row, with the first reason.

    The clubs known to each dimension are gathered into one table of flags,
    so the standings are joined once rather than once per dimension.
    """
    cover = (
        team.select("time", F.lit(1).alias("t"), F.lit(0).alias("r"), F.lit(0).alias("s"), F.lit(0).alias("l"))
        .unionByName(region.select("time", F.lit(0).alias("t"), F.lit(1).alias("r"), F.lit(0).alias("s"), F.lit(0).alias("l")))
        .unionByName(state.select("time", F.lit(0).alias("t"), F.lit(0).alias("r"), F.lit(1).alias("s"), F.lit(0).alias("l")))
        .unionByName(logo.select("time", F.lit(0).alias("t"), F.lit(0).alias("r"), F.lit(0).alias("s"), F.lit(1).alias("l")))
        .groupBy("time").agg(*[F.max(c).alias(f"has_{c}") for c in "trsl"])
    )
    j = standings.join(cover, on="time", how="left")
    reason = (
        F.when(F.col("ano").isNull(), F.lit("null_season"))
        .when(F.coalesce(F.col("has_t"), F.lit(0)) == 0, F.lit("unknown_team"))
        .when(F.coalesce(F.col("has_r"), F.lit(0)) == 0, F.lit("no_region"))
        .when(F.coalesce(F.col("has_s"), F.lit(0)) == 0, F.lit("no_state"))
        .when(F.coalesce(F.col("has_l"), F.lit(0)) == 0, F.lit("no_logo"))
    )
    return j.select(*standings.columns, reason.alias("reason")).filter(F.col("reason").isNotNull())


def shared_stadiums(teams: DataFrame) -> DataFrame:
    """Stadiums named by at least two distinct clubs, with the sorted club list."""
    s = teams.filter(F.col("stadium").isNotNull()).select("stadium", "team").distinct()
    agg = s.groupBy("stadium").agg(
        F.count(F.lit(1)).alias("clubs"), F.array_sort(F.collect_list("team")).alias("club_list")
    )
    return agg.filter(F.col("clubs") >= 2)


def region_state_rollup(teams: DataFrame) -> DataFrame:
    """Distinct clubs per (region, state), per region, and in total."""
    agg = teams.rollup("regiao", "estado").agg(
        F.count_distinct("time").alias("clubs"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, "state").when(F.col("g") == 1, "region").otherwise("total")
    return agg.select(level.alias("level"), "regiao", "estado", F.col("clubs").cast("bigint"))


def region_season_summary(fact: DataFrame, region: DataFrame) -> DataFrame:
    """Per (region, season): distinct clubs, fact rows and total points.

    The region dimension is joined on both its key and the club, so a key
    shared by many clubs does not multiply fact rows.
    """
    j = fact.join(region, on=["sk_regiao", "time"], how="inner")
    return j.groupBy("regiao", "ano").agg(
        F.count_distinct("time").alias("clubs"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum("pontos"), F.lit(0)).cast("bigint").alias("total_points"),
    )


def club_age_at_season(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Each club's age in years at every season it appears in the fact."""
    seasons = fact.select("time", "ano").distinct()
    founded = teams.groupBy("time").agg(F.min("ano_de_fundacao").alias("founded"))
    j = seasons.join(founded, "time", "left")
    return j.select("time", "ano", "founded",
                    (F.year("ano") - F.year("founded")).cast("int").alias("age_years"))


# Reference SQL over the raw tables.
TEAM_ATTRIBUTE_CONFLICTS_SQL = """
WITH t AS (SELECT team AS time, count(DISTINCT state) AS n_states, count(DISTINCT region) AS n_regions
           FROM teams GROUP BY team),
l AS (SELECT time, count(DISTINCT link) AS n_links FROM team_logos GROUP BY time)
SELECT coalesce(t.time, l.time) AS time, coalesce(n_states, 0) AS n_states,
       coalesce(n_regions, 0) AS n_regions, coalesce(n_links, 0) AS n_links
FROM t FULL OUTER JOIN l ON t.time = l.time
WHERE coalesce(n_states, 0) > 1 OR coalesce(n_regions, 0) > 1 OR coalesce(n_links, 0) > 1"""
UNKNOWN_TEAM_REFS_SQL = """
WITH refs AS (SELECT 'standings' AS source, team AS name FROM standings
              UNION ALL SELECT 'home', home_team FROM match_results
              UNION ALL SELECT 'away', away_team FROM match_results
              UNION ALL SELECT 'logos', time FROM team_logos),
counted AS (SELECT source, name, count(*) AS rows FROM refs GROUP BY 1, 2),
clubs AS (SELECT DISTINCT team FROM teams),
loose AS (SELECT lower(nfc_normalize(trim(team, ' '))) AS k, min(team) AS normalized_match FROM clubs GROUP BY 1)
SELECT c.source, c.name, c.rows, l.normalized_match
FROM counted c LEFT JOIN loose l ON lower(nfc_normalize(trim(c.name, ' '))) = l.k
WHERE c.name NOT IN (SELECT team FROM clubs)"""
LOGO_LINK_CHECK_SQL = """
WITH p AS (SELECT DISTINCT time, link FROM team_logos),
i AS (SELECT time, link,
             CASE WHEN link IS NULL THEN 'missing'
                  WHEN NOT regexp_matches(link, '^https?://[^/]') THEN 'scheme'
                  WHEN regexp_matches(link, '[ \t\r\n]') THEN 'whitespace'
                  WHEN length(link) > 2048 THEN 'too_long' END AS issue FROM p)
SELECT time, link, issue IS NULL AS ok, issue FROM i"""
FACT_DROPPED_STANDINGS_SQL = sqltext.WAREHOUSE + """
SELECT s.*, CASE WHEN s.ano IS NULL THEN 'null_season'
                 WHEN s.time NOT IN (SELECT time FROM dim_team WHERE time IS NOT NULL) THEN 'unknown_team'
                 WHEN s.time NOT IN (SELECT time FROM dim_region) THEN 'no_region'
                 WHEN s.time NOT IN (SELECT time FROM dim_state) THEN 'no_state'
                 WHEN s.time NOT IN (SELECT time FROM dim_logo) THEN 'no_logo' END AS reason
FROM silver_standings s
WHERE s.ano IS NULL OR s.time NOT IN (SELECT time FROM dim_team WHERE time IS NOT NULL)
   OR s.time NOT IN (SELECT time FROM dim_region) OR s.time NOT IN (SELECT time FROM dim_state)
   OR s.time NOT IN (SELECT time FROM dim_logo)"""
SHARED_STADIUMS_SQL = """
SELECT stadium, count(DISTINCT team) AS clubs, list_sort(list(DISTINCT team)) AS club_list
FROM teams WHERE stadium IS NOT NULL GROUP BY stadium HAVING count(DISTINCT team) >= 2"""
REGION_STATE_ROLLUP_SQL = "WITH " + sqltext.SILVER_TEAMS + """
SELECT 'state' AS level, regiao, estado, count(DISTINCT time) AS clubs FROM silver_teams GROUP BY regiao, estado
UNION ALL SELECT 'region', regiao, NULL, count(DISTINCT time) FROM silver_teams GROUP BY regiao
UNION ALL SELECT 'total', NULL, NULL, count(DISTINCT time) FROM silver_teams"""
REGION_SEASON_SUMMARY_SQL = sqltext.WAREHOUSE + """,
pf AS (SELECT DISTINCT * FROM fact), pr AS (SELECT DISTINCT * FROM dim_region)
SELECT pr.regiao, pf.ano, count(DISTINCT pf.time) AS clubs, count(*) AS fact_rows,
       CAST(coalesce(sum(pf.pontos), 0) AS BIGINT) AS total_points
FROM pf JOIN pr ON pf.sk_regiao = pr.sk_regiao AND pf.time = pr.time GROUP BY 1, 2"""
CLUB_AGE_AT_SEASON_SQL = sqltext.WAREHOUSE + """,
seasons AS (SELECT DISTINCT time, ano FROM fact),
founded AS (SELECT time, min(ano_de_fundacao) AS founded FROM silver_teams GROUP BY time)
SELECT s.time, s.ano, f.founded, CAST(year(s.ano) - year(f.founded) AS INTEGER) AS age_years
FROM seasons s LEFT JOIN founded f ON s.time = f.time"""


# Raw standings columns checked by the quarantine, in order after the season.
STANDINGS_CHECKED = ["place", "points", "played", "won", "draw", "loss", "goals", "goals_taken", "goals_diff"]


def standings_quarantine(raw: DataFrame) -> DataFrame:
    """Raw standings rows that cannot be typed, with the first failing column."""
    from starlayer.functions.parse import YEAR_PATTERN, lenient_int

    reason = F.when(~F.coalesce(F.col("season").rlike(YEAR_PATTERN), F.lit(False)), F.lit("season"))
    for c in STANDINGS_CHECKED:
        reason = reason.when(lenient_int(c).isNull(), F.lit(c))
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


STANDINGS_QUARANTINE_SQL = "SELECT * FROM (SELECT *, CASE WHEN NOT coalesce(regexp_full_match(season, '[0-9]{4}'), false) THEN 'season'" + "".join(
    f" WHEN {sqltext.lenient_int(c)} IS NULL THEN '{c}'" for c in STANDINGS_CHECKED
) + " END AS reason FROM standings) q WHERE reason IS NOT NULL"
