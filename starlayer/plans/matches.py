"""Match results: validation, quarantine and the current table of matches.

A delivered row is valid when its date is a real dd-MM-yyyy day, both scores
are non-negative lenient integers and the two clubs differ. A match is
(match_date, home_team, away_team); among its valid deliveries the latest
received wins, ties going to the larger home goals, then the larger away
goals, then the smaller file name. Invalid rows never replace valid ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.functions.parse import lenient_int, legacy_day_minute_year, parse_day_month_year
from starlayer.operators.keys import dense_key
from starlayer.operators.repeats import split_repeated
from starlayer.plans import sqltext
from starlayer.session import PARQUET_OPTIONS, materialize
from starlayer.sources.tables import stored_schema

RAW_COLUMNS = ["date", "home_team", "away_team", "home_score", "away_score", "source_file", "received_at"]
MATCH_KEY = ["match_date", "home_team", "away_team"]
CLEAN_COLUMNS = [*MATCH_KEY, "home_goals", "away_goals", "source_file", "received_at"]

def delivery_order() -> list[Column]:
    """Ranking of the deliveries of one match: the first row wins."""
    return [
        F.col("received_at").desc_nulls_last(),
        F.col("home_goals").desc_nulls_last(),
        F.col("away_goals").desc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
    ]


def typed(raw: DataFrame) -> DataFrame:
    """Raw rows with match_date, home_goals and away_goals typed (NULL where invalid)."""
    return raw.select(
        "*",
        parse_day_month_year("date").alias("match_date"),
        lenient_int("home_score").alias("home_goals"),
        lenient_int("away_score").alias("away_goals"),
    )


def failed_check(match_date: Column, home_goals: Column, away_goals: Column,
                 home_team: Column, away_team: Column) -> Column:
    """The first failing check ('date', 'home_score', 'away_score', 'same_team') or NULL."""
    return (
        F.when(match_date.isNull(), F.lit("date"))
        .when(F.coalesce(home_goals >= 0, F.lit(False)) == F.lit(False), F.lit("home_score"))
        .when(F.coalesce(away_goals >= 0, F.lit(False)) == F.lit(False), F.lit("away_score"))
        .when(home_team.eqNullSafe(away_team), F.lit("same_team"))
    )


def with_reason(raw: DataFrame) -> DataFrame:
    """Typed rows plus ``reason``, the first failed check (NULL for valid rows)."""
    t = typed(raw)
    return t.withColumn(
        "reason",
        failed_check(F.col("match_date"), F.col("home_goals"), F.col("away_goals"),
                     F.col("home_team"), F.col("away_team")),
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows failing validation, raw columns unchanged, with the first failed check."""
    return with_reason(raw).filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def latest_per_match(valid: DataFrame) -> DataFrame:
    """One row per match: the highest-ranked delivery.

    Shuffles once on the match key; a match has only a few deliveries, so no
    key is hot even when one club plays a large share of all matches.
    """
    w = Window.partitionBy(*MATCH_KEY).orderBy(*delivery_order())
    return valid.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").select(*CLEAN_COLUMNS)


def latest_of_stored(valid: DataFrame) -> DataFrame:
    """``latest_per_match`` of a stored table, shuffling and ranking only rows that may share their match with others."""
    once, others = split_repeated(valid, MATCH_KEY)
    return once.select(*CLEAN_COLUMNS).unionAll(latest_per_match(others))


def clean_matches(raw: DataFrame) -> DataFrame:
    """The valid current match results: one latest valid delivery per match.

    Most matches are delivered once, so only rows that may share their match
    with others are shuffled and ranked. A valid day is written in one way
    only, so deliveries of a match have the same raw text in all three keys.
    """
    once, others = split_repeated(raw, ["date", "home_team", "away_team"])
    return _valid(once).unionAll(latest_per_match(_valid(others)))


def _valid(raw: DataFrame) -> DataFrame:
    """The typed columns of valid rows.

    The typed columns pass through a generator, as a plain filter on them would
    be moved below the typing and evaluate it a second time.
    """
    rows = typed(raw).select(F.inline(F.array(F.struct(*CLEAN_COLUMNS))))
    return rows.filter(failed_check(*(F.col(c) for c in ("match_date", "home_goals", "away_goals", "home_team", "away_team"))).isNull())


def merge_matches(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Upsert newly received raw rows into a table of current matches.

    Each match keeps its highest-ranked delivery, stored or new, so merging the
    same rows again changes nothing.
    """
    return latest_per_match(current.unionByName(clean_matches(arrivals)))


def stored_matches(spark: SparkSession, path: str) -> DataFrame:
    """The current matches of a table kept by ``merge_into_table``."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def merge_into_table(path: str, arrivals: DataFrame) -> None:
    """Upsert newly received raw rows into the matches stored at ``path`` by season.

    Only the seasons that the rows belong to are read and replaced; the first
    call creates the table. The arrivals are typed and ranked once, and only
    matches that may be both stored and new are shuffled and ranked again.
    """
    spark = arrivals.sparkSession
    season = F.year("match_date").alias("season")
    new = clean_matches(arrivals).select("*", season)
    if stored_schema(spark, path) is not None:
        new = materialize(new, "arrivals")
        touched = [r["season"] for r in new.select("season").distinct().collect()]
        old = spark.read.parquet(path).filter(F.col("season").isin(touched)).select(*CLEAN_COLUMNS)
        merged = latest_of_stored(old.unionByName(new.select(*CLEAN_COLUMNS)))
        new = materialize(merged.select("*", season), "merged")  # read in full before its seasons are replaced
    new.write.mode("overwrite").options(**PARQUET_OPTIONS).option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(path)


def exact_dedup(raw: DataFrame) -> DataFrame:
    """Distinct raw rows, all columns compared, NULL equal to NULL; only rows that may repeat are shuffled."""
    once, others = split_repeated(raw, raw.columns)
    return once.unionAll(others.distinct())


def fixture_pairs(raw: DataFrame) -> DataFrame:
    """(home_team, away_team, rows) for every ordered pairing delivered."""
    return raw.groupBy("home_team", "away_team").agg(F.count(F.lit(1)).alias("rows"))


def fixture_keys(raw: DataFrame) -> DataFrame:
    """Dense bigint keys for all distinct (home_team, away_team) pairings, in binary order."""
    pairs = raw.select("home_team", "away_team").distinct()
    return dense_key(pairs, ["home_team", "away_team"], "sk_fixture", key_type="bigint")


def match_date_dimension(silver_results: DataFrame) -> DataFrame:
    """(data, sk_data): one row per distinct parsed match day, keyed in date order, NULL first."""
    return dense_key(silver_results.select("data").distinct(), ["data"], "sk_data")


def legacy_dates(bronze_results: DataFrame) -> DataFrame:
    """Raw date text beside its original day-minute-year and corrected readings."""
    return bronze_results.select(
        F.col("data").alias("data_text"),
        legacy_day_minute_year("data").alias("data_legacy"),
        parse_day_month_year("data").alias("data"),
    )


def file_audit(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, valid rows, match-day span and arrival span."""
    t = with_reason(raw)
    return t.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
        F.min("match_date").alias("first_match_date"),
        F.max("match_date").alias("last_match_date"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def late_arrivals(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per season of the match day: rows, rows arriving more than N days late, longest delay."""
    t = typed(raw).filter(F.col("match_date").isNotNull())
    delay = F.datediff(F.to_date("received_at"), F.col("match_date"))
    return t.groupBy(F.year("match_date").alias("season")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


# Reference SQL over the raw tables.
MATCH_RESULTS_CLEAN_SQL = sqltext.CLEAN + "\nSELECT * FROM clean"
RESULTS_QUARANTINE_SQL = f"""WITH typed AS (
  SELECT *, {sqltext.day_month_year('date')} AS d, {sqltext.lenient_int('home_score')} AS hg,
         {sqltext.lenient_int('away_score')} AS ag FROM match_results),
reasoned AS (
  SELECT date, home_team, away_team, home_score, away_score, source_file, received_at,
         CASE WHEN d IS NULL THEN 'date'
              WHEN NOT coalesce(hg >= 0, false) THEN 'home_score'
              WHEN NOT coalesce(ag >= 0, false) THEN 'away_score'
              WHEN home_team IS NOT DISTINCT FROM away_team THEN 'same_team' END AS reason
  FROM typed)
SELECT * FROM reasoned WHERE reason IS NOT NULL"""
MATCH_RESULTS_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM match_results"
FIXTURE_PAIRS_SQL = "SELECT home_team, away_team, count(*) AS rows FROM match_results GROUP BY 1, 2"
DIM_FIXTURE_KEYS_SQL = """SELECT home_team, away_team,
       row_number() OVER (ORDER BY home_team ASC NULLS FIRST, away_team ASC NULLS FIRST) AS sk_fixture
FROM (SELECT DISTINCT home_team, away_team FROM match_results) p"""
DIM_MATCH_DATE_SQL = f"""SELECT data, CAST(row_number() OVER (ORDER BY data ASC NULLS FIRST) AS INTEGER) AS sk_data
FROM (SELECT DISTINCT {sqltext.day_month_year('date')} AS data FROM match_results) d"""
SILVER_RESULTS_LEGACY_DATES_SQL = f"""SELECT date AS data_text,
  CASE WHEN regexp_full_match(date, '[0-9]{{2}}-[0-5][0-9]-[0-9]{{4}}')
       THEN CAST(TRY_STRPTIME(substr(date, 7, 4) || '-01-' || substr(date, 1, 2), '%Y-%m-%d') AS DATE) END
    AS data_legacy,
  {sqltext.day_month_year('date')} AS data
FROM match_results"""
RESULTS_FILE_AUDIT_SQL = f"""WITH t AS (
  SELECT *, {sqltext.day_month_year('date')} AS d, {sqltext.lenient_int('home_score')} AS hg,
         {sqltext.lenient_int('away_score')} AS ag FROM match_results)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE d IS NOT NULL AND hg >= 0 AND ag >= 0 AND home_team <> away_team) AS valid_rows,
       min(d) AS first_match_date, max(d) AS last_match_date,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM t GROUP BY source_file"""
LATE_ARRIVALS_REPORT_SQL = f"""WITH t AS (
  SELECT {sqltext.day_month_year('date')} AS d, received_at FROM match_results)
SELECT CAST(year(d) AS INTEGER) AS season, count(*) AS rows,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - d > 7) AS late_rows,
       CAST(max(CAST(received_at AS DATE) - d) AS INTEGER) AS max_delay_days
FROM t WHERE d IS NOT NULL GROUP BY 1"""
RESULTS_INCREMENTAL_MERGE_SQL = MATCH_RESULTS_CLEAN_SQL
