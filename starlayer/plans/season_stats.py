"""League analytics over the current matches and the published standings.

Every aggregate here is a grouped aggregation, so Spark combines map-side
before shuffling and a club playing a large share of all matches is reduced
in every task before it reaches one. Top-k reports keep only the best rows
per group in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.sequence import running_totals
from starlayer.session import materialize
from starlayer.plans import sqltext

# First and last season of the points pivot.
PIVOT_FIRST_SEASON = 2003
PIVOT_LAST_SEASON = 2024


def team_rows(clean: DataFrame) -> DataFrame:
    """Two rows per match, one for each club: venue, opponent, goals and points."""
    sides = F.array(
        F.struct(
            F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
            F.lit("home").alias("venue"), F.col("home_goals").alias("goals"),
            F.col("away_goals").alias("goals_taken"),
        ),
        F.struct(
            F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
            F.lit("away").alias("venue"), F.col("away_goals").alias("goals"),
            F.col("home_goals").alias("goals_taken"),
        ),
    )
    rows = clean.select("match_date", F.inline(sides))
    points = (F.when(F.col("goals") > F.col("goals_taken"), 3)
              .when(F.col("goals") == F.col("goals_taken"), 1).otherwise(0))
    return rows.withColumns({"season": F.year("match_date"), "points": points})


def standings_from_results(clean: DataFrame) -> DataFrame:
    """Per (season, team): played, won, draw, loss, goals, goals_taken, goals_diff, points."""
    r = team_rows(clean)
    agg = r.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("goals") > F.col("goals_taken")).alias("won"),
        F.count_if(F.col("goals") == F.col("goals_taken")).alias("draw"),
        F.count_if(F.col("goals") < F.col("goals_taken")).alias("loss"),
        F.sum("goals").alias("goals"),
        F.sum("goals_taken").alias("goals_taken"),
    )
    return agg.select(
        F.col("season").cast("int"), "team",
        *[F.col(c).cast("int").alias(c) for c in ("played", "won", "draw", "loss", "goals", "goals_taken")],
        (F.col("goals") - F.col("goals_taken")).cast("int").alias("goals_diff"),
        (3 * F.col("won") + F.col("draw")).cast("int").alias("points"),
    )


def season_ranking(standings: DataFrame) -> DataFrame:
    """Place 1..N within each season by points, goal difference, goals, then name.

    Seasons grow with the number of clubs, so places are numbered with the
    block scan of ``running_totals`` rather than a window over a whole season.
    """
    ranked = running_totals(
        standings.select("season", "team", "points", "goals_diff", "goals"),
        group=["season"],
        order=[F.col("points").desc_nulls_last(), F.col("goals_diff").desc_nulls_last(),
               F.col("goals").desc_nulls_last(), F.col("team").asc_nulls_first()],
        position="place",
    )
    return ranked.select("season", "team", F.col("place").cast("int"), "points", "goals_diff", "goals")


def home_away_split(clean: DataFrame) -> DataFrame:
    """Per (season, team): home and away matches and points."""
    r = team_rows(clean)
    home = F.col("venue") == "home"
    agg = r.groupBy("season", "team").agg(
        F.count_if(home).alias("home_played"),
        F.sum(F.when(home, F.col("points")).otherwise(0)).alias("home_points"),
        F.count_if(~home).alias("away_played"),
        F.sum(F.when(~home, F.col("points")).otherwise(0)).alias("away_points"),
    )
    return agg.select(F.col("season").cast("int"), "team",
                      *[F.col(c).cast("int").alias(c) for c in
                        ("home_played", "home_points", "away_played", "away_points")])


def head_to_head(clean: DataFrame) -> DataFrame:
    """Per unordered pair of clubs (smaller name first): matches, wins, draws, goals."""
    a_is_home = F.col("home_team") < F.col("away_team")
    a_goals = F.when(a_is_home, F.col("home_goals")).otherwise(F.col("away_goals"))
    b_goals = F.when(a_is_home, F.col("away_goals")).otherwise(F.col("home_goals"))
    pairs = clean.select(
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        a_goals.alias("ga"), b_goals.alias("gb"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("a_goals"),
        F.sum("gb").cast("bigint").alias("b_goals"),
    )


def goals_by_month(clean: DataFrame) -> DataFrame:
    """Per (year, month) of match day: matches, goals, results and average goals."""
    goals = F.col("home_goals").cast("bigint") + F.col("away_goals")
    agg = clean.groupBy(F.year("match_date").alias("year"), F.month("match_date").alias("month")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(goals).cast("bigint").alias("goals"),
        F.count_if(F.col("home_goals") > F.col("away_goals")).alias("home_wins"),
        F.count_if(F.col("home_goals") == F.col("away_goals")).alias("draws"),
        F.count_if(F.col("home_goals") < F.col("away_goals")).alias("away_wins"),
    )
    return agg.withColumn("avg_goals", F.col("goals") / F.col("matches"))


def weekday_profile(clean: DataFrame) -> DataFrame:
    """Per ISO weekday (1 = Monday): matches, average goals and share of home wins."""
    agg = clean.groupBy((F.weekday("match_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_goals").cast("bigint") + F.col("away_goals")).alias("goals"),
        F.count_if(F.col("home_goals") > F.col("away_goals")).alias("home_wins"),
    )
    return agg.select(
        F.col("weekday").cast("int"), "matches",
        (F.col("goals") / F.col("matches")).alias("avg_goals"),
        (F.col("home_wins") / F.col("matches")).alias("home_win_share"),
    )


def biggest_wins(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k most lopsided wins of each season, ranked 1..k."""
    wins = clean.filter(F.col("home_goals") != F.col("away_goals")).select(
        F.year("match_date").alias("season"), "match_date", "home_team", "away_team",
        "home_goals", "away_goals",
        F.abs(F.col("home_goals") - F.col("away_goals")).alias("margin"),
    )
    w = Window.partitionBy("season").orderBy(
        F.col("margin").desc(), (F.col("home_goals").cast("bigint") + F.col("away_goals")).desc(),
        F.col("match_date").asc(), F.col("home_team").asc(), F.col("away_team").asc(),
    )
    top = wins.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select(F.col("season").cast("int"), F.col("rank").cast("int"), "match_date",
                      "home_team", "away_team", "home_goals", "away_goals", F.col("margin").cast("int"))


def matches_per_club(clean: DataFrame) -> DataFrame:
    """(team, matches): matches each club played, home or away."""
    return team_rows(clean).groupBy("team").agg(F.count(F.lit(1)).alias("matches"))


def _club_counts(clean: DataFrame) -> tuple[DataFrame, Column]:
    """Matches per club, written once, and the number of matches as a scalar.

    Every match gives exactly two club rows, so the total is half their sum;
    taking it from the small per-club table avoids a second pass over the
    matches.
    """
    per_club = materialize(matches_per_club(clean), "club-matches")
    total = per_club.select((F.sum("matches") / 2).alias("n")).scalar()
    return per_club, total


def busiest_clubs(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k clubs with the most matches, with their share of all matches."""
    per_club, total = _club_counts(clean)
    top = per_club.orderBy(F.col("matches").desc(), F.col("team").asc()).limit(k)
    w = Window.orderBy(F.col("matches").desc(), F.col("team").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "team", "matches",
        (F.col("matches") / total).alias("share"),
    )


def frequent_clubs(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clubs taking part in at least ``min_share`` of all matches, with their share.

    Shares are exact: counting per club is a map-side-combined aggregate, as
    cheap as a frequency sketch here and without its error.
    """
    per_club, total = _club_counts(clean)
    share = F.col("matches") / total
    return per_club.select("team", share.alias("share_est")).filter(F.col("share_est") >= min_share)


def distinct_opponents(clean: DataFrame, rsd: float = 0.03) -> DataFrame:
    """Estimated number of different opponents per club (HyperLogLog++ sketches)."""
    return team_rows(clean).groupBy("team").agg(
        F.approx_count_distinct("opponent", rsd).cast("double").alias("opponents_est")
    )


def goal_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per season: matches and approximate median and 90th percentile of goals per match."""
    goals = F.col("home_goals").cast("bigint") + F.col("away_goals")
    q = F.percentile_approx(goals, [0.5, 0.9], accuracy)
    agg = clean.groupBy(F.year("match_date").alias("season")).agg(
        F.count(F.lit(1)).alias("matches"), q.alias("q")
    )
    return agg.select(F.col("season").cast("int"), "matches",
                      F.col("q")[0].try_cast("int").alias("median_goals"),
                      F.col("q")[1].try_cast("int").alias("p90_goals"))


# ------------------------------------------------------------ published standings


def title_winners(standings: DataFrame) -> DataFrame:
    """Clubs placed first in each season, with their points."""
    first = standings.filter((F.col("colocacao") == 1) & F.col("ano").isNotNull())
    return first.groupBy("ano", "time").agg(F.max("pontos").cast("int").alias("points"))


def participation_gaps(standings: DataFrame) -> DataFrame:
    """Per club: first and last season and the seasons missing in between."""
    s = standings.filter(F.col("ano").isNotNull()).select("time", F.year("ano").alias("season"))
    agg = s.groupBy("time").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count_distinct("season").alias("seasons_played"),
    )
    return agg.select(
        "time", F.col("first_season").cast("int"), F.col("last_season").cast("int"),
        F.col("seasons_played").cast("bigint"),
        (F.col("last_season") - F.col("first_season") + 1 - F.col("seasons_played")).cast("bigint")
        .alias("missing_seasons"),
    )


def points_pivot(standings: DataFrame, first: int = PIVOT_FIRST_SEASON, last: int = PIVOT_LAST_SEASON) -> DataFrame:
    """One row per club, one column of points per season (largest value of the season)."""
    years = list(range(first, last + 1))
    s = standings.filter(F.col("ano").isNotNull()).select("time", F.year("ano").alias("season"), "pontos")
    wide = s.groupBy("time").pivot("season", years).agg(F.max("pontos"))
    return wide.select("time", *[F.col(str(y)).cast("int").alias(f"pts_{y}") for y in years])


def consistency_failures(standings: DataFrame) -> DataFrame:
    """One row per standings row and failed check ('games', 'points', 'goal_diff')."""
    checks = F.array(
        F.when(F.col("partidas") != F.col("vitorias").cast("bigint") + F.col("empates") + F.col("derrotas"), F.lit("games")),
        F.when(F.col("pontos") != 3 * F.col("vitorias").cast("bigint") + F.col("empates"), F.lit("points")),
        F.when(F.col("saldo_de_gols") != F.col("gols").cast("bigint") - F.col("gols_sofridos"), F.lit("goal_diff")),
    )
    failed = standings.select("ano", "time", "colocacao", F.filter(checks, lambda c: c.isNotNull()).alias("f"))
    return failed.select("ano", "time", "colocacao", F.explode("f").alias("check_name"))


def duplicate_keys(raw_standings: DataFrame) -> DataFrame:
    """(season, team) groups with more than one row, and how many distinct rows they hold."""
    per_row = raw_standings.groupBy(*raw_standings.columns).agg(F.count(F.lit(1)).alias("n"))
    groups = per_row.groupBy("season", "team").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return groups.filter(F.col("rows") > 1)


def reconciliation(standings: DataFrame, computed: DataFrame) -> DataFrame:
    """Published against computed standings per (season, team), full outer."""
    given = standings.filter(F.col("ano").isNotNull()).groupBy(
        F.year("ano").alias("season"), F.col("time").alias("team")
    ).agg(
        F.count(F.lit(1)).alias("given_rows"),
        F.max("pontos").alias("given_points"),
        F.max("partidas").alias("given_played"),
    )
    comp = computed.select("season", "team", F.col("points").alias("computed_points"),
                           F.col("played").alias("computed_played"))
    j = given.join(comp, on=["season", "team"], how="full_outer")
    return j.select(
        F.col("season").cast("int"), "team",
        F.coalesce(F.col("given_rows"), F.lit(0)).cast("bigint").alias("given_rows"),
        F.col("given_points").cast("int"), F.col("computed_points").cast("int"),
        (F.col("given_points") - F.col("computed_points")).cast("int").alias("points_diff"),
        F.col("given_played").cast("int"), F.col("computed_played").cast("int"),
    )


# Reference SQL over the raw tables.
STANDINGS_FROM_RESULTS_SQL = sqltext.CLEAN_TEAM_ROWS + """
SELECT CAST(year(match_date) AS INTEGER) AS season, team,
       CAST(count(*) AS INTEGER) AS played,
       CAST(count(*) FILTER (WHERE goals > goals_taken) AS INTEGER) AS won,
       CAST(count(*) FILTER (WHERE goals = goals_taken) AS INTEGER) AS draw,
       CAST(count(*) FILTER (WHERE goals < goals_taken) AS INTEGER) AS loss,
       CAST(sum(goals) AS INTEGER) AS goals, CAST(sum(goals_taken) AS INTEGER) AS goals_taken,
       CAST(sum(goals) - sum(goals_taken) AS INTEGER) AS goals_diff,
       CAST(3 * count(*) FILTER (WHERE goals > goals_taken) + count(*) FILTER (WHERE goals = goals_taken) AS INTEGER) AS points
FROM team_points GROUP BY 1, 2"""
SEASON_RANKING_RECOMPUTED_SQL = f"""WITH computed AS ({STANDINGS_FROM_RESULTS_SQL})
SELECT season, team,
       CAST(row_number() OVER (PARTITION BY season ORDER BY points DESC, goals_diff DESC, goals DESC, team ASC) AS INTEGER) AS place,
       points, goals_diff, goals
FROM computed"""
HOME_AWAY_SPLIT_SQL = sqltext.CLEAN_TEAM_ROWS + """
SELECT CAST(year(match_date) AS INTEGER) AS season, team,
       CAST(count(*) FILTER (WHERE venue = 'home') AS INTEGER) AS home_played,
       CAST(coalesce(sum(points) FILTER (WHERE venue = 'home'), 0) AS INTEGER) AS home_points,
       CAST(count(*) FILTER (WHERE venue = 'away') AS INTEGER) AS away_played,
       CAST(coalesce(sum(points) FILTER (WHERE venue = 'away'), 0) AS INTEGER) AS away_points
FROM team_points GROUP BY 1, 2"""
HEAD_TO_HEAD_SQL = sqltext.CLEAN + """,
p AS (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
             CASE WHEN home_team < away_team THEN home_goals ELSE away_goals END AS ga,
             CASE WHEN home_team < away_team THEN away_goals ELSE home_goals END AS gb FROM clean)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS a_wins,
       count(*) FILTER (WHERE ga < gb) AS b_wins, count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS a_goals, CAST(sum(gb) AS BIGINT) AS b_goals
FROM p GROUP BY 1, 2"""
GOALS_BY_MONTH_SQL = sqltext.CLEAN + """
SELECT CAST(year(match_date) AS INTEGER) AS year, CAST(month(match_date) AS INTEGER) AS month,
       count(*) AS matches, CAST(sum(home_goals + away_goals) AS BIGINT) AS goals,
       count(*) FILTER (WHERE home_goals > away_goals) AS home_wins,
       count(*) FILTER (WHERE home_goals = away_goals) AS draws,
       count(*) FILTER (WHERE home_goals < away_goals) AS away_wins,
       sum(home_goals + away_goals) / count(*) AS avg_goals
FROM clean GROUP BY 1, 2"""
WEEKDAY_PROFILE_SQL = sqltext.CLEAN + """
SELECT CAST(isodow(match_date) AS INTEGER) AS weekday, count(*) AS matches,
       sum(home_goals + away_goals) / count(*) AS avg_goals,
       count(*) FILTER (WHERE home_goals > away_goals) / count(*) AS home_win_share
FROM clean GROUP BY 1"""
BIGGEST_WINS_TOP10_SQL = sqltext.CLEAN + """,
w AS (SELECT CAST(year(match_date) AS INTEGER) AS season, match_date, home_team, away_team, home_goals,
             away_goals, CAST(abs(home_goals - away_goals) AS INTEGER) AS margin
      FROM clean WHERE home_goals <> away_goals),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY margin DESC,
             home_goals + away_goals DESC, match_date, home_team, away_team) AS INTEGER) AS rank FROM w)
SELECT season, rank, match_date, home_team, away_team, home_goals, away_goals, margin FROM r WHERE rank <= 10"""
_PER_CLUB = sqltext.CLEAN_TEAM_ROWS + """,
per_club AS (SELECT team, count(*) AS matches FROM team_points GROUP BY team),
total AS (SELECT count(*) AS n FROM clean)"""
BUSIEST_CLUBS_TOP20_SQL = _PER_CLUB + """
SELECT CAST(row_number() OVER (ORDER BY matches DESC, team ASC) AS INTEGER) AS rank, team, matches,
       matches / (SELECT n FROM total) AS share
FROM per_club ORDER BY matches DESC, team ASC LIMIT 20"""
APPROX_FREQUENT_CLUBS_SQL = _PER_CLUB + """
SELECT team, matches / (SELECT n FROM total) AS share_est FROM per_club
WHERE matches / (SELECT n FROM total) >= 0.01"""
TITLE_WINNERS_SQL = "WITH " + sqltext.SILVER_STANDINGS + """
SELECT ano, time, max(pontos) AS points FROM silver_standings
WHERE colocacao = 1 AND ano IS NOT NULL GROUP BY 1, 2"""
SEASON_PARTICIPATION_GAPS_SQL = "WITH " + sqltext.SILVER_STANDINGS + """
SELECT time, CAST(min(year(ano)) AS INTEGER) AS first_season, CAST(max(year(ano)) AS INTEGER) AS last_season,
       count(DISTINCT year(ano)) AS seasons_played,
       max(year(ano)) - min(year(ano)) + 1 - count(DISTINCT year(ano)) AS missing_seasons
FROM silver_standings WHERE ano IS NOT NULL GROUP BY time"""
POINTS_PIVOT_BY_SEASON_SQL = "WITH " + sqltext.SILVER_STANDINGS + "\nSELECT time, " + ", ".join(
    f"max(pontos) FILTER (WHERE year(ano) = {y}) AS pts_{y}" for y in range(PIVOT_FIRST_SEASON, PIVOT_LAST_SEASON + 1)
) + "\nFROM silver_standings WHERE ano IS NOT NULL GROUP BY time"
STANDINGS_CONSISTENCY_CHECK_SQL = "WITH " + sqltext.SILVER_STANDINGS + """
SELECT ano, time, colocacao, 'games' AS check_name FROM silver_standings
  WHERE partidas <> vitorias + empates + derrotas
UNION ALL SELECT ano, time, colocacao, 'points' FROM silver_standings WHERE pontos <> 3 * vitorias + empates
UNION ALL SELECT ano, time, colocacao, 'goal_diff' FROM silver_standings WHERE saldo_de_gols <> gols - gols_sofridos"""
STANDINGS_DUPLICATE_KEYS_SQL = """
WITH per_row AS (SELECT season, team, count(*) AS n FROM standings
                 GROUP BY season, place, team, points, played, won, draw, loss, goals, goals_taken, goals_diff)
SELECT season, team, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM per_row GROUP BY season, team HAVING sum(n) > 1"""
STANDINGS_RECONCILIATION_SQL = "WITH " + sqltext.SILVER_STANDINGS + f""",
computed AS ({STANDINGS_FROM_RESULTS_SQL}),
given AS (SELECT CAST(year(ano) AS INTEGER) AS season, time AS team, count(*) AS given_rows,
                 max(pontos) AS given_points, max(partidas) AS given_played
          FROM silver_standings WHERE ano IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(g.season, c.season) AS season, coalesce(g.team, c.team) AS team,
       coalesce(g.given_rows, 0) AS given_rows, g.given_points, c.points AS computed_points,
       g.given_points - c.points AS points_diff, g.given_played, c.played AS computed_played
FROM given g FULL OUTER JOIN computed c ON g.season = c.season AND g.team = c.team"""
