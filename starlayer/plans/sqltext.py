"""SQL text shared by the reference queries that state what each job returns.

The queries are plain SQL over the raw tables registered as views under their
own names (teams, standings, match_results, team_logos); the tests run them in
DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations


def lenient_int(expr: str) -> str:
    """Integer part of trimmed numeric text, NULL otherwise (32-bit range)."""
    t = f"trim({expr}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]*)?') "
        f"THEN TRY_CAST(regexp_replace({t}, '[.][0-9]*$', '') AS INTEGER) END)"
    )


def lenient_score(expr: str) -> str:
    """As ``lenient_int``, but digits may be missing before the point, which counts as 0."""
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[.][0-9]*') THEN 0 ELSE {lenient_int(expr)} END)"


def day_month_year(expr: str) -> str:
    """A real day written exactly dd-MM-yyyy, NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(TRY_STRPTIME({expr}, '%d-%m-%Y') AS DATE) END)"
    )


def year_date(expr: str) -> str:
    """1 January of a four-digit year, NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}') "
        f"THEN make_date(CAST({expr} AS INTEGER), 1, 1) END)"
    )


BRONZE_TEAMS = """bronze_teams AS (
  SELECT team AS time, acronym AS sigla, full_name AS nome_completo, founded AS ano_de_fundacao,
         stadium AS estadio, city AS cidade, state AS estado, region AS regiao
  FROM teams)"""

BRONZE_STANDINGS = """bronze_standings AS (
  SELECT season AS ano, place AS colocacao, team AS time, points AS pontos, played AS partidas,
         won AS vitorias, draw AS empates, loss AS derrotas, goals AS gols,
         goals_taken AS gols_sofridos, goals_diff AS saldo_de_gols
  FROM standings)"""

BRONZE_RESULTS = """bronze_results AS (
  SELECT date AS data, home_team AS time_casa, away_team AS time_visitante,
         home_score AS gols_casa, away_score AS gols_visitante, source_file, received_at
  FROM match_results)"""

SILVER_TEAMS = f"""silver_teams AS (
  SELECT team AS time, acronym AS sigla, full_name AS nome_completo,
         {year_date('founded')} AS ano_de_fundacao,
         stadium AS estadio, city AS cidade, state AS estado, region AS regiao
  FROM teams)"""

SILVER_STANDINGS = f"""silver_standings AS (
  SELECT {year_date('season')} AS ano, {lenient_int('place')} AS colocacao, team AS time,
         {lenient_int('points')} AS pontos, {lenient_int('played')} AS partidas,
         {lenient_int('won')} AS vitorias, {lenient_int('draw')} AS empates,
         {lenient_int('loss')} AS derrotas, {lenient_int('goals')} AS gols,
         {lenient_int('goals_taken')} AS gols_sofridos, {lenient_int('goals_diff')} AS saldo_de_gols
  FROM standings)"""

SILVER_RESULTS = f"""silver_results AS (
  SELECT {day_month_year('date')} AS data, home_team AS time_casa, away_team AS time_visitante,
         {lenient_score('home_score')} AS gols_casa, {lenient_score('away_score')} AS gols_visitante,
         source_file, received_at
  FROM match_results)"""

SILVER_LOGOS = """silver_logos AS (SELECT time, link FROM team_logos)"""


def dense_key_sql(name: str, value: str, key: str, source: str) -> str:
    """Distinct values numbered 1..N in binary order, NULL first."""
    return f"""{name} AS (
  SELECT {value}, CAST(row_number() OVER (ORDER BY {value} ASC NULLS FIRST) AS INTEGER) AS {key}
  FROM (SELECT DISTINCT {value} FROM {source}) v)"""


def attribute_dim_sql(name: str, value: str, key: str, source: str) -> str:
    """Distinct (club, value) pairs with the key of their value; NULL values drop out."""
    return f"""{name}_keys AS (
  SELECT {value}, CAST(row_number() OVER (ORDER BY {value} ASC NULLS FIRST) AS INTEGER) AS {key}
  FROM (SELECT DISTINCT {value} FROM {source}) v),
{name} AS (
  SELECT p.{value}, p.time, k.{key}
  FROM (SELECT DISTINCT time, {value} FROM {source}) p JOIN {name}_keys k ON p.{value} = k.{value})"""


DIMENSIONS = ",\n".join(
    [
        dense_key_sql("dim_team", "time", "sk_times", "silver_teams"),
        attribute_dim_sql("dim_region", "regiao", "sk_regiao", "silver_teams"),
        attribute_dim_sql("dim_state", "estado", "sk_estado", "silver_teams"),
        attribute_dim_sql("dim_logo", "link", "sk_logos", "silver_logos"),
        dense_key_sql("dim_season", "ano", "sk_ano", "silver_standings"),
    ]
)

FACT = """fact AS (
  SELECT r.sk_regiao, t.sk_ano, e.sk_estado, d.sk_times, l.sk_logos, s.time, s.ano, s.colocacao,
         s.pontos, s.vitorias, s.derrotas, s.empates, s.gols, s.gols_sofridos, s.saldo_de_gols,
         s.partidas
  FROM silver_standings s
  JOIN dim_team d ON s.time = d.time
  JOIN dim_region r ON s.time = r.time
  JOIN dim_state e ON s.time = e.time
  JOIN dim_logo l ON s.time = l.time
  JOIN dim_season t ON s.ano = t.ano)"""

WAREHOUSE = "WITH " + ",\n".join([SILVER_TEAMS, SILVER_STANDINGS, SILVER_LOGOS, DIMENSIONS, FACT])

CLEAN_MATCHES = f"""typed_matches AS (
  SELECT {day_month_year('date')} AS match_date, home_team, away_team,
         {lenient_int('home_score')} AS home_goals, {lenient_int('away_score')} AS away_goals,
         source_file, received_at
  FROM match_results),
valid_matches AS (
  SELECT * FROM typed_matches
  WHERE match_date IS NOT NULL AND home_goals >= 0 AND away_goals >= 0 AND home_team <> away_team),
clean AS (
  SELECT match_date, home_team, away_team, home_goals, away_goals, source_file, received_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY match_date, home_team, away_team
          ORDER BY received_at DESC, home_goals DESC, away_goals DESC, source_file ASC) AS rn
        FROM valid_matches) r
  WHERE rn = 1)"""

TEAM_ROWS = """team_rows AS (
  SELECT match_date, home_team AS team, away_team AS opponent, 'home' AS venue,
         home_goals AS goals, away_goals AS goals_taken FROM clean
  UNION ALL
  SELECT match_date, away_team, home_team, 'away', away_goals, home_goals FROM clean),
team_points AS (
  SELECT *, CASE WHEN goals > goals_taken THEN 3 WHEN goals = goals_taken THEN 1 ELSE 0 END AS points
  FROM team_rows)"""

CLEAN = "WITH " + CLEAN_MATCHES
CLEAN_TEAM_ROWS = "WITH " + CLEAN_MATCHES + ",\n" + TEAM_ROWS
