"""DuckDB SQL queries for the league reports."""

_MATCH_DATE = r"""CASE WHEN regexp_full_match(match_date, '\d\d/\d\d/\d{4}')
    AND match_date NOT LIKE '%/0000' THEN try_strptime(match_date, '%d/%m/%Y')::DATE END"""
_POINTS = "CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 WHEN gf < ga THEN 0 END"
_IS_PLAYED = (
    "team IS NOT NULL AND opponent IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL"
)


def results(matches: str) -> str:
    """Build a subquery that unpivots each match to one row per team."""
    return f"""(
        SELECT league_id, season, match_date, 'home' AS venue, home_team AS team,
               away_team AS opponent, full_time_home_goals AS gf, full_time_away_goals AS ga
        FROM {matches}
        UNION ALL
        SELECT league_id, season, match_date, 'away', away_team, home_team,
               full_time_away_goals, full_time_home_goals
        FROM {matches}
    )"""


def totals(team_results: str) -> str:
    """Build a query that aggregates each team's results over played matches."""
    return f"""
        SELECT league_id, season, team, count(*) AS played, count(*) FILTER (gf > ga) AS won,
               count(*) FILTER (gf = ga) AS drawn, count(*) FILTER (gf < ga) AS lost,
               sum(gf)::BIGINT AS gf, sum(ga)::BIGINT AS ga, (sum(gf) - sum(ga))::BIGINT AS gd,
               3 * won + drawn AS points
        FROM {team_results} WHERE {_IS_PLAYED} GROUP BY league_id, season, team
    """


def standings(matches: str) -> str:
    """Build a query that ranks teams within each league and season."""
    return f"""
        SELECT league_id, season,
               (row_number() OVER (PARTITION BY league_id, season
                                   ORDER BY points DESC, gd DESC, team))::INTEGER AS position,
               * EXCLUDE (league_id, season)
        FROM ({totals(results(matches))})
    """


_RESULTS = results("match_results")

DISTINCT_RESULT_TOTALS_SQL = totals(
    f"(SELECT DISTINCT * EXCLUDE venue FROM {_RESULTS})"
)

TEAM_RESULTS_SQL = f"""
SELECT * REPLACE ({_MATCH_DATE} AS match_date),
       CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' WHEN gf < ga THEN 'L' END AS outcome,
       {_POINTS} AS points,
       if(gf > ga, 1, 0) AS won, if(gf = ga, 1, 0) AS drawn, if(gf < ga, 1, 0) AS lost
FROM {_RESULTS}
"""

TEAM_STATISTICS_SQL = """
SELECT league_id, season, team, count(*) AS match_rows,
       sum(goals)::BIGINT AS goals, sum(half_time_goals)::BIGINT AS half_time_goals,
       sum(home_shots)::BIGINT AS shots, sum(home_shots_on_target)::BIGINT AS shots_on_target,
       sum(home_fouls)::BIGINT AS fouls, sum(home_corners)::BIGINT AS corners,
       sum(home_yellow_cards)::BIGINT AS yellow_cards, sum(home_red_cards)::BIGINT AS red_cards
FROM (
    SELECT league_id, season, home_team AS team, full_time_home_goals AS goals,
           half_time_home_goals AS half_time_goals, home_shots, home_shots_on_target, home_fouls,
           home_corners, home_yellow_cards, home_red_cards
    FROM match_results
    UNION ALL
    SELECT league_id, season, away_team, full_time_away_goals, half_time_away_goals, away_shots,
           away_shots_on_target, away_fouls, away_corners, away_yellow_cards, away_red_cards
    FROM match_results
)
WHERE team IS NOT NULL
GROUP BY league_id, season, team
"""

HOME_AND_AWAY_SQL = f"""
SELECT league_id, season, team,
       count(*) FILTER (venue = 'home') AS home_played,
       sum(if(venue = 'home', {_POINTS}, 0))::BIGINT AS home_points,
       sum(if(venue = 'home', gf::BIGINT - ga, 0))::BIGINT AS home_gd,
       count(*) FILTER (venue = 'away') AS away_played,
       sum(if(venue = 'away', {_POINTS}, 0))::BIGINT AS away_points,
       sum(if(venue = 'away', gf::BIGINT - ga, 0))::BIGINT AS away_gd,
       home_points / nullif(home_played, 0) - away_points / nullif(away_played, 0) AS home_advantage
FROM {_RESULTS}
WHERE {_IS_PLAYED}
GROUP BY league_id, season, team
"""

STANDINGS_BY_DATE_SQL = f"""
WITH dated AS (
    SELECT *, {_MATCH_DATE} AS day FROM {_RESULTS} WHERE {_IS_PLAYED} AND day IS NOT NULL
), lines AS (
    SELECT league_id, season, as_of_date, team,
           count(*) FILTER (day <= as_of_date) AS played,
           sum(if(day <= as_of_date, gf::BIGINT - ga, 0))::BIGINT AS gd,
           sum(if(day <= as_of_date, {_POINTS}, 0))::BIGINT AS points
    FROM dated
    JOIN (SELECT DISTINCT league_id, season, day AS as_of_date FROM dated) USING (league_id, season)
    GROUP BY league_id, season, as_of_date, team
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY league_id, season, as_of_date
                                  ORDER BY points DESC, gd DESC, team))::INTEGER AS position
    FROM lines
)
SELECT *, lag(position) OVER (PARTITION BY league_id, season, team ORDER BY as_of_date) - position
          AS places_gained
FROM ranked
"""

MATCH_VALIDATION_ERRORS_SQL = f"""
WITH judged AS (
    SELECT *, full_time_home_goals AS h, full_time_away_goals AS a,
           {_MATCH_DATE} IS NULL AS no_date,
           coalesce(home_team = away_team, true) AS no_teams,
           coalesce(h, -1) < 0 OR coalesce(a, -1) < 0 AS no_score,
           h IS NOT NULL AND a IS NOT NULL AND full_time_result IS DISTINCT FROM
               CASE WHEN h > a THEN 'H' WHEN h = a THEN 'D' ELSE 'A' END AS misreported,
           NOT (no_date OR no_teams OR no_score OR misreported) AS sound
    FROM match_results
)
SELECT league_id, season, count(*) AS match_rows,
       count(*) FILTER (no_date) AS bad_date, count(*) FILTER (no_teams) AS bad_teams,
       count(*) FILTER (no_score) AS bad_score, count(*) FILTER (misreported) AS wrong_result,
       count(*) FILTER (sound) AS accepted_rows,
       accepted_rows - count(DISTINCT (match_date, home_team, away_team)) FILTER (sound)
           AS repeated_rows
FROM judged
GROUP BY league_id, season
"""
