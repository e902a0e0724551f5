"""DuckDB SQL queries for the infection rate reports."""

TIDY_RATES_SQL = """
SELECT study_id, released_on, survey_date, split_part(name, '__', 1) AS region,
       split_part(name, '__', 2) AS measure_name, if(isfinite(cell), cell, NULL) AS rate
FROM infection_survey UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('__')))
"""

ESTIMATE_BANDS_SQL = f"""
SELECT study_id, released_on, survey_date, region,
       max(rate) FILTER (measure_name = 'lower') AS lower_rate,
       max(rate) FILTER (measure_name = 'central') AS central_rate,
       max(rate) FILTER (measure_name = 'upper') AS upper_rate,
       if(count(rate) = count(*), central_rate BETWEEN lower_rate AND upper_rate, NULL) AS in_order
FROM ({TIDY_RATES_SQL})
GROUP BY study_id, released_on, survey_date, region
"""

ALERT_LEVEL_SIDES_SQL = f"""
SELECT DISTINCT study_id, released_on, survey_date, region,
       if(rate BETWEEN 0 AND 0.04, rate, NULL) AS shown_rate,
       ['below', 'at', 'above'][sign(rate - 0.02) + 2] AS level_side,
       (rate::VARCHAR::DECIMAL(30, 4) * 100)::DECIMAL(32, 2) || '%' AS rate_label,
       strftime(survey_date, '%b %y') AS month_label,
       min(survey_date) OVER (PARTITION BY study_id, released_on, region) AS label_date
FROM ({TIDY_RATES_SQL})
WHERE measure_name = 'central' AND rate IS NOT NULL
"""

REVISIONS_SQL = f"""
WITH bands AS (FROM ({ESTIMATE_BANDS_SQL}) WHERE central_rate IS NOT NULL)
SELECT a.study_id, a.released_on, a.region, count(*) AS compared_days,
       count(*) FILTER (a.central_rate != b.central_rate) AS revised_days,
       avg(a.central_rate - b.central_rate) AS mean_revision,
       max(abs(a.central_rate - b.central_rate)) AS largest_revision,
       count(*) FILTER (a.central_rate < b.lower_rate OR a.central_rate > b.upper_rate) AS left_band
FROM bands AS a
ASOF JOIN bands AS b ON a.study_id = b.study_id AND a.survey_date = b.survey_date
 AND a.region = b.region AND a.released_on > b.released_on
GROUP BY ALL
"""
