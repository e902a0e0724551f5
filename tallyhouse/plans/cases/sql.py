"""DuckDB SQL queries for the daily case reports."""

REPORTS = "(SELECT DISTINCT * FROM daily_cases)"

CASE_LINES_SQL = f"""
WITH points AS (
    SELECT area_code, report_date, (row_number() OVER line)::INTEGER AS point_index,
           if(new_cases BETWEEN 0 AND 60000, new_cases, NULL) AS shown_cases,
           count(*) FILTER (shown_cases IS NULL) OVER line AS breaks_so_far
    FROM {REPORTS}
    WINDOW line AS (PARTITION BY area_code ORDER BY report_date)
)
SELECT * EXCLUDE breaks_so_far,
       if(shown_cases IS NULL, NULL, dense_rank() OVER (
           PARTITION BY area_code, shown_cases IS NULL ORDER BY breaks_so_far
       ))::INTEGER AS segment_index
FROM points
"""

START_AND_END_SQL = """
SELECT area_code,
       max(new_cases) FILTER (report_date = '2021-01-02') AS start_cases,
       max(new_cases) FILTER (report_date = '2021-03-02') AS end_cases,
       end_cases - start_cases AS case_change
FROM daily_cases
WHERE report_date IN ('2021-01-02', '2021-03-02')
GROUP BY area_code
"""

REVEAL_FRAMES_SQL = f"""
SELECT *, coalesce(lead(first_frame) OVER (PARTITION BY area_code ORDER BY report_date) - 1,
                   max(first_frame) OVER ()) AS head_until_frame
FROM (
    SELECT area_code, report_date, new_cases,
           (dense_rank() OVER (ORDER BY report_date))::INTEGER AS first_frame
    FROM {REPORTS} WHERE report_date > '2021-02-01'
)
"""

LOCKDOWN_SIDES_SQL = """
SELECT area_code, report_date, new_cases,
       ['below', 'at', 'above'][sign(new_cases - 40000) + 2] AS level_side,
       ['before', 'on', 'after'][sign(report_date - DATE '2020-03-20') + 2] AS event_side,
       min(report_date) OVER () AS label_date, max(new_cases) OVER () AS label_cases
FROM daily_cases
"""

AXIS_BUCKETS_SQL = """
SELECT date_break, case_break, strftime(date_break, '%d %b') AS date_label,
       format('{:,}', case_break) AS case_label,
       count(*) AS report_count, sum(new_cases)::BIGINT AS case_sum
FROM (
    SELECT new_cases,
           CASE WHEN report_date >= '2020-03-01' THEN DATE '2020-03-01' + to_months(
               least(date_diff('month', DATE '2020-03-01', report_date) // 2, 6) * 2)
           END::DATE AS date_break,
           CASE WHEN new_cases >= 10000 THEN least(new_cases // 10000, 7) * 10000
           END::INTEGER AS case_break
    FROM daily_cases
)
GROUP BY date_break, case_break
"""

DAILY_MEASURES_SQL = f"""
WITH amounts AS (
    SELECT area_code, report_date,
           unnest(['new_cases', 'new_tests', 'ventilated_beds']) AS measure_name,
           unnest([new_cases, new_tests, ventilated_beds]) AS amount
    FROM {REPORTS}
), pairs AS (
    SELECT a.*, b.amount AS earlier, a.report_date - b.report_date AS days_ago
    FROM amounts AS a
    JOIN amounts AS b ON a.area_code = b.area_code AND a.measure_name = b.measure_name
     AND b.report_date BETWEEN a.report_date - 31 AND a.report_date
)
SELECT area_code, report_date, measure_name, amount,
       max(earlier) FILTER (days_ago = 1) AS prior_day,
       max(earlier) FILTER (days_ago = 7) AS prior_week,
       avg(earlier) FILTER (days_ago < 7) AS mean_7_days,
       (sum(earlier) FILTER (days_ago < day(report_date)))::BIGINT AS month_to_date
FROM pairs
GROUP BY area_code, report_date, measure_name, amount
"""

RECONCILED_TESTS_SQL = rf"""
WITH stated AS (
    SELECT area_code, report_date, new_tests,
           CASE WHEN regexp_full_match(cum_tests, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND try_cast(cum_tests AS DOUBLE) = floor(try_cast(cum_tests AS DOUBLE))
                THEN try_cast(try_cast(trim(cum_tests) AS DECIMAL(38, 0)) AS BIGINT)
           END AS stated_total,
           (sum(new_tests) OVER (PARTITION BY area_code ORDER BY report_date))::BIGINT
               AS running_total
    FROM {REPORTS}
)
SELECT a.*, a.stated_total - b.stated_total AS stated_change,
       stated_change - a.new_tests AS discrepancy,
       CASE WHEN stated_change < 0 THEN 'fell' WHEN discrepancy IS NULL THEN 'unknown'
            WHEN discrepancy = 0 THEN 'agrees' ELSE 'differs' END AS verdict
FROM stated AS a
LEFT JOIN stated AS b ON a.area_code = b.area_code AND b.report_date = a.report_date - 1
"""

WEEKLY_RATES_SQL = f"""
SELECT *, (SELECT max(population) FROM area_returns
           WHERE org_code = area_code AND year_text = '2018/19' AND population > 0) AS population,
       100000 * cases::DOUBLE / (
           SELECT max(population) FROM area_returns
           WHERE org_code = area_code AND year_text = '2018/19' AND population > 0
       ) AS rate_per_100000
FROM (
    SELECT area_code, date_trunc('week', report_date)::DATE AS week_start,
           count(new_cases) AS days_reported, sum(new_cases)::BIGINT AS cases
    FROM {REPORTS} GROUP BY ALL
)
"""
