"""DuckDB SQL queries for the health area reports."""

_AREAS = """(
    SELECT * FROM health_areas
    QUALIFY row_number() OVER (PARTITION BY edition_year, area_code ORDER BY object_id DESC) = 1
)"""
_OLD_AREAS = f"(SELECT * FROM {_AREAS} WHERE edition_year = 2018)"
_NEW_AREAS = f"(SELECT * FROM {_AREAS} WHERE edition_year = 2020)"

_HIERARCHY_CLOSURE_CTE = f"""
RECURSIVE areas AS {_OLD_AREAS}, covers(viewer_code, org_code) AS (
    SELECT area_code, area_code FROM areas
    UNION
    SELECT viewer_code, area_code FROM covers JOIN areas ON parent_code = org_code
)"""

CODE_CHANGES_SQL = f"""
SELECT area_code,
       CASE WHEN a.object_id IS NULL THEN 'new' WHEN b.object_id IS NULL THEN 'retired'
            ELSE 'kept' END AS code_status,
       a.area_name AS old_name, b.area_name AS new_name,
       if(code_status = 'kept', old_name IS DISTINCT FROM new_name, NULL) AS renamed
FROM {_OLD_AREAS} AS a FULL JOIN {_NEW_AREAS} AS b USING (area_code)
"""

# Check for NaN as a string: DuckDB resolves numeric predicates from Parquet stats, which omit NaN.
MERCATOR_POINTS_SQL = """
SELECT object_id, edition_year, area_code, 6378137 * radians(longitude) AS mercator_x,
       6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS mercator_y
FROM health_areas
WHERE longitude BETWEEN -3 AND 0.5 AND latitude BETWEEN 51 AND 54
  AND concat(longitude, latitude) NOT LIKE '%nan%'
"""

NEAREST_SUCCESSORS_SQL = f"""
WITH retired AS (
    SELECT * FROM {_OLD_AREAS} WHERE area_code NOT IN (SELECT area_code FROM {_NEW_AREAS})
)
SELECT area_code, best.code AS nearest_code, sqrt(best.squared) AS distance_m
FROM (
    SELECT area_code, (
        SELECT min({{'squared': dx * dx + dy * dy, 'code': code}})
        FROM (
            SELECT c.area_code AS code, c.easting::HUGEINT - retired.easting AS dx,
                   c.northing::HUGEINT - retired.northing AS dy
            FROM {_NEW_AREAS} AS c
        )
        WHERE dx + dy IS NOT NULL
    ) AS best
    FROM retired
)
"""

_TOPICS = ["admissions", "measles", "polio", "prescriptions", "rubella", "smallpox"]
_TOPIC_PIVOT_COLUMNS = ", ".join(
    f"max(item_count) FILTER (topic = '{topic}' AND claims = 1) AS {topic}"
    for topic in _TOPICS
)
TOPIC_PIVOT_SQL = f"""
SELECT org_code, year_text, {_TOPIC_PIVOT_COLUMNS},
       (count(*) FILTER (claims > 1 AND topic IN {tuple(_TOPICS)}))::INTEGER AS clash_count
FROM (
    SELECT org_code, year_text, topic, count(*) AS claims, max(item_count) AS item_count
    FROM area_returns GROUP BY ALL
)
GROUP BY org_code, year_text
"""

PRESCRIPTION_RATES_SQL = f"""
SELECT org_code, year_text, area_name, item_count, population,
       if(population > 0, 1000 * item_count::DOUBLE / population, NULL) AS rate_per_1000,
       1000 * sum(item_count) FILTER (rate_per_1000 IS NOT NULL) OVER years
            / sum(population) FILTER (rate_per_1000 IS NOT NULL) OVER years AS overall_rate_per_1000
FROM area_returns LEFT JOIN {_OLD_AREAS} ON area_code = org_code
WHERE topic = 'prescriptions'
WINDOW years AS (PARTITION BY year_text)
"""

_DISEASE_RATES = r"""(
    SELECT org_code, topic AS disease, left(year_text, 4)::INTEGER AS calendar_year,
           100000 * item_count::DOUBLE / population AS rate,
           (calendar_year >= CASE topic WHEN 'measles' THEN 1963 WHEN 'polio' THEN 1955
                                        WHEN 'rubella' THEN 1969 ELSE 0 END)::INTEGER
               AS vaccine_introduced
    FROM area_returns
    WHERE topic IN ('measles', 'polio', 'rubella', 'smallpox') AND item_count IS NOT NULL
      AND population > 0 AND regexp_matches(year_text, '^\d{4}')
)"""

YEARLY_DISEASE_RATES_SQL = f"""
SELECT disease, calendar_year, count(*) AS row_count, avg(rate) AS mean_per_100000,
       stddev_samp(rate) AS std_dev_per_100000, vaccine_introduced
FROM {_DISEASE_RATES}
GROUP BY ALL
"""

RATES_AROUND_VACCINE_SQL = f"""
SELECT disease, org_code, avg(rate) FILTER (vaccine_introduced = 0) AS rate_before,
       avg(rate) FILTER (vaccine_introduced = 1) AS rate_after,
       (rate_after - rate_before) / nullif(rate_before, 0) AS relative_change
FROM {_DISEASE_RATES}
GROUP BY disease, org_code
HAVING count(DISTINCT vaccine_introduced) = 2
"""

CURRENT_AREA_TOTALS_SQL = f"""
SELECT coalesce(kept.area_code, nearest_code) AS area_code, year_text, topic,
       count(*) AS return_rows, count(nearest_code) AS moved_rows,
       sum(item_count)::BIGINT AS item_sum
FROM area_returns
LEFT JOIN {_NEW_AREAS} AS kept ON kept.area_code = org_code
LEFT JOIN ({NEAREST_SUCCESSORS_SQL}) AS retired ON retired.area_code = org_code
GROUP BY 1, 2, 3
"""

ORPHAN_RETURNS_SQL = """
SELECT edition_year, org_code, count(*) AS return_rows, sum(item_count)::BIGINT AS item_sum,
       org_code IN (SELECT area_code FROM health_areas) AS in_other_edition
FROM (
    SELECT *, unnest((SELECT list(DISTINCT edition_year) FROM health_areas)) AS edition_year
    FROM area_returns
) AS r
WHERE NOT EXISTS (
    SELECT 1 FROM health_areas AS a WHERE a.edition_year = r.edition_year AND area_code = org_code
)
GROUP BY edition_year, org_code
"""

HIERARCHY_PATHS_SQL = f"""
WITH RECURSIVE areas AS {_AREAS}, descent AS (
    SELECT edition_year, area_code, if(parent_code IS NULL, 'rooted', 'dangling') AS status,
           area_code AS root_code, 0 AS depth, area_code AS area_path
    FROM areas AS a
    WHERE NOT EXISTS (
        SELECT 1 FROM areas AS p
        WHERE p.edition_year = a.edition_year AND p.area_code = a.parent_code
    )
    UNION ALL
    SELECT a.edition_year, a.area_code, status, root_code, depth + 1,
           area_path || '|' || a.area_code
    FROM descent AS d
    JOIN areas AS a ON a.edition_year = d.edition_year AND a.parent_code = d.area_code
)
SELECT edition_year, area_code, coalesce(status, 'loop') AS chain_status,
       root_code, depth, area_path
FROM areas LEFT JOIN descent USING (edition_year, area_code)
"""

RETURNS_PER_VIEWER_SQL = f"""
WITH {_HIERARCHY_CLOSURE_CTE}
SELECT viewer_code, org_code, year_text, topic, item_count
FROM covers JOIN area_returns USING (org_code)
"""

HIERARCHY_TOTALS_SQL = f"""
WITH {_HIERARCHY_CLOSURE_CTE}
SELECT viewer_code AS area_code, count(DISTINCT org_code) AS covered_areas,
       coalesce(sum(item_count) FILTER (org_code = viewer_code), 0)::BIGINT AS own_items,
       coalesce(sum(item_count), 0)::BIGINT AS covered_items
FROM covers LEFT JOIN (FROM area_returns WHERE topic = 'prescriptions') USING (org_code)
GROUP BY viewer_code
"""
