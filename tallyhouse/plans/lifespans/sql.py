"""The lifespan reports in DuckDB SQL, with estimates as exact decimals."""

_ESTIMATES = ", ".join(
    rf"""CASE WHEN regexp_full_match(trim(substr({name}, 1, 4), ' '), '\d+\.?\d*|\.\d+')
              THEN trim(substr({name}, 1, 4), ' ')::DECIMAL(12, 4) END AS {name}"""
    for name in ("men_2010", "women_2010", "men_2030", "women_2030")
)
DISTRICTS = (
    f"(SELECT district_id, world_region, country, {_ESTIMATES} FROM lifespan_estimates)"
)

_QUADRANT = """CASE WHEN women_high AND men_high THEN 'both_high'
                    WHEN women_high AND NOT men_high THEN 'only_women_high'
                    WHEN NOT women_high AND men_high THEN 'only_men_high'
                    WHEN NOT women_high AND NOT men_high THEN 'both_low' END"""

TIDY_LIFESPANS_SQL = f"""
SELECT district_id, world_region, country,
       unnest(['Men', 'Women', 'Men', 'Women']) AS gender,
       unnest(['2010', '2010', '2030', '2030']) AS birth_year,
       unnest([men_2010, women_2010, men_2030, women_2030])::DOUBLE AS lifespan
FROM {DISTRICTS}
"""

GENDER_GAPS_SQL = f"""
SELECT district_id, world_region, country, birth_year,
       max(lifespan) FILTER (gender = 'Men') AS men,
       max(lifespan) FILTER (gender = 'Women') AS women,
       women - men AS gender_gap
FROM ({TIDY_LIFESPANS_SQL})
GROUP BY district_id, world_region, country, birth_year
"""

COUNTRY_ORDER_SQL = f"""
SELECT country, count(*) AS district_count, count(women_2010) AS estimate_count,
       median(women_2010)::DOUBLE AS median_lifespan,
       (row_number() OVER (ORDER BY median(women_2010) NULLS LAST, country))::INTEGER
           AS country_level
FROM {DISTRICTS}
WHERE country IS NOT NULL
GROUP BY country
"""

DUMBBELLS_SQL = f"""
SELECT country, count(*) AS district_count,
       median(women_2010)::DOUBLE AS start_lifespan, median(women_2030)::DOUBLE AS end_lifespan,
       (row_number() OVER (ORDER BY median(women_2010), country))::INTEGER AS country_level,
       (row_number() OVER (ORDER BY median(women_2030) - median(women_2010) DESC, country))::INTEGER
           AS gain_position
FROM {DISTRICTS}
WHERE country IS NOT NULL AND women_2010 IS NOT NULL AND women_2030 IS NOT NULL
GROUP BY country
"""

MEAN_QUADRANTS_SQL = f"""
SELECT district_id, women_2010::DOUBLE AS women, men_2010::DOUBLE AS men, mean_women, mean_men,
       {_QUADRANT} AS quadrant, (men_2010 - women_2010)::DOUBLE AS gap,
       if(gap IS NULL, NULL, women BETWEEN 70 AND 90 AND men BETWEEN 70 AND 90) AS in_limits
FROM (
    SELECT *, avg(women_2010) OVER () AS mean_women, avg(men_2010) OVER () AS mean_men,
           women_2010 * count(women_2010) OVER () >= sum(women_2010) OVER () AS women_high,
           men_2010 * count(men_2010) OVER () >= sum(men_2010) OVER () AS men_high
    FROM {DISTRICTS}
)
"""

MEDIAN_QUADRANTS_SQL = f"""
SELECT district_id, women_2010::DOUBLE AS women, men_2010::DOUBLE AS men,
       middle_woman::DOUBLE AS median_women, middle_man::DOUBLE AS median_men,
       {_QUADRANT} AS quadrant,
       ['Men', 'equal', 'Women'][sign(women_2010 - men_2010) + 2] AS longer_lived
FROM (
    SELECT *, women_2010 >= middle_woman AS women_high, men_2010 >= middle_man AS men_high
    FROM (
        SELECT *, median(women_2010) OVER () AS middle_woman, median(men_2010) OVER () AS middle_man
        FROM {DISTRICTS}
    )
)
"""

FACET_GRID_SQL = f"""
WITH regions AS (
    SELECT world_region, count(DISTINCT country) AS country_count,
           [count(men_2010 + men_2030), count(women_2010 + women_2030)] AS pair_counts,
           (row_number() OVER (ORDER BY world_region NULLS LAST))::INTEGER AS panel_row,
           country_count / nullif(sum(country_count) OVER (), 0) AS height_share
    FROM {DISTRICTS}
    GROUP BY world_region
)
SELECT world_region, unnest(['Men', 'Women']) AS gender, panel_row, unnest([1, 2]) AS panel_column,
       unnest(pair_counts) AS pair_count, country_count, height_share,
       (SELECT min(lifespan) FROM ({TIDY_LIFESPANS_SQL})) AS x_min,
       (SELECT max(lifespan) FROM ({TIDY_LIFESPANS_SQL})) AS x_max
FROM regions
"""

CONTINENT_INDEX_SQL = r"""
SELECT continent_name, name[2:]::INTEGER AS index_year,
       count(*) FILTER (isfinite(cell)) AS value_count,
       count(DISTINCT country_code) FILTER (isfinite(cell)) AS country_count,
       avg(cell) FILTER (isfinite(cell)) AS mean_index
FROM (FROM development_index UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^y\d{4}$'))))
LEFT JOIN (SELECT DISTINCT country_code, continent_name FROM continent_map) USING (country_code)
GROUP BY continent_name, name
"""

INDEX_CORRELATION_SQL = f"""
SELECT world_region, gender, count(*) AS pair_count,
       avg(y2010) AS mean_index, avg(lifespan) AS mean_lifespan,
       if(min(y2010) < max(y2010), regr_slope(lifespan, y2010), NULL) AS slope,
       if(min(y2010) < max(y2010) AND min(lifespan) < max(lifespan), corr(lifespan, y2010), NULL)
           AS correlation
FROM ({TIDY_LIFESPANS_SQL}) JOIN development_index USING (district_id)
WHERE birth_year = '2010' AND lifespan IS NOT NULL AND isfinite(y2010)
GROUP BY world_region, gender
"""
