"""The reports on paired (x, y) observations in DuckDB SQL."""

PAIRED_STATISTICS_SQL = """
SELECT dataset, count(*) AS point_count, avg(x) AS mean_x, avg(y) AS mean_y,
       stddev_samp(x) AS std_dev_x, stddev_samp(y) AS std_dev_y,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS corr_x_y
FROM paired_points
WHERE isfinite(x) AND isfinite(y)
GROUP BY dataset
"""

WRAPPED_PANELS_SQL = """
WITH usable AS (
    SELECT * FROM paired_points WHERE isfinite(x) AND isfinite(y)
), panels AS (
    SELECT dataset, row_number() OVER (ORDER BY dataset NULLS LAST) AS panel_index,
           ceil(sqrt(count(*) OVER ()))::BIGINT AS width,
           count(*) FILTER (isfinite(x) AND isfinite(y)) AS point_count
    FROM paired_points
    GROUP BY dataset
)
SELECT dataset, panel_index, (panel_index - 1) // width + 1 AS panel_row,
       (panel_index - 1) % width + 1 AS panel_column, point_count,
       (SELECT min(x) FROM usable) AS x_min, (SELECT max(x) FROM usable) AS x_max,
       (SELECT min(y) FROM usable) AS y_min, (SELECT max(y) FROM usable) AS y_max
FROM panels
"""

LINE_GAPS_SQL = """
SELECT point_id, line_name, dataset, if(isfinite(x), intercept + slope * x, NULL) AS line_y,
       if(isfinite(y), y - line_y, NULL) AS gap, ['below', 'on', 'above'][sign(gap) + 2] AS side
FROM paired_points,
     (VALUES ('equality', 1, 0), ('falling', -0.5, 105)) AS lines(line_name, slope, intercept)
"""
