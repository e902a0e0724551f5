"""DuckDB SQL implementations of the sales reports."""

from tallyhouse.plans.sales.records import KEPT_FIELDS, SALE_FIELDS

_IS_INTEGER = "regexp_full_match(price, ' *[+-]?[0-9]+ *')"
PRICE = f"CASE WHEN {_IS_INTEGER} THEN try_cast(trim(price) AS INTEGER) END"
LONG_PRICE = f"CASE WHEN {_IS_INTEGER} THEN try_cast(trim(price) AS BIGINT) END"
SALE_DATE = r"""CASE WHEN regexp_matches(transaction_date, '^\d{4}-\d\d-\d\d')
    AND transaction_date NOT LIKE '0000%' THEN try_cast(left(transaction_date, 10) AS DATE) END"""
SALE_TIME = r"""CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d( \d\d:\d\d)?')
    AND transaction_date NOT LIKE '0000%'
    THEN try_strptime(transaction_date, ['%Y-%m-%d %H:%M', '%Y-%m-%d']) END"""
EXPANDED_TYPE_NAME = """replace(replace(replace(replace(replace(property_type,
    'F', 'Flat'), 'T', 'Terraced'), 'O', 'Other'), 'S', 'Semi'), 'D', 'Detached')"""
_TYPE_NAMES = (
    "MAP {'D': 'Detached', 'F': 'Flat', 'O': 'Other', 'S': 'Semi', 'T': 'Terraced'}"
)
IS_TEST = "('0x' || left(md5('42:' || transaction_id), 8))::BIGINT < 0.2 * 4294967296"
IS_HOME = """price IS NOT NULL AND transaction_date IS NOT NULL
    AND property_type IN ('D', 'F', 'S', 'T')"""


def typed_sales_sql(table: str) -> str:
    """Build a subquery that casts the price and date of raw sales and adds the year."""
    return f"""(
        SELECT *, year(transaction_date)::INTEGER AS transaction_year
        FROM (SELECT * REPLACE ({PRICE} AS price, {SALE_DATE} AS transaction_date) FROM {table})
    )"""


SALES = typed_sales_sql("price_paid")

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NAMED_FIELDS = ", ".join(f"""CASE WHEN len(f) = 16 THEN nullif(
        if(f[{index}] LIKE '"%', replace(f[{index}][2:-2], '""', '"'), f[{index}]), '')
    END AS {name}""" for index, name in enumerate(SALE_FIELDS, start=1))
_INSPECTED_LINES = f"""(
    SELECT line_id, file_month, raw_line, len(f)::INTEGER AS field_count, {_NAMED_FIELDS}
    FROM (
        SELECT *, CASE WHEN raw_line != '' AND regexp_full_match(raw_line || ',', '(({_FIELD_PATTERN}),)+')
                       THEN regexp_extract_all(raw_line || ',', '({_FIELD_PATTERN}),', 1) END AS f
        FROM price_paid_lines
    )
)"""
LINES = f"(SELECT * FROM {_INSPECTED_LINES} WHERE field_count = 16)"

_VERSIONS = f"""(
    SELECT DISTINCT *, DATE '0001-01-01' AS file_month, NULL::BIGINT AS line_id FROM price_paid
    UNION ALL BY NAME
    SELECT * FROM {LINES} WHERE transaction_id IS NOT NULL AND record_status IN ('A', 'C', 'D')
)"""
MERGED_SALES = f"""(
    SELECT * FROM {_VERSIONS}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY file_month DESC, line_id DESC NULLS LAST) = 1
        AND (line_id IS NULL OR record_status != 'D')
)"""

WRANGLED_LINES_SQL = f"""
SELECT line_id, transaction_id, {LONG_PRICE} AS price, {SALE_TIME} AS transaction_date,
       strftime({SALE_TIME}, '%Y') AS transaction_year, postcode,
       {EXPANDED_TYPE_NAME} AS property_type, is_new_build, duration, paon, saon, street
FROM {LINES}
"""

LINE_VALIDATION_SQL = f"""
SELECT line_id,
       CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
            WHEN field_count IS NULL THEN 'bad_quoting'
            WHEN field_count != 16 THEN 'wrong_field_count'
            WHEN transaction_id IS NULL THEN 'no_id'
            WHEN price IS NULL THEN 'bad_price'
            WHEN transaction_date IS NULL THEN 'bad_date'
            WHEN record_status IN ('A', 'C', 'D') THEN 'ok'
            ELSE 'bad_status' END AS verdict,
       field_count, transaction_id, paon
FROM {typed_sales_sql(_INSPECTED_LINES)}
"""

APPENDED_SALES_SQL = f"""
SELECT *, count(*) AS copies
FROM (
    SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in KEPT_FIELDS)} FROM price_paid
    UNION ALL
    SELECT {", ".join(KEPT_FIELDS)} FROM {LINES}
)
GROUP BY ALL
"""

MERGED_SALES_SQL = f"""
SELECT transaction_id, price, transaction_date, postcode, property_type, town, line_id
FROM {MERGED_SALES}
"""

MONTHLY_SUMMARY_SQL = f"""
WITH as_of AS (
    SELECT months.as_of_month, versions.*
    FROM (SELECT DISTINCT file_month AS as_of_month FROM price_paid_lines) AS months
    JOIN {typed_sales_sql(_VERSIONS)} AS versions ON versions.file_month <= months.as_of_month
    QUALIFY row_number() OVER (
        PARTITION BY as_of_month, transaction_id
        ORDER BY file_month DESC, line_id DESC NULLS LAST) = 1
)
SELECT as_of_month AS file_month, transaction_year, property_type,
       count(*) AS sale_count, sum(price)::BIGINT AS price_sum
FROM as_of
WHERE line_id IS NULL OR record_status != 'D'
GROUP BY ALL
"""

SALES_BREAKDOWNS_SQL = f"""
SELECT breakdown, category, {_TYPE_NAMES}[category] AS type_name, count(*) AS sale_count
FROM (
    SELECT 'year' AS breakdown, strftime(transaction_date, '%Y') AS category FROM {SALES}
    UNION ALL
    SELECT 'type', property_type FROM price_paid
    UNION ALL
    SELECT 'type_without_other', property_type FROM price_paid
    WHERE property_type IS DISTINCT FROM 'O'
)
GROUP BY breakdown, category
"""

TOWN_TYPE_COUNTS_SQL = f"""
SELECT town, transaction_year,
       nullif(count(*) FILTER (property_type = 'D'), 0) AS detached,
       nullif(count(*) FILTER (property_type = 'F'), 0) AS flat,
       nullif(count(*) FILTER (property_type = 'O'), 0) AS other,
       nullif(count(*) FILTER (property_type = 'S'), 0) AS semi,
       nullif(count(*) FILTER (property_type = 'T'), 0) AS terraced,
       nullif(count(*) FILTER ({_TYPE_NAMES}[property_type] IS NULL), 0) AS unmapped
FROM {SALES}
GROUP BY ALL
"""

MONTHLY_MEASURES_SQL = f"""
WITH monthly AS (
    SELECT town, date_trunc('month', transaction_date)::DATE AS sale_month,
           count(*) AS sale_count, sum(price)::BIGINT AS price_sum
    FROM {SALES}
    WHERE price IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
), amounts AS (
    UNPIVOT monthly ON sale_count, price_sum INTO NAME measure_name VALUE amount
), pairs AS (
    SELECT a.*, b.amount AS earlier, date_diff('month', b.sale_month, a.sale_month) AS months_ago
    FROM amounts AS a
    JOIN amounts AS b ON a.town IS NOT DISTINCT FROM b.town AND a.measure_name = b.measure_name
     AND b.sale_month BETWEEN a.sale_month - 400 AND a.sale_month
)
SELECT town, sale_month, measure_name, amount,
       max(earlier) FILTER (months_ago = 1) AS prior_month,
       max(earlier) FILTER (months_ago = 12) AS prior_year,
       (sum(earlier) FILTER (months_ago < 12))::BIGINT AS moving_12_months,
       (sum(earlier) FILTER (months_ago < month(sale_month)))::BIGINT AS year_to_date
FROM pairs
GROUP BY town, sale_month, measure_name, amount
"""

TYPE_RECODES_SQL = f"""
SELECT transaction_id, property_type, {EXPANDED_TYPE_NAME} AS by_substring,
       CASE WHEN property_type IN ('T', 't') THEN 'Terraced'
            WHEN property_type IN ('S', 's') THEN 'Semi'
            ELSE property_type END AS by_value,
       {_TYPE_NAMES}[property_type] AS by_lookup
FROM price_paid
"""

SALE_LABELS_SQL = f"""
SELECT transaction_id,
       coalesce(strftime({SALE_DATE}, '%Y'), 'undated') || ': ' || nullif(concat_ws(', ',
           nullif(trim(saon, ' '), ''), nullif(trim(paon, ' '), ''), nullif(trim(street, ' '), ''),
           nullif(trim(town, ' '), ''), nullif(trim(postcode, ' '), '')), '') AS sale_label,
       price
FROM price_paid
"""

SALES_PER_ROLE_SQL = """
SELECT 'registrar' AS role_name, transaction_id, town, price, postcode, paon, saon, street
FROM price_paid
UNION ALL SELECT 'analyst', transaction_id, town, price, postcode, NULL, NULL, NULL FROM price_paid
UNION ALL SELECT 'guest', transaction_id, town, NULL, NULL, NULL, NULL, NULL FROM price_paid
"""

RULE_FAILURES_SQL = f"""
WITH failures AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (coalesce(price, '') = '') AS price_not_null,
           count(*) FILTER (coalesce(transaction_date, '') = '') AS date_not_null,
           count(*) FILTER (coalesce(postcode, '') = '') AS postcode_not_null,
           count(*) FILTER (price != '' AND {PRICE} IS NULL) AS price_is_int,
           count(*) FILTER (transaction_date != '' AND {SALE_DATE} IS NULL) AS date_is_date,
           count(*) FILTER ({_TYPE_NAMES}[property_type] IS NULL) AS type_is_known,
           count(*) - count(DISTINCT transaction_id) AS id_is_unique
    FROM price_paid
)
SELECT rule_name, checked_rows, failed_rows
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule_name VALUE failed_rows)
"""

MOST_EXPENSIVE_SALES_SQL = f"""
SELECT (row_number() OVER (ORDER BY price DESC, transaction_id))::INTEGER AS position, *
FROM (SELECT DISTINCT transaction_id, price, property_type, town FROM {SALES})
WHERE price IS NOT NULL
QUALIFY position <= 100
"""

PRICE_RANKS_SQL = f"""
SELECT *,
       row_number() OVER (ORDER BY price DESC NULLS LAST, transaction_id) AS overall_position,
       row_number() OVER (
           PARTITION BY town ORDER BY price DESC NULLS LAST, transaction_id) AS town_position
FROM (SELECT DISTINCT transaction_id, town, price FROM {SALES})
"""

TOWN_YEAR_PRICES_SQL = f"""
WITH years AS (
    SELECT town, transaction_year, count(*) AS sale_count, min(price) AS min_price,
           max(price) AS max_price, avg(price) AS mean_price, median(price::DOUBLE) AS median_price
    FROM {SALES}
    WHERE price IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, a.median_price - b.median_price AS median_change
FROM years AS a
LEFT JOIN years AS b
  ON a.town IS NOT DISTINCT FROM b.town AND b.transaction_year = a.transaction_year - 1
"""

POSTCODE_DISTRICT_PRICES_SQL = rf"""
SELECT if(code SIMILAR TO '[A-Z][A-Z]?\d[A-Z\d]?\d[A-Z][A-Z]', code[:-4], NULL)
           AS postcode_district,
       count(price) AS priced_sales,
       quantile_cont(price::DOUBLE, 0.25) AS q1, median(price::DOUBLE) AS median_price,
       quantile_cont(price::DOUBLE, 0.75) AS q3
FROM (SELECT price, upper(regexp_replace(postcode, '\s', '', 'g')) AS code FROM {SALES})
GROUP BY ALL
"""

PRICE_PANELS_SQL = f"""
WITH sales AS (
    SELECT [county] AS c, [town] AS t, [property_type] AS p, price FROM {SALES} WHERE price NOTNULL
), lines AS (
    SELECT c, t, dense_rank() OVER (ORDER BY c[1] NULLS LAST) AS panel_row,
           row_number() OVER (PARTITION BY c ORDER BY middle, t[1] NULLS LAST) AS y_position,
           count(*) OVER (PARTITION BY c) / count(*) OVER () AS height_share
    FROM (SELECT DISTINCT c, t, median(price::DOUBLE) OVER (PARTITION BY t) AS middle FROM sales)
), kinds AS (
    SELECT p, row_number() OVER (ORDER BY p[1] NULLS LAST) AS panel_column FROM sales GROUP BY p
)
SELECT c[1] AS county, t[1] AS town, p[1] AS property_type, panel_row::INTEGER AS panel_row,
       panel_column::INTEGER AS panel_column, y_position::INTEGER AS y_position, height_share,
       count(price) AS sale_count, min(price) AS min_price, max(price) AS max_price,
       (SELECT min(price) FROM sales) AS x_min, (SELECT max(price) FROM sales) AS x_max
FROM lines CROSS JOIN kinds LEFT JOIN sales USING (c, t, p)
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

PRICES_AGAINST_MEDIAN_SQL = f"""
WITH sales AS {SALES}, towns AS (
    SELECT town AS town_name, median(price::DOUBLE) AS town_median,
           row_number() OVER (ORDER BY town_median NULLS LAST, town NULLS LAST) AS town_level
    FROM sales
    GROUP BY town
)
SELECT transaction_id, town, price, town_median, (SELECT avg(price) FROM sales) AS overall_mean,
       price / nullif(town_median, 0) AS price_ratio, town_level::INTEGER AS town_level
FROM sales JOIN towns ON town IS NOT DISTINCT FROM town_name
"""


def _with_iqr_fences(group_col: str) -> str:
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
        FROM (
            SELECT *, quantile_cont(price::DOUBLE, 0.25) OVER (PARTITION BY {group_col}) AS q1,
                      quantile_cont(price::DOUBLE, 0.75) OVER (PARTITION BY {group_col}) AS q3
            FROM {SALES} WHERE price IS NOT NULL
        )
    )"""


PRICE_BOXPLOTS_SQL = f"""
SELECT property_type, count(*) AS sale_count, q1, median(price::DOUBLE) AS median_price, q3,
       min(price) FILTER (price BETWEEN fence_low AND fence_high) AS whisker_low,
       max(price) FILTER (price BETWEEN fence_low AND fence_high) AS whisker_high,
       count(*) FILTER (price < fence_low) AS outliers_low,
       count(*) FILTER (price > fence_high) AS outliers_high
FROM {_with_iqr_fences("property_type")}
GROUP BY property_type, q1, q3
"""

PRICE_OUTLIERS_SQL = f"""
SELECT transaction_id, town, price, fence_low, fence_high,
       if(price < fence_low, 'low', 'high') AS side
FROM {_with_iqr_fences("town")}
WHERE price NOT BETWEEN fence_low AND fence_high
"""

PRICE_HISTOGRAM_SQL = f"""
WITH sales AS (
    SELECT property_type AS sale_type, price::BIGINT AS price FROM {SALES} WHERE price IS NOT NULL
), bins AS (
    SELECT *, unnest(range(1, if(spread = 0, 2, 31))) AS bin
    FROM (
        SELECT sale_type AS property_type, min(price) AS low, max(price) - min(price) AS spread
        FROM sales GROUP BY ALL
    )
)
SELECT property_type, bin::INTEGER AS bin_index, low + spread * (bin - 1) / 30 AS bin_start,
       low + spread * bin / 30 AS bin_end, count(price) AS sale_count
FROM bins
LEFT JOIN sales ON property_type IS NOT DISTINCT FROM sale_type
 AND (price - low) * 30 >= spread * (bin - 1)
 AND ((price - low) * 30 < spread * bin OR bin = 30 OR spread = 0)
GROUP BY ALL
"""

HELD_OUT_PREDICTIONS = f"""(
    WITH usable AS (
        SELECT *, {IS_TEST} AS is_test FROM {SALES}
        WHERE price IS NOT NULL AND transaction_date IS NOT NULL
          AND property_type IS DISTINCT FROM 'O'
    ), known AS (
        SELECT DISTINCT property_type AS name FROM usable WHERE NOT is_test AND property_type != ''
    ), levelled AS (
        SELECT usable.*, coalesce(name, (SELECT min(name) FROM known), '') AS level
        FROM usable LEFT JOIN known ON property_type = name
    ), levels AS (
        SELECT level, avg(transaction_year) AS mean_year, avg(price) AS mean_price,
               regr_sxx(price, transaction_year) AS sxx, regr_sxy(price, transaction_year) AS sxy
        FROM levelled WHERE NOT is_test GROUP BY level
    )
    SELECT levelled.*, mean_price + (transaction_year - mean_year)
           * (SELECT sum(sxy) / nullif(sum(sxx), 0) FROM levels) AS predicted_price
    FROM levelled LEFT JOIN levels USING (level)
)"""

HELD_OUT_PREDICTIONS_SQL = f"""
SELECT transaction_id, property_type, transaction_year, price AS actual_price, predicted_price
FROM {HELD_OUT_PREDICTIONS}
WHERE is_test
"""

HELD_OUT_ERRORS_SQL = f"""
SELECT transaction_year, property_type, count(*) AS test_rows,
       avg(price - predicted_price) AS mean_error, avg((price - predicted_price) ** 2) AS mse,
       1 - mse / nullif(var_pop(price), 0) AS r2
FROM {HELD_OUT_PREDICTIONS}
WHERE is_test
GROUP BY transaction_year, property_type
"""

TOWN_MODELS_SQL = f"""
WITH centred AS (
    SELECT town,
           transaction_year - avg(transaction_year) OVER (PARTITION BY town, property_type) AS dx,
           price - avg(price) OVER (PARTITION BY town, property_type) AS dy,
           price - avg(price) OVER (PARTITION BY town) AS deviation
    FROM {SALES} WHERE {IS_HOME}
), fitted AS (
    SELECT *, sum(dx * dy) OVER towns / nullif(sum(dx * dx) OVER towns, 0) AS slope
    FROM centred WINDOW towns AS (PARTITION BY town)
)
SELECT town, count(*) AS sale_count, max(slope) AS yearly_growth,
       1 - sum((dy - slope * dx) ** 2) / nullif(sum(deviation ** 2), 0) AS r2
FROM fitted
GROUP BY town
"""

MODEL_FEATURES_SQL = f"""
SELECT transaction_id, price, transaction_year,
       if(property_type = 'F', 1, 0) AS property_type_f,
       if(property_type = 'S', 1, 0) AS property_type_s,
       if(property_type = 'T', 1, 0) AS property_type_t,
       if(is_new_build = 'Y', 1, 0) AS is_new_build_y
FROM {SALES}
WHERE property_type IS DISTINCT FROM 'O'
"""

RESALES_SQL = f"""
SELECT lag(transaction_year) OVER home AS earlier, transaction_year AS later,
       ln(price / lag(price) OVER home) AS growth
FROM (SELECT DISTINCT * FROM {SALES})
WHERE price > 0 AND postcode NOTNULL AND paon NOTNULL AND transaction_date NOTNULL
WINDOW home AS (PARTITION BY postcode, paon, saon, street ORDER BY transaction_date, transaction_id)
QUALIFY earlier < later
"""

STAR_SCHEMA_SQL = f"""
SELECT DISTINCT transaction_id, price,
       coalesce(strftime(transaction_date, '%Y%m%d')::BIGINT, 0) AS date_key,
       dense_rank() OVER (ORDER BY town NULLS FIRST, district NULLS FIRST,
                          county NULLS FIRST) AS place_key,
       dense_rank() OVER (ORDER BY property_type NULLS FIRST, is_new_build NULLS FIRST,
                          duration NULLS FIRST) AS kind_key,
       transaction_date, transaction_year, month(transaction_date)::INTEGER AS transaction_month,
       town, district, county, property_type, is_new_build, duration
FROM {SALES}
"""
