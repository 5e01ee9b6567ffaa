"""DuckDB SQL equivalents of the exact (non-approximate) profiling queries."""

from holdfast.queries.common_sql import (
    CANDIDATES,
    DATASET,
    METRICS,
    STORED_STRATA_COLUMNS,
    unpivot_sql,
    each,
    column_statistics_sql,
)

_CELLS = unpivot_sql("monthly_mart")
_STATISTICS = column_statistics_sql("monthly_mart")
_QUALITY_ORDER_BY = "missing_pct DESC, unique_values DESC, feature"

DESCRIBE_ALL = f"""
SELECT
    feature,
    n AS value_count,
    IF(kind = 'text' AND n > 0, unique_values, NULL) AS unique_values,
    top_value, top_freq, mean, std, min_value, p25, p50, p75, max_value
FROM {_STATISTICS}
LEFT JOIN (
    SELECT DISTINCT ON (feature) feature, text AS top_value, count(*) AS top_freq
    FROM {_CELLS}
    WHERE kind = 'text' AND text IS NOT NULL
    GROUP BY feature, text
    ORDER BY feature, top_freq DESC, text
) USING (feature)
"""

_TEXT_COLUMNS = """
    ctn, cust_level, status, region_cell, price_plan, price_plan_local, periodicity,
    prev_price_plan, orig_price_plan, ivr_lang, tac, cell_id, dev_name, dev_type, flag_device_4g,
    os_name, region, imei, cell_max, gender, age
"""

DATASET_OVERVIEW = f"""
WITH types AS (
    SELECT column_type AS name FROM (DESCRIBE monthly_mart) WHERE column_name <> 'subs_id'
),
levels AS (
    SELECT dt, feature, count(DISTINCT text) AS levels
    FROM monthly_mart UNPIVOT INCLUDE NULLS (text FOR feature IN ({_TEXT_COLUMNS}))
    GROUP BY ALL
)
SELECT
    dt,
    count(*) AS row_count,
    (SELECT count(*) + 1 FROM types)::INT AS column_count,
    'subs_id' AS id_column,
    count(*) - count(DISTINCT subs_id) AS duplicate_ids,
    (SELECT count(*) FROM types WHERE name NOT IN ('VARCHAR', 'DATE', 'TIMESTAMP'))::INT
        AS numeric_features,
    (SELECT count(*) FROM types WHERE name = 'VARCHAR')::INT AS categorical_features,
    (SELECT count(*) FROM levels l WHERE l.dt = m.dt AND levels <= 200)::INT
        AS low_cardinality_features,
    (SELECT count(*) FROM types WHERE name IN ('DATE', 'TIMESTAMP'))::INT AS date_features
FROM monthly_mart m
GROUP BY dt
"""

MISSING_REPORT = f"""
SELECT
    feature,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type,
    missing_pct,
    unique_values,
    unique_values <= 1 AS is_constant,
    kind = 'text' AND unique_values > 200 AS is_high_cardinality,
    kind = 'text' AND unique_values <= 200 AS selected_for_profile,
    row_number() OVER (ORDER BY {_QUALITY_ORDER_BY})::INT AS sort_no
FROM {_STATISTICS}
"""

NUMERIC_PROFILE = f"""
SELECT feature, n, zero_pct, mean, std, min_value, p01, p50, p99, max_value, skew, kurtosis
FROM {_STATISTICS}
WHERE kind = 'numeric' AND feature <> 'subs_id'
"""

OUTLIER_RATES = f"""
SELECT feature, n, iqr_outlier_pct, z_outlier_pct
FROM {_STATISTICS}
WHERE kind = 'numeric' AND feature <> 'subs_id'
"""

DATE_SENTINEL_PROFILE = f"""
SELECT feature, sentinel_pct, min_date, max_date FROM {_STATISTICS} WHERE kind = 'date'
"""

_CLIPPED = """
CASE WHEN isfinite({0}::DOUBLE) THEN least(
    greatest({0}, quantile_cont({0}::DOUBLE, 0.01) FILTER (isfinite({0}::DOUBLE)) OVER month),
    quantile_cont({0}::DOUBLE, 0.99) FILTER (isfinite({0}::DOUBLE)) OVER month
) END AS {0}
"""

WINSORIZE = f"""
SELECT dt, subs_id, ctn, {each(_CLIPPED, METRICS)}
FROM monthly_mart
WINDOW month AS (PARTITION BY dt)
"""

CLIPPED_HISTOGRAM = f"""
WITH numbers AS (SELECT * FROM {_CELLS} WHERE feature IN {METRICS} AND number IS NOT NULL),
limits AS (
    SELECT feature, quantile_cont(number, 0.01) AS low, quantile_cont(number, 0.99) AS high
    FROM numbers GROUP BY feature
),
placed AS (
    SELECT feature, IF(
        low = high, 1,
        least(40, floor(40 * (least(greatest(number, low), high) - low) / (high - low)) + 1)
    ) AS bin_no, number
    FROM numbers JOIN limits USING (feature)
)
SELECT
    feature,
    bin_no::INT AS bin_no,
    low + (bin_no - 1) * (high - low) / 40 AS bin_low,
    low + bin_no * (high - low) / 40 AS bin_high,
    count(number) AS row_count
FROM (SELECT *, unnest(generate_series(1, IF(low = high, 1, 40))) AS bin_no FROM limits)
LEFT JOIN placed USING (feature, bin_no)
GROUP BY ALL
"""

TOP_CATEGORIES = f"""
SELECT
    feature,
    level_name,
    count(*) AS row_count,
    100.0 * count(*) / (SELECT count(*) FROM monthly_mart) AS share_pct,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, level_name)::INT AS sort_no
FROM (SELECT *, coalesce(text, 'MISSING') AS level_name FROM {_CELLS})
WHERE kind = 'text' OR feature IN {STORED_STRATA_COLUMNS + CANDIDATES}
GROUP BY feature, level_name
QUALIFY sort_no <= 10
"""

_RISKS = f"""(
    SELECT risk, feature, metric_value
    FROM (
        SELECT
            feature,
            missing_pct AS missing,
            sentinel_pct AS sentinel,
            IF(feature = 'subs_id', NULL, iqr_outlier_pct) AS outliers,
            IF(feature = 'subs_id', NULL, abs(skew)) AS skew
        FROM {_STATISTICS}
    )
    UNPIVOT (metric_value FOR risk IN (missing, sentinel, outliers, skew))
)"""

QUALITY_RISKS = f"""
SELECT *, count(*) OVER (PARTITION BY risk)::INT AS features_at_risk
FROM {_RISKS}
WHERE CASE risk
    WHEN 'missing' THEN metric_value >= 30
    WHEN 'sentinel' THEN metric_value > 0
    WHEN 'outliers' THEN metric_value >= 5
    WHEN 'skew' THEN metric_value >= 2
END
"""

TOP_RISK_FEATURES = f"""
SELECT
    *,
    row_number() OVER (PARTITION BY risk ORDER BY round(metric_value, 6) DESC, feature)::INT
        AS sort_no
FROM {_RISKS}
WHERE metric_value > 0 OR risk IN ('outliers', 'skew')
QUALIFY sort_no <= IF(risk = 'sentinel', 10, 15)
"""

_CLASSIFIED = f"""(
    SELECT *, CASE
        WHEN feature IN ('subs_id', 'ctn', 'imei', 'tac', 'cell_id', 'cell_max')
            THEN 'identifier_or_device'
        WHEN kind = 'date' THEN 'date_or_datetime'
        WHEN kind = 'numeric' THEN IF(unique_values <= 2, 'binary_numeric', 'numeric')
        ELSE 'categorical'
    END AS family
    FROM {column_statistics_sql(DATASET)}
)"""
_NUMERIC_STATS = tuple(
    "zero_pct mean std min_value p01 p50 p99 max_value skew kurtosis iqr_outlier_pct "
    "z_outlier_pct".split()
)

# Feature passport statistics, excluding the free-form list of most frequent values.
PASSPORT_FIGURES = f"""
SELECT
    feature, family, missing_pct, unique_values,
    {each("IF(family LIKE '%numeric', {0}, NULL) AS {0}", _NUMERIC_STATS)},
    sentinel_pct, min_date, max_date,
    row_number() OVER (ORDER BY family, {_QUALITY_ORDER_BY})::INT AS sort_no
FROM {_CLASSIFIED}
"""

MODELING_RECOMMENDATIONS_JOB = f"""
WITH decided AS (
    SELECT
        feature, family, missing_pct, unique_values,
        CASE
            WHEN feature IN ('gender', 'age') THEN 'exclude_sensitive'
            WHEN family = 'identifier_or_device' THEN 'exclude_identifier'
            WHEN kind = 'date' THEN 'transform_to_recency'
            WHEN unique_values < 2 THEN 'exclude_constant'
            WHEN kind = 'text' AND unique_values > 200 THEN 'transform_high_cardinality'
            WHEN missing_pct >= 40 THEN 'use_with_missing_flag'
            ELSE 'use_in_model'
        END AS action,
        CASE
            WHEN action = 'use_in_model' THEN 'raw' WHEN action LIKE 'exclude%' THEN 'exclude'
            ELSE 'transform'
        END AS shortlist
    FROM {_CLASSIFIED}
)
SELECT *, IF(row_number() OVER list <= 20, row_number() OVER list, NULL)::INT AS shortlist_no
FROM decided
WINDOW list AS (PARTITION BY shortlist ORDER BY family, {_QUALITY_ORDER_BY})
"""
