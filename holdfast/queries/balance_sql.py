"""DuckDB SQL equivalents of the balance queries that do not require p-values."""

from holdfast.queries.common_sql import (
    BUCKETED_MART,
    CORE,
    GROUPED_SUBSCRIBERS,
    METRICS,
    STORED_STRATA_COLUMNS,
    key,
    union,
)

_STRATIFIED = f"""(
    SELECT dt, subs_id, experiment_group, min({key(CORE)}) AS strata_key
    FROM {BUCKETED_MART} JOIN {GROUPED_SUBSCRIBERS} USING (dt, subs_id)
    GROUP BY ALL
)"""

_SEGMENT_LEVELS = """
SELECT dt, subs_id, '{0}' AS segment, min(coalesce({0}::VARCHAR, 'MISSING')) AS level_name
FROM monthly_mart GROUP BY dt, subs_id
"""

GROUP_DISTRIBUTION = f"""
SELECT
    dt,
    experiment_group,
    count(*) AS subs_cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY dt) AS subs_share,
    row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, experiment_group)::INT AS sort_no
FROM {GROUPED_SUBSCRIBERS}
GROUP BY dt, experiment_group
"""

_METRIC_VALUES = """
SELECT dt, subs_id, '{0}' AS feature, min({0}::DOUBLE) FILTER (isfinite({0}::DOUBLE)) AS x
FROM monthly_mart GROUP BY dt, subs_id
"""

BALANCE_EFFECT_SIZES = f"""
SELECT
    dt,
    feature,
    count(control) AS control_n,
    count(test) AS test_n,
    (avg(test) - avg(control)) / nullif(sqrt(var_samp(test) / 2 + var_samp(control) / 2), 0)
        AS standardized_difference,
    IF(
        var_samp(test) + var_samp(control) = 0,
        min(test) <> min(control),
        abs(standardized_difference) > 0.1
    ) AS is_material
FROM (
    SELECT
        *,
        IF(experiment_group = 'control', x, NULL) AS control,
        IF(experiment_group = 'test', x, NULL) AS test
    FROM ({union(_METRIC_VALUES, METRICS)}) JOIN {GROUPED_SUBSCRIBERS} USING (dt, subs_id)
)
GROUP BY dt, feature
"""

STRATA_BALANCE = f"""
SELECT *, max(abs_deviation) OVER (PARTITION BY dt) AS max_abs_deviation
FROM (
    SELECT
        dt,
        strata_key,
        count(*) FILTER (experiment_group = 'control') AS control_count,
        count(*) FILTER (experiment_group = 'test') AS test_count,
        control_count + test_count AS total_count,
        control_count / total_count AS control_share,
        abs(control_share - 0.1) AS abs_deviation
    FROM {_STRATIFIED}
    WHERE experiment_group IN ('control', 'test')
    GROUP BY dt, strata_key
)
"""

TOP_STRATA = f"""
SELECT *, row_number() OVER (PARTITION BY dt ORDER BY control_share, strata_key)::INT AS share_no
FROM (
    SELECT
        dt,
        strata_key,
        count(*) AS total_rows,
        count(*) FILTER (experiment_group = 'control') / count(*) AS control_share,
        row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, strata_key)::INT AS size_no
    FROM {_STRATIFIED}
    GROUP BY dt, strata_key
)
WHERE size_no <= 15
"""

SEGMENT_BALANCE = f"""
SELECT
    *,
    control_count / nullif(sum(control_count) OVER (PARTITION BY dt, segment), 0) AS control_share,
    test_count / nullif(sum(test_count) OVER (PARTITION BY dt, segment), 0) AS test_share,
    control_share - test_share AS share_gap
FROM (
    SELECT
        dt,
        segment,
        level_name,
        count(*) FILTER (experiment_group = 'control') AS control_count,
        count(*) FILTER (experiment_group = 'test') AS test_count
    FROM ({union(_SEGMENT_LEVELS, ("status", *STORED_STRATA_COLUMNS))})
    JOIN {GROUPED_SUBSCRIBERS} USING (dt, subs_id)
    WHERE experiment_group IN ('control', 'test')
    GROUP BY ALL
)
"""

COHORT_ATTRITION = """
SELECT
    assignment_dt AS cohort_dt,
    experiment_group,
    months.dt,
    count(DISTINCT members.subs_id) AS cohort_size,
    count(DISTINCT m.subs_id) AS present_count,
    count(DISTINCT m.subs_id) FILTER (active_ind = 1) AS active_count,
    active_count / cohort_size AS active_share
FROM (
    SELECT DISTINCT ON (subs_id) * FROM assignment_ledger
    ORDER BY subs_id, assignment_dt, created_at, experiment_group
) members
JOIN (SELECT DISTINCT dt FROM monthly_mart) months ON months.dt >= assignment_dt
LEFT JOIN monthly_mart m ON m.subs_id = members.subs_id AND m.dt = months.dt
WHERE experiment_group IN ('control', 'test')
GROUP BY 1, 2, 3
"""
