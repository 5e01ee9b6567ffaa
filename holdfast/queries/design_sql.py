"""DuckDB reference SQL for the exact (non-approximate) strata design queries."""

from holdfast.queries.common_sql import (
    BUCKETED_MART,
    BUCKETS,
    CANDIDATES,
    CORE,
    DATASET,
    STORED_STRATA_COLUMNS,
    each,
    key,
    column_statistics_sql,
    union,
)

_SIZE_STATS = f"""
    count(*) AS n_strata,
    avg(size) AS mean_strata_size,
    quantile_cont(size, 0.5) AS median_strata_size,
    quantile_cont(size, 0.1) AS p10_strata_size,
    quantile_cont(size, 0.9) AS p90_strata_size,
    max(size) AS largest_stratum,
    {each("count(*) FILTER (size < {0}) AS strata_lt_{0}", (5, 10, 50))},
    {each("100 * sum(IF(size < {0}, size, 0)) / sum(size) AS rows_share_lt_{0}_pct", (5, 10))},
    {each("100 * sum(IF(size < {0}, size, 0)) / sum(size) AS rows_share_lt_{0}_pct", (20, 50))}
"""
_FRAGMENTATION_VERDICT = """
    CASE
        WHEN rows_share_lt_10_pct > 10 OR median_strata_size < 10 THEN 'no'
        WHEN rows_share_lt_20_pct > 15 THEN 'borderline'
        ELSE 'yes'
    END AS verdict
"""
_CAPACITY_VERDICT = """
    CASE
        WHEN d.median_strata_size < 5 OR d.rows_share_lt_10_pct >= 0.5 THEN 'no'
        WHEN d.n_strata > 1.15::DOUBLE * base.n_strata THEN 'borderline'
        WHEN d.rows_share_lt_10_pct - base.rows_share_lt_10_pct > 0.03 THEN 'borderline'
        ELSE 'acceptable'
    END
"""
_LEVEL_COUNT = "count(DISTINCT coalesce({0}::VARCHAR, 'MISSING'))::HUGEINT"


def _design_stats_sql(name: str, key_columns: tuple, extra_columns: tuple = ()) -> str:
    group_by = [
        "dt",
        *([key(key_columns)] if key_columns else []),
        *[key((column,)) for column in extra_columns],
    ]
    max_strata_expr = each(_LEVEL_COUNT, ("dt", *key_columns, *extra_columns), " * ")
    return f"""
    SELECT * FROM (
        SELECT dt, '{name}' AS design, {len(key_columns + extra_columns)} AS n_features, {_SIZE_STATS}
        FROM (SELECT dt, count(*) AS size FROM {BUCKETED_MART} GROUP BY {", ".join(group_by)})
        GROUP BY dt
    )
    JOIN (SELECT dt, {max_strata_expr} AS possible FROM {BUCKETED_MART} GROUP BY dt) USING (dt)
    """


SPLIT_COLUMN_SELECTION = f"""
SELECT
    field_name,
    feature IS NOT NULL AS field_exists,
    missing_pct,
    unique_values,
    IF(field_exists, split_role, 'not_available') AS decision,
    (
        (split_role = 'stratify' AND missing_pct <= 35 AND unique_values <= 100)
        OR (split_role = 'ks_check' AND kind = 'numeric')
    ) IS TRUE AS accepted
FROM field_policy
LEFT JOIN {column_statistics_sql(BUCKETED_MART)} ON feature = field_name
"""

_SUGGESTED_DECISION = """CASE split_role
    WHEN 'stratify' THEN 'mandatory_for_holdout'
    WHEN 'candidate_stratify' THEN 'optional_candidate_or_campaign_specific'
    WHEN 'ks_check' THEN 'monitor_after_split'
    WHEN 'exclude' THEN 'do_not_use_in_split'
    ELSE 'discuss'
END"""

# The selection form, excluding its free-text instruction.
SELECTION_FORM_FIELDS = f"""
SELECT
    field_name,
    field_type,
    note AS short_description,
    split_role AS current_recommended_role,
    {_SUGGESTED_DECISION} AS suggested_business_decision,
    '' AS business_priority, '' AS business_decision,
    '' AS campaign_examples, '' AS business_comment,
    feature IS NOT NULL AS exists_in_slice,
    missing_pct,
    unique_values,
    row_number() OVER (ORDER BY split_role NULLS LAST, field_type NULLS LAST, field_name) AS sort_no
FROM field_policy
LEFT JOIN {column_statistics_sql(f"(SELECT *, {BUCKETS} FROM {DATASET})")} ON feature = field_name
"""

FIELD_POLICY_REPORT = f"""
SELECT
    field_name,
    split_role,
    note,
    (SELECT count(*) FROM field_requests r WHERE r.field_name = f.field_name) AS request_count,
    feature IS NOT NULL AS field_exists,
    field_name IN {CORE} AS is_core,
    missing_pct,
    unique_values,
    {_SUGGESTED_DECISION} AS suggested_decision
FROM (SELECT field_name FROM field_policy UNION SELECT field_name FROM field_requests) f
LEFT JOIN field_policy USING (field_name)
LEFT JOIN {column_statistics_sql(BUCKETED_MART)} ON feature = field_name
WHERE field_name IS NOT NULL
"""

STRATA_DESIGN_SUMMARY = f"""
SELECT
    dt, design, n_strata, mean_strata_size, median_strata_size, p10_strata_size, p90_strata_size,
    largest_stratum, strata_lt_5, strata_lt_10, strata_lt_50
FROM ({_design_stats_sql("without_buckets", STORED_STRATA_COLUMNS)} UNION ALL {_design_stats_sql("current_core", CORE)})
"""

_WITH_ALL_CANDIDATES = _design_stats_sql("core_plus_all_candidates", CORE, CANDIDATES)
_SWEEP_QUERIES = [
    _design_stats_sql("current_core", CORE),
    *[_design_stats_sql(f"core_plus_{name}", CORE, (name,)) for name in CANDIDATES],
    _WITH_ALL_CANDIDATES,
]

CANDIDATE_DESIGN_SWEEP = f"""
SELECT * EXCLUDE (mean_strata_size, largest_stratum, strata_lt_5, possible),
    {_FRAGMENTATION_VERDICT}
FROM ({" UNION ALL ".join(_SWEEP_QUERIES)})
"""

DESIGN_METRICS_LONG = f"WITH sweep AS ({CANDIDATE_DESIGN_SWEEP}) " + union(
    "SELECT dt, design, '{0}' AS metric, {0}::DOUBLE AS metric_value FROM sweep",
    ("n_strata", "rows_share_lt_10_pct", "rows_share_lt_20_pct", "median_strata_size"),
)

DESIGN_DEPTH_LADDER = f"""
SELECT
    dt, design::INT AS depth, n_strata, median_strata_size, rows_share_lt_10_pct,
    rows_share_lt_20_pct, {_FRAGMENTATION_VERDICT}
FROM ({" UNION ALL ".join(_design_stats_sql(str(depth), (), STORED_STRATA_COLUMNS[:depth]) for depth in range(8))})
"""

DESIGN_CAPACITY = f"""
WITH base AS ({_design_stats_sql("core_mandatory", CORE)})
SELECT
    dt,
    d.design,
    d.possible::DECIMAL(38) AS theoretical_max_groups,
    d.n_strata AS observed_strata,
    d.median_strata_size,
    d.rows_share_lt_10_pct,
    d.rows_share_lt_20_pct,
    IF(d.design = base.design, 'baseline', {_CAPACITY_VERDICT}) AS verdict
FROM (SELECT * FROM base UNION ALL {_SWEEP_QUERIES[1]} UNION ALL {_WITH_ALL_CANDIDATES}) d
JOIN base USING (dt)
"""

STRATA_DESIGN_REVIEW_JOB = f"""
WITH dataset AS (SELECT *, {BUCKETS} FROM {DATASET}),
fields AS (
    SELECT field_name, CASE
        WHEN field_name NOT IN (SELECT column_name FROM (DESCRIBE {BUCKETED_MART})) THEN 'no'
        WHEN split_role = 'ks_check' THEN 'only_after_bucketing'
        ELSE 'yes'
    END AS add_to_core_possible
    FROM field_policy
    WHERE field_name NOT IN {CORE} AND split_role IS DISTINCT FROM 'exclude'
),
base AS (
    SELECT {_SIZE_STATS}, (SELECT {each(_LEVEL_COUNT, CORE, " * ")} FROM dataset) AS possible
    FROM (SELECT count(*) AS size FROM dataset GROUP BY {key(CORE)})
),
added AS (
    SELECT field_name, count(DISTINCT level) AS levels, {_SIZE_STATS}
    FROM (
        SELECT field_name, level, count(*) AS size
        FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'MISSING'), {key(CORE)} AS core FROM dataset)
        UNPIVOT (level FOR field_name IN (COLUMNS(* EXCLUDE (core))))
        GROUP BY field_name, level, core
    )
    GROUP BY field_name
),
judged AS (
    SELECT
        field_name,
        'yes' AS add_to_core_possible,
        d.n_strata AS observed_strata,
        (base.possible * levels)::DECIMAL(38) AS theoretical_max_groups,
        d.median_strata_size,
        d.rows_share_lt_10_pct,
        d.rows_share_lt_20_pct,
        {_CAPACITY_VERDICT} AS verdict
    FROM (SELECT *, (SELECT base FROM base) AS base FROM added) d
)
SELECT
    *,
    row_number() OVER (ORDER BY add_to_core_possible, observed_strata, field_name)::INT AS sort_no
FROM fields
LEFT JOIN judged USING (field_name, add_to_core_possible)
"""

_MONTHLY_LEVEL = """
SELECT dt, subs_id, '{0}' AS feature, min(coalesce({0}::VARCHAR, 'MISSING')) AS level
FROM monthly_mart GROUP BY dt, subs_id
"""

STRATA_COLUMN_STABILITY = f"""
WITH levels AS ({union(_MONTHLY_LEVEL, STORED_STRATA_COLUMNS + CANDIDATES)})
SELECT
    now.dt,
    feature,
    count(*) AS compared,
    count(*) FILTER (now.level <> earlier.level) AS changed,
    changed / compared AS changed_share
FROM levels now JOIN levels earlier USING (subs_id, feature)
WHERE earlier.dt = now.dt - INTERVAL 1 MONTH
GROUP BY now.dt, feature
"""

_MERGES = [f"""
    depth_{depth} AS (
        SELECT * REPLACE (
            {depth} AS depth, count(*) OVER (PARTITION BY dt, levels[:{depth}]) AS stratum_size
        )
        FROM depth_{depth + 1} WHERE stratum_size < 10
    )""" for depth in range(7, -1, -1)]

SMALL_STRATA_COLLAPSE = f"""
WITH depth_8 AS (
    SELECT
        dt, subs_id, 8 AS depth, 0 AS stratum_size,
        min([{each("coalesce({0}::VARCHAR, 'MISSING')", STORED_STRATA_COLUMNS)}]) AS levels
    FROM monthly_mart GROUP BY dt, subs_id
), {",".join(_MERGES)}
SELECT
    dt, subs_id, depth,
    IF(depth = 0, 'ALL', array_to_string(levels[:depth], '|')) AS strata_key,
    stratum_size
FROM ({union("SELECT * FROM depth_{0}", tuple(range(8)))})
WHERE stratum_size >= 10 OR depth = 0
"""
