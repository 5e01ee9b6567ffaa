"""DuckDB reference SQL for the exact (non-approximate) campaign queries."""

from holdfast.queries.common_sql import (
    ELIGIBLE,
    GROUPED_SUBSCRIBERS,
    each,
    group_as_of_sql,
)

_SEGMENTS = ("active_ind", "status", "cust_level", "app_user")

SUPPRESS_HOLDOUT = f"""
SELECT * FROM (
    SELECT *, {group_as_of_sql("pair.subs_id", "pair.queued_at")} AS experiment_group
    FROM (
        SELECT campaign_id, subs_id, min(queued_at) AS queued_at
        FROM campaign_audiences WHERE subs_id IS NOT NULL GROUP BY ALL
    ) pair
)
WHERE experiment_group IS DISTINCT FROM 'control'
"""

MESSAGES = f"""(
    SELECT *, {group_as_of_sql("m.subs_id", "m.sent_at")} AS experiment_group
    FROM (SELECT DISTINCT ON (contact_id) * FROM campaign_contacts) m
)"""

HOLDOUT_LEAKAGE_AUDIT = f"""
SELECT
    campaign_id,
    count(*) AS contacts,
    count(*) FILTER (experiment_group = 'control') AS leaked_contacts,
    count(DISTINCT subs_id) FILTER (experiment_group = 'control') AS leaked_subscribers,
    count(*) FILTER (experiment_group IS NULL) AS unassigned_contacts,
    leaked_contacts / contacts AS leak_share,
    min(sent_at) FILTER (experiment_group = 'control') AS first_leak_at
FROM {MESSAGES}
GROUP BY campaign_id
"""

_MONTHS = """(
    SELECT
        dt, subs_id,
        min(revenue_total) FILTER (isfinite(revenue_total)) AS revenue,
        max((active_ind = 1)::INT) AS active
    FROM monthly_mart GROUP BY dt, subs_id
)"""

MEMBERS = f"""(
    WITH months AS {_MONTHS},
    population AS (
        SELECT
            campaign_id, dt, subs_id, (dt + INTERVAL 1 MONTH)::DATE AS later_dt,
            {each("min(coalesce({0}::VARCHAR, 'MISSING')) AS {0}", _SEGMENTS)}
        FROM campaigns JOIN monthly_mart ON dt = baseline_dt
        WHERE {each("(target_{0} IS NULL OR target_{0} = {0})", _SEGMENTS, " AND ")}
        GROUP BY campaign_id, dt, subs_id
    )
    SELECT
        campaign_id, {each("{0}", _SEGMENTS)},
        experiment_group = 'test' AS is_test,
        coalesce(before.revenue, 0) AS baseline,
        IF(later_dt IN (SELECT dt FROM months), coalesce(later.revenue, 0), NULL) AS outcome,
        IF(later_dt IN (SELECT dt FROM months), coalesce(later.active, 0), NULL) AS active
    FROM population p
    JOIN {GROUPED_SUBSCRIBERS} USING (dt, subs_id)
    JOIN months before USING (dt, subs_id)
    LEFT JOIN months later ON later.subs_id = p.subs_id AND later.dt = later_dt
    WHERE experiment_group IN ('control', 'test')
)"""

_EFFECT = """
    count(*) FILTER (NOT is_test) AS control_n,
    count(*) FILTER (is_test) AS test_n,
    avg(outcome) FILTER (NOT is_test) AS control_mean,
    avg(outcome) FILTER (is_test) AS test_mean,
    test_mean - control_mean AS effect
"""

CAMPAIGN_CONTROL_SLICE = f"""
SELECT
    campaign_id,
    {_EFFECT},
    sqrt(
        var_samp(outcome) FILTER (NOT is_test) / nullif(control_n, 0)
        + var_samp(outcome) FILTER (is_test) / nullif(test_n, 0)
    ) AS std_error,
    avg(active) FILTER (NOT is_test) AS control_active_rate,
    avg(active) FILTER (is_test) AS test_active_rate
FROM campaigns LEFT JOIN {MEMBERS} USING (campaign_id)
GROUP BY campaign_id
"""

CAMPAIGN_EFFECT_BY_SEGMENT = f"""
SELECT campaign_id, segment, level_name, {_EFFECT}
FROM {MEMBERS} UNPIVOT (level_name FOR segment IN ({each("{0}", _SEGMENTS)}))
WHERE outcome IS NOT NULL
GROUP BY campaign_id, segment, level_name
"""

CAMPAIGN_EFFECT_ROLLUP = f"""
WITH counted AS (
    SELECT * FROM ({CAMPAIGN_CONTROL_SLICE}) JOIN campaigns USING (campaign_id)
    WHERE effect IS NOT NULL
)
SELECT
    kind AS campaign_kind,
    is_total,
    count(*) AS campaign_count,
    sum(test_n)::BIGINT AS test_n,
    sum(test_n * effect) AS incremental_revenue,
    sum(test_n * effect) / sum(test_n) AS effect
FROM (
    SELECT coalesce(campaign_kind, 'MISSING') AS kind, false AS is_total, * FROM counted
    UNION ALL
    SELECT 'ALL', true, * FROM counted
)
GROUP BY kind, is_total
"""

ADJUSTED_CAMPAIGN_EFFECT = f"""
SELECT
    campaign_id,
    control_n,
    test_n,
    effect AS raw_effect,
    slope AS baseline_slope,
    effect - slope * gap AS adjusted_effect
FROM (
    SELECT
        campaign_id,
        {_EFFECT},
        avg(baseline) FILTER (is_test) - avg(baseline) FILTER (NOT is_test) AS gap,
        IF(
            count(DISTINCT (is_test, baseline)) > 2,
            sum(residual * outcome) / nullif(sum(residual * residual), 0), 0
        ) AS slope
    FROM (
        SELECT *, baseline - avg(baseline) OVER (PARTITION BY campaign_id, is_test) AS residual
        FROM {MEMBERS}
    )
    GROUP BY campaign_id
)
WHERE effect IS NOT NULL
"""

# The constants are the 97.5th and 80th percentiles of the standard normal distribution.
CAMPAIGN_DETECTABLE_EFFECT = f"""
SELECT
    campaign_id,
    count(*) FILTER (NOT is_test) AS control_n,
    count(*) FILTER (is_test) AS test_n,
    avg(baseline) AS baseline_mean,
    (1.959963984540054 + 0.841621233572914) * stddev_samp(baseline)
        * sqrt(count(*) / nullif(control_n * test_n, 0)) AS detectable_effect,
    100 * detectable_effect / nullif(abs(baseline_mean), 0) AS detectable_effect_pct
FROM {MEMBERS}
GROUP BY campaign_id
"""

TREATMENT_HISTORY_JOB = f"""
WITH months AS {_MONTHS}, base AS (
    SELECT *, (dt + INTERVAL 1 MONTH)::DATE AS later_dt
    FROM months SEMI JOIN {ELIGIBLE} USING (dt, subs_id)
), sent AS (
    SELECT
        dt, subs_id,
        count(DISTINCT contact_id) FILTER (date_trunc('month', sent_at) = later_dt) AS contacts,
        count(DISTINCT campaign_id) FILTER (date_trunc('month', sent_at) = later_dt) AS campaigns,
        count(DISTINCT contact_id) FILTER (sent_at < later_dt) AS prior_contacts
    FROM base LEFT JOIN campaign_contacts USING (subs_id)
    GROUP BY ALL
)
SELECT
    b.dt, b.subs_id,
    {group_as_of_sql("b.subs_id", "b.dt")} AS experiment_group,
    (
        SELECT max(assignment_dt) FROM assignment_ledger l
        WHERE l.subs_id = b.subs_id AND l.assignment_dt <= b.dt
    ) AS assignment_dt,
    contacts, campaigns AS campaign_count, prior_contacts,
    coalesce(b.revenue, 0) AS baseline_revenue,
    IF(later_dt IN (SELECT dt FROM months), coalesce(later.revenue, 0), NULL) AS outcome_revenue,
    IF(later_dt IN (SELECT dt FROM months), coalesce(later.active, 0) = 1, NULL) AS outcome_active
FROM base b
JOIN sent USING (dt, subs_id)
LEFT JOIN months later ON later.subs_id = b.subs_id AND later.dt = later_dt
"""

_COHORT_STATS = """
    avg({0}) FILTER (is_test) - avg({0}) FILTER (NOT is_test) AS {0}_gap,
    var_samp({0}) FILTER (is_test) / n_test
        + var_samp({0}) FILTER (NOT is_test) / n_control AS {0}_var
"""

GLOBAL_HOLDOUT_EFFECT = f"""
WITH months AS {_MONTHS}, firsts AS (
    SELECT DISTINCT ON (subs_id) subs_id, assignment_dt, experiment_group
    FROM assignment_ledger ORDER BY subs_id, assignment_dt, created_at, experiment_group
), outcomes AS (
    SELECT
        dt, assignment_dt, experiment_group = 'test' AS is_test,
        coalesce(revenue, 0) AS monthly,
        sum(monthly) OVER (PARTITION BY subs_id ORDER BY dt) AS summed
    FROM firsts
    JOIN (SELECT DISTINCT dt FROM months) ON assignment_dt < dt
    LEFT JOIN months USING (dt, subs_id)
    WHERE experiment_group IN ('control', 'test')
), cohorts AS (
    SELECT
        dt, count(*) FILTER (NOT is_test) AS n_control, count(*) FILTER (is_test) AS n_test,
        {each(_COHORT_STATS, ("monthly", "summed"))}
    FROM outcomes GROUP BY dt, assignment_dt HAVING n_control >= 2 AND n_test >= 2
)
SELECT
    dt, count(*) AS cohort_count,
    sum(n_control)::BIGINT AS control_n, sum(n_test)::BIGINT AS test_n,
    sum(w * monthly_gap) AS effect, sqrt(sum(w * w * monthly_var)) AS std_error,
    sum(w * summed_gap) AS cumulative_effect, sqrt(sum(w * w * summed_var)) AS cumulative_std_error,
    test_n * effect AS incremental_revenue
FROM (SELECT *, n_test / sum(n_test) OVER (PARTITION BY dt) AS w FROM cohorts)
GROUP BY dt
"""
