"""DuckDB reference SQL for the population queries."""

from holdfast.queries.common_sql import (
    BUCKETED_MART,
    CORE,
    ELIGIBLE,
    MONTH_END_SNAPSHOTS,
    each,
    key,
)

ELIGIBLE_IDS = f"SELECT dt, subs_id FROM {ELIGIBLE}"

ELIGIBILITY_FUNNEL = f"""
SELECT
    dt,
    count(DISTINCT subs_id) AS listed,
    count(DISTINCT subs_id) FILTER (is_live) AS live,
    count(DISTINCT subs_id) FILTER (is_live AND is_own_brand) AS own_brand,
    count(DISTINCT subs_id) FILTER (is_live AND is_own_brand AND is_commercial) AS commercial,
    count(DISTINCT subs_id) FILTER (is_live AND is_own_brand AND is_commercial AND is_human)
        AS eligible
FROM {MONTH_END_SNAPSHOTS}
GROUP BY dt
"""

POPULATION_FLOW = f"""
WITH stays AS (SELECT subs_id, list(dt) AS months FROM {ELIGIBLE} GROUP BY subs_id),
states AS (
    SELECT
        dt,
        list_contains(months, dt) AS is_in,
        list_contains(months, (dt - INTERVAL 1 MONTH)::DATE) AS was_in,
        list_min(months) < dt AS was_ever_in
    FROM (SELECT DISTINCT dt FROM {MONTH_END_SNAPSHOTS})
    LEFT JOIN stays ON list_min(months) <= dt
)
SELECT
    dt,
    count(*) FILTER (is_in) AS eligible_count,
    count(*) FILTER (is_in AND NOT was_ever_in) AS new_count,
    count(*) FILTER (is_in AND was_in) AS retained_count,
    count(*) FILTER (is_in AND was_ever_in AND NOT was_in) AS returned_count,
    count(*) FILTER (was_in AND NOT is_in) AS left_count
FROM states
GROUP BY dt
"""

_FEATURES = """
    cust_level, status, periodicity, balance_end, tranz_flag, days_without_payment, total_recharge,
    flag_4g, usage_internet, revenue_total_interconnect, revenue_total, active_ind, region,
    flag_abonka, total_mou, first_sim, app_user, balance_user, multiplay, lifetime_total
"""
_MEASURES = (
    "balance_end",
    "total_recharge",
    "usage_internet",
    "revenue_total_interconnect",
    "revenue_total",
    "total_mou",
)
_HISTORY = (
    "experiment_group",
    "is_control",
    "assignment_dt",
    "first_seen_dt",
    "split_hash",
    "control_share",
    "salt",
    "assignment_version",
)


def build_slice_sql(month: str) -> str:
    """Build the query for a month's eligible subscribers, with features and any assignment."""
    return f"""
    SELECT subs_id, {_FEATURES}, {each("{0} AS existing_{0}", _HISTORY)}
    FROM (
        SELECT DISTINCT ON (subs_id) subs_id, {_FEATURES}
        FROM (SELECT * REPLACE ({each("nullif({0}, 'NaN') AS {0}", _MEASURES)}) FROM monthly_mart)
        SEMI JOIN {ELIGIBLE} USING (dt, subs_id)
        WHERE dt = DATE '{month}'
        ORDER BY subs_id, {_FEATURES}
    )
    LEFT JOIN (
        SELECT DISTINCT ON (subs_id) * FROM assignment_ledger
        WHERE assignment_dt <= DATE '{month}'
        ORDER BY subs_id, assignment_dt DESC, created_at DESC, experiment_group, COLUMNS(*)
    ) USING (subs_id)
    """


REPORT_SLICE = build_slice_sql("2026-02-01")

ASSIGNMENT_GAPS = f"""
SELECT
    dt,
    subs_id,
    (SELECT min(assignment_dt) FROM assignment_ledger l WHERE l.subs_id = e.subs_id)
        AS later_assignment_dt,
    subs_id IN (SELECT subs_id FROM assignment_ledger) AS blocks_rerun,
    dt IN (SELECT assignment_dt FROM assignment_ledger) AS month_has_batch
FROM {ELIGIBLE} e
SEMI JOIN monthly_mart USING (dt, subs_id)
WHERE NOT EXISTS (
    SELECT 1 FROM assignment_ledger l WHERE l.subs_id = e.subs_id AND assignment_dt <= e.dt
)
"""

SOURCE_RECONCILIATION = f"""
SELECT * FROM (
    SELECT
        dt, subs_id,
        e.subs_id IS NOT NULL AS eligible,
        coalesce(n_rows, 0) AS mart_rows,
        coalesce(n_distinct, 0) AS distinct_rows,
        coalesce(n_strata, 0) AS strata_count,
        coalesce(n_lines, 0) AS snapshot_rows,
        CASE
            WHEN mart_rows = 0 THEN 'no_mart_row'
            WHEN snapshot_rows = 0 THEN 'no_snapshot'
            WHEN strata_count > 1 THEN 'strata_conflict'
            WHEN distinct_rows > 1 THEN 'value_conflict'
            WHEN mart_rows > 1 THEN 'exact_copies'
        END AS finding
    FROM (
        SELECT
            dt, subs_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
            count(DISTINCT {key(CORE)}) AS n_strata
        FROM (SELECT *, count(*) AS copies FROM {BUCKETED_MART} GROUP BY ALL)
        GROUP BY dt, subs_id
    )
    FULL JOIN {ELIGIBLE} e USING (dt, subs_id)
    LEFT JOIN (
        SELECT dt, subs_id, count(*) AS n_lines FROM {MONTH_END_SNAPSHOTS} GROUP BY ALL
    ) USING (dt, subs_id)
)
WHERE finding IS NOT NULL
"""
