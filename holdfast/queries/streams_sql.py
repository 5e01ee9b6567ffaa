"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from holdfast.queries.campaigns_sql import MESSAGES
from holdfast.queries.common_sql import ELIGIBLE, group_as_of_sql

STREAM_SUPPRESS_HOLDOUT = f"""
SELECT *, CASE
    WHEN subs_id IS NULL THEN 'quarantine'
    WHEN {group_as_of_sql("a.subs_id", "a.queued_at")} = 'control' THEN 'suppress'
    ELSE 'send'
END AS decision
FROM campaign_audiences a
"""

STREAM_DAILY_LEAKAGE = f"""
SELECT
    campaign_id,
    sent_at::DATE AS sent_dt,
    count(*) AS contacts,
    count(*) FILTER (experiment_group = 'control') AS leaked_contacts
FROM {MESSAGES}
GROUP BY ALL
"""

STREAM_CURRENT_ASSIGNMENTS = """
SELECT DISTINCT ON (subs_id) * EXCLUDE (first_seen_dt, control_share, salt)
FROM assignment_ledger
ORDER BY subs_id, assignment_dt DESC, created_at DESC, experiment_group, COLUMNS(*)
"""

# 3.841458820694124 is the 95th percentile of chi-square with one degree of freedom.
STREAM_LEDGER_MONITOR = """
SELECT
    * EXCLUDE (n),
    (control_count - 0.1 * n) ** 2 / (0.1 * n) + (test_count - 0.9 * n) ** 2 / (0.9 * n) AS chi2,
    (chi2 > 3.841458820694124) IS TRUE AS alarm
FROM (
    SELECT
        assignment_dt,
        count(*) AS row_count,
        count(*) FILTER (experiment_group = 'control') AS control_count,
        count(*) FILTER (experiment_group = 'test') AS test_count,
        count(*) FILTER (experiment_group NOT IN ('control', 'test')) AS other_count,
        nullif(control_count + test_count, 0) AS n
    FROM assignment_ledger
    GROUP BY assignment_dt
)
"""

STREAM_FIRST_ELIGIBLE = f"""
SELECT subs_id, min(dt) AS first_seen_dt, max(dt) AS last_seen_dt
FROM {ELIGIBLE} ANTI JOIN assignment_ledger USING (subs_id)
GROUP BY subs_id
"""
