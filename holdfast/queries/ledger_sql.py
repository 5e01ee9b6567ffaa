"""DuckDB reference SQL for the ledger queries."""


def _share(numerator: str, denominator: str) -> str:
    """Build a ratio expression rounded half to even at six decimals, using integer arithmetic."""
    quotient = f"{numerator} * 1000000 // {denominator}"
    remainder = f"{numerator} * 1000000 % {denominator}"
    return f"({quotient} + (2 * ({remainder}) + ({quotient}) % 2 > {denominator})::INT) / 1e6"


LATEST_ASSIGNMENT_ASOF = """
SELECT DISTINCT ON (subs_id) * FROM assignment_ledger
WHERE assignment_dt <= DATE '2026-01-01'
ORDER BY subs_id, assignment_dt DESC, created_at DESC, experiment_group, COLUMNS(*)
"""

LEDGER_BATCH_SUMMARY = f"""
SELECT
    assignment_dt,
    count(*) AS inserted_rows,
    {_share("sum(is_control)", "count(*)")} AS control_share_inserted
FROM assignment_ledger
GROUP BY assignment_dt
"""

LEDGER_SUMMARY = f"""
SELECT
    count(*) AS total_assigned,
    coalesce(sum(is_control), 0)::BIGINT AS control_cnt,
    {_share("sum(is_control)", "nullif(count(*), 0)")} AS control_share_global,
    count(*) - count(DISTINCT subs_id) AS duplicate_rows_cnt
FROM assignment_ledger
"""

GROUP_SHARE_SUMMARY = f"""
SELECT
    experiment_group,
    CASE experiment_group
        WHEN 'control' THEN 'HOLDOUT' WHEN 'test' THEN 'TARGET' ELSE 'UNKNOWN_GROUP'
    END AS group_short_name,
    count(*) AS subs_cnt,
    {_share("count(*)", "(SELECT count(*) FROM assignment_ledger)")} AS subs_share,
    row_number() OVER (ORDER BY count(*) DESC, experiment_group)::INT AS sort_no
FROM assignment_ledger
GROUP BY experiment_group
"""

DUPLICATE_ID_GUARD = """
SELECT
    assignment_dt,
    count(*) FILTER (copies > 1) AS duplicate_ids,
    (sum(copies) - count(*))::BIGINT AS surplus_rows,
    coalesce(array_to_string((list(subs_id ORDER BY subs_id) FILTER (copies > 1))[:10], ','), '')
        AS first_ids,
    max(copies) = 1 AS ok
FROM (SELECT assignment_dt, subs_id, count(*) AS copies FROM assignment_ledger GROUP BY ALL)
GROUP BY assignment_dt
"""

LEDGER_INTEGRITY_AUDIT = """
SELECT
    subs_id,
    count(*) AS row_count,
    count(DISTINCT assignment_dt) AS month_count,
    count(DISTINCT experiment_group) > 1 AS group_changed,
    bool_or(experiment_group NOT IN ('control', 'test')) AS unknown_group,
    bool_or(
        CASE experiment_group
            WHEN 'control' THEN is_control <> 1 WHEN 'test' THEN is_control <> 0 ELSE false
        END
    ) AS flag_mismatch,
    count(DISTINCT (salt, split_hash)) > count(DISTINCT salt) AS hash_conflict
FROM assignment_ledger
GROUP BY subs_id
HAVING row_count > 1 OR group_changed OR unknown_group OR flag_mismatch OR hash_conflict
"""
