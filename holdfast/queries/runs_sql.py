"""DuckDB SQL equivalent of month withdrawal, the only ledger job expressible in DuckDB."""

LEDGER_WITHDRAW_MONTH = """
SELECT
    assignment_dt,
    count(*) AS rows_before,
    count(*) FILTER (assignment_dt = DATE '2025-12-01') AS deleted_rows,
    rows_before - deleted_rows AS rows_after,
    count(DISTINCT subs_id) FILTER (subs_id NOT IN (
        SELECT subs_id FROM assignment_ledger WHERE assignment_dt <> DATE '2025-12-01'
    )) AS ids_left_unassigned
FROM assignment_ledger
GROUP BY assignment_dt
"""
