"""DuckDB SQL equivalents of the bucket, quota and MD5 split queries (DuckDB lacks BLAKE2b)."""

from holdfast.queries.common_sql import (
    BUCKETED_MART,
    BUCKETS,
    CORE,
    STORED_STRATA_COLUMNS,
    key,
)
from holdfast.queries.population_sql import REPORT_SLICE


def _build_quartiles_sql(
    table: str, source_col: str, prefix: str, labels: list[str]
) -> str:
    return f"""(
        WITH smallest AS (
            SELECT dt, subs_id, min({source_col}) FILTER (isfinite({source_col})) AS v
            FROM {table} GROUP BY dt, subs_id
        ),
        ranked AS (
            SELECT
                *,
                row_number() OVER (PARTITION BY dt, v > 0 ORDER BY v, subs_id) AS r,
                count(*) OVER (PARTITION BY dt, v > 0) AS n,
                least(4, count(DISTINCT v) OVER (PARTITION BY dt, v > 0)) AS b
            FROM smallest
        )
        SELECT dt, subs_id, CASE
            WHEN v > 0 THEN '{prefix}_' || {labels}[
                IF(n = 1, 1, greatest(1, ((r - 1) * b + n - 2) // greatest(n - 1, 1)))
            ]
            WHEN v = 0 THEN '{prefix}_ZERO'
            ELSE 'UNKNOWN'
        END AS {prefix.lower()}_bucket
        FROM ranked
    )"""


def _build_arpu_traffic_quartiles_sql(table: str) -> str:
    arpu_sql = _build_quartiles_sql(
        table, "revenue_total_interconnect", "ARPU", ["LOW", "MID", "HIGH", "TOP"]
    )
    traffic_sql = _build_quartiles_sql(
        table, "usage_internet", "TRAFFIC", ["LIGHT", "MID", "HEAVY", "TOP"]
    )
    return f"SELECT * FROM {arpu_sql} JOIN {traffic_sql} USING (dt, subs_id)"


def _build_quotas_sql(table: str, control_share: float) -> str:
    return f"""(
        SELECT
            dt,
            strata_key,
            n,
            floor(fair)::BIGINT AS base_quota,
            base_quota + (
                row_number() OVER (month ORDER BY fair - floor(fair) DESC, n DESC, strata_key)
                <= round_even(sum(n) OVER month * {control_share}::DOUBLE, 0) - sum(floor(fair)) OVER month
            )::INT AS quota
        FROM (
            SELECT dt, strata_key, count(*) AS n, count(*) * {control_share}::DOUBLE AS fair
            FROM {table} GROUP BY dt, strata_key
        )
        WINDOW month AS (PARTITION BY dt)
    )"""


_MD5_SPLIT = f"""(
    SELECT *, IF(
        row_number() OVER (PARTITION BY strata_key ORDER BY split_hash, subs_id) <= quota,
        'control', 'test'
    ) AS experiment_group
    FROM (
        SELECT *, ('0x' || md5(subs_id || '|holdout_v1')[:16])::UBIGINT::DECIMAL(20) AS split_hash
        FROM units
    )
    JOIN {_build_quotas_sql("units", 0.1)} USING (dt, strata_key)
)"""

BEHAVIOR_BUCKETS = f"""
SELECT dt, subs_id, tenure_bucket, arpu_bucket, traffic_bucket, {key(CORE)} AS strata_key
FROM {BUCKETED_MART}
"""

_PAYMENT_GAP = """IF(days_without_payment = 0, '0d', ['1-3d', '4-7d', '8-15d', '16-30d', '30d+'][
    1 + len([edge FOR edge IN [3, 7, 15, 30] IF days_without_payment > edge])
])"""

PAYMENT_GAP_BUCKET = (
    f"SELECT dt, subs_id, {_PAYMENT_GAP} AS payment_gap_bucket FROM monthly_mart"
)

QUANTILE_BUCKETS = _build_arpu_traffic_quartiles_sql("monthly_mart")

KEYED_SUBSCRIBERS = f"""
SELECT dt, subs_id, min({key(STORED_STRATA_COLUMNS)}) AS strata_key FROM monthly_mart GROUP BY dt, subs_id
"""

STRATA_QUOTAS = f"""
WITH units AS ({KEYED_SUBSCRIBERS})
SELECT dt, 5 AS control_pct, * EXCLUDE (dt) FROM {_build_quotas_sql("units", 0.05)}
UNION ALL
SELECT dt, 10 AS control_pct, * EXCLUDE (dt) FROM {_build_quotas_sql("units", 0.1)}
"""

STUDY_SPLIT_JOB = f"""
WITH population AS (
    SELECT DATE '2026-02-01' AS dt, *, {BUCKETS} FROM ({REPORT_SLICE})
    WHERE cust_level <> 'employee' AND cust_level <> 'TEST'
),
units AS (
    SELECT dt, subs_id, {key(CORE)} AS strata_key
    FROM (SELECT * EXCLUDE (arpu_bucket, traffic_bucket) FROM population)
    JOIN ({_build_arpu_traffic_quartiles_sql("population")}) USING (dt, subs_id)
)
SELECT subs_id, experiment_group, split_hash, strata_key FROM {_MD5_SPLIT}
"""

SQL_LEVEL_SPLIT = f"""
WITH banded AS (
    SELECT
        *,
        ['0-30d', '31-90d', '91-180d', '181-365d', '1-2y', '2y+'][
            1 + len([edge FOR edge IN [30, 90, 180, 365, 730] IF lifetime_total > edge])
        ] AS tenure,
        {_PAYMENT_GAP} AS gap
    FROM monthly_mart
    WHERE dt = DATE '2026-02-01'
),
units AS (
    SELECT dt, subs_id, {key(("active_ind", "status", *STORED_STRATA_COLUMNS[1:-1], "tenure", "gap"))}
        AS strata_key
    FROM banded
)
SELECT subs_id, split_hash, strata_key, experiment_group FROM {_MD5_SPLIT}
"""
