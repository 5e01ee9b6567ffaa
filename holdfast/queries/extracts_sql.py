"""DuckDB reference SQL for the expected contents of the exports and datasets."""

from holdfast.queries.common_sql import DATASET, each, union

_EXPORT = """
SELECT
    '{0[0]}' AS table_name,
    DATE '{0[3]}' AS snapshot_date,
    count(*) > 0 AS written,
    count(*) AS row_count,
    count(DISTINCT {0[2]}) AS distinct_ids,
    min({0[2]}) AS min_id,
    max({0[2]}) AS max_id
FROM {0[0]}
WHERE {0[1]} = DATE '{0[3]}'
"""
_TABLES = (
    ("monthly_mart", "dt", "subs_id"),
    ("subscription_snapshots", "eff_dt", "subscription_id"),
)

SNAPSHOT_EXPORT = union(
    _EXPORT,
    tuple((*table, day) for table in _TABLES for day in ("2026-02-01", "2026-02-28")),
)

ELIGIBLE_BASE_EXTRACT = """
SELECT dt, ctn, subs_id, cust_level, status, region, dev_name, act_date, lifetime_total
FROM monthly_mart
WHERE dt = DATE '2026-02-01' AND cust_level <> 'employee' AND cust_level <> 'TEST'
"""

ELIGIBLE_DATASET_JOB = f"""
SELECT
    dt, ctn, subs_id, cust_level, status, region, active_ind, lifetime_total, days_without_payment
FROM {DATASET}
"""

_DAYS = "DATE '1970-01-01' + IF({0} BETWEEN -106751 AND 106751, {0}, NULL) AS {0}"
_SECONDS = "make_timestamp(IF({0} BETWEEN -9223372036 AND 9223372036, {0}, NULL) * 1000000) AS {0}"

EPOCH_DATE_DECODE = f"""
SELECT
    subs_id,
    {each(_DAYS, ("dt", "date_inactive", "date_lad"))},
    {each(_SECONDS, ("price_change_date", "act_date", "date_abonka", "date_contract"))}
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(date_contract, ' '), '[+-]?[0-9]+([.][0-9]+)?') THEN
            TRY_CAST(split_part(date_contract, '.', 1) AS BIGINT)
        END AS date_contract
    )
    FROM mart_extract
)
"""
