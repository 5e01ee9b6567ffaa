"""DuckDB SQL fragments shared by the reference queries.

The reference queries implement each rule as directly as possible and reuse none of the Spark
code, so a bug there cannot go undetected by affecting both implementations.
"""

METRICS = (
    "revenue_total_interconnect",
    "revenue_total",
    "total_recharge",
    "balance_end",
    "usage_internet",
    "total_mou",
    "lifetime_total",
    "days_without_payment",
)
STORED_STRATA_COLUMNS = (
    "active_ind",
    "cust_level",
    "region",
    "periodicity",
    "flag_4g",
    "flag_abonka",
    "app_user",
)
CORE = (
    *STORED_STRATA_COLUMNS[:-1],
    "tenure_bucket",
    "arpu_bucket",
    "traffic_bucket",
    "app_user",
)
CANDIDATES = ("tranz_flag", "balance_user", "multiplay", "first_sim")


def each(template: str, names: tuple, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def union(template: str, names: tuple) -> str:
    """Render one SELECT per name and combine them with UNION ALL."""
    return each(template, names, " UNION ALL ")


def key(columns: tuple) -> str:
    """Build an expression that concatenates the columns into a strata key."""
    return "concat_ws('|', " + each("coalesce({0}::VARCHAR, 'MISSING')", columns) + ")"


def group_as_of_sql(subs_id_expr: str, date_expr: str) -> str:
    """Build a scalar subquery for a subscriber's experiment group as of a date."""
    return f"""(
        SELECT l.experiment_group FROM assignment_ledger l
        WHERE l.subs_id = {subs_id_expr} AND l.assignment_dt <= {date_expr}::DATE
        ORDER BY l.assignment_dt DESC, l.created_at DESC, l.experiment_group LIMIT 1
    )"""


MONTH_END_SNAPSHOTS = """(
    SELECT
        date_trunc('month', eff_dt)::DATE AS dt,
        subscription_id AS subs_id,
        subs_termination_time::DATE > date_trunc('month', eff_dt)::DATE AS is_live,
        NOT EXISTS (
            SELECT 1 FROM carrier_numbers WHERE msisdn = subs_msisdn AND carrier = 'subbrand'
        ) AS is_own_brand,
        subs_category NOT ILIKE '%employee%' AND subs_category NOT ILIKE '%test%' AS is_commercial,
        NOT EXISTS (
            SELECT 1 FROM subscription_packages p
            WHERE p.subscription_id = s.subscription_id AND package_code = 'M2M'
              AND coalesce(subspack_deactivated_at > eff_dt::TIMESTAMP, true)
        ) AS is_human
    FROM subscription_snapshots s
    WHERE eff_dt = last_day(eff_dt)
)"""

ELIGIBLE = f"""(
    SELECT DISTINCT dt, subs_id FROM {MONTH_END_SNAPSHOTS}
    WHERE subs_id IS NOT NULL AND is_live AND is_own_brand AND is_commercial AND is_human
)"""

BUCKETS = """
    CASE
        WHEN lifetime_total < -1 OR lifetime_total > 10000 THEN 'UNKNOWN'
        WHEN lifetime_total > 730 THEN '2y+'
        WHEN lifetime_total > 365 THEN '1-2y'
        WHEN lifetime_total > 180 THEN '181-365d'
        WHEN lifetime_total > 90 THEN '91-180d'
        WHEN lifetime_total > 30 THEN '31-90d'
        ELSE '0-30d'
    END AS tenure_bucket,
    CASE
        WHEN revenue_total IS NULL OR isnan(revenue_total) OR revenue_total < 0 THEN 'UNKNOWN'
        WHEN revenue_total > 2000 THEN 'ARPU_2000_PLUS'
        WHEN revenue_total > 1000 THEN 'ARPU_1000_2000'
        WHEN revenue_total > 700 THEN 'ARPU_700_1000'
        WHEN revenue_total > 500 THEN 'ARPU_500_700'
        WHEN revenue_total > 300 THEN 'ARPU_300_500'
        WHEN revenue_total > 10 THEN 'ARPU_10_300'
        WHEN revenue_total > 0 THEN 'ARPU_0_10'
        ELSE 'ARPU_ZERO'
    END AS arpu_bucket,
    CASE
        WHEN usage_internet IS NULL OR isnan(usage_internet) OR usage_internet < 0 THEN 'UNKNOWN'
        WHEN usage_internet > 8000 THEN 'TRAFFIC_TOP'
        WHEN usage_internet > 2000 THEN 'TRAFFIC_HEAVY'
        WHEN usage_internet > 500 THEN 'TRAFFIC_MID'
        WHEN usage_internet > 0 THEN 'TRAFFIC_LIGHT'
        ELSE 'TRAFFIC_ZERO'
    END AS traffic_bucket
"""

BUCKETED_MART = f"(SELECT *, {BUCKETS} FROM monthly_mart)"

DATASET = f"""(
    SELECT * FROM monthly_mart SEMI JOIN {ELIGIBLE} USING (dt, subs_id)
    WHERE dt = DATE '2026-02-01' AND cust_level <> 'employee' AND cust_level <> 'TEST'
)"""

GROUPED_SUBSCRIBERS = f"""(
    SELECT dt, subs_id, {group_as_of_sql("m.subs_id", "m.dt")} AS experiment_group
    FROM (SELECT DISTINCT dt, subs_id FROM monthly_mart) m
)"""


def column_types_sql(table: str) -> str:
    """Build a subquery listing each column's data type and kind (text, date or numeric)."""
    return f"""(
        SELECT
            column_name AS feature,
            column_type,
            CASE
                WHEN column_type = 'VARCHAR' THEN 'text'
                WHEN column_type IN ('DATE', 'TIMESTAMP') THEN 'date'
                ELSE 'numeric'
            END AS kind
        FROM (DESCRIBE SELECT * FROM {table})
    )"""


def unpivot_sql(table: str) -> str:
    """Build a subquery that unpivots a table, casting each value to text, number and date."""
    return f"""(
        SELECT
            feature,
            kind,
            CASE WHEN kind = 'numeric' AND isfinite(TRY_CAST(raw AS DOUBLE)) THEN
                IF(column_type = 'FLOAT', TRY_CAST(raw AS FLOAT)::DOUBLE, TRY_CAST(raw AS DOUBLE))
            END AS number,
            CASE WHEN kind = 'date' THEN TRY_CAST(raw AS TIMESTAMP)::DATE END AS day,
            CASE WHEN number = 0 THEN '0' WHEN kind <> 'numeric' OR number <> 0 THEN raw END AS text
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(*)))
        JOIN {column_types_sql(table)} USING (feature)
    )"""


def column_statistics_sql(table: str) -> str:
    """Build a subquery that computes all profiling statistics for each column of a table."""
    return f"""(
        WITH cells AS {unpivot_sql(table)},
        basics AS (
            SELECT
                feature,
                count(text) AS n,
                100.0 * (count(*) - count(text)) / count(*) AS missing_pct,
                count(DISTINCT text) AS unique_values,
                100.0 * count(*) FILTER (number = 0) / count(*) AS zero_pct,
                favg(number) AS mean,
                stddev_samp(number) AS std,
                stddev_pop(number) AS std_pop,
                min(number) AS min_value,
                max(number) AS max_value,
                {each("quantile_cont(number, 0.{0}) AS p{0}", ("01", "25", "50", "75", "99"))},
                CASE WHEN count(day) > 0 THEN
                    100.0 * count(*) FILTER (day = DATE '1970-01-01') / count(*)
                END AS sentinel_pct,
                min(day) AS min_date,
                max(day) AS max_date
            FROM cells GROUP BY feature
        ),
        shapes AS (
            SELECT
                feature,
                skewness((number - mean) / std_pop) AS g1,
                kurtosis((number - mean) / std_pop) AS g2,
                count(*) FILTER (
                    p75 > p25
                    AND (number < p25 - 1.5 * (p75 - p25) OR number > p75 + 1.5 * (p75 - p25))
                ) AS beyond_fences,
                count(*) FILTER (abs(number - mean) > 3 * std_pop) AS beyond_z
            FROM cells JOIN basics USING (feature)
            WHERE max_value > min_value
            GROUP BY feature
        )
        SELECT
            * REPLACE (coalesce(n, 0) AS n, coalesce(unique_values, 0) AS unique_values),
            CASE WHEN n > 3 AND kind = 'numeric' THEN coalesce(g1, 0) END AS skew,
            CASE WHEN n > 3 AND kind = 'numeric' THEN coalesce(g2, 0) END AS kurtosis,
            CASE WHEN n >= 20 AND kind = 'numeric' THEN 100.0 * coalesce(beyond_fences, 0) / n
            END AS iqr_outlier_pct,
            CASE WHEN n >= 20 AND kind = 'numeric' THEN 100.0 * coalesce(beyond_z, 0) / n
            END AS z_outlier_pct
        FROM {column_types_sql(table)} LEFT JOIN basics USING (feature) LEFT JOIN shapes USING (feature)
    )"""
