"""Pure-Python reference for the split and its statistical tests, favoring clarity over speed."""

import hashlib
import math
import statistics
from bisect import bisect_right
from decimal import Decimal
from fractions import Fraction

from holdfast.queries.common_sql import (
    BUCKETS,
    CORE,
    GROUPED_SUBSCRIBERS,
    METRICS,
    each,
    key,
)
from holdfast.queries.population_sql import build_slice_sql
from tests.support import group_rows

MIN_METRICS_SQL = each(
    "min({0}::DOUBLE) FILTER (isfinite({0}::DOUBLE)) AS {0}", METRICS
)
SUBSCRIBER_MONTHS = f"""
SELECT dt, subs_id, experiment_group, min(region) AS region, {MIN_METRICS_SQL}
FROM monthly_mart JOIN {GROUPED_SUBSCRIBERS} USING (dt, subs_id)
GROUP BY dt, subs_id, experiment_group
"""


def load_stratified_slice(tables, month, strata=CORE):
    """Return a month's slice with a ``strata_key`` column added."""
    bucketed_sql = f"SELECT *, {BUCKETS} FROM ({build_slice_sql(month)})"
    return tables.sql(f"SELECT *, {key(strata)} AS strata_key FROM ({bucketed_sql})")


def split_hash(subs_id, salt="holdout_v1"):
    digest = hashlib.blake2b(f"{subs_id}|{salt}".encode(), digest_size=8)
    return Decimal(int(digest.hexdigest(), 16))


def allocate_quotas(sizes, share=0.1):
    quotas = {name: math.floor(n * share) for name, n in sizes.items()}
    by_remainder = iter(
        sorted(sizes, key=lambda s: (quotas[s] - sizes[s] * share, -sizes[s], s))
    )
    for _ in range(round(sum(sizes.values()) * share) - sum(quotas.values())):
        quotas[next(by_remainder)] += 1
    return quotas


def split(units, salt="holdout_v1", share=0.1):
    quotas = allocate_quotas(
        {name: len(rows) for name, rows in group_rows(units, "strata_key").items()},
        share,
    )
    hashed = [
        {**unit, "split_hash": split_hash(unit["subs_id"], salt)} for unit in units
    ]
    for unit in sorted(hashed, key=lambda unit: (unit["split_hash"], unit["subs_id"])):
        quotas[unit["strata_key"]] -= 1
        unit["is_control"] = int(quotas[unit["strata_key"]] >= 0)
        unit["experiment_group"] = "control" if unit["is_control"] else "test"
    return hashed


def run_srm_test(subjects):
    labels = [row["experiment_group"] for row in subjects]
    n_control = labels.count("control")
    n_test = labels.count("test")
    n, chi2, p_value = n_control + n_test, None, None
    if n:
        chi2 = (n_control - 0.1 * n) ** 2 / (0.1 * n) + (n_test - 0.9 * n) ** 2 / (
            0.9 * n
        )
        p_value = math.erfc(math.sqrt(chi2 / 2))
    return {
        "control_count": n_control,
        "test_count": n_test,
        "control_share": n_control / max(n, 1),
        "test_share": n_test / max(n, 1),
        "chi2": chi2,
        "p_value": p_value,
        "srm_failed": bool(n) and p_value < 0.05,
    }


def compute_scaled_ks_statistic(first, second):
    """Return the Kolmogorov-Smirnov statistic multiplied by the product of the sample sizes."""
    first, second = sorted(first), sorted(second)
    return max(
        abs(
            bisect_right(first, value) * len(second)
            - bisect_right(second, value) * len(first)
        )
        for value in {*first, *second}
    )


def compute_ks_p_value(scaled_ks, m, n):
    if max(m, n) > 10_000:
        scale = math.sqrt(m * n / (m + n))
        x = scaled_ks / (m * n) * (scale + 0.12 + 0.11 / scale)
        terms = ((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 500))
        return min(1.0, 2 * sum(terms))
    n_paths = [1] + [0] * (n + 1)
    for i in range(m + 1):
        for j in range(
            max(0, ((i - 1) * n - scaled_ks) // m), min(n, (i * n + scaled_ks) // m) + 1
        ):
            n_paths[j] = (
                n_paths[j] + n_paths[j - 1] if abs(i * n - j * m) < scaled_ks else 0
            )
    return float(1 - Fraction(n_paths[n], math.comb(m + n, m)))


def run_ks_tests(subjects):
    groups = group_rows(subjects, "experiment_group")
    results = []
    for feature in METRICS:
        samples = {
            label: [
                float(row[feature]) for row in groups[label] if _is_finite(row[feature])
            ]
            for label in ("control", "test")
        }
        if not all(samples.values()):
            continue
        scaled_ks, (m, n) = compute_scaled_ks_statistic(*samples.values()), map(
            len, samples.values()
        )
        result = {
            "feature": feature,
            "ks_stat": scaled_ks / (m * n),
            "p_value": compute_ks_p_value(scaled_ks, m, n),
        }
        for label, values in samples.items():
            result[f"{label}_n"] = len(values)
            result[f"{label}_mean"] = statistics.fmean(values)
            result[f"{label}_median"] = statistics.median(values)
        results.append(result)
    return results


def add_q_values(results):
    p_values = sorted(result["p_value"] for result in results)
    for result in results:
        adjusted = [
            p * len(results) / j
            for j, p in enumerate(p_values, 1)
            if p >= result["p_value"]
        ]
        result["fdr_q_value"] = min(1.0, *adjusted)
        result["ks_significant_0_05"] = result["fdr_q_value"] < 0.05
    return results


def verdict(subjects):
    srm_result = run_srm_test(subjects)
    ks_results = add_q_values(run_ks_tests(subjects))
    failed_features = sorted(
        result["feature"] for result in ks_results if result["ks_significant_0_05"]
    )
    return {
        **srm_result,
        "srm_p_value": srm_result["p_value"],
        "ks_features_checked": len(ks_results),
        "ks_significant": len(failed_features),
        "ks_failed_features": ",".join(failed_features),
        "max_ks_stat": max((result["ks_stat"] for result in ks_results), default=None),
        "ok": not srm_result["srm_failed"] and not failed_features,
    }


def is_batch_rejected(batch, ledger, month):
    later_ids = {row["subs_id"] for row in ledger if row["assignment_dt"] > month}
    return not verdict(batch)["ok"] or any(row["subs_id"] in later_ids for row in batch)


def run_month(tables, ledger, month, strata=CORE, version=1):
    """Return the ledger after the monthly run and whether the batch was rejected."""
    assigned_ids = {row["subs_id"] for row in ledger if row["assignment_dt"] < month}
    batch = split(
        [
            r
            for r in load_stratified_slice(tables, month, strata)
            if r["subs_id"] not in assigned_ids
        ]
    )
    if is_batch_rejected(batch, ledger, month):
        return ledger, True
    metadata = {"first_seen_dt": month, "assignment_dt": month, "control_share": 0.1}
    metadata |= {"salt": "holdout_v1", "assignment_version": version}
    columns = ("subs_id", "experiment_group", "is_control", "split_hash")
    retained_rows = [row for row in ledger if row["assignment_dt"] != month]
    return (
        retained_rows
        + [{**metadata, **{name: row[name] for name in columns}} for row in batch],
        False,
    )


def _is_finite(value):
    return value is not None and math.isfinite(value)
