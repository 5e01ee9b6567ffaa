"""Build a small test warehouse with an unusually high rate of synthetic edge cases."""

import math
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.sources.warehouse import TABLES

EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    10.0,
    500.0,
    -3.5,
    1e-9,
    2.5e6,
)
EDGE_CASE_STRINGS = (
    "",
    " ",
    "MISSING",
    "a|b",
    "～",
    "\U0001f4de",
    'say "hi",\nthen go ',
)

# Values to inject into randomly chosen rows, keyed by table and column.
EDGE_CASE_VALUES = {
    "monthly_mart": {
        "revenue_total": EDGE_CASE_NUMBERS,
        "revenue_total_interconnect": EDGE_CASE_NUMBERS,
        "usage_internet": EDGE_CASE_NUMBERS,
        "balance_end": EDGE_CASE_NUMBERS,
        "total_mou": EDGE_CASE_NUMBERS,
        "cust_level": (None, "employee", "TEST ", *EDGE_CASE_STRINGS),
        "status": (None, *EDGE_CASE_STRINGS),
        "region": EDGE_CASE_STRINGS,
        "active_ind": (2, 10, -1),
        "lifetime_total": (-2, -1, 30, 31, 10_000, 10_001),
        "count_sms": (2**53, 2**53 + 1),
        "act_date": (
            None,
            datetime(1970, 1, 1, 23, 59),
            datetime(1969, 12, 31, 23, 59),
        ),
    },
    "subscription_snapshots": {
        "subscription_id": (None,),
        "eff_dt": (None, date(2026, 2, 27), date(2026, 6, 30)),
        "subs_termination_time": (
            None,
            datetime(2026, 2, 1, 23, 59),
            datetime(2026, 2, 2),
        ),
        "subs_msisdn": (None, ""),
        "subs_category": (None, "", "ConTEST", "EMPLOYEES"),
    },
    "subscription_packages": {
        "subscription_id": (None,),
        "package_code": (None, "M2M", "M2M "),
        "subspack_deactivated_at": (
            datetime(2026, 2, 28),
            datetime(2026, 2, 28, 0, 0, 0, 1),
        ),
    },
    "assignment_ledger": {
        "assignment_dt": (date(2025, 11, 15), date(2025, 12, 1), date(2026, 1, 1)),
        "experiment_group": ("control", "test", "Control", ""),
        "is_control": (0, 1, 2),
        "salt": ("other",),
        "created_at": (datetime(2026, 3, 8, 2, 30), datetime(1969, 1, 1)),
    },
    "mart_extract": {
        "date_lad": (None, 106_751, -106_752, -(2**31)),
        "act_date": (9_223_372_036, -9_223_372_036, 9_223_372_037, -(2**63)),
        "date_contract": (
            "",
            " -12.9 ",
            "+7",
            "1.",
            ".5",
            "1e3",
            "12\n",
            "١",
            "9" * 30,
        ),
    },
    "campaigns": {
        "campaign_kind": (None, "ALL", "MISSING"),
        "baseline_dt": (date(2026, 1, 31), date(2020, 1, 1)),
    },
    "campaign_audiences": {
        "subs_id": (None,),
        "queued_at": (datetime(2025, 11, 30, 23, 59, 59), datetime(2025, 12, 1)),
    },
    "field_policy": {
        "split_role": (None, "Stratify", "stratify"),
        "note": EDGE_CASE_STRINGS,
    },
}
UNIQUE_KEY_TABLES = ("carrier_numbers", "campaigns", "field_policy", "field_requests")


def write_messy_warehouse(source, target):
    """Copy the tables, injecting duplicate rows and edge-case values."""
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if name not in UNIQUE_KEY_TABLES:
            rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 3)]
        for row in rows:
            for column, values in EDGE_CASE_VALUES.get(name, {}).items():
                if rng.random() < (0.5 if name == "mart_extract" else 0.08):
                    row[column] = rng.choice(values)
        if name == "monthly_mart":
            rows = _add_edge_case_months_and_columns(rows)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def write_empty_warehouse(source, target):
    """Write empty tables with the same schemas as the source tables."""
    for name in TABLES:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")


def _add_edge_case_months_and_columns(rows):
    """Add month-end dates and a single-row month; make one column all NaN and one mostly null."""
    month_ends = (date(2026, 1, 31), date(2026, 2, 28))
    rows = rows + [{**row, "dt": day} for day in month_ends for row in rows[:60]]
    rows.append({**rows[0], "dt": date(2026, 5, 1)})
    return [
        {
            **row,
            "bundle_global": math.nan,
            "other_charges": float(index) if index < 3 else None,
        }
        for index, row in enumerate(rows)
    ]
