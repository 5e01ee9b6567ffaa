"""Builders for clean, synthetic warehouse data used to set up specific test scenarios."""

from datetime import date, datetime
from decimal import Decimal

from holdfast.config import BALANCE_METRICS
from holdfast.functions.dates import month_end
from holdfast.plans.selection import SLICE_COLUMNS
from holdfast.sources.schemas import ASSIGNMENTS_SCHEMA, SNAPSHOTS_SCHEMA
from holdfast.sources.warehouse import Warehouse
from tests.support import make_df

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))
OPEN_ENDED = datetime(2099, 12, 31)
PACKAGES_SCHEMA = (
    "subscription_id bigint, package_code string, subspack_deactivated_at timestamp_ntz"
)
CARRIERS_SCHEMA = "msisdn string, carrier string"


class MemoryWarehouse(Warehouse):
    def __init__(self, spark, **tables):
        super().__init__(spark)
        self.tables = tables

    def _open(self, name):
        return self.tables[name]


def make_uniform_warehouse(spark, ids_by_month):
    """Build a warehouse of eligible subscribers with equal features, so any split is balanced."""
    mart_keys = [
        (month, subs_id) for month, ids in ids_by_month.items() for subs_id in ids
    ]
    features = [
        f"{'1D' if name in BALANCE_METRICS else '1S'} AS {name}"
        for name in SLICE_COLUMNS
    ]
    snapshot_rows = [
        (subs_id, month_end(month), OPEN_ENDED, None, "retail")
        for month, subs_id in mart_keys
    ]
    return MemoryWarehouse(
        spark,
        monthly_mart=make_df(spark, "dt date, subs_id bigint", mart_keys).selectExpr(
            "*", *features
        ),
        subscription_snapshots=make_df(spark, SNAPSHOTS_SCHEMA, snapshot_rows),
        subscription_packages=make_df(spark, PACKAGES_SCHEMA, []),
        carrier_numbers=make_df(spark, CARRIERS_SCHEMA, []),
    )


def assignments(spark, *entries):
    """Build ledger rows from (id, month, group) tuples, with timestamps one second apart."""
    rows = [
        (subs_id, month, month, group, int(group == "control"), Decimal(2**64 - 1))
        + (0.1, "holdout_v1", 1, datetime(2026, 4, 1, second=index))
        for index, (subs_id, month, group) in enumerate(entries)
    ]
    return make_df(spark, ASSIGNMENTS_SCHEMA, rows)
