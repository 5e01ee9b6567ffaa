"""Boundary tests for each eligibility exclusion rule."""

from datetime import date, datetime

from holdfast.config import EligibilityRules
from holdfast.operators.eligibility import EligibilityFilter
from holdfast.sources.schemas import SNAPSHOTS_SCHEMA
from tests.builders import CARRIERS_SCHEMA, OPEN_ENDED, PACKAGES_SCHEMA
from tests.support import make_df

LAST_DAY = date(2026, 2, 28)


def line(subs_id, day=LAST_DAY, ends=OPEN_ENDED, number="unlisted", category="retail"):
    return subs_id, day, ends, number, category


SUBSCRIPTION_ROWS = [
    line(1),
    line(2, ends=datetime(2026, 2, 2)),
    line(3, number=None),
    line(4, number="look-alike"),
    line(5, category="Employee"),
    line(5),
    line(6),
    line(10, day=date(2026, 2, 15)),
    line(11, ends=datetime(2026, 2, 1, 23, 59)),
    line(12, ends=None),
    line(13, number="budget"),
    line(14, category="conTEST winner"),
    line(15, category=None),
    line(16, number="budget"),
    line(16, category="test"),
    line(17),
    line(18),
    line(None),
]
PACKAGE_ROWS = [
    (1, "m2m", None),
    (6, "M2M", datetime(2026, 2, 28)),
    (17, "M2M", datetime(2026, 2, 28, 0, 0, 1)),
    (18, "M2M", None),
    (18, "M2M", datetime(2020, 1, 1)),
    (None, "M2M", None),
]


def eligibility(spark, *rules):
    carriers = make_df(
        spark, CARRIERS_SCHEMA, [("budget", "subbrand"), ("look-alike", "SubBrand")]
    )
    return EligibilityFilter(
        make_df(spark, PACKAGES_SCHEMA, PACKAGE_ROWS), carriers, *rules
    )


def test_eligibility_requires_one_snapshot_row_to_pass_all_rules(any_spark):
    eligibility_filter = eligibility(any_spark)
    snapshots = make_df(any_spark, SNAPSHOTS_SCHEMA, SUBSCRIPTION_ROWS)
    assert sorted(
        row.subs_id for row in eligibility_filter.ids(snapshots).collect()
    ) == [1, 2, 3, 4, 5, 6]
    assert eligibility_filter.funnel(snapshots).collect() == [
        (date(2026, 2, 1), 14, 12, 11, 8, 6)
    ]


def test_exclusion_rules_are_configurable(spark):
    eligibility_filter = eligibility(
        spark, EligibilityRules("SubBrand", ("Winner",), "m2m")
    )
    eligible_rows = eligibility_filter.ids(
        make_df(spark, SNAPSHOTS_SCHEMA, SUBSCRIPTION_ROWS)
    ).collect()
    assert sorted(row.subs_id for row in eligible_rows) == [2, 3, 5, 6, 13, 16, 17, 18]
