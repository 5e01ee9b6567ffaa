"""Fixed-edge bucketing of tenure, revenue, traffic and payment gaps for stratification."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame

from holdfast.config import BUCKET_COLUMNS, CORE_STRATA
from holdfast.functions.values import first_match, number, strata_key

UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Bands:
    """Labelled, contiguous buckets for one column; each bucket includes its upper edge.

    Zero maps to ``zero_label`` if it is set. Out-of-range values, null, NaN and non-numeric
    strings map to ``UNKNOWN``.
    """

    source: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]
    zero_label: str | None = None
    include_lowest: bool = False

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                f"Bands need one more edge than labels, not {len(self.edges)} edges "
                f"for {len(self.labels)} labels"
            )
        if not all(low < high for low, high in pairwise(self.edges)):
            raise ValueError("Band edges must increase")

    def label(self) -> Column:
        """Return the bucket label for each row's value."""
        value = number(self.source)
        lowest_edge = self.edges[0]
        rules = [] if self.zero_label is None else [(value == 0, self.zero_label)]
        rules.append(
            (
                value < lowest_edge if self.include_lowest else value <= lowest_edge,
                UNKNOWN,
            )
        )
        rules += [
            (value <= edge, label) for edge, label in zip(self.edges[1:], self.labels)
        ]
        return first_match(rules, UNKNOWN)


# Agreed bucket edges and labels. Units: days since activation, monthly revenue, MB, unpaid days.
TENURE_BANDS = Bands(
    "lifetime_total",
    edges=(-1, 30, 90, 180, 365, 730, 10_000),
    labels=("0-30d", "31-90d", "91-180d", "181-365d", "1-2y", "2y+"),
    include_lowest=True,
)
ARPU = Bands(
    "revenue_total",
    edges=(0, 10, 300, 500, 700, 1000, 2000, math.inf),
    labels=(
        "ARPU_0_10",
        "ARPU_10_300",
        "ARPU_300_500",
        "ARPU_500_700",
        "ARPU_700_1000",
        "ARPU_1000_2000",
        "ARPU_2000_PLUS",
    ),
    zero_label="ARPU_ZERO",
)
TRAFFIC = Bands(
    "usage_internet",
    edges=(0, 500, 2000, 8000, math.inf),
    labels=("TRAFFIC_LIGHT", "TRAFFIC_MID", "TRAFFIC_HEAVY", "TRAFFIC_TOP"),
    zero_label="TRAFFIC_ZERO",
)
PAYMENT_GAP_BANDS = Bands(
    "days_without_payment",
    edges=(-math.inf, 3, 7, 15, 30, math.inf),
    labels=("1-3d", "4-7d", "8-15d", "16-30d", "30d+"),
    zero_label="0d",
)

ALL_BANDS = {
    "tenure_bucket": TENURE_BANDS,
    "arpu_bucket": ARPU,
    "traffic_bucket": TRAFFIC,
    "payment_gap_bucket": PAYMENT_GAP_BANDS,
}


def with_buckets(df: DataFrame, columns: Sequence[str] = BUCKET_COLUMNS) -> DataFrame:
    """Add any bucket columns in ``columns`` that are missing from ``df``; ignore other names."""
    missing_buckets = [
        name for name in columns if name in ALL_BANDS and name not in df.columns
    ]
    return df.withColumns({name: ALL_BANDS[name].label() for name in missing_buckets})


def with_strata(df: DataFrame, strata: Sequence[str] = CORE_STRATA) -> DataFrame:
    """Add ``strata_key`` and any bucket columns it depends on."""
    return with_buckets(df, strata).withColumn("strata_key", strata_key(strata))


def get_source_columns(strata: Sequence[str]) -> list[str]:
    """Return the stored source column for each stratification column."""
    return [ALL_BANDS[name].source if name in ALL_BANDS else name for name in strata]
