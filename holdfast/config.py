"""Column roles and holdout configuration."""

from __future__ import annotations

from dataclasses import dataclass

CONTROL = "control"
TEST = "test"
GROUPS = (CONTROL, TEST)

# Strata key columns, in key order. The three bucket columns are derived; the rest are stored.
CORE_STRATA = (
    "active_ind",
    "cust_level",
    "region",
    "periodicity",
    "flag_4g",
    "flag_abonka",
    "tenure_bucket",
    "arpu_bucket",
    "traffic_bucket",
    "app_user",
)
BUCKET_COLUMNS = ("tenure_bucket", "arpu_bucket", "traffic_bucket")
STORED_STRATA = tuple(name for name in CORE_STRATA if name not in BUCKET_COLUMNS)

# Flags that can be added to the strata key if the subscriber base is large enough.
CANDIDATE_STRATA = ("tranz_flag", "balance_user", "multiplay", "first_sim")

# Metrics whose distributions must be balanced between control and test.
BALANCE_METRICS = (
    "revenue_total_interconnect",
    "revenue_total",
    "total_recharge",
    "balance_end",
    "usage_internet",
    "total_mou",
    "lifetime_total",
    "days_without_payment",
)

HASH_ALGORITHMS = ("blake2b", "md5")


@dataclass(frozen=True)
class EligibilityRules:
    """Business parameters for the eligibility exclusions.

    Attributes:
        excluded_carrier: Carrier excluded from marketing. Unlisted phone numbers stay eligible.
        excluded_categories: Case-insensitive substrings that mark a category as non-commercial.
        machine_package: Package code that identifies a machine-to-machine line.
    """

    excluded_carrier: str = "subbrand"
    excluded_categories: tuple[str, ...] = ("employee", "test")
    machine_package: str = "M2M"


DEFAULT_RULES = EligibilityRules()


@dataclass(frozen=True)
class HoldoutConfig:
    """Settings for splitting subscribers into groups and validating the split.

    Attributes:
        control_share: Fraction of each batch that is held out of marketing.
        salt: Salt for the ID hash; changing it selects a different control group.
        version: Version number stored with each assignment.
        design_name: Label of the stratification design, shown in run summaries.
        hash_algorithm: ``blake2b``, or ``md5``, which runs without Python workers.
        strata: Stratification columns; each stratum gets a proportional control quota.
        metrics: Columns checked for balance between the two groups.
        srm_alpha: The sample ratio mismatch (SRM) check fails below this p-value.
        ks_alpha: A metric fails the Kolmogorov-Smirnov check below this FDR-adjusted p-value.
        eligibility: Rules that determine which subscribers are eligible.
    """

    control_share: float = 0.10
    salt: str = "holdout_v1"
    version: int = 1
    design_name: str = "core_fixed_buckets"
    hash_algorithm: str = "blake2b"
    strata: tuple[str, ...] = CORE_STRATA
    metrics: tuple[str, ...] = BALANCE_METRICS
    srm_alpha: float = 0.05
    ks_alpha: float = 0.05
    eligibility: EligibilityRules = DEFAULT_RULES

    def __post_init__(self) -> None:
        for name in ("control_share", "srm_alpha", "ks_alpha"):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(f"{name} must lie strictly between 0 and 1")
        if self.hash_algorithm not in HASH_ALGORITHMS:
            raise ValueError(
                f"hash_algorithm must be one of {', '.join(HASH_ALGORITHMS)}"
            )
        if not self.metrics:
            raise ValueError("metrics must name at least one column")


DEFAULT_CONFIG = HoldoutConfig()
