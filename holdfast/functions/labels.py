"""Membership predicates and business labels for the experiment groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.config import CONTROL, GROUPS, TEST

# Maps each label column to its values for (control, test, any other group).
GROUP_LABELS = {
    "group_short_name": ("HOLDOUT", "TARGET", "UNKNOWN_GROUP"),
    "experiment_group_name": ("HOLDOUT_GROUP", "TARGETABLE_BASE", "UNKNOWN_GROUP"),
    "experiment_group_name_local": (
        "Permanent holdout",
        "Open to campaigns",
        "Unknown group",
    ),
    "experiment_group_description": (
        "Gets no marketing, so that campaign effects can be measured against it.",
        "May be contacted by any campaign whose targeting rule it meets.",
        "The stored label is neither control nor test; look into the run that wrote it.",
    ),
}


def in_group(group: str) -> Column:
    """Return a predicate for rows whose ``experiment_group`` equals ``group``."""
    return F.col("experiment_group") == group


def in_either_group() -> Column:
    """Return a predicate for control or test rows, excluding unassigned rows and invalid labels."""
    return F.col("experiment_group").isin(*GROUPS)


def group_labels() -> dict[str, Column]:
    """Return the label columns derived from ``experiment_group``, keyed by column name."""
    return {
        name: F.when(in_group(CONTROL), control)
        .when(in_group(TEST), test)
        .otherwise(other)
        for name, (control, test, other) in GROUP_LABELS.items()
    }
