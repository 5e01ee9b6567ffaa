"""Schemas of the stored and streamed tables, and column validation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

ASSIGNMENTS_SCHEMA = (
    "subs_id bigint, first_seen_dt date, assignment_dt date, experiment_group string, "
    "is_control smallint, split_hash decimal(20,0), control_share double, salt string, "
    "assignment_version bigint, created_at timestamp_ntz"
)
LABELLED_ASSIGNMENTS_SCHEMA = (
    f"{ASSIGNMENTS_SCHEMA}, group_short_name string, experiment_group_name string, "
    "experiment_group_name_local string, experiment_group_description string"
)
SNAPSHOTS_SCHEMA = (
    "subscription_id bigint, eff_dt date, subs_termination_time timestamp_ntz, "
    "subs_msisdn string, subs_category string"
)
AUDIENCES_SCHEMA = (
    "campaign_id bigint, subs_id bigint, channel string, queued_at timestamp_ntz"
)
CONTACTS_SCHEMA = "contact_id bigint, campaign_id bigint, subs_id bigint, channel string, sent_at timestamp_ntz"

STREAM_SCHEMAS = {
    "assignment_ledger": ASSIGNMENTS_SCHEMA,
    "subscription_snapshots": SNAPSHOTS_SCHEMA,
    "campaign_audiences": AUDIENCES_SCHEMA,
    "campaign_contacts": CONTACTS_SCHEMA,
}


def require_columns(df: DataFrame, required: Iterable[str], label: str) -> None:
    """Fail fast if any required columns are missing, listing all of them."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise ValueError(f"{label} lacks required columns: {', '.join(missing)}")


def find_first_column(df: DataFrame, candidates: Sequence[str], label: str) -> str:
    """Return the first of ``candidates`` that is a column of ``df``."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(f"No {label} column found; tried {', '.join(candidates)}")
