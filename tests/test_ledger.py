"""Tests for creating, loading and updating the assignment ledger."""

import shutil
from contextlib import suppress
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.config import HoldoutConfig
from holdfast.operators.history import LEDGER_COLUMNS
from holdfast.plans.ledger_load import load_batches
from holdfast.plans.versions import revise_strata
from holdfast.queries import runs
from holdfast.sources.designs import DeclaredDesign, DesignError
from holdfast.sources.ledger import Ledger, build_ledger_rows
from holdfast.sources.partitioned import CommitInProgressError
from tests.builders import FEBRUARY, JANUARY, MARCH, assignments
from tests.support import (
    assert_same_rows,
    count_crash_points,
    group_rows,
    only,
    stopping_after,
)

EXISTING_ROWS = [(1, JANUARY, "control"), (2, FEBRUARY, "test"), (2, FEBRUARY, "test")]


@pytest.fixture
def ledger(spark, tmp_path):
    new_ledger = Ledger.create(spark, tmp_path / "ledger")
    assert new_ledger.append(assignments(spark, *EXISTING_ROWS)) == 3
    return new_ledger


def entries(ledger):
    rows = (
        ledger.read().select("subs_id", "assignment_dt", "experiment_group").collect()
    )
    return sorted(map(tuple, rows))


def test_load_preserves_all_rows_and_adds_group_labels(tables):
    stored_rows = tables.run(runs.ledger_create_and_load)
    assert_same_rows(
        only(stored_rows, *LEDGER_COLUMNS), tables.sql("FROM assignment_ledger")
    )
    expected_labels = {
        "control": ("HOLDOUT", "HOLDOUT_GROUP"),
        "test": ("TARGET", "TARGETABLE_BASE"),
    }
    for group, rows in group_rows(stored_rows, "experiment_group").items():
        labels = group_rows(rows, "group_short_name", "experiment_group_name")
        assert [*labels] == [
            expected_labels.get(group, ("UNKNOWN_GROUP", "UNKNOWN_GROUP"))
        ]
        assert (
            rows[0]["experiment_group_name_local"]
            and rows[0]["experiment_group_description"]
        )


def test_write_to_missing_ledger_fails_without_creating_it(spark, tmp_path):
    missing_ledger = Ledger(spark, tmp_path / "typo")
    with pytest.raises(FileNotFoundError):
        missing_ledger.append(assignments(spark, *EXISTING_ROWS))
    with pytest.raises(FileNotFoundError):
        missing_ledger.replace_month(JANUARY, assignments(spark, EXISTING_ROWS[0]))
    assert not (tmp_path / "typo").exists()


def test_create_truncates_existing_ledger_only_with_drop_existing(
    spark, ledger, tmp_path
):
    (tmp_path / "ledger" / "_notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Ledger.create(spark, ledger.path)
    with pytest.raises(FileExistsError):
        Ledger.create(spark, tmp_path, drop_existing=True)
    assert entries(ledger) == EXISTING_ROWS
    assert entries(Ledger.create(spark, ledger.path, drop_existing=True)) == []
    assert (tmp_path / "ledger" / "_notes.txt").exists()


def test_append_empty_batch_writes_nothing(spark, ledger, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    assert ledger.append(assignments(spark)) == 0
    assert set(tmp_path.rglob("*")) == paths_before


def test_invalid_batches_are_rejected(spark, ledger):
    batch = assignments(spark, (9, MARCH, "test"))
    invalid_batches = {
        "salt is absent": batch.drop("salt"),
        "extra is int": batch.withColumn("extra", F.lit(1)),
        "split_hash is double": batch.withColumn("split_hash", F.lit(1.0)),
        "nulls in subs_id": batch.withColumn("subs_id", F.lit(None).cast("bigint")),
    }
    for message, invalid_batch in invalid_batches.items():
        with pytest.raises(ValueError, match=message):
            ledger.append(invalid_batch)
    with pytest.raises(ValueError, match="other dates"):
        ledger.replace_month(FEBRUARY, batch)
    assert entries(ledger) == EXISTING_ROWS


def test_replace_month_overwrites_only_target_partition_even_with_empty_batch(
    spark, ledger
):
    assert ledger.replace_month(
        FEBRUARY, assignments(spark, (3, FEBRUARY, "test"))
    ) == (2, 1)
    assert entries(ledger) == [EXISTING_ROWS[0], (3, FEBRUARY, "test")]
    assert ledger.replace_month(FEBRUARY, assignments(spark)) == (1, 0)
    assert entries(ledger) == EXISTING_ROWS[:1]


NEW_ROWS = [(3, FEBRUARY, "control"), (4, FEBRUARY, "test")]
WRITE_CASES = {
    "append": (Ledger.append, EXISTING_ROWS + NEW_ROWS),
    "replace": (
        lambda ledger, batch: ledger.replace_month(FEBRUARY, batch),
        EXISTING_ROWS[:1] + NEW_ROWS,
    ),
}


@pytest.mark.parametrize("kind", WRITE_CASES)
def test_write_is_atomic_and_recoverable_at_every_crash_point(
    spark, ledger, tmp_path, kind
):
    (write, expected_rows), batch = WRITE_CASES[kind], assignments(spark, *NEW_ROWS)

    def copy_ledger(name):
        return shutil.copytree(ledger.path, tmp_path / str(name))

    num_crash_points = count_crash_points(
        lambda: write(Ledger(spark, copy_ledger("whole")), batch)
    )
    assert num_crash_points >= 4
    for crash_point in range(num_crash_points):
        path = copy_ledger(crash_point)
        with stopping_after(crash_point):
            write(Ledger(spark, path), batch)
        with suppress(CommitInProgressError):
            assert entries(Ledger(spark, path)) in (EXISTING_ROWS, expected_rows)

        write(Ledger(spark, path), batch)
        assert entries(Ledger(spark, path)) == expected_rows
        archived = map(pq.read_table, path.glob("_replaced/*/assignment_dt=*"))
        assert ([2, 2] in [table["subs_id"].to_pylist() for table in archived]) == (
            kind == "replace"
        )


def test_read_with_stale_file_listing_fails_after_partition_swap(spark, ledger):
    stale_df = ledger.read()
    ledger.replace_month(FEBRUARY, assignments(spark, *NEW_ROWS))
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()


def test_declared_designs_are_immutable(ledger):
    assert [revise_strata(ledger, FEBRUARY, 2, ["region"]) for _ in range(2)] == [
        True,
        False,
    ]
    designs = Ledger(ledger.spark, ledger.path).designs
    assert designs.settings_for(MARCH, HoldoutConfig(version=2)).strata == ("region",)
    assert designs.settings_for(JANUARY, HoldoutConfig()) == HoldoutConfig()
    with pytest.raises(DesignError, match="already declared"):
        revise_strata(ledger, FEBRUARY, 2, ["status"])
    with pytest.raises(DesignError, match="keep the salt"):
        designs.declare(
            DeclaredDesign.of(HoldoutConfig(salt="other", version=3), MARCH)
        )
    for name, value in {"salt": "other", "version": 1, "strata": ("status",)}.items():
        with pytest.raises(DesignError, match=f": {name} is "):
            designs.settings_for(MARCH, HoldoutConfig(**{"version": 2, name: value}))


def test_append_to_existing_partition_is_visible_to_plain_parquet_reader(spark, ledger):
    assert (
        ledger.append(assignments(spark, (3, FEBRUARY, "test"), (4, MARCH, "test")))
        == 2
    )
    assert sorted(pq.read_table(ledger.path)["subs_id"].to_pylist()) == [1, 2, 2, 3, 4]


def test_withdraw_month_is_idempotent(ledger):
    assert [ledger.withdraw_month(month) for month in (FEBRUARY, FEBRUARY, MARCH)] == [
        2,
        0,
        0,
    ]
    assert ledger.months() == [JANUARY]


def test_load_batches_appends_only_missing_rows(spark, ledger):
    source_rows = [*EXISTING_ROWS, (4, MARCH, "test")]
    assert load_batches(ledger, assignments(spark, *source_rows)) == {MARCH: 1}
    assert entries(ledger) == source_rows
    source_rows += [(4, MARCH, "test"), (5, JANUARY, "control")]
    assert load_batches(ledger, assignments(spark, *source_rows)) == {
        JANUARY: 1,
        MARCH: 1,
    }
    assert entries(ledger) == source_rows


def test_build_ledger_rows_normalizes_timestamp_to_utc(large_spark):
    noon_utc_plus_6 = datetime(2026, 3, 2, 12, tzinfo=timezone(timedelta(hours=6)))
    split_df = assignments(large_spark, *EXISTING_ROWS)
    ledger_df = build_ledger_rows(
        split_df, MARCH, HoldoutConfig(0.05, "s", 7), noon_utc_plus_6
    )
    metadata_df = ledger_df.drop(
        "subs_id", "experiment_group", "is_control", "split_hash"
    ).distinct()
    assert metadata_df.collect() == [
        (MARCH, MARCH, 0.05, "s", 7, datetime(2026, 3, 2, 6))
    ]
