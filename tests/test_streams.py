"""Tests that streaming results are unaffected by out-of-order data and mid-batch failures."""

import random
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from holdfast.plans.selection import build_eligibility_filter
from holdfast.queries import streams_sql
from holdfast.sources.ledger import Ledger
from holdfast.sources.schemas import AUDIENCES_SCHEMA
from holdfast.sources.warehouse import FolderWarehouse
from holdfast.streaming import assignments, campaigns
from holdfast.streaming.keyed_table import KeyedTable
from tests import builders
from tests.support import (
    assert_same_rows,
    make_df,
    only,
    collect_records,
    stopping_after,
)

COUNTERS_SCHEMA = "key int, n bigint"

# Stream name -> (source table, job factory, reference SQL for the final output).
STREAMS = {
    "audiences": (
        "campaign_audiences",
        lambda df, warehouse, path: campaigns.screen_audiences(
            df, warehouse["assignment_ledger"], path
        ),
        streams_sql.STREAM_SUPPRESS_HOLDOUT,
    ),
    "leakage": (
        "campaign_contacts",
        lambda df, warehouse, path: campaigns.track_daily_leakage(
            df, warehouse["assignment_ledger"], path
        ),
        streams_sql.STREAM_DAILY_LEAKAGE,
    ),
    "assignments": (
        "assignment_ledger",
        lambda df, _, path: assignments.track_current_assignments(df, path),
        streams_sql.STREAM_CURRENT_ASSIGNMENTS,
    ),
    "batches": (
        "assignment_ledger",
        lambda df, _, path: assignments.monitor_ledger(df, path),
        streams_sql.STREAM_LEDGER_MONITOR,
    ),
    "waiting": (
        "subscription_snapshots",
        lambda df, warehouse, path: assignments.track_unassigned_subscribers(
            df,
            build_eligibility_filter(warehouse),
            warehouse["assignment_ledger"],
            path,
        ),
        streams_sql.STREAM_FIRST_ELIGIBLE,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_and_restart(
    spark, small_tables, tmp_path, name
):
    source, job_factory, reference_sql = STREAMS[name]
    table = pq.read_table(small_tables.folder / f"{source}.parquet")
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    landing_dir = tmp_path / f"{source}.parquet"
    landing_dir.mkdir()

    def write_input_file(part):
        pq.write_table(
            table.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
        )

    def build_job():
        stream_df = FolderWarehouse(spark, tmp_path).stream(source, files_per_batch=1)
        return job_factory(stream_df, small_tables.warehouse, f"{tmp_path}/out")

    first_run = build_job()

    def fail_before_second_commit(batch_df, batch_id):
        first_run.apply_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    assert first_run.read().isEmpty()
    write_input_file(0)
    write_input_file(1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(first_run, apply_batch=fail_before_second_commit).catch_up()
    write_input_file(2)
    expected = small_tables.sql(reference_sql)
    assert_same_rows(
        only(collect_records(build_job().catch_up()), *expected[0]), expected
    )


def make_counter_table(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return KeyedTable(spark, str(path), COUNTERS_SCHEMA, sum_by_key, merge_width=3)


def folders(path):
    return {entry for entry in path.rglob("*") if entry.is_dir()}


@pytest.mark.parametrize("moves_before_the_stop", range(4))
def test_upsert_applies_exactly_once_after_interruption(
    spark, tmp_path, moves_before_the_stop
):
    for batch_id in range(2):
        increments_df = make_df(spark, COUNTERS_SCHEMA, [(key, 1) for key in range(3)])
        make_counter_table(spark, tmp_path).upsert(increments_df, batch_id)

    updates_df = make_df(spark, COUNTERS_SCHEMA, [(1, 10), (2, 20)])
    with stopping_after(moves_before_the_stop):
        make_counter_table(spark, tmp_path).upsert(updates_df, 2)
    reopened_table = make_counter_table(spark, tmp_path)
    expected = {0: 2, 1: 12, 2: 22}
    assert dict(reopened_table.read().collect()) in ({0: 2, 1: 2, 2: 2}, expected)
    reopened_table.upsert(updates_df, 2)
    assert dict(reopened_table.read().collect()) == expected
    assert [path.name for path in tmp_path.glob("batches-*")] == ["batches-0-2"]
    assert {path.name for path in tmp_path.glob("_replaced/*/*")} >= {
        "batches-0-0",
        "batches-1-1",
    }


def test_upsert_writes_incrementally_and_compaction_bounds_directory_count(
    large_spark, tmp_path
):
    table = make_counter_table(large_spark, tmp_path)
    table.upsert(large_spark.range(9_000).selectExpr("int(id) AS key", "1L AS n"), 0)
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*/*.parquet")
    ]
    assert len(rows_per_file) == 3 and max(rows_per_file) < 3_300

    rows_written = []
    for batch_id in range(1, 20):
        table.upsert(
            make_df(large_spark, COUNTERS_SCHEMA, [(batch_id * 400, 1)]), batch_id
        )
        (latest_dir,) = tmp_path.glob(f"batches-*-{batch_id}")
        rows_written.append(pq.read_table(latest_dir).num_rows)
        assert len(folders(tmp_path)) <= 6
    assert sorted(rows_written) == [1] * 13 + [3] * 3 + [9] + [9_000] * 2
    assert table.read().agg(F.count("*"), F.sum("n")).first() == (9_000, 9_019)


def test_audience_screening_picks_up_new_control_members_without_adding_directories(
    spark, tmp_path
):
    ledger = Ledger.create(spark, tmp_path / "ledger")
    audience_df = make_df(
        spark, AUDIENCES_SCHEMA, [(1, 7, "sms", datetime(2026, 2, 2))]
    )
    job = campaigns.screen_audiences(audience_df, ledger, f"{tmp_path}/out")
    job.apply_batch(audience_df, 0)
    ledger.append(builders.assignments(spark, (7, builders.FEBRUARY, "control")))
    job.apply_batch(audience_df, 1)
    baseline_dir_count = len(folders(tmp_path / "out"))
    for batch_id in (2, 2, 3):
        job.apply_batch(audience_df, batch_id)
    assert (
        sorted(row.decision for row in job.read().collect())
        == ["send"] + ["suppress"] * 3
    )
    assert len(folders(tmp_path / "out")) == baseline_dir_count
