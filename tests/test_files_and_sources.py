"""Tests for warehouse reads, staging, and the output files of the export and analysis jobs."""

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.plans import analysis, exports, study
from holdfast.sources.files import exists, write_csv
from holdfast.sources.staging import scratch_scope, get_shared_folder, stage
from holdfast.sources.warehouse import CatalogWarehouse, JdbcWarehouse
from tests.builders import FEBRUARY, MemoryWarehouse
from tests.support import assert_same_rows, make_df, read_csv, collect_records


def test_sql_binds_parameters_and_leaves_no_temp_views(spark):
    warehouse = MemoryWarehouse(spark, campaigns=spark.range(3).toDF("CAMPAIGN_ID"))
    statement = (
        "SELECT *, '{}' || :note AS note FROM campaigns ORDER BY campaign_id DESC;\n"
    )
    result = collect_records(warehouse.sql(statement, note="it's"))
    assert result == [
        {"campaign_id": campaign_id, "note": "{}it's"} for campaign_id in (2, 1, 0)
    ]
    assert not spark.catalog.tableExists("campaigns")


def test_catalog_warehouse_reads_table(spark):
    spark.range(4).createOrReplaceGlobalTempView("campaigns")
    assert CatalogWarehouse(spark, "global_temp")["campaigns"].count() == 4


def test_jdbc_warehouse_uses_configured_partition_predicates():
    session = MagicMock()
    predicates = ["subs_id < 5", "subs_id >= 5"]
    warehouse = JdbcWarehouse(
        session, "jdbc:example", {"monthly_mart": predicates}, {"fetchsize": "9"}
    )
    assert warehouse["monthly_mart"] is warehouse["monthly_mart"]
    session.read.jdbc.assert_called_once_with(
        "jdbc:example",
        "monthly_mart",
        predicates=predicates,
        properties={"fetchsize": "9"},
    )
    with pytest.raises(ValueError, match="campaigns"):
        warehouse["campaigns"]


def test_scratch_scope_deletes_only_files_staged_in_scope(spark):
    outer_file = stage(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        inner_file = stage(spark.range(1)).inputFiles()[0]
        assert get_shared_folder(spark).removeprefix("file:") in inner_file
    assert exists(spark, outer_file) and not exists(spark, inner_file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_csv_round_trip_preserves_text(spark, tmp_path):
    notes = [
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "back\\slash",
        "naïve",
        "x" * 9000,
    ]
    path = write_csv(make_df(spark, "note string", notes), tmp_path, "notes")
    assert [row["note"] for row in read_csv(path)] == notes


@pytest.mark.parametrize(
    ("line", "splits"), [("id", 1), ("0", 9)], ids=["lines", "copies"]
)
def test_export_is_globally_sorted_and_splits_skewed_key(
    large_spark, tmp_path, line, splits
):
    mart = large_spark.range(0, 9000, 1, splits).selectExpr(
        "DATE '2026-02-01' AS dt",
        "IF(id % 5 = 0, nullif(9000 - id, 5), 4001) AS subs_id",
        f"{line} AS ctn",
    )
    warehouse = MemoryWarehouse(large_spark, monthly_mart=mart)
    paths = exports.export_snapshots(
        warehouse, "2026-02-01", tmp_path, ["monthly_mart"]
    )
    assert paths == {"monthly_mart": f"{tmp_path}/2026-02-01/monthly_mart.parquet"}
    part_files = [
        pq.ParquetFile(part)
        for part in sorted(Path(paths["monthly_mart"]).glob("part-*"))
    ]
    rows = [row for part in part_files for row in part.read().to_pylist()]
    assert_same_rows(rows, collect_records(mart))
    *ids, last_id = [row["subs_id"] for row in rows]
    assert ids == sorted(ids) and last_id is None
    assert max(part.metadata.num_rows for part in part_files) < 4500
    assert part_files[0].metadata.row_group(0).column(0).compression == "SNAPPY"


def test_export_rerun_replaces_output_and_empty_snapshot_writes_nothing(
    spark, tmp_path
):
    def run_export(num_rows):
        mart = spark.range(num_rows).selectExpr(
            "DATE '2026-02-01' AS dt", "id AS subs_id", "id AS ctn"
        )
        warehouse = MemoryWarehouse(spark, monthly_mart=mart)
        paths = exports.export_snapshots(
            warehouse, FEBRUARY, tmp_path, ["monthly_mart"]
        )
        return paths["monthly_mart"]

    assert run_export(0) is None and not any(tmp_path.iterdir())
    path = run_export(5)
    assert run_export(2) == path and pq.read_table(path).num_rows == 2
    assert run_export(0) is None and not Path(path).exists()
    archived_paths = sorted(
        tmp_path.glob("2026-02-01/_replaced/*/monthly_mart.parquet")
    )
    assert [
        pq.read_table(archived_path).num_rows for archived_path in archived_paths
    ] == [5, 2]


def test_export_rejects_unknown_tables_before_writing(small_tables, tmp_path):
    table_names = ["monthly_mart", "payroll"]
    with pytest.raises(ValueError, match="payroll"):
        exports.export_snapshots(
            small_tables.warehouse, FEBRUARY, tmp_path, table_names
        )
    assert not any(tmp_path.iterdir())


def test_build_dataset_and_save_modeling_advice_end_to_end(small_tables, tmp_path):
    dataset, paths = analysis.build_dataset(small_tables.warehouse, "2026-02", tmp_path)
    assert all("2026-02-01" in path for path in paths.values())
    base, ids, saved = (
        pq.read_table(paths[name]) for name in ("base", "ids", "dataset")
    )
    assert (
        base.num_columns == saved.num_columns == len(read_csv(paths["summary"])) == 97
    )
    base_ids, eligible_ids, saved_ids = (
        set(table["subs_id"].to_pylist()) for table in (base, ids, saved)
    )
    assert saved_ids == base_ids & eligible_ids

    path = analysis.save_modeling_advice(dataset, tmp_path).paths[
        "modeling_recommendations"
    ]
    advice = {row["feature"]: row for row in read_csv(path)}
    assert all(row["description"] != "Not described yet" for row in advice.values())
    notes = {
        n: (r["domain"], r["usage_advice"], r["engineering_hint"])
        for n, r in advice.items()
    }
    assert notes["gm"] == (
        "finance",
        "take_log_and_clip_tails",
        "logs_ratios_and_interactions",
    )
    assert notes["act_date"] == ("dates", "convert_to_elapsed_days", "days_since_event")
    assert notes["imei"] == ("id_and_device", "joins_and_audits_only", "none")
    assert notes["app_user"] == ("flags", "use_as_flag", "months_in_same_state")


def test_feature_profile_handles_uppercase_columns_and_epoch_dates(spark, tmp_path):
    rows = [(1, 0, "a"), (1, 365, "a"), (2, None, None), (3, 0, "a")]
    export_df = make_df(spark, "SUBS_ID bigint, DATE_LAD int, REGION string", rows)
    export_df.write.parquet(f"{tmp_path}/export")
    dataset = analysis.load_dataset(spark, f"{tmp_path}/export")
    paths = analysis.save_passport(dataset, tmp_path).paths
    region, date_lad, subs_id = read_csv(paths["feature_passport"])
    assert region["top_levels"] == "a: 75.00%; MISSING: 25.00%"
    assert (date_lad["data_type"], date_lad["max_date"]) == ("date", "1971-01-01")
    assert date_lad["sentinel_pct"] == "50.0"
    assert (subs_id["family"], subs_id["mean"]) == ("identifier_or_device", "")
    assert read_csv(paths["overview"])[0]["duplicate_ids"] == "1"
    assert [row["risk"] for row in read_csv(paths["features_at_risk"])] == ["sentinel"]

    export_df.drop("SUBS_ID").write.parquet(f"{tmp_path}/anonymous")
    with pytest.raises(ValueError, match="subs_id, subscriber_id, ctn"):
        analysis.load_dataset(spark, f"{tmp_path}/anonymous")


def test_review_design_writes_four_reports(small_tables, tmp_path):
    impact_df, paths = analysis.review_design(
        small_tables.warehouse, FEBRUARY, tmp_path
    )
    assert len(read_csv(paths["addition_impact"])) == impact_df.count()
    assert len(read_csv(paths["design_capacity"])) == 3
    field_selection = {
        row["field_name"]: row for row in read_csv(paths["field_selection"])
    }
    for field in small_tables.sql("FROM field_policy"):
        row = field_selection[field["field_name"]]
        assert (row["note"], row["business_decision"]) == (field["note"] or "", "")
    requested_fields = read_csv(paths["requested_fields"])
    flags = {
        row["field_name"]: (row["field_exists"], row["is_core"])
        for row in requested_fields
    }
    assert flags["arpu_bucket"] == ("true", "true")
    assert flags["status"] == ("true", "false")
    assert flags["OS_NAME"] == flags[""] == ("false", "false")


def test_sql_split_preserves_all_copies_of_heavily_duplicated_row(small_tables):
    single_row_df = (
        small_tables.warehouse["monthly_mart"].filter(F.col("dt") == FEBRUARY).limit(1)
    )
    mart = stage(single_row_df).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(25_000)))
    )
    warehouse = MemoryWarehouse(small_tables.spark, monthly_mart=mart)
    group_counts = (
        study.split_in_sql(warehouse, date(2026, 2, 1))
        .groupBy("experiment_group")
        .count()
    )
    assert dict(group_counts.collect()) == {"control": 2500, "test": 22_500}


@pytest.mark.parametrize(
    "ending", ["", ";", "; -- it's done", " -- why;\n; /* a; b */\n"]
)
def test_sql_accepts_trailing_semicolon_and_comments(small_tables, ending):
    statement = (
        f"SELECT DISTINCT '; -- text' AS `a;` FROM campaigns -- all; of them\n{ending}"
    )
    assert small_tables.warehouse.sql(statement).collect() == [("; -- text",)]
