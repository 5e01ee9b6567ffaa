"""Queries that write exports and analysis datasets to a scratch directory and read them back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import decode_epoch_dates, month_end
from holdfast.operators.reshape import union_by_name
from holdfast.plans.analysis import build_dataset
from holdfast.plans.exports import SNAPSHOT_TABLES, export_snapshots, extract_month
from holdfast.queries.months import REPORT_MONTH
from holdfast.sources.staging import make_scratch_path
from holdfast.sources.warehouse import open_warehouse

LINE_COLUMNS = ("dt", "ctn", "subs_id", "cust_level", "status", "region")


def snapshot_export(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Export snapshots for the first and last day of a month and summarize the output files."""
    tables = open_warehouse(spark, data_dir)
    output_dir = make_scratch_path(spark, "export")
    return union_by_name(
        _describe_export(spark, name, day, path)
        for day in (month, month_end(month))
        for name, path in export_snapshots(tables, day, output_dir).items()
    )


def eligible_base_extract(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Run the stored query for a month's commercial customers and return the saved extract."""
    extract = extract_month(
        open_warehouse(spark, data_dir), month, make_scratch_path(spark, "extract")
    )
    extract_df = spark.read.parquet(extract.path)
    return extract_df.select(*LINE_COLUMNS, "dev_name", "act_date", "lifetime_total")


def eligible_dataset_job(
    spark: SparkSession, data_dir: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Build, save and return a month's analysis dataset."""
    dataset = build_dataset(
        open_warehouse(spark, data_dir), month, make_scratch_path(spark, "dataset")
    )
    return dataset.table.select(
        *LINE_COLUMNS, "active_ind", "lifetime_total", "days_without_payment"
    )


def epoch_date_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert epoch days and seconds in a legacy file export to dates and timestamps."""
    return decode_epoch_dates(open_warehouse(spark, data_dir)["mart_extract"])


def _describe_export(
    spark: SparkSession, name: str, day: date, path: str | None
) -> DataFrame:
    id_column = SNAPSHOT_TABLES[name].id_column
    ids_df = (
        spark.read.parquet(path).select(id_column).toDF("id")
        if path
        else spark.range(0)
    )
    return ids_df.select(
        F.lit(name).alias("table_name"),
        F.lit(day).alias("snapshot_date"),
        F.lit(path is not None).alias("written"),
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
