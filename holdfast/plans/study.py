"""Trial splits that do not use the ledger: the design study and the standalone SQL split."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.functions.buckets import with_strata
from holdfast.functions.dates import parse_month
from holdfast.operators.assignment import assign
from holdfast.operators.balance import check_split, compute_strata_shares
from holdfast.operators.quantile_buckets import (
    get_behavior_quartiles,
    with_quantile_buckets,
)
from holdfast.operators.reshape import combine_summaries
from holdfast.plans.selection import get_eligible_subscribers
from holdfast.sources.files import JobOutput, write_json, write_parquet
from holdfast.sources.staging import stage
from holdfast.sources.warehouse import SQL_FOLDER, Warehouse

log = logging.getLogger(__name__)

LEVEL_SPLIT_SQL = SQL_FOLDER / "level_split.sql"
STUDY_CONFIG = replace(
    DEFAULT_CONFIG, hash_algorithm="md5", design_name="core_quantile_buckets"
)
# Customer levels for employee and test lines, which are excluded from studies.
INTERNAL_LEVELS = ("employee", "TEST")


def build_study_split(
    warehouse: Warehouse, month: date, config: HoldoutConfig = STUDY_CONFIG
) -> DataFrame:
    """Split the month's full eligible base, bucketing revenue and traffic by its own quartiles."""
    population = get_eligible_subscribers(warehouse, [month], config)
    population = population.filter(~F.col("cust_level").isin(*INTERNAL_LEVELS))
    bucketed = with_quantile_buckets(
        population, get_behavior_quartiles(population), ["dt"]
    )
    assignment_input = with_strata(bucketed, config.strata).select(
        "subs_id", "strata_key", *config.metrics
    )
    return stage(assign(assignment_input, config))


def evaluate_study_split(
    split: DataFrame, config: HoldoutConfig = STUDY_CONFIG
) -> DataFrame:
    """Return a one-row summary of group sizes, balance tests and the maximum stratum deviation."""
    strata_summary = compute_strata_shares(split, config).agg(
        F.count("*").alias("n_strata"),
        F.max("abs_deviation").alias("max_strata_abs_deviation"),
    )
    return combine_summaries(check_split(split, config), strata_summary).select(
        (F.col("control_count") + F.col("test_count")).alias("rows_assigned"),
        "n_strata",
        "control_count",
        "test_count",
        "control_share",
        "srm_p_value",
        "ks_features_checked",
        "ks_significant",
        "max_ks_stat",
        "max_strata_abs_deviation",
        F.col("ok").alias("balanced"),
    )


def run_study(
    warehouse: Warehouse,
    month: str | date,
    output_dir: str,
    config: HoldoutConfig = STUDY_CONFIG,
) -> JobOutput:
    """Write the study's assignments and evaluation. An imbalanced split does not fail the job."""
    month, spark = parse_month(month), warehouse.spark
    split = build_study_split(warehouse, month, config)
    assignments = split.select(
        "subs_id", "experiment_group", "split_hash", "strata_key"
    )
    paths = {
        "assignment": write_parquet(
            assignments, output_dir, f"study_assignment_{month}"
        ),
        "verdict": write_json(
            evaluate_study_split(split, config), output_dir, f"study_verdict_{month}"
        ),
    }
    log.info("Study of %s: %s", month, spark.read.text(paths["verdict"]).first().value)
    return JobOutput(
        spark.read.schema(assignments.schema).parquet(paths["assignment"]), paths
    )


def split_in_sql(
    warehouse: Warehouse, month: str | date, config: HoldoutConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run the standalone SQL split with the control share and salt from ``config``."""
    return warehouse.sql_file(
        LEVEL_SPLIT_SQL,
        month=parse_month(month),
        share=config.control_share,
        salt=config.salt,
    )
