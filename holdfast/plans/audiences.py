"""Export queued campaign audiences for sending, with holdout subscribers suppressed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.operators.suppression import clear_audiences
from holdfast.sources.files import JobOutput, write_parquet
from holdfast.sources.warehouse import Warehouse


def save_cleared_audiences(
    warehouse: Warehouse, history: DataFrame, output_dir: str
) -> JobOutput:
    """Save the contactable subscribers of every campaign."""
    contactable = clear_audiences(warehouse["campaign_audiences"], history)
    path = write_parquet(contactable, output_dir, "cleared_audiences")
    return JobOutput(
        warehouse.spark.read.schema(contactable.schema).parquet(path),
        {"audiences": path},
    )
