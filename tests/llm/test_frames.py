"""Tests for the DataFrame helpers shared by the corpus operators."""

from pyspark.sql import functions as F

from holdfast.llm.frames import double_array_literal


def test_weight_array_is_a_literal_before_optimization(spark, capsys):
    weights = [0.1, -2e-05, 3.0]
    indices = F.sequence(F.col("id").cast("int"), F.lit(2))
    weights_col = F.transform(
        indices, lambda index: double_array_literal(weights)[index]
    )
    result_df = spark.range(1).select(weights_col.alias("w"))
    result_df.explain("extended")
    assert "split(" not in capsys.readouterr().out
    assert result_df.first().w == weights
