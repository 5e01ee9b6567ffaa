"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
See each stage's operator for how it handles null text, duplicate rows and other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.frames import materialize
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.line_dedup import remove_repeated_chunks
from holdfast.llm.packing import split_into_pieces, pack_pieces
from holdfast.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    sample_reference_documents,
)
from holdfast.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, is_held_out
from holdfast.llm.tokenizing import read_vocabulary
from holdfast.llm.toxicity import drop_toxic, fit_toxicity_model
from holdfast.sources.warehouse import FolderWarehouse


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled input and drop the documents it flags."""
    warehouse = FolderWarehouse(spark, sf_dir)
    model = fit_toxicity_model(
        warehouse["documents"], warehouse["labels"].filter(~is_held_out())
    )
    return drop_toxic(docs, model)


def without_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the highly rated reference set."""
    warehouse = FolderWarehouse(spark, sf_dir)
    reference_docs = sample_reference_documents(
        warehouse["documents"], warehouse["labels"]
    )
    return drop_low_quality(docs, fit_quality_model(reference_docs, docs))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, drop documents left with no words, and update ``n_chars``."""
    return remove_repeated_chunks(docs, length_column="n_chars")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting token ID pieces into training sequences."""
    return pack_pieces(
        split_into_pieces(docs, read_vocabulary(PACKING_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_low_quality),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_copies),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = FolderWarehouse(spark, sf_dir)["documents"]
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
