"""Apply deduplication results to documents, shuffling only the candidate duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.bloom import split_by_bloom_filter
from holdfast.llm.frames import Corpus, document_key, materialize


def select_retained_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row for each document that is marked ``kept`` or absent from ``decisions``.

    ``decisions`` identifies documents by ``key`` and must include every document that has
    duplicate rows. A document with several decisions is retained if any of them is ``kept``.
    """
    corpus = Corpus(docs)
    by_key = materialize(decisions.groupBy("key").agg(F.bool_or("kept").alias("kept")))
    candidates, unmatched = split_by_bloom_filter(
        corpus.rows.withColumn("key", document_key()), by_key
    )
    retained = candidates.dropDuplicates(["key"]).join(
        by_key.filter("NOT kept"), "key", "left_anti"
    )
    return corpus.restore(unmatched.unionByName(retained))
