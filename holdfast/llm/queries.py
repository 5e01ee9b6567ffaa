"""The corpus operators with production settings, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.bpe import bpe_encode_and_decode
from holdfast.llm.exact_dedup import find_exact_duplicates
from holdfast.llm.jaccard import find_near_duplicates
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.line_dedup import find_repeated_chunks
from holdfast.llm.packing import split_into_pieces, pack_pieces
from holdfast.llm.quality import (
    fit_quality_model,
    evaluate_quality,
    sample_reference_documents,
)
from holdfast.llm.token_store import TokenStore
from holdfast.llm.tokenizing import read_vocabulary
from holdfast.llm.toxicity import fit_toxicity_model, score_toxicity
from holdfast.sources.staging import make_scratch_path
from holdfast.sources.warehouse import FolderWarehouse

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence and offset."""
    docs = FolderWarehouse(spark, data_dir)["documents"]
    pieces = split_into_pieces(docs, read_vocabulary(PACKING_TOKENIZER), PACKING_END_ID)
    return pack_pieces(pieces.drop("ids"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the retained copy."""
    return find_exact_duplicates(FolderWarehouse(spark, data_dir)["documents"])


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and span of every match."""
    return scan_licenses(FolderWarehouse(spark, data_dir)["documents"])


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.85 Jaccard similarity on 4-word shingles."""
    docs = FolderWarehouse(spark, data_dir)["documents"]
    return find_near_duplicates(docs, shingle_words=4, threshold=0.85)


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the third of documents held out for toxicity evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, flagged sentences and whether its label was held out."""
    tables = FolderWarehouse(spark, data_dir)
    docs = tables["documents"]
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, tables["labels"].filter(~is_held_out()))
    )
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read them back, omitting the token ids."""
    store = TokenStore(spark, make_scratch_path(spark, "tokens"))
    docs = FolderWarehouse(spark, data_dir)["documents"]
    store.write(docs, read_vocabulary(STORE_TOKENIZER), STORE_END_ID)
    return store.documents().drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, score against trusted documents and quality flags."""
    tables = FolderWarehouse(spark, data_dir)
    docs = tables["documents"]
    return evaluate_quality(
        docs,
        fit_quality_model(sample_reference_documents(docs, tables["labels"]), docs),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    docs = FolderWarehouse(spark, data_dir)["documents"]
    return bpe_encode_and_decode(docs, read_vocabulary(BPE_RANKS)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the line chunks that occurred earlier in the corpus."""
    return find_repeated_chunks(FolderWarehouse(spark, data_dir)["documents"])
