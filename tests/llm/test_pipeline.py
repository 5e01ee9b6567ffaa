"""End-to-end tests that apply each corpus pipeline stage to the previous stage's output."""

from fractions import Fraction

import corpus_pipeline
from holdfast.sources.staging import stage
from holdfast.sources.warehouse import FolderWarehouse
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_packing import assert_well_packed
from tests.support import make_df


def test_each_stage_removes_its_target_rows(spark, corpus_dir, corpus_sql):
    quality_sql = "SELECT DISTINCT text FROM documents JOIN labels USING (doc_id) WHERE quality > toxic"
    clean_texts = [
        row["text"]
        for row in corpus_sql(f"{quality_sql} AND n_chars > 1500 ORDER BY md5(text)")
    ]
    single_line_text = " ".join(clean_texts[1].split())
    # One synthetic row per stage: toxic, low quality, an exact duplicate and a near duplicate.
    target_rows = {
        "toxicity": (
            2001,
            f"{generate_text(1, 30)} you idiot. You stupid loser. Worthless scum.",
        ),
        "quality_rules": (2002, clean_texts[2].replace(" ", " | ")),
        "line_dedup": (2003, clean_texts[0]),
        "jaccard_join": (2004, f"{single_line_text} again"),
    }
    rows = [
        (1001, clean_texts[0]),
        (1002, single_line_text),
        *enumerate(clean_texts[3:30]),
        *target_rows.values(),
        *EDGE_CASE_ROWS,
    ]
    extra_columns = [
        "string(NULL) AS lang",
        "'web' AS source",
        "0L AS n_chars",
        "1 AS key",
        "2 AS kept",
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", *extra_columns
    )

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, apply_filter in filter_stages:
        result_df = stage(apply_filter(spark, docs, corpus_dir))
        assert result_df.dtypes == docs.dtypes
        docs, rows = result_df, [row[:2] for row in result_df.collect()]
        remaining_ids = {doc_id for doc_id, _ in rows}
        assert target_rows.pop(name)[0] not in remaining_ids
        assert remaining_ids >= {
            1001,
            1002,
            *(doc_id for doc_id, _ in target_rows.values()),
        }
    assert len(rows) > 25
    assert {size for *_, size in brute_force_clusters(rows, 5, Fraction(4, 5))} == {1}
    assert_well_packed(pack(spark, docs, corpus_dir).collect(), rows, 2048)


def test_pipeline_handles_empty_corpus(spark, corpus_dir, tmp_path):
    warehouse = FolderWarehouse(spark, corpus_dir)
    for name in ("documents", "labels"):
        warehouse[name].limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and {"doc_id", "sequence_id", "ids"} <= set(
        packed_df.columns
    )
