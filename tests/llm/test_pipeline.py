"""Test which rows each stage drops and keeps, and run the pipeline end to end."""

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_sorted_rows

CLEAN = [(i, generate_text(i, 100)) for i in range(200)]
# "grumbwit" is a made-up insult.
TOXIC = [
    (300 + i, f"{generate_text(300 + i, 50)} grumbwit {generate_text(400 + i, 50)}")
    for i in range(40)
]
COPIES = [(500 + i, text.replace(" ", "\n ")) for i, text in CLEAN[:10]]
NEAR_COPIES = [
    (600 + i, apply_random_edits(text, i, 1) + " more") for i, text in CLEAN[5:15]
]


def write_tables(spark, folder, rows) -> str:
    source = when(col("doc_id") % 10 < 7, "hot").when(col("doc_id") % 10 < 9, "small")
    docs_df = create_documents_df(spark, rows).withColumns(
        {"source": source, "lang": when(col("doc_id") % 3 > 0, "en")}
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = docs_df.filter("doc_id % 2 = 0").selectExpr(
        "doc_id", "int(text LIKE '%grumbwit%') AS toxic"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path, [*CLEAN, *TOXIC, *COPIES, *NEAR_COPIES, *EDGE_CASE_ROWS]
    )
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{folder}/{name}")
        assert (
            docs_df.schema == input_df.schema
            and docs_df.exceptAll(input_df).count() == 0
        )
        dropped_ids[name] = {
            row.doc_id for row in input_df.exceptAll(docs_df).collect()
        }

    assert dropped_ids["toxicity"] == {None, *dict(TOXIC)}
    assert dropped_ids["exact_dedup"] == {9002, 9007, *dict(COPIES)}
    assert dropped_ids["jaccard_join"] == {9005, *dict(NEAR_COPIES)}
    assert dropped_ids["mixing"] and docs_df.count() > 50
    plan_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(
        plan_df.filter("piece = 0").select("doc_id")
    ) == collect_sorted_rows(docs_df.select("doc_id"))


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies]
)
def test_deduplicates_identical_rows(spark, stage):
    assert [
        row.doc_id
        for row in stage(
            spark, create_documents_df(spark, [CLEAN[1]] * 3), "unused"
        ).collect()
    ] == [1]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
