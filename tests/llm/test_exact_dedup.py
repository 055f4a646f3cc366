"""Test sort-based exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest

from quayside.llm import queries, sql
from quayside.llm.__main__ import main
from quayside.llm.exact_dedup import find_exact_duplicates
from quayside.llm.workspace import Workspace
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    normalize_rows,
)
from tests.support import assert_matches_sql, collect_sorted_rows, setting


def reference_exact_dedup(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(sorted(ids))
    )


@pytest.mark.parametrize(("ranges", "batch"), [(1, 10_000), (7, 1), (23, 5)])
def test_groups_duplicates_across_range_partitions_and_arrow_batches(
    spark, ranges, batch
):
    header = generate_text(0, 30)
    rows = [
        *(
            (i, header.replace(" ", " \t\n"[i % 3] * (1 + i % 2)))
            for i in range(300, 0, -1)
        ),
        *((1000 + i, f"{header} {generate_text(i % 40, 5)}") for i in range(100)),
        *[(2000, "one row, many times")] * 200,
        *EDGE_CASE_ROWS,
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch)):
        assert collect_sorted_rows(
            find_exact_duplicates(create_documents_df(spark, rows), ranges)
        ) == reference_exact_dedup(rows)


def test_skewed_group_is_split_across_partitions(spark, monkeypatch):
    saved_tables, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda workspace, df: saved_tables.append(original_save(workspace, df))
        or saved_tables[-1],
    )
    find_exact_duplicates(
        spark.range(20_000).selectExpr(
            "id AS doc_id", "IF(id % 2 = 0, 'hot', string(id)) AS text"
        ),
        10,
    )
    assert (
        max(
            count for _, count in saved_tables[0].rows.groupBy("part").count().collect()
        )
        < 4000
    )


def test_job_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.exact_copies(spark, sample_tables), sql.EXACT_COPIES, sample_tables
    )


def test_job_runs_from_cli(spark, sample_tables, tmp_path):
    main(["exact_copies", sample_tables, str(tmp_path / "out")], spark)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), sql.EXACT_COPIES, sample_tables
    )


def test_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).count() == 0
