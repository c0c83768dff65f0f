"""Tests that each corpus pipeline stage feeds its output to the next and handles edge-case and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from milepost.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_df,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
    write_tables,
)

DOCUMENT_SCHEMA = queries.TABLE_SCHEMAS["documents"]
FOOTER = "All rights reserved, as of 2024"


def make_document(doc_id, text, source="a"):
    return doc_id, text, "xx", source, None


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        make_document(i, f"{generate_text(i, 300)}\n{FOOTER}", "ab"[i % 2])
        for i in range(40)
    ]
    low_quality = [
        make_document(100 + i, generate_text(-i, 200).upper().replace(" ", "!! "))
        for i in range(20)
    ]
    duplicates = [
        make_document(200, clean[0][1]),
        make_document(201, f"{generate_text(1, 300)} with a new end\n{FOOTER[:-1]}5"),
    ]
    labels = [(doc[0], 1, 0) for doc in clean[::2]] + [
        (doc[0], 0, 0) for doc in low_quality[::2]
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=clean + low_quality + duplicates + [make_document(300, None)],
        labels=labels,
    )

    chunks = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == stage_dfs[0].schema and df.columns[-1] == "n_chars"
        for df in stage_dfs
    )
    quality_filtered, line_deduped, near_deduped, mixed = (
        sorted(df.collect()) for df in stage_dfs
    )

    assert [doc.doc_id for doc in quality_filtered] == [*range(40), 200, 201]
    assert [doc.doc_id for doc in line_deduped] == [*range(40), 201]
    assert [doc.doc_id for doc in line_deduped if "rights" in doc.text] == [
        0
    ] and line_deduped[1].n_chars == len(generate_text(1, 300))
    assert near_deduped == line_deduped[:40]
    word_counts = Counter()
    for doc in mixed:
        word_counts[doc.source] += len(split_on_whitespace(doc.text))
    assert word_counts == {
        "a": pytest.approx(12_006 * 5 / 7, abs=128),
        "b": pytest.approx(12_006 * 2 / 7, abs=128),
    }
    assert sorted(chunk.doc_id for chunk in chunks if chunk.piece == 0) == [
        doc.doc_id for doc in mixed
    ]


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("quality", [None, 1, 2, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("mixing", [None, None, None, 3, 3, 3, 3, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, name, expected_ids
):
    rows = [
        make_document(None, generate_text(0, 64)),
        (1, None, None, None, None),
        make_document(2, ""),
    ]
    rows += [
        make_document(3, generate_text(3, 32)),
        make_document(3, generate_text(3, 32)),
        make_document(4, generate_text(4, 100_000), None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "keep", "size"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = write_tables(spark, tmp_path)
    result_df = stage(spark, docs, data_dir)
    per_doc_df = result_df.filter("piece = 0") if name == "packing" else result_df
    assert_same_rows(
        per_doc_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
    assert stage(spark, docs.limit(0), data_dir).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.toxicity_scores,
        queries.quality_grades,
        queries.deduplicated_lines,
        queries.packing_layout,
        queries.source_mix,
        queries.language_predictions,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(spark, tmp_path)).isEmpty()
