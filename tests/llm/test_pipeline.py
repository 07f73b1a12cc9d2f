import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from dialbook.sources.workspace import stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_df,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

PASSAGE = random_text("passage", 60)
ESSAY = random_text("essay", 200)
ITEM = random_text("item", 20)
# "grrr" is a placeholder for a toxic word.
TOXIC_DOCS = [(n, f"{random_text(n, 30)} grrr") for n in range(100, 120)]
CLEAN_DOCS = [(n, random_text(n, 30)) for n in range(200, 260)] + [
    (10, f"Start.\n{PASSAGE}"),
    (13, ESSAY),
]
COPY = (11, f"Start.\n{PASSAGE}")
QUOTING = (12, f"{PASSAGE}\nOwn words.")
NEAR_COPY = (14, f"{ESSAY} indeed")
LEAKED = (15, f"{random_text(15, 30)} {ITEM}")


@pytest.fixture
def tables(spark, tmp_path):
    labels = (
        [(n, 1) for n, _ in TOXIC_DOCS[:15]]
        + [(n, 0) for n, _ in CLEAN_DOCS[:50]]
        + [(1, None)]
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = make_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_produce_expected_rows_and_filters_preserve_schema(spark, tables):
    docs = make_df(
        spark,
        [*EDGE_CASE_ROWS, *TOXIC_DOCS, *CLEAN_DOCS, COPY, QUOTING, NEAR_COPY, LEAKED],
    )
    extra_columns = {
        "n_chars": length("text").cast("long"),
        "toxic": lit("?"),
        "n_removed": lit("?"),
    }
    docs = with_clashing_columns(docs.withColumns(extra_columns))
    docs.write.parquet(f"{tables}/documents.parquet")
    input_dtypes = docs.dtypes
    trimmed_doc = (12, "Own words.")
    unique_edge_cases = list(set(EDGE_CASE_ROWS))
    expected_by_stage = [
        [*EDGE_CASE_ROWS, *CLEAN_DOCS, COPY, QUOTING, NEAR_COPY, LEAKED],
        [*EDGE_CASE_ROWS, *CLEAN_DOCS, trimmed_doc, NEAR_COPY, LEAKED],
        [*unique_edge_cases, *CLEAN_DOCS, trimmed_doc, LEAKED],
        [*unique_edge_cases, *CLEAN_DOCS, trimmed_doc],
    ]
    *filter_stages, (_, run_packing) = corpus_pipeline.STAGES
    for (_, run_filter), expected in zip(filter_stages, expected_by_stage, strict=True):
        docs = stage(run_filter(spark, docs, tables))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert_clashing_columns_preserved(rows)
        assert_same_rows([row[:2] for row in rows], expected)
        assert all(row.n_chars == len(row.text) for row in rows if row.text)
    first_pieces = run_packing(spark, docs, tables).filter("start = 0").select("doc_id")
    assert_same_rows(first_pieces, [row[:1] for row in expected_by_stage[-1]])


def test_pipeline_handles_empty_corpus(spark, tables, no_docs):
    no_docs.write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []
