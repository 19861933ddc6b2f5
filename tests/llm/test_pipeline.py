"""End-to-end tests of the five pipeline stages on synthetic data, plus per-stage edge cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newsloom.llm.queries import read_table
from newsloom.workspace import store
from tests.llm import corpus


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write synthetic input tables and return their directory.

    Documents 0-39 are clean, 40-59 are spam, 60 duplicates 0, 61 is a near-duplicate of 1,
    and 62 contains a benchmark item.
    """
    benchmark_item = corpus.generate_sentence(20, -1)
    texts = {n: corpus.generate_sentence(100, n + 10) for n in range(63)}
    texts |= {n: "BUY!! " * (50 + n) for n in range(40, 60)}
    texts |= {
        60: texts[0],
        61: f"{texts[1]} More.",
        62: f"{texts[62]} {benchmark_item}",
    }
    texts |= {n: f"{texts[n]}\nYou are visitor {n} today." for n in range(5, 15)}
    labels = [(n, int(n < 40)) for n in range(60)]
    tables = {
        "documents": corpus.documents(spark, texts),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item)], "item_id long, text string"
        ),
    }
    data_dir = tmp_path_factory.mktemp("planted")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    stage_dfs = [read_table(spark, planted_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], planted_dir)).frame)
    doc_ids = [{row.doc_id for row in df.collect()} for df in stage_dfs]
    removed_ids = [before - after for before, after in zip(doc_ids, doc_ids[1:])]
    assert removed_ids[:4] == [set(range(40, 60)), set(), {60, 61}, {62}]
    assert 10 <= len(removed_ids[4]) <= 30
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    output_rows = corpus_pipeline.run(spark, planted_dir).collect()
    assert {row.doc_id for row in output_rows} == doc_ids[-1]
    assert all(
        row.text == corpus.generate_sentence(100, row.doc_id + 10)
        for row in output_rows
    )
    assert all(row.n_chars == len(row.text) for row in output_rows)


def test_line_and_document_deduplication_keep_one_copy_of_repeated_article(
    spark, planted_dir
):
    article = "\n".join(corpus.generate_sentence(40, n) for n in range(5))
    texts = {n: f"{article} {'abcdefgh'[n // 2]}" for n in range(16)}
    docs_df = corpus.documents(spark, texts)
    for stage in (
        corpus_pipeline.deduplicate_lines,
        corpus_pipeline.deduplicate_documents,
    ):
        docs_df = store(stage(spark, docs_df, planted_dir)).frame
    (retained_row,) = docs_df.collect()
    assert retained_row.text == texts[retained_row.doc_id]


def test_keeps_shared_paragraph_once_and_fully_removes_near_duplicate(
    spark, planted_dir
):
    article = "\n".join(corpus.generate_sentence(60, n) for n in range(5))
    unique_text = corpus.generate_sentence(90, 9)
    texts = {0: f"{article}\nOne ending.", 1: f"{article}\nQuite another."}
    docs_df = corpus.documents(
        spark, texts | {2: f"{unique_text}\n{corpus.generate_sentence(60, 0)}"}
    )
    for stage in (
        corpus_pipeline.deduplicate_lines,
        corpus_pipeline.deduplicate_documents,
    ):
        docs_df = store(stage(spark, docs_df, planted_dir)).frame
    assert (
        sorted(docs_df.collect())
        == corpus.documents(spark, {0: texts[0], 2: unique_text}).collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_and_empty_input(spark, planted_dir, name, stage):
    conflicting_columns = {
        column: F.lit("mine") for column in ("score", "lines_removed", "class_id")
    }
    edge_case_df = corpus.build_edge_case_documents(spark).withColumns(
        conflicting_columns
    )
    result_df = stage(spark, edge_case_df, planted_dir)
    assert result_df.dtypes[: len(edge_case_df.columns)] == edge_case_df.dtypes
    assert corpus.conflicting_columns_preserved(result_df.collect())
    assert stage(spark, edge_case_df.limit(0), planted_dir).collect() == []
