"""Tests for benchmark decontamination against a brute-force containment search."""

import random

import pytest

from newsloom.llm.decontamination import drop_contaminated, find_benchmark_items
from newsloom.llm.queries import benchmark_leaks, read_table
from tests.comparing import assert_rows_equal
from tests.llm import corpus

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(texts: dict, items: dict) -> list[tuple]:
    doc_shingles = {
        doc_id: set(corpus.reference_shingles(text)) for doc_id, text in texts.items()
    }
    item_shingles = {
        item_id: set(corpus.reference_shingles(text)) for item_id, text in items.items()
    }
    return [
        (doc_id, item_id, len(item & document) / len(item))
        for doc_id, document in doc_shingles.items()
        for item_id, item in item_shingles.items()
        if item and 2 * len(item & document) >= len(item)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 20_000])
def test_matches_brute_force_for_exact_edited_and_partial_items(spark, block_bytes):
    rng = random.Random(0)
    items = {
        size: corpus.words(size, size)
        for size in (5, 6, 12, 13, 20, 21, 37, 68, 69, 400)
    }
    texts = {}
    for doc_id in range(200):
        passage = list(rng.choice(list(items.values())))
        passage = passage[
            : rng.choice([len(passage), 2 * len(passage) // 3, len(passage) // 3])
        ]
        if doc_id % 3 == 0:
            passage[rng.randrange(len(passage))] = "changed"
        filler = corpus.words(rng.choice([0, 30, 3000]), 1000 + doc_id)
        offset = rng.randint(0, len(filler))
        texts[doc_id] = " ".join(
            [*filler[:offset], ", ".join(passage).upper(), *filler[offset:]]
        )
    items = {item_id: " ".join(words) for item_id, words in items.items()}
    benchmark_df = spark.createDataFrame(items.items(), ITEMS_SCHEMA)
    expected = brute_force_contamination(texts, items)
    assert 60 < len(expected) < 140
    docs_df = corpus.documents(spark, texts)
    assert_rows_equal(
        find_benchmark_items(docs_df, benchmark_df, block_bytes=block_bytes), expected
    )


def test_handles_edge_case_and_empty_input(spark):
    edge_case_df = corpus.build_edge_case_documents(spark)
    suffix = " ".join(corpus.words(150_000, 1)[-9:])
    duplicate_text = corpus.generate_sentence(20, 2)
    items = [
        (1, suffix),
        (1, suffix),
        (None, duplicate_text),
        (2, None),
        (3, ""),
        (4, "12 34"),
    ]
    benchmark_df = corpus.with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert_rows_equal(
        find_benchmark_items(edge_case_df, benchmark_df),
        [(5, 1, 1.0), *[(6, None, 1.0)] * 2],
    )
    clean_rows = drop_contaminated(edge_case_df, benchmark_df).collect()
    assert [row.doc_id for row in clean_rows] == [1, 2, 3, 4, None, 7]
    assert corpus.conflicting_columns_preserved(clean_rows)
    assert drop_contaminated(edge_case_df, benchmark_df.limit(0)).count() == 9
    assert drop_contaminated(edge_case_df.limit(0), benchmark_df).collect() == []


def test_query_matches_brute_force(spark, generated_dir):
    texts = dict(
        read_table(spark, generated_dir, "documents").select("doc_id", "text").collect()
    )
    items = dict(read_table(spark, generated_dir, "benchmark").collect())
    assert_rows_equal(
        benchmark_leaks(spark, generated_dir), brute_force_contamination(texts, items)
    )
