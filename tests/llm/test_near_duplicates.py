"""Tests for Order MinHash clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from newsloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from newsloom.llm.order_minhash import OrderMinHash, is_within_edit_distance
from tests.llm import corpus
from tests.sessions import LARGE_TABLE_CONF, settings


def is_near_duplicate(left: str, right: str) -> bool:
    a = Counter(corpus.reference_shingles(left))
    b = Counter(corpus.reference_shingles(right))
    if 5 * (a & b).total() < 4 * (a | b).total():
        return False
    left_words = corpus.reference_words(left)
    right_words = corpus.reference_words(right)
    return 5 * corpus.edit_distance(left_words, right_words) <= max(
        len(left_words), len(right_words)
    )


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if cluster_ids[i] != cluster_ids[j] and is_near_duplicate(texts[i], texts[j]):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Build a shuffled corpus for near-duplicate clustering.

    It contains a large group near the similarity threshold, a chain of successive edits,
    texts sharing a passage, exact duplicates and unrelated texts.
    """
    rng = random.Random(0)

    def apply_random_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 1)] = [f"w{rng.random()}"[-6:]]
        return words

    variants = [
        apply_random_edits(corpus.words(120, 1), rng.randint(0, 4)) for _ in range(70)
    ]
    chain = [corpus.words(60, 2)]
    while len(chain) < 15:
        chain.append(apply_random_edits(chain[-1], 1))
    overlapping = [corpus.words(60, 3) + corpus.words(12, 100 + n) for n in range(25)]
    unrelated = [corpus.words(50, 200 + n) for n in range(10)]
    all_texts = [
        " ".join(words)
        for words in variants + chain + overlapping + unrelated + variants[:5]
    ]
    return rng.sample(all_texts, len(all_texts))


@pytest.mark.parametrize(
    ("block_texts", "conf"), [(512, {}), (2, {}), (16, LARGE_TABLE_CONF)]
)
def test_clusters_match_brute_force(spark, texts, block_texts, conf):
    with settings(spark, conf):
        docs_df = corpus.documents(spark, list(enumerate(texts)))
        rows = cluster_near_duplicates(docs_df, block_texts=block_texts).collect()
    expected = brute_force_clusters(texts)
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert {row.class_id: row.class_size for row in rows} == Counter(expected.values())


def test_deduplication_respects_order_and_ignores_case_and_punctuation(spark):
    first = corpus.generate_sentence(200, 1)
    second = corpus.generate_sentence(200, 2)
    long_text = corpus.words(60_000, 3)
    texts = {
        5: f"{first} {second}",
        4: f"{first.upper()}!\n{second}",
        3: f"{second} {first}",
        7: " ".join(long_text),
        8: " ".join(word for n, word in enumerate(long_text) if n % 200),
        9: " ".join(long_text[:30_000] + corpus.words(30_000, 4)),
        10: "Two words",
        11: "two, words",
    }
    deduplicated_rows = drop_near_duplicates(corpus.documents(spark, texts)).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [3, 4, 7, 9, 10]


def test_sketches_are_sensitive_to_order_and_repetition():
    first = corpus.generate_sentence(300, 1)
    second = corpus.generate_sentence(300, 2)
    texts = [first + second, second + first, 2 * (first + second)]
    sketches = OrderMinHash(sketches=400).sketcher()([text.encode() for text in texts])
    original, swapped, doubled = np.array(sketches.field("buckets").to_pylist())
    # Buckets match if all three minima lie in one half (1/4) or are first occurrences (1/8).
    assert (original == swapped).mean() == pytest.approx(1 / 4, abs=0.06)
    assert (original == doubled).mean() == pytest.approx(1 / 8, abs=0.06)


@hypothesis_settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=14), st.lists(st.integers(0, 2), max_size=14)
)
def test_banded_alignment_matches_full_edit_distance(left, right):
    distance = corpus.edit_distance(left, right)
    for limit in range(distance + 3):
        assert is_within_edit_distance(np.array(left), np.array(right), limit) == (
            distance <= limit
        )


def test_handles_edge_case_and_empty_input(spark):
    edge_case_df = corpus.build_edge_case_documents(spark)
    assignments = Counter(map(tuple, cluster_near_duplicates(edge_case_df).collect()))
    singletons = [(doc_id, doc_id, 1) for doc_id in (3, 4, 5, 7, None)]
    assert assignments == Counter(
        [(1, 1, 2), (2, 1, 2), (6, 6, 2), (6, 6, 2), *singletons]
    )
    deduplicated_rows = drop_near_duplicates(edge_case_df).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [1, 3, 4, 5, 6, 7, None]
    )
    assert corpus.conflicting_columns_preserved(deduplicated_rows)
    assert drop_near_duplicates(edge_case_df.limit(0)).collect() == []
