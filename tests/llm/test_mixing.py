"""Tests for raking on known contingency tables and for the marginals of the resulting samples."""

import pytest
from pyspark.sql import functions as F

from newsloom.llm.mixing import keyword_topic, mix_documents
from newsloom.llm.queries import build_balanced_sample
from newsloom.llm.raking import Marginal, RakingConfig, calibrate
from tests.llm import corpus
from tests.sessions import LARGE_TABLE_CONF, settings

CELLS_SCHEMA = "cell array<string>, tokens long"


def probabilities(
    spark, cells: dict, marginals: list, token_share: float, **raking_options
) -> dict:
    cells_df = spark.createDataFrame(
        [(list(cell), tokens) for cell, tokens in cells.items()], CELLS_SCHEMA
    )
    rows = calibrate(
        cells_df, marginals, token_share, RakingConfig(**raking_options)
    ).collect()
    return {"".join(cell): probability for cell, probability in rows}


def test_raking_matches_marginals_and_preserves_odds_ratio(spark):
    cells = {"ax": 400, "ay": 100, "bx": 100, "by": 100}
    marginals = [Marginal("source", exponent=0), Marginal("lang", {"x": 1, "y": 1})]
    # Uniform marginals of 30 tokens and an odds ratio of 4 give cell counts of 20, 10, 10 and 20.
    expected = {"ax": 20 / 400, "ay": 0.1, "bx": 0.1, "by": 0.2}
    assert probabilities(spark, cells, marginals, 60 / 700) == pytest.approx(
        expected, rel=1e-4
    )
    two_sweep_probs = probabilities(spark, cells, marginals, 0.5, sweeps=2)
    with settings(spark, LARGE_TABLE_CONF):
        assert probabilities(spark, cells, marginals, 0.5, sweeps=2) == pytest.approx(
            two_sweep_probs
        )


def test_fully_samples_rare_category_and_excludes_unlisted_category(spark):
    cells = {"a": 10, "b": 490, "c": 400, "d": 100}
    marginals = [Marginal("source", {"a": 3, "b": 2, "c": 1})]
    expected = {"a": 1, "b": 200 / 490, "c": 100 / 400, "d": 0}
    assert probabilities(spark, cells, marginals, 0.31) == pytest.approx(expected)


def test_sample_matches_target_token_shares(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 7 + if(id % 3 = 0, 10, 0))) AS text",
        "if(id % 3 = 0, 'hot', 'rest') AS source",
        "if(id % 5 = 0 OR id % 9 = 0, 'de', 'en') AS lang",
        "if(id % 11 < 3, NULL, id % 2) AS topic",
    )
    target_shares = {
        "source": {"hot": 0.3, "rest": 0.7},
        "lang": {"de": 0.4, "en": 0.6},
        "topic": {"0": 0.5, "1": 0.25, None: 0.25},
    }
    marginals = [
        Marginal(column, target_shares[column]) for column in ("source", "lang")
    ]
    marginals.append(Marginal("topic", {"0": 2}, other_weight=1))
    token_count = F.sum(F.length("text") / 5)
    token_budget = 0.15 * docs_df.agg(token_count).first()[0]
    sample_df = mix_documents(docs_df, marginals, token_share=0.15)
    for column, shares in target_shares.items():
        actual_shares = (
            sample_df.groupBy(F.col(column).cast("string"))
            .agg(token_count / token_budget)
            .collect()
        )
        assert dict(actual_shares) == pytest.approx(shares, abs=0.02)


def test_texts_with_same_dominant_keyword_share_a_topic(spark):
    texts = {
        1: "Rockets and more rockets, always",
        2: "ROCKETS or engines? rockets!",
        3: "a b",
    }
    topics = [
        row[0]
        for row in corpus.documents(spark, texts).select(keyword_topic(999)).collect()
    ]
    assert topics[0] == topics[1] is not None and topics[2] is None


def test_full_token_share_preserves_all_edge_case_rows(spark):
    edge_case_df = corpus.build_edge_case_documents(spark)
    marginals = [Marginal(column) for column in ("source", "lang", keyword_topic())]
    rows = mix_documents(edge_case_df, marginals, token_share=1).collect()
    assert [row.probability for row in rows] == pytest.approx([1] * 9)
    assert corpus.conflicting_columns_preserved(rows)
    assert build_balanced_sample(edge_case_df.limit(0)).collect() == []
