"""Tests comparing approximate aggregations with exact results."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from newsloom.operators.estimates import (
    find_frequent_keywords,
    estimate_category_shares,
)
from newsloom.operators.keywords import Lexicon
from newsloom.operators.trends import with_published_timestamp
from newsloom.plans import estimates, text
from newsloom.sources.tables import Tables
from tests import brute_force
from tests.brute_force import read_rows, parse_utc_timestamp
from tests.comparing import assert_rows_equal
from tests.sessions import ConcurrentQueryResults


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    """Provide the edge-case dataset and one large enough that sketches and samples are inexact."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, odd_dir, large_dir) -> ConcurrentQueryResults:
    queries = (
        estimates.approx_category_shares,
        estimates.approx_distinct_authors,
        estimates.approx_frequent_keywords,
        estimates.approx_update_lag,
        text.classify_articles,
    )
    return ConcurrentQueryResults(spark, product(queries, [odd_dir, large_dir]))


def assert_frequency_estimates(
    result_df, exact_counts: Counter, support: float
) -> None:
    rows = result_df.collect()
    total = exact_counts.total()
    approx_counts = {row.keyword: row.approx_articles for row in rows}
    assert {row.total_pairs for row in rows} == {total}
    assert {
        word for word, count in exact_counts.items() if count >= support * total
    } <= approx_counts.keys()
    for word, estimate in approx_counts.items():
        assert exact_counts[word] >= support * total / 2
        assert abs(estimate - exact_counts[word]) <= support * total / 4


def test_frequent_keywords(results, data_dir):
    keywords = brute_force.keywords_by_id(data_dir).values()
    exact_counts = Counter(word for words in keywords for word in set(words))
    assert_frequency_estimates(
        results.of(estimates.approx_frequent_keywords, data_dir),
        exact_counts,
        support=0.001,
    )


def test_frequent_keywords_when_vocabulary_exceeds_sketch_capacity(spark):
    rng = random.Random(1)
    words = [f"w{int(20_000 ** rng.random())}" for _ in range(30_000)]
    summaries_df = spark.createDataFrame(list(zip(words)), "summary string")
    lexicon = Lexicon(summaries_df.selectExpr("summary AS word", "'NOUN' AS pos"))
    assert_frequency_estimates(
        find_frequent_keywords(summaries_df, lexicon, support=0.02),
        Counter(words),
        support=0.02,
    )


def test_distinct_authors(results, data_dir):
    names_by_period = defaultdict(list)
    for row in read_rows(data_dir, "articles"):
        published = parse_utc_timestamp(row["published_at"])
        author_names = brute_force.author_names(row)
        if published and author_names:
            for period in (f"{published:%Y-%m}", f"{published:%Y}", "all"):
                names_by_period[period] += author_names
    rows = results.of(estimates.approx_distinct_authors, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(names_by_period)
    for period, byline_count, approx_author_count in rows:
        assert byline_count == len(names_by_period[period])
        assert approx_author_count == pytest.approx(
            len(set(names_by_period[period])), rel=0.05, abs=2
        )


def test_update_lag_quantiles(results, data_dir):
    lags_by_site = defaultdict(list)
    for row in read_rows(data_dir, "articles"):
        published = parse_utc_timestamp(row["published_at"])
        updated = parse_utc_timestamp(row["updated_at"])
        if published and updated and updated >= published:
            lags_by_site[row["news_site"]].append(
                math.floor((updated - published).total_seconds())
            )
    rows = results.of(estimates.approx_update_lag, data_dir).collect()
    assert Counter(row.news_site for row in rows) == Counter(lags_by_site.keys())
    for site, count, *quantiles in rows:
        assert count == len(lags_by_site[site])
        assert quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert lag in sorted(lags_by_site[site])[max(min_rank - 1, 0) : max_rank]


def test_category_shares(results, data_dir):
    category_by_id = dict(
        results.of(text.classify_articles, data_dir).drop("score").collect()
    )
    counts_by_year = defaultdict(Counter)
    for row in read_rows(data_dir, "articles"):
        if published := parse_utc_timestamp(row["published_at"]):
            counts_by_year[published.year][category_by_id[row["id"]]] += 1
    categories = {
        row["category"] for row in read_rows(data_dir, "category_keywords")
    } | {""}
    rows = results.of(estimates.approx_category_shares, data_dir).collect()
    assert len(rows) == len(counts_by_year) * len(categories)
    for year, counts in counts_by_year.items():
        year_rows = [row for row in rows if row.year == year]
        assert {row.category for row in year_rows} == categories
        assert sum(row.approx_share for row in year_rows) == pytest.approx(1)
        for _, category, total, sample_size, share in year_rows:
            assert (total, sample_size) == (counts.total(), min(counts.total(), 2000))
            assert share == pytest.approx(
                counts[category] / total, abs=0.06 if sample_size < total else 0
            )


def test_sample_is_independent_of_row_order(spark, generated_dir):
    tables = Tables(spark, generated_dir)
    articles_df = with_published_timestamp(tables.read("articles"))
    dictionary = tables.dictionary()
    expected_df = estimate_category_shares(articles_df, dictionary, size=25)
    actual_df = estimate_category_shares(
        articles_df.repartition(5, "title"), dictionary, size=25
    )
    assert_rows_equal(actual_df, map(tuple, expected_df.collect()))
