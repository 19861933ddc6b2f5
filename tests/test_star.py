"""Star schema and report tests on seven synthetic records with hand-computed expected results."""

from datetime import datetime

import pytest

from newsloom.default_dictionary import SPACE_NEWS
from newsloom.operators import sites, trends
from newsloom.operators.bylines import bylines
from newsloom.operators.categories import CategoryDictionary
from newsloom.schemas import ARTICLE_FIELDS
from newsloom.sources.pages import field_expressions, first_records, parse_pages
from newsloom.workspace import store
from tests.builders import article, page, pages
from tests.comparing import assert_rows_equal

RECORDS = [
    (
        10,
        ["Ana", "Bo"],
        "Rocket launch to the Moon by the crew",
        "S1",
        "2024-01-31T23:30:00Z",
    ),
    (11, ["Ana"], "Galaxy seen by telescope", "S2", "2024-02-10T00:00:00Z"),
    (10, ["Cy"], "A later copy", "S1", "2024-03-01T00:00:00Z"),
    (12, [], "Company funding", "S1", "2024-02-11T00:00:00Z"),
    (13, [None], "", "S2", "2025-01-05T00:00:00Z"),
    (14, ["Bo"], "Nothing relevant", "S1", "2025-01-06T00:00:00Z"),
    (15, ["Bo"], "Mars rovers", "S1", "2025-01-07T00:00:00Z"),
]
FACT = [(2, 1, 2, 1, 2, 3), (3, 1, 2, 2, 2, 3), (2, 2, 3, 1, 2, 1), (3, 1, 3, 1, 2, 3)]


@pytest.fixture(scope="module")
def classified(spark):
    records = (
        article(
            article_id,
            *authors,
            summary=summary,
            news_site=site,
            published_at=published_at
        )
        for article_id, authors, summary, site, published_at in RECORDS
    )
    landed_df = first_records(parse_pages(pages(spark, page(*records))))
    dictionary = CategoryDictionary.from_mapping(spark, SPACE_NEWS)
    articles_df = trends.with_published_timestamp(
        landed_df.selectExpr(*field_expressions(*ARTICLE_FIELDS))
    )
    return store(dictionary.classify(articles_df, score="score")).frame


def test_score_ties_resolve_to_first_listed_category(classified):
    assert_rows_equal(
        classified.select("id", "category", "score"),
        [
            (10, "missions", 4),
            (11, "science", 2),
            (12, "politics", 1),
            (13, "", 0),
            (14, "science", 0),
            (15, "missions", 2),
        ],
    )


def test_reports_count_bylines_and_are_sorted(classified):
    bylines_df = bylines(classified)
    assert trends.seasonal_trend(bylines_df).collect() == [
        (1, "missions", 3),
        (1, "", 1),
        (1, "science", 1),
        (2, "science", 1),
    ]
    assert trends.monthly_trend(bylines_df).collect() == [
        (datetime(2024, 1, 1), "missions", 2),
        (datetime(2024, 2, 1), "science", 1),
        (datetime(2025, 1, 1), "", 1),
        (datetime(2025, 1, 1), "missions", 1),
        (datetime(2025, 1, 1), "science", 1),
    ]
    assert sites.activity(bylines_df).collect() == [("S1", 4), ("S2", 2)]
    assert sites.rank_sites(bylines_df, k=1).collect() == [(1, "S1", 4)]
