"""Tests comparing the built-in queries with their reference SQL on several datasets."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from newsloom.plans.index import all_queries
from tests.comparing import assert_matches_sql, physical_plan
from tests.sessions import LARGE_TABLE_CONF, MAX_CONCURRENT_QUERIES, settings

QUERIES = all_queries()

# Together, these queries cover every fallback for word lists and tables too large to broadcast.
SIZE_DEPENDENT = (
    "build_star_schema",
    "star_fact_weighted",
    "enrich_articles",
    "category_scores",
    "classify_with_phrases",
    "suggest_category_keywords",
    "extract_entity_spans",
    "tfidf_keywords",
    "coauthor_pairs",
    "page_gap_audit",
    "article_version_history",
    "upsert_latest_articles",
    "stream_topic_trends",
    "stream_land_pages",
    "stream_entity_bursts",
)

# These queries return a per-step run report, so they produce rows even for empty tables.
RUN_REPORT_QUERIES = ("run_incremental_warehouse", "retry_passing_failures")


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    plan = physical_plan(result_df)
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    if sql := get_reference_sql(name):
        assert_matches_sql(result_df, sql, data_dir)
    elif name in RUN_REPORT_QUERIES:
        assert {row.row_count for row in result_df.collect()} == {0}
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="class")
def checks(request, spark) -> dict[str, Future]:
    """Run the class's selected checks concurrently, since a single check leaves most cores idle."""
    data_dir = request.getfixturevalue(request.cls.tables)
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    conf = getattr(request.cls, "conf", {})
    with settings(spark, conf), ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(check, spark, name, data_dir) for name in query_names}


class TestOddRows:
    tables = "odd_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestGeneratedTables:
    tables = "generated_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    tables = "empty_dir"

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_matches_reference_sql_or_is_empty(self, checks, name):
        checks[name].result()


class TestPlansForLargeInputs:
    tables = "odd_dir"
    conf = LARGE_TABLE_CONF

    @pytest.mark.parametrize("name", SIZE_DEPENDENT)
    def test_query_matches_reference_sql(self, checks, name):
        checks[name].result()
