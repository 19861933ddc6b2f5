"""Scalability tests for large, skewed inputs: physical plans, salting and size thresholds."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from newsloom.operators import audits
from newsloom.operators.arrays import TILE_SIZE, count_cooccurrences
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import first_per_key, number_rows, top_per_group
from newsloom.operators.partitions import repartition_if_small
from newsloom.plans import reports
from newsloom.sources.pages import parse_pages
from newsloom.streaming.repeats import deduplicate_stream
from tests.comparing import assert_rows_equal, physical_plan
from tests.sessions import LARGE_TABLE_CONF, settings


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, a third of which have a null key."""
    return spark.range(9000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")


def test_enrichment_plan_has_no_shuffle_and_one_python_eval(odd):
    plan = physical_plan(odd.enricher().table(odd.read("articles")))
    assert "Exchange" not in plan
    assert plan.count("EvalPython") == 1


def test_classification_runs_in_jvm_and_allows_predicate_pushdown(odd):
    classified_df = odd.dictionary().classify(odd.read("articles"))
    plan = physical_plan(classified_df.filter("id = 7").select("category"))
    assert "Python" not in plan
    assert "EqualTo(id,7)" in plan
    assert "ReadSchema: struct<id:bigint,summary:string>" in plan


def test_top_sources_prunes_summary_column_and_avoids_full_sort(spark, odd_dir):
    plan = physical_plan(reports.top_sources(spark, odd_dir))
    assert "summary" not in plan
    assert "TakeOrderedAndProject" in plan


def test_skewed_groups_are_reduced_before_shuffle(skewed):
    assert "partial_min_by" in physical_plan(first_per_key(skewed, ["key"], "id"))
    top_df = top_per_group(skewed, ["key"], "id", 10, "place")
    assert re.search("WindowGroupLimit.*Partial", physical_plan(top_df))


def test_stream_is_partially_deduplicated_before_state_store(spark, skewed, tmp_path):
    skewed.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(skewed.schema).parquet(f"{tmp_path}/inbox")
    writer = (
        deduplicate_stream(stream_df, ["key"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{tmp_path}/progress")
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 6001
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, skewed):
    lookup_df = spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS text")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in physical_plan(lookup(skewed, lookup_df, ["key"]))
        with settings(spark, {"spark.newsloom.broadcastBytes": 100_000}):
            assert "Broadcast" not in physical_plan(lookup(skewed, lookup_df, ["key"]))


def test_large_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = skewed.select("key").distinct().withColumn("found", F.lit(True))
    with settings(spark, LARGE_TABLE_CONF):
        joined = (
            lookup(skewed, lookup_df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined) == list(range(9000))
    hot_rows_per_task = Counter(row.task for row in joined if row.key is None)
    assert len(hot_rows_per_task) > 1


def test_rows_are_numbered_across_partitions(spark, skewed):
    df = skewed.selectExpr(
        "string(id % 2) AS series", "string(key) AS member"
    ).distinct()
    with settings(spark, LARGE_TABLE_CONF):
        numbered_df = number_rows(df, ["member"], "number", within="series").frame
    assert len(numbered_df.inputFiles()) > 1
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY series ORDER BY member)"
    )
    assert_rows_equal(numbered_df, map(tuple, expected_df.collect()))


def test_tiled_cooccurrence_counts_match_brute_force(spark):
    arrays = [list(range(2 * TILE_SIZE + 5))] * 2 + [list(range(3, 90)), [1, 2], []]
    df = spark.createDataFrame(
        list(zip(arrays, arrays, strict=True)), "a array<int>, b array<int>"
    )
    expected = Counter(pair for values in arrays for pair in combinations(values, 2))
    assert_rows_equal(
        count_cooccurrences(df, "a", "b", "a < b"),
        [(*pair, n) for pair, n in expected.items()],
    )


def test_page_gaps_do_not_depend_on_block_size(odd):
    parsed_df = parse_pages(odd.read("api_pages"))
    single_block_gaps = map(tuple, audits.find_page_gaps(parsed_df).collect())
    assert_rows_equal(audits.find_page_gaps(parsed_df, block_size=2), single_block_gaps)


@pytest.mark.parametrize(
    ("rows", "is_spread"), [(100, False), (20_000, True), (200_000, False)]
)
def test_repartitions_only_inputs_that_would_leave_cores_idle(
    spark, tmp_path, rows, is_spread
):
    path = f"{tmp_path}/100% odd name"
    df = spark.range(rows, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 256) AS text"
    )
    df.write.parquet(path)
    plan = physical_plan(repartition_if_small(spark.read.parquet(path), "id"))
    assert ("Exchange" in plan) == is_spread
