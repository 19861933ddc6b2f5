"""Tests for writing to the landing directory and reading it through the catalog."""

import json

import pytest

from newsloom.jobs.landing import LandingReport, land_pages, land_rows
from newsloom.sinks.landing import append_lines, quarantine
from newsloom.sources.catalog import (
    MissingTableError,
    read_articles,
    read_table,
    register_table,
)
from newsloom.sources.crawler import crawl
from newsloom.sources.landing import read_lines, register_landing
from newsloom.sources.pages import slice_listing
from tests.builders import article, articles, page, pages
from tests.comparing import assert_rows_equal, get_data_file_mtimes


def landed(landing_dir) -> list[dict]:
    lines = (
        line
        for file in get_data_file_mtimes(landing_dir)
        for line in file.read_text().splitlines()
    )
    return sorted(map(json.loads, lines), key=lambda record: record["id"])


def write_json_lines(path, *records: dict) -> None:
    path.write_text("\n".join(map(json.dumps, records)))


def test_landing_preserves_unknown_fields_and_writes_explicit_nulls(spark, tmp_path):
    record = {
        "id": 1,
        "title": None,
        "authors": [{"name": "Ana", "socials": {"x": None}}],
        "n": 2,
    }
    pages_df = pages(
        spark, page(status=500), page(record, {"id": "2"}), page(article(1))
    )
    report = land_pages(pages_df, str(tmp_path))
    assert report == LandingReport(pages=3, unusable_pages=1, unique_records=1)
    (landed_record,) = landed(tmp_path / "type=article")
    assert (
        landed_record.items() >= (record | {"type": "article", "summary": None}).items()
    )


def test_landing_overwrites_only_type_partitions_in_input(spark, tmp_path):
    initial_pages_df = pages(
        spark, page(article(1), article(2)), page(article(1), endpoint="blogs")
    )
    land_pages(initial_pages_df, str(tmp_path))
    land_pages(pages(spark, page(article(3))), str(tmp_path))
    assert [(row["type"], row["id"]) for row in landed(tmp_path)] == [
        ("blog", 1),
        ("article", 3),
    ]


def test_empty_extract_preserves_existing_landing_files(spark, tmp_path):
    land_pages(pages(spark, page(article(1))), str(tmp_path))
    mtimes_before = get_data_file_mtimes(tmp_path)
    report = land_pages(pages(spark, page(), page(status=429)), str(tmp_path))
    assert report == LandingReport(pages=2, unusable_pages=1, unique_records=0)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_landed_table_is_much_smaller_than_uncompressed_json(spark, tmp_path):
    articles_df = articles(
        spark, *(article(article_id, "Ana") for article_id in range(500))
    )
    land_rows(articles_df, str(tmp_path), "landed_table")
    assert_rows_equal(
        read_articles(spark, "landed_table"), map(tuple, articles_df.collect())
    )
    uncompressed_bytes = (
        read_lines(spark, str(tmp_path))
        .selectExpr("sum(octet_length(line))")
        .first()[0]
    )
    assert (
        sum(file.stat().st_size for file in get_data_file_mtimes(tmp_path))
        < uncompressed_bytes / 3
    )


def test_rejected_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # These invalid lines are synthetic test data.
    rejected = [
        ('{"id": 1} x', "malformed"),
        ('{"id": 1.0}', "bad_id"),
        ('{"id": 1, "authors": "Ana"}', "bad_authors"),
    ]
    lines = [(4, line) for line in ("  ", '{"id":\r\n2}', *dict(rejected))]
    append_lines(
        spark.createDataFrame(lines, "load_no int, line string"), f"{tmp_path}/landing"
    )
    register_landing(spark, "screened", f"{tmp_path}/landing")
    landing_df = read_table(spark, "screened")
    quarantine(landing_df, f"{tmp_path}/rejected")
    assert_rows_equal(
        landing_df.filter("status = 'ok'").select("load_no", "id"), [(4, 2)]
    )
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/rejected").select("line", "status"), rejected
    )


def test_crawl_refreshes_table_on_schema_drift(spark, tmp_path):
    write_json_lines(tmp_path / "a.json", {"id": 1, "tags": [{"name": "x"}]})
    crawl(spark, str(tmp_path), "drifting")
    column_types = dict(spark.table("drifting").dtypes)
    assert column_types == {"id": "bigint", "tags": "array<struct<name:string>>"}
    write_json_lines(tmp_path / "b.json", {"id": "two", "odd name": 0.5})
    crawl(spark, str(tmp_path), "drifting")
    assert_rows_equal(
        spark.table("drifting").select("id", "odd name"), [("1", None), ("two", 0.5)]
    )


@pytest.mark.parametrize("other_authors", [[{"name": "Bo", "age": 3}], "Bo", ["Bo"]])
def test_crawled_table_is_read_with_article_schema(spark, tmp_path, other_authors):
    records = (
        {"id": 1, "authors": [{"name": "Ana"}]},
        {"id": "2", "authors": other_authors},
    )
    write_json_lines(tmp_path / "a.json", *records)
    crawl(spark, str(tmp_path), "crawled")
    articles_df = read_articles(spark, "crawled")
    assert_rows_equal(articles_df.select("id", "summary"), [(1, None), (2, None)])
    assert_rows_equal(articles_df.filter("id = 1").select("authors.name"), [(["Ana"],)])


def test_new_session_reads_registered_table_and_duplicate_json_keys(spark, tmp_path):
    lines_df = spark.createDataFrame(
        [(1, '{"id": 1, "id": 2}')], "load_no int, line string"
    )
    append_lines(lines_df, f"{tmp_path}/lines")
    register_landing(spark, "lasting", f"{tmp_path}/lines")
    assert_rows_equal(
        read_table(spark.newSession(), "lasting").select("status", "id"), [("ok", 2)]
    )
    body = '{"results": [{"id": 1, "url": "a", "url": "b"}, {"id": 2}]}'
    land_pages(pages(spark.newSession(), page(body=body)), f"{tmp_path}/landing")
    assert [record["url"] for record in landed(tmp_path / "landing")] == ["b", None]


def test_crawl_discovers_all_field_paths(spark, tmp_path):
    wide_object = {f"k{n}": n for n in range(10_001)}
    write_json_lines(
        tmp_path / "a.json",
        {"a": [None]},
        {"a": []},
        {"b": [1]},
        {"b": []},
        {"c": wide_object},
    )
    paths = {row.field_path for row in crawl(spark, str(tmp_path), "wide").collect()}
    assert paths == {
        "a",
        "a[]",
        "b",
        "b[]",
        "c",
        *(f"c.{name}" for name in wide_object),
    }
    assert_rows_equal(spark.table("wide").selectExpr("max(c['k10000'])"), [("10000",)])


def test_crawl_preserves_all_fields_of_many_narrow_objects(spark, tmp_path):
    record = {
        f"o{object_no}": {f"k{n}": n for n in range(900)} for object_no in range(12)
    }
    write_json_lines(tmp_path / "a.json", record)
    crawl(spark, str(tmp_path), "many_objects")
    actual = spark.table("many_objects").first().asDict(recursive=True)
    assert {
        name: {key: int(n) for key, n in fields.items()}
        for name, fields in actual.items()
    } == record


def test_crawl_preserves_all_fields_of_very_wide_record(spark, tmp_path):
    record = {"id": 1, "authors": [{"name": "Ana"}]} | {
        f"k{n}": n for n in range(10_001)
    }
    write_json_lines(tmp_path / "a.json", record)
    crawl(spark, str(tmp_path), "wide_record")
    assert (
        spark.table("wide_record").select("record").first().record.toPython() == record
    )
    assert_rows_equal(
        read_articles(spark, "wide_record").select("id", "authors.name"), [(1, ["Ana"])]
    )


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(MissingTableError, match="never_landed"):
        read_table(spark, "never_landed")


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "precious", str(tmp_path), "json", "id bigint")
    assert spark.table("precious").count() == 2


def test_pagination_is_contiguous_across_small_and_large_offsets(spark):
    records = [{"id": 5000 - n} for n in range(1003)]
    pages_df = pages(spark, page(*records[:600]), page(*records[590:]))
    small_offset_df = slice_listing(pages_df, limit=3, offset=997, columns=())
    large_offset_df = slice_listing(pages_df, limit=10, offset=1000, columns=())
    assert_rows_equal(
        small_offset_df.union(large_offset_df),
        [("articles", n, 5000 - n) for n in range(997, 1003)],
    )
