"""Tests for running jobs through the CLI."""

import json
import uuid
from functools import partial
from io import BytesIO
from urllib.parse import parse_qs, urlsplit

import pytest

from newsloom import cli
from newsloom.sources.service import Extract, HttpFetcher
from tests.builders import article, page, pages
from tests.comparing import assert_rows_equal


@pytest.fixture
def job(spark, odd_dir, tmp_path) -> list[str]:
    """Return CLI arguments for the warehouse job, excluding the star schema target."""
    return [
        *(
            "--table",
            f"landed_{uuid.uuid4().hex}",
            "--word-lists",
            odd_dir,
            "--wait-seconds",
            "0",
        ),
        *("--history", f"{tmp_path}/history", "--reports", f"{tmp_path}/reports"),
    ]


@pytest.fixture
def flow(spark, job, tmp_path) -> list[str]:
    """Write one API page and return the `flow` command for it, excluding the star schema target."""
    pages(spark, page(article(1, "Ana"))).write.parquet(f"{tmp_path}/pages")
    return [
        "flow",
        "--pages",
        f"{tmp_path}/pages",
        "--landing",
        f"{tmp_path}/landing",
        *job,
    ]


@pytest.fixture
def service_url(monkeypatch) -> str:
    """Stub the API with three records per endpoint and return its URL; no network calls are made."""
    records = [
        article(1, "Ana"),
        article(2, "Ana", "Bo"),
        article(3, "Bo", summary="A galaxy"),
    ]

    class FakeResponse(BytesIO):
        status = 200

    def fake_open_url(url, timeout):
        params = {
            name: int(value) for name, (value,) in parse_qs(urlsplit(url).query).items()
        }
        page_records = records[params["offset"] :][: params["limit"]]
        return FakeResponse(
            json.dumps({"count": len(records), "results": page_records}).encode()
        )

    monkeypatch.setattr(
        cli, "HttpFetcher", partial(HttpFetcher, open_url=fake_open_url)
    )
    return "https://news.example/v4"


def test_flow_runs_with_trained_tagger(spark, flow, odd_dir, tmp_path):
    tagger_args = ["--tagger", f"{tmp_path}/tagger"]
    assert cli.main(["train-tagger", "--data", odd_dir, *tagger_args]) == 0
    args_without_word_lists = [
        arg for arg in flow if arg not in ("--word-lists", odd_dir)
    ]
    assert (
        cli.main([*args_without_word_lists, *tagger_args, "--star", f"{tmp_path}/star"])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/history").select("key_words"), [("rocket",)]
    )


def test_extract_fetches_single_page_by_limit_and_offset(spark, service_url, tmp_path):
    page_args = ["--endpoints", "blogs", "--page-limit", "1", "--offset", "1"]
    assert (
        cli.main(
            ["extract", "--url", service_url, "--pages", str(tmp_path), *page_args]
        )
        == 0
    )
    assert_rows_equal(Extract.load(spark, str(tmp_path)).listing().select("id"), [(2,)])


def test_failed_write_skips_downstream_stages(flow, tmp_path):
    jdbc_config_path = tmp_path / "database.json"
    jdbc_config_path.write_text(json.dumps({"url": "jdbc:unknown:news"}))
    assert cli.main([*flow, "--jdbc", str(jdbc_config_path)]) == 1
    assert (tmp_path / "history").exists()
    assert not (tmp_path / "reports").exists()


def test_rejects_target_inside_landing_dir(flow, tmp_path, caplog):
    assert cli.main([*flow, "--star", f"{tmp_path}/landing/star"]) == 1
    assert "overlaps the landing folder" in caplog.text
    assert not (tmp_path / "landing").exists()


def test_job_fails_on_missing_source_table(job, tmp_path):
    assert cli.main(["warehouse", *job, "--star", f"{tmp_path}/star"]) == 1
    assert list(tmp_path.iterdir()) == []


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    output = f"{tmp_path}/result"
    assert (
        cli.main(["query", "top_sources", "--data", odd_dir, "--output", output]) == 0
    )
    assert_rows_equal(
        spark.read.parquet(output).filter("site_rank = 1").select("news_site"),
        [("Orbit",)],
    )
