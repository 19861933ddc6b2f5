"""Tests for materializing intermediate tables in the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from newsloom.operators.joins import lookup
from newsloom.workspace import shared_folder, store
from tests.sessions import LARGE_TABLE_CONF, settings


@pytest.fixture
def unconfigured_cluster():
    """Return a stub cluster session without any of the library's settings."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_store_collects_metrics_and_writes_to_checkpoint_dir(spark):
    stored = store(
        spark.range(5).selectExpr("id", "repeat('é', 500) AS text"), top=F.max("id")
    )
    assert (stored.rows, stored.totals) == (5, {"top": 4})
    assert 5000 <= stored.size <= 5500
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.startswith(Path(checkpoint_dir).as_uri())
        for file in stored.frame.inputFiles()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir(unconfigured_cluster):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(unconfigured_cluster)


def test_salted_lookup_supports_map_columns(spark):
    df = spark.range(9).selectExpr("id DIV 8 AS key", "id", "map('n', id) AS tags")
    with settings(spark, LARGE_TABLE_CONF):
        assert lookup(df, spark.range(1).toDF("key"), ["key"]).count() == 8
