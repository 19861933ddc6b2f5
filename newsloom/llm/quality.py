"""Document quality classifier using histogram-based gradient-boosted trees on text statistics."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from newsloom.llm.frames import TextFunction, draw, take_lowest_ranked, map_texts
from newsloom.llm.text_statistics import STATISTICS, TextStatistics

SAMPLE_ROWS = 30_000

# Set below 0.5 because dropping a good document costs more than keeping a poor one.
MIN_QUALITY_SCORE = 0.3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from text statistics.

    At most ``sample_rows`` labelled documents are sampled by a hash of their id, and only their
    statistics are collected to the driver. Labels that are null, are not 0 or 1, or match no
    document are ignored, and duplicate rows count once. Without labels, every score is 0.5.
    """
    sample_key = draw(config.seed, "doc_id")
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id", "quality")
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = take_lowest_ranked(
        valid_labels, sample_key * valid_labels.count(), sample_rows, "quality"
    )
    statistics = map_texts(_make_feature_fn, "array<double>").alias("statistics")
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", statistics)
        .distinct()
        .orderBy(sample_key, "quality", "statistics")
        .limit(sample_rows)
        .toArrow()
    )
    features = sample["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, len(STATISTICS)), sample["quality"].to_numpy(), config
    )


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Add a ``score`` column with the probability that the text is high quality, without a shuffle.

    Each row is scored on its full text alone, regardless of length. Null text is treated as empty.
    """
    return documents.withColumn(
        "score", map_texts(partial(_make_score_fn, model), "double")
    )


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to rows that ``score_quality`` scores at least ``min_score``, leaving them unchanged."""
    return documents.filter(
        map_texts(partial(_make_score_fn, model), "double") >= min_score
    )


def _make_feature_fn() -> TextFunction:
    statistics = TextStatistics()
    return lambda texts: pa.array(list(statistics(texts)))


def _make_score_fn(model: Forest) -> TextFunction:
    statistics = TextStatistics()
    return lambda texts: pa.array(model.probabilities(statistics(texts)))
