"""Queries that run the corpus operators with production parameters on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.boosted_trees import Forest
from newsloom.llm.chat import build_prefix_target_examples
from newsloom.llm.decontamination import find_benchmark_items
from newsloom.llm.html_extraction import extract_main_text
from newsloom.llm.language_id import identify_languages, train_language_model
from newsloom.llm.licenses import scan_licenses
from newsloom.llm.line_templates import remove_template_lines
from newsloom.llm.mixing import keyword_topic, mix_documents
from newsloom.llm.near_duplicates import cluster_near_duplicates
from newsloom.llm.neighbours import find_nearest_neighbours
from newsloom.llm.quality import MIN_QUALITY_SCORE, score_quality, train_quality_model
from newsloom.llm.raking import Marginal


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "dice", "licenses")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn."""
    return build_prefix_target_examples(read_table(spark, data_dir, "conversations"))


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring template lines and duplicate paragraphs from each document's text."""
    cleaned = remove_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "lines_removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality_model(documents, data_dir)).select(
        "doc_id",
        _in_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated with benchmark items, reporting each item and its coverage."""
    documents = read_table(spark, data_dir, "documents")
    return find_benchmark_items(documents, read_table(spark, data_dir, "benchmark"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of documents rebalanced by source, language and topic."""
    return build_balanced_sample(read_table(spark, data_dir, "documents"))


def fit_quality_model(documents: DataFrame, data_dir: str) -> Forest:
    """Train the quality model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents, labels.filter(~_in_quality_holdout()))


def build_balanced_sample(documents: DataFrame) -> DataFrame:
    """Sample half the tokens, weighting each source, language and topic by the square root of its size."""
    return mix_documents(
        documents, [Marginal(column) for column in (keyword_topic(), "lang", "source")]
    )


def _in_quality_holdout() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
