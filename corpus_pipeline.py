"""Five-stage pipeline that turns raw documents into a training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the auxiliary tables
``labels`` and ``benchmark``, and returns the retained rows with the columns of ``docs``. Nulls,
duplicate rows and extra columns are handled as documented by each operator, and an empty
input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.decontamination import drop_contaminated
from newsloom.llm.frames import pack_rows, unpack_rows
from newsloom.llm.line_templates import (
    remove_repeated_paragraphs,
    remove_template_lines,
)
from newsloom.llm.near_duplicates import drop_near_duplicates
from newsloom.llm.quality import drop_low_quality
from newsloom.llm.queries import build_balanced_sample, fit_quality_model, read_table
from newsloom.workspace import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and recompute ``n_chars``.

    Documents left blank by the removal are dropped; those already null or empty are kept.
    If an article has many near-duplicates, one copy keeps its lines.
    """
    packed_df = pack_rows(docs, "doc_id", "text")
    return _get_non_empty_documents(
        remove_template_lines(packed_df, keep_one_copy=True, cut_paragraphs=False)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near-duplicates.

    Paragraphs are then deduplicated across the remaining documents. Doing this any earlier
    would make near-duplicates diverge and leave their fragments in the corpus.
    """
    packed_df = pack_rows(drop_near_duplicates(docs), "doc_id", "text")
    return _get_non_empty_documents(remove_repeated_paragraphs(packed_df))


def _get_non_empty_documents(cleaned_df: DataFrame) -> DataFrame:
    retained_df = cleaned_df.filter(r"lines_removed = 0 OR text RLIKE r'\S'")
    return unpack_rows(
        retained_df.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "text",
        "n_chars",
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to balance sources, languages and topics, and add each row's ``probability``."""
    return build_balanced_sample(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).frame
    return docs
