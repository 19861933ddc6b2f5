"""Summary classification, entity and keyword extraction, and dictionary maintenance."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.models import token_stats
from newsloom.operators import dictionary_care, entities, keywords
from newsloom.operators.labels import IS_LABELLED, propagate_labels, with_labels
from newsloom.operators.text_model import with_model_outputs
from newsloom.operators.textrank import textrank
from newsloom.sources.tables import Tables


def classify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article the dictionary category with the most keyword hits."""
    tables = Tables(spark, data_dir)
    classified_df = tables.dictionary().classify(tables.for_text_work(), score="score")
    return classified_df.select("id", "category", "score")


def category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's score and matched keywords for every matching category."""
    tables = Tables(spark, data_dir)
    return tables.dictionary().scores(tables.for_text_work())


def classify_with_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify articles with multi-word keywords included, alongside the single-word result."""
    tables = Tables(spark, data_dir)
    return tables.dictionary().classify_with_phrases(tables.for_text_work())


def reclassify_with_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by current category and category under the draft dictionary."""
    tables = Tables(spark, data_dir)
    return dictionary_care.count_category_changes(
        tables.for_text_work(), tables.dictionary(), tables.dictionary("draft_keywords")
    )


def dictionary_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count substring and whole-word hits per dictionary entry and flag unmatchable entries."""
    tables = Tables(spark, data_dir)
    return dictionary_care.audit_keyword_hits(
        tables.for_text_work(), tables.dictionary()
    )


def dictionary_vs_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dictionary's precision and recall per category against the editor labels."""
    tables = Tables(spark, data_dir)
    return dictionary_care.evaluate_categories(
        tables.dictionary().classify(_read_labelled_articles(tables))
    )


def suggest_category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten new keywords per category from editor-labelled articles."""
    tables = Tables(spark, data_dir)
    return dictionary_care.suggest_keywords(
        _read_labelled_articles(tables), tables.lexicon(), tables.dictionary()
    )


def spread_editor_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate editor labels to unlabelled articles through shared entities."""
    tables = Tables(spark, data_dir)
    labels = tables.read("article_labels")
    return propagate_labels(tables.for_text_work(), labels, tables.gazetteer())


def extract_entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract non-overlapping gazetteer entity spans per summary, preferring the longest match."""
    tables = Tables(spark, data_dir)
    return entities.entity_spans(tables.for_text_work(), tables.gazetteer())


def unlisted_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring capitalized names that are missing from the gazetteer."""
    tables = Tables(spark, data_dir)
    return entities.find_unlisted_names(tables.for_text_work(), tables.gazetteer())


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of companies with people and places."""
    tables = Tables(spark, data_dir)
    gazetteer = tables.gazetteer([entities.COMPANY, entities.PERSON, entities.PLACE])
    return entities.count_company_cooccurrences(tables.for_text_work(), gazetteer)


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count token frequencies across summaries and report whether each token is in the lexicon."""
    tables = Tables(spark, data_dir)
    return keywords.build_vocabulary(tables.for_text_work(), tables.lexicon())


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top three terms by TF-IDF."""
    return keywords.top_tfidf_terms(Tables(spark, data_dir).for_text_work())


def textrank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article's keywords by TextRank centrality."""
    tables = Tables(spark, data_dir)
    return textrank(tables.for_text_work(), tables.lexicon())


def apply_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a multi-output Python model (token statistics) to every summary."""
    summaries = Tables(spark, data_dir).for_text_work().select("id", "summary")
    return with_model_outputs(
        summaries, token_stats.load, token_stats.SCHEMA, token_stats.EMPTY_DEFAULTS
    ).drop("summary")


def _read_labelled_articles(tables: Tables) -> DataFrame:
    return with_labels(tables.for_text_work(), tables.read("article_labels")).filter(
        IS_LABELLED
    )
