"""Synthetic test data and plain-Python reference implementations of the text metrics."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns or need quoting in SQL.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "node",
    "digest",
    "cell",
    "lines",
    "best",
    "count",
    "_salt",
    "a.b",
    "c d",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random synthetic words; different seeds give unrelated sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_sentence(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed)).capitalize() + "."


def documents(spark: SparkSession, texts: dict | list) -> DataFrame:
    """Build a documents DataFrame from an id-to-text dict or a list of (id, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def build_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty and very long texts, duplicates and conflicting columns."""
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, " \n\t\n", "en", None, 4),
        (4, "12 + 34 🙂", None, "web", 9),
        (5, generate_sentence(150_000, 1), "en", "web", 1),
        (6, generate_sentence(40, 2), "en", "web", 1),
        (6, generate_sentence(40, 2), "en", "web", 1),
        (None, generate_sentence(40, 3), "de", "books", 1),
        (7, "x" * 300_000, "de", "books", 1),
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_cols, F.expr("map('key', 1) AS tags"))


def conflicting_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_shingles(
    text: str | None, shingle_size: int = 5
) -> list[tuple[str, ...]]:
    tokens = reference_words(text)
    return list(zip(*(tokens[offset:] for offset in range(shingle_size))))


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
