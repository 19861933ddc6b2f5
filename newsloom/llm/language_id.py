"""Language identification with a byte-level bidirectional GRU.

Each text is split into fixed-size windows that are scored in batches. The network outputs
language probabilities per byte, which are mean-pooled over the whole text to make a prediction.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.frames import (
    draw,
    take_lowest_ranked,
    join_stored,
    map_texts,
    pack_rows,
    unpack_rows,
)
from newsloom.llm.gru import PADDING, Network, train
from newsloom.workspace import store

UNDETERMINED = "und"

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
_WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    Training uses at most ``sample_rows`` documents, balanced across languages. Each document
    contributes an excerpt of ``excerpt_chars`` characters starting at a random offset.
    """

    sample_rows: int = 12_000
    excerpt_chars: int = 400
    hidden: int = 8
    steps: int = 400
    batch_size: int = 128
    sequence_bytes: int = 48
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: Network

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's probabilities averaged over its bytes, or zeros for an empty text."""
        lengths = np.array([len(text) for text in texts])
        window_counts = -(-lengths // _WINDOW_BYTES)
        symbols = np.full(window_counts.sum() * _WINDOW_BYTES, PADDING, np.int16)
        for text, start in zip(
            texts, (window_counts.cumsum() - window_counts) * _WINDOW_BYTES
        ):
            symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
        windows = symbols.reshape(-1, _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            batch = np.ascontiguousarray(windows[batch_slice].T)
            byte_probs = self.network.probabilities(batch) * (batch != PADDING)[:, None]
            np.add.at(sums, text_indices[batch_slice], byte_probs.sum(axis=0).T)
        return sums / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: list[bytes]) -> pa.Array:
        """Return each text's most likely language (the first on ties) and its probability."""
        pooled = self.pooled(texts)
        languages = pa.array(self.languages).take(pooled.argmax(axis=1))
        scores = pooled.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays([languages, scores], ["language", "score"])


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel | None:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    Duplicates count once. Returns None if no usable rows remain.
    """
    excerpts: dict[str, list[bytes]] = {}
    for language, excerpt in sorted(_sample_by_language(labelled_df, config).collect()):
        excerpts.setdefault(language, []).append(bytes(excerpt))
    if not excerpts:
        return None
    languages = tuple(sorted(excerpts))
    rng = np.random.default_rng(config.seed)
    network = Network.random(config.hidden, len(languages), rng)
    batches = _iter_balanced_batches(
        [excerpts[language] for language in languages], config, rng
    )
    train(
        network,
        batches,
        np.linspace(config.learning_rate, 0, config.steps, endpoint=False),
    )
    return LanguageModel(languages, network)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, without a shuffle.

    Predictions depend only on the text, which is never truncated. Null texts and texts with no
    letters get ``und`` and a score of 0, as do all rows when ``model`` is None.
    """
    if model is None:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    prediction = map_texts(
        lambda: model.predict, "language string, score double", slice_bytes=1 << 21
    )
    predicted_df = pack_rows(
        documents, prediction.alias("best"), f"{_HAS_LETTER} AS readable"
    ).selectExpr(
        "row",
        f"if(readable, best.language, '{UNDETERMINED}') AS lang_pred",
        "if(readable, best.score, 0) AS score",
    )
    return unpack_rows(predicted_df, "lang_pred", "score")


def _sample_by_language(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample excerpts, scaling each random rank by its language's size to balance the languages."""
    valid_df = labelled_df.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        "string(lang)", "text"
    )
    lang_counts = store(
        valid_df.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    )
    max_offset = F.greatest(F.length("text") - config.excerpt_chars, F.lit(0))
    start = 1 + (draw(config.seed + 1, "text") * max_offset).cast("int")
    excerpts_df = join_stored(valid_df, lang_counts, ["lang"]).select(
        "lang",
        F.substr("text", start, F.lit(config.excerpt_chars))
        .cast("binary")
        .alias("excerpt"),
        (draw(config.seed, "text") * F.col("texts") * lang_counts.rows).alias("place"),
    )
    sampled_df = take_lowest_ranked(
        excerpts_df.distinct(), F.col("place"), config.sample_rows, "lang"
    )
    return sampled_df.drop("place")


def _iter_balanced_batches(
    excerpts: list[list[bytes]], config: TrainingConfig, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random byte sequences indefinitely, sampling languages uniformly."""
    while True:
        labels = rng.integers(len(excerpts), size=config.batch_size)
        symbols = np.full((config.sequence_bytes, config.batch_size), PADDING, np.int16)
        for column, label in enumerate(labels):
            index_fraction, offset_fraction = rng.random(2)
            excerpt = excerpts[label][int(index_fraction * len(excerpts[label]))]
            start = int(offset_fraction * len(excerpt))
            sequence = excerpt[start : start + config.sequence_bytes]
            symbols[: len(sequence), column] = np.frombuffer(sequence, np.uint8)
        yield symbols, labels
