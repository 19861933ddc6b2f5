"""Language-agnostic, document-level statistics that distinguish prose from low-quality text."""

import numpy as np

from newsloom.llm.words import (
    SHINGLE_WORDS,
    WordHasher,
    all_characters,
    code_points,
    shingles,
)

_CHARACTER_CLASSES = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "space",
    "stop",
    "outcry",
    "pause",
)

STATISTICS = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "characters",
    "characters_per_line",
    "repeated_line_share",
    "finished_line_share",
    "words",
    "characters_per_word",
    "short_word_share",
    "repeated_word_share",
    "commonest_word_share",
    "stutter_share",
    "repeated_shingle_share",
)

_SHORT_WORD_CHARS = 3


class TextStatistics:
    """Converts texts to a feature matrix with the columns ``STATISTICS``. Empty texts give all zeros."""

    def __init__(self) -> None:
        self._hasher = WordHasher()
        characters = all_characters()
        class_selectors = {
            "letter": np.strings.isalpha(characters),
            "capital": np.strings.isupper(characters),
            "digit": np.strings.isdigit(characters),
            "space": np.strings.isspace(characters),
            "stop": code_points(".。"),
            "outcry": code_points("!?¡¿！？"),
            "pause": code_points(",;:，、"),
        }
        self._kinds = np.zeros(len(characters), np.uint8)
        for char_class, selector in class_selectors.items():
            self._kinds[selector] = _CHARACTER_CLASSES.index(char_class)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        words = self._hasher(texts)
        return np.array(
            [
                (
                    *self._of_characters(text.decode(errors="replace")),
                    *_compute_word_statistics(words.hashes[span], words.lengths[span]),
                )
                for text, span in zip(texts, words.spans())
            ]
        )

    def _of_characters(self, text: str) -> tuple[float, ...]:
        class_counts = np.bincount(
            self._kinds.take(code_points(text)), minlength=len(_CHARACTER_CLASSES)
        )
        lines = [line for line in map(str.strip, text.split("\n")) if line]
        line_count = max(len(lines), 1)
        return (
            *(class_counts / max(len(text), 1)).tolist(),
            len(text),
            len(text) / line_count,
            (len(lines) - len(set(lines))) / line_count,
            sum(line[-1] in '.!?。"”' for line in lines) / line_count,
        )


def _compute_word_statistics(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[float, ...]:
    word_count = max(len(hashes), 1)
    frequencies = np.unique(hashes, return_counts=True)[1]
    sorted_shingles = np.sort(shingles(hashes, SHINGLE_WORDS))
    return (
        len(hashes),
        lengths.sum() / word_count,
        np.count_nonzero(lengths <= _SHORT_WORD_CHARS) / word_count,
        (len(hashes) - len(frequencies)) / word_count,
        (frequencies.max(initial=1) - 1) / word_count,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / word_count,
        np.count_nonzero(sorted_shingles[1:] == sorted_shingles[:-1]) / word_count,
    )
