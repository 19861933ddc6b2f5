"""Vectorized token feature extraction for the tagger, run on batches of texts within a task."""

import re
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The capture group makes split() return alternating pieces: gap, token, gap, ..., token, gap.
_TOKEN_PATTERN = re.compile(r"([^\W_]+)")

# Offsets of the surrounding pieces (tokens and gaps) relative to the current token.
_OWN = 0
_GAP_BEFORE = -1
_GAP_AFTER = 1
_BEFORE = -2
_AFTER = 2
_TWO_BEFORE = -4
_TWO_AFTER = 4
_CONTEXT_PADDING = [""] * _TWO_AFTER

# Indexes of a piece's lexical attributes, in the order returned by ``_views``.
_WORD, _SHAPE, _FIRST_TWO, _LAST_TWO, _LAST_THREE = range(5)

# Feature templates: each combines (attribute, offset) pairs from the token and its context.
FEATURES = (
    [(_WORD, _OWN)],
    [(_SHAPE, _OWN), (_FIRST_TWO, _OWN)],
    [(_SHAPE, _OWN), (_LAST_TWO, _OWN)],
    [(_SHAPE, _OWN), (_LAST_THREE, _OWN)],
    [(_SHAPE, _OWN), (_WORD, _GAP_BEFORE), (_WORD, _BEFORE)],
    [(_SHAPE, _OWN), (_WORD, _GAP_BEFORE), (_LAST_TWO, _BEFORE)],
    [(_SHAPE, _OWN), (_WORD, _GAP_BEFORE), (_SHAPE, _BEFORE)],
    [(_SHAPE, _OWN), (_WORD, _GAP_AFTER), (_WORD, _AFTER)],
    [(_SHAPE, _OWN), (_WORD, _GAP_AFTER), (_LAST_TWO, _AFTER)],
    [(_SHAPE, _OWN), (_WORD, _GAP_AFTER), (_SHAPE, _AFTER)],
    [(_SHAPE, _OWN), (_SHAPE, _BEFORE), (_WORD, _TWO_BEFORE)],
    [(_SHAPE, _OWN), (_SHAPE, _AFTER), (_WORD, _TWO_AFTER)],
    [(_SHAPE, offset) for offset in (_TWO_BEFORE, _BEFORE, _OWN, _AFTER, _TWO_AFTER)],
)


class TokenBatch:
    """The tokens of a batch of texts, stored as parallel arrays in text order.

    ``text_no`` is the index of each token's text. ``start`` and ``end`` are its
    code point offsets in that text, with ``end`` exclusive.
    """

    def __init__(self, texts: Sequence[str]):
        # Pad each text with empty pieces so that context windows never cross text boundaries.
        padded = (
            [*_CONTEXT_PADDING, *_TOKEN_PATTERN.split(text), "", *_CONTEXT_PADDING]
            for text in texts
        )
        piece_lists = pa.array(padded, pa.list_(pa.string()))
        encoded = piece_lists.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.to_pylist()
        self._pieces = encoded.indices.to_numpy()
        self._views = np.array(
            [_views(piece) for piece in vocabulary], np.uint32
        ).T.copy()

        lengths = np.array([len(piece) for piece in vocabulary])[self._pieces]
        end_offsets = np.cumsum(lengths)
        self._places = 2 * np.flatnonzero(lengths[1::2]) + 1
        self.text_no = piece_lists.value_parent_indices().to_numpy()[self._places]
        self.end = (
            end_offsets[self._places]
            - end_offsets[piece_lists.offsets.to_numpy()[self.text_no]]
        )
        self.start = self.end - lengths[self._places]
        self.tokens = encoded.dictionary.take(self._pieces[self._places])

    def features(self, buckets: int) -> np.ndarray:
        """Return one row of hashed feature indexes per token; each feature has its own ``buckets``."""
        offsets = range(_TWO_BEFORE, _TWO_AFTER + 1)
        context = {offset: self._pieces[self._places + offset] for offset in offsets}
        hashes = np.zeros((len(FEATURES), len(self._places)), np.uint32)
        for feature_hashes, template in zip(hashes, FEATURES, strict=True):
            for attribute, offset in template:
                feature_hashes *= 1_000_003
                feature_hashes += self._views[attribute].take(context[offset])
        bucket_offsets = buckets * np.arange(len(FEATURES), dtype=np.int32)
        return (hashes % buckets).astype(np.int32).T + bucket_offsets


def _views(piece: str) -> list[int]:
    word = piece.lower()
    attributes = (word, _word_shape(piece), word[:2], word[-2:], word[-3:])
    return [zlib.crc32(attribute.encode()) for attribute in attributes]


def _word_shape(piece: str) -> str:
    if piece.isupper():
        return "initial" if len(piece) == 1 else "upper"
    if piece != piece.lower():
        return "mixed"
    if piece[:1].isdigit():
        return "number"
    return "lower" if piece else "none"
