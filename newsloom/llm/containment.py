"""A size-partitioned MinHash index that finds the short items contained in a long text.

The containment threshold is converted to a Jaccard similarity bound per size partition, as in Zhu
et al., "LSH Ensemble: Internet-scale domain search", 2016. Against an entire long text that bound
would be near zero, so each partition scans the text in sliding windows of twice its maximum item
size with 50% overlap, and derives its signature length from its own bound.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from newsloom.llm.words import (
    SHINGLE_WORDS,
    WordBatch,
    high_32_bits,
    make_permutation_multipliers,
    shingles,
)

_MIN_PARTITION_SIZE = 8
_PREFILTER_SLOTS_PER_VALUE = 8


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment search settings.

    An item matches if a text contains at least the fraction ``threshold`` of its distinct shingles.
    ``miss_rate`` bounds the false negative rate for a passage exactly at the threshold.
    """

    shingle_words: int = SHINGLE_WORDS
    threshold: float = 0.5
    miss_rate: float = 1e-4
    seed: int = 0

    def signature_length(self, min_item_size: int, window_size: int) -> int:
        """Return the number of MinHash values needed to stay within ``miss_rate``."""
        min_overlap = self.threshold * min_item_size
        jaccard = min_overlap / (window_size + min_item_size - min_overlap)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-jaccard))


class ContainmentIndex:
    """An index of item shingles and MinHash signatures, partitioned by power-of-two item size."""

    def __init__(self, items: WordBatch, config: ContainmentConfig):
        self._search = config
        self._items = [
            np.unique(shingles(words, config.shingle_words))
            for words in items.per_text()
        ]
        by_size: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for idx, hashes in enumerate(self._items):
            if len(hashes):
                by_size[max(1 << (len(hashes) - 1).bit_length(), _MIN_PARTITION_SIZE)][
                    idx
                ] = hashes
        self._partitions = [
            _Partition(size, members, config) for size, members in by_size.items()
        ]

    def matches(self, texts: WordBatch) -> list[list[tuple[int, float]]]:
        """Return the index and exact containment of every matching item, for each text."""
        shingle_words = self._search.shingle_words
        text_shingles = [shingles(words, shingle_words) for words in texts.per_text()]
        sizes = np.array([len(hashes) for hashes in text_shingles])
        hashes32 = high_32_bits(np.concatenate(text_shingles))
        candidates = defaultdict(set)
        for partition in self._partitions:
            for text_idx, item_idx in partition.collisions(hashes32, sizes):
                candidates[text_idx].add(item_idx)
        results = [[] for _ in text_shingles]
        for text_idx, items in candidates.items():
            results[text_idx] = list(
                self._verified(np.sort(text_shingles[text_idx]), sorted(items))
            )
        return results

    def _verified(
        self, hashes: np.ndarray, candidates: list[int]
    ) -> Iterator[tuple[int, float]]:
        for item_idx in candidates:
            item_hashes = self._items[item_idx]
            present = (
                hashes.take(np.searchsorted(hashes, item_hashes), mode="clip")
                == item_hashes
            )
            containment = np.count_nonzero(present) / len(item_hashes)
            if containment >= self._search.threshold:
                yield item_idx, containment


class _Partition:
    """MinHash signatures for items of at most ``size`` shingles, with one value per LSH band."""

    def __init__(
        self, size: int, items: dict[int, np.ndarray], config: ContainmentConfig
    ):
        self._stride = size
        num_hashes = config.signature_length(min(map(len, items.values())), 2 * size)
        self._factors = make_permutation_multipliers(num_hashes, config.seed)
        signatures = np.array(
            [
                (self._factors[:, None] * high_32_bits(item)).min(axis=1)
                for item in items.values()
            ]
        ).T
        order = signatures.argsort(axis=1)
        self._values = np.take_along_axis(signatures, order, axis=1)
        self._items = np.array(list(items), np.int32)[order]
        self._sieve = np.zeros(
            1 << (signatures.size * _PREFILTER_SLOTS_PER_VALUE).bit_length(), bool
        )
        self._sieve[signatures & (len(self._sieve) - 1)] = True

    def collisions(
        self, hashes32: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (text index, item index) pairs that share a MinHash value in any window."""
        half_windows, text_indices = self._half_windows(hashes32, sizes)
        # A text's last half window is paired with itself, never with the next text's first.
        next_indices = np.arange(len(text_indices)) + (
            np.diff(text_indices, append=-1) == 0
        )
        for multiplier, values, items in zip(self._factors, self._values, self._items):
            minhashes = (half_windows * multiplier).min(axis=0)
            minhashes = np.minimum(minhashes, minhashes[next_indices])
            candidate_windows = np.flatnonzero(
                self._sieve[minhashes & (len(self._sieve) - 1)]
            )
            starts = values.searchsorted(minhashes[candidate_windows])
            ends = values.searchsorted(minhashes[candidate_windows], "right")
            for hit in np.flatnonzero(starts < ends):
                text_idx = int(text_indices[candidate_windows[hit]])
                yield from (
                    (text_idx, item) for item in items[starts[hit] : ends[hit]].tolist()
                )

    def _half_windows(
        self, hashes32: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a matrix with one column per half window, and each column's text index.

        A text's last half window is padded with its last shingle.
        """
        counts = -(-sizes // self._stride)
        text_indices = np.repeat(np.arange(len(sizes)), counts)
        ends = sizes.cumsum()
        ranks = np.arange(len(text_indices)) - (counts.cumsum() - counts)[text_indices]
        starts = (ends - sizes)[text_indices] + ranks * self._stride
        positions = np.minimum(
            starts + np.arange(self._stride)[:, None], ends[text_indices] - 1
        )
        return hashes32[positions], text_indices
