"""Order MinHash sketching and exact verification of near-duplicate candidate pairs.

See Marçais et al., "Locality-sensitive hashing for the edit distance", 2019, and
Ukkonen, "Algorithms for approximate string matching", 1985.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from newsloom.llm.frames import TextFunction
from newsloom.llm.words import (
    SHINGLE_WORDS,
    WordHasher,
    combine_hashes,
    high_32_bits,
    make_permutation_multipliers,
    mix_bits,
    shingles,
)

# Floating-point tolerance, so that a similarity equal to the threshold is not rounded below it.
EPSILON = 1e-9

_SHINGLES_PER_PRODUCT = 2048
_UNREACHED = -(1 << 40)


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detection using Order MinHash for candidate generation.

    Two texts are near duplicates if the Jaccard similarity of their occurrence-labelled shingles
    and their edit similarity are both at least ``similarity``. Edit similarity is one minus the
    ratio of the word-level edit distance to the word count of the longer text. A text shorter
    than a shingle is treated as a single shingle.

    Each of the ``sketches`` permutations selects a text's ``minima`` smallest shingles, which are
    hashed in text order. Texts that share any of these hashes are candidates. With the defaults,
    the false negative rate for a pair exactly at the threshold is about 1 in 100,000.
    """

    shingle_words: int = SHINGLE_WORDS
    similarity: float = 0.8
    sketches: int = 16
    minima: int = 3
    seed: int = 0

    def labelled_shingles(self, words: np.ndarray) -> np.ndarray:
        """Return a text's shingle hashes in order, each made unique by its occurrence index."""
        if not len(words):
            return words
        hashes = shingles(words, min(self.shingle_words, len(words)))
        sorted_hashes = np.sort(hashes)
        if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
            occurrence_idx = np.arange(len(sorted_hashes)) - np.searchsorted(
                sorted_hashes, sorted_hashes
            )
            hashes[np.argsort(hashes, kind="stable")] += mix_bits(
                occurrence_idx.astype(np.uint64)
            )
        return hashes

    def sketcher(self) -> TextFunction:
        """Return a function that maps texts to their shingle count (``shingles``) and LSH ``buckets``."""
        hasher = WordHasher()
        multipliers = make_permutation_multipliers(self.sketches, self.seed)[:, None]
        sketch_ids = np.arange(self.sketches, dtype=np.uint64)

        def sketch(texts: list[bytes]) -> pa.Array:
            shingle_sets = [
                self.labelled_shingles(words) for words in hasher(texts).per_text()
            ]
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            min_shingles = [
                self._lowest(hashes, multipliers)
                for hashes in shingle_sets
                if len(hashes)
            ]
            signatures = np.array(min_shingles, np.uint64).reshape(
                -1, self.minima, self.sketches
            )
            offsets = np.cumsum([0, *(sizes > 0)], dtype=np.int32) * self.sketches
            buckets = pa.ListArray.from_arrays(
                offsets,
                combine_hashes([*signatures.swapaxes(0, 1), sketch_ids])
                .ravel()
                .view(np.int64),
            )
            return pa.StructArray.from_arrays([sizes, buckets], ["shingles", "buckets"])

        return sketch

    def _lowest(self, hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the ``minima`` smallest shingles in text order, with one column per permutation."""
        if len(hashes) <= self.minima:
            return np.resize(hashes, (self.minima, 1)).repeat(self.sketches, axis=1)
        permuted = multipliers * high_32_bits(hashes)
        sketch_ids = np.arange(self.sketches)
        positions = np.empty((self.minima, self.sketches), np.intp)
        for min_positions in positions:
            permuted.argmin(axis=1, out=min_positions)
            permuted[sketch_ids, min_positions] = 0xFFFFFFFF
        positions.sort(axis=0)
        return hashes[positions]

    def spanning_links(
        self, texts: list[np.ndarray], cluster_keys: Sequence[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the near-duplicate graph of a bounded set of texts.

        Texts with the same cluster key are already known to be connected and are not aligned again.
        """
        shingle_sets = [self.labelled_shingles(words) for words in texts]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        overlaps = _pairwise_intersection_sizes(shingle_sets)
        is_similar = overlaps >= (self.similarity - EPSILON) * (
            sizes[:, None] + sizes - overlaps
        )
        component_by_key = {key: index for index, key in enumerate(cluster_keys)}
        components = np.array([component_by_key[key] for key in cluster_keys])
        for i in range(1, len(texts)):
            unchecked = is_similar[i, :i]
            while (
                candidates := np.flatnonzero(
                    unchecked & (components[:i] != components[i])
                )
            ).size:
                j = candidates[0]
                unchecked[j] = False
                max_length = max(len(texts[i]), len(texts[j]))
                max_edits = int((1 - self.similarity + EPSILON) * max_length)
                if is_within_edit_distance(texts[i], texts[j], max_edits):
                    components[components == components[i]] = components[j]
                    yield i, j


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets using incidence matrix products."""
    values = np.concatenate(sets)
    order = values.argsort()
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])[
        order
    ]
    equals_next = np.append(np.diff(values[order]) == 0, False)
    equals_previous = np.roll(equals_next, 1)
    is_shared = equals_next | equals_previous
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[is_shared])
    overlaps = np.zeros((len(sets), len(sets)))
    start = 0
    while start < len(columns):
        end = np.searchsorted(columns, columns[start] + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        overlaps += incidence @ incidence.T
        start = end
    return overlaps


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether the edit distance of two sequences is at most ``max_edits``, using banded alignment.

    For each edit count, track the furthest position in ``left`` reached on every diagonal. The band
    is limited to the diagonals from which the end is still reachable with the remaining edits.
    """
    end_diagonal = len(right) - len(left)
    if abs(end_diagonal) > max_edits:
        return False
    centre = max_edits + 1
    furthest = np.full(2 * centre + 1, _UNREACHED)
    furthest[centre] = -1
    for edits in range(max_edits + 1):
        low = max(-edits, end_diagonal - max_edits + edits)
        high = min(edits, end_diagonal + max_edits - edits)
        diagonals = np.arange(low, high + 1)
        band = furthest[centre + low - 1 : centre + high + 2]
        ends = np.minimum(len(left), len(right) - diagonals)
        rows = np.minimum(
            np.maximum(np.maximum(band[1:-1], band[2:]) + 1, band[:-2]), ends
        )
        in_bounds = np.flatnonzero((rows < ends) & (rows >= np.maximum(0, -diagonals)))
        for index in in_bounds[
            left[rows[in_bounds]] == right[(rows + diagonals)[in_bounds]]
        ]:
            rows[index] += _common_prefix_length(
                left[rows[index] :], right[rows[index] + low + index :]
            )
        band[1:-1] = rows
        if furthest[centre + end_diagonal] >= len(left):
            return True
    return False


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    start = 0
    step = 256
    while start < min_length:
        end = min(start + step, min_length)
        mismatches = left[start:end] != right[start:end]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return start + first_mismatch
        start, step = end, 4 * step
    return min_length
