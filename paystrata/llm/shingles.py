"""Word shingle sets stored as sorted hash arrays, with Jaccard similarity blocking and matching."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BITS_PER_DIFFERENCE = 4


def shingle_set(text: bytes, n: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the word n-grams in ``text``.

    Only ASCII letters are lowercased. A text with fewer than ``n`` words gives one shingle, or none if it is blank.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(n, len(word_hashes))):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _max_set_difference(size: int, threshold: Fraction) -> int:
    """Return the largest symmetric difference at which a set of this size can still meet ``threshold``."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def blocking_keys(
    shingles: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield arrays of blocking keys, each with the number of keys that can safely be pruned.

    Two similar sets share a key in one of the arrays, even after each prunes that many trailing keys under a common
    ordering. There is one array for each power-of-two size bucket that the larger set can fall into.

    The hash range is split into more partitions than similar sets have differences, and each key is the signature of
    one partition. A difference changes only one partition, so ``_max_set_difference`` + 1 keys are enough (Deng et
    al., VLDB 2015). The largest partitions come first because they rarely match by chance. They are followed by a
    fallback key shared across the size bucket.
    """
    size = len(shingles)
    max_diff = _max_set_difference(size, threshold)
    for size_bucket in (
        range(size.bit_length(), (size + max_diff).bit_length() + 1) if size else ()
    ):
        n_extra = _max_set_difference(1 << (size_bucket - 1), threshold) // 4
        partition_ids = (shingles >> 32) * (
            _max_set_difference(1 << size_bucket, threshold) + 1 + n_extra
        ) >> 32
        offsets = np.concatenate(
            [[0], np.flatnonzero(partition_ids[1:] != partition_ids[:-1]) + 1, [size]]
        )
        signatures = np.add.reduceat(shingles * (shingles >> 29), offsets[:-1])
        ranked_signatures = signatures[
            np.argsort(offsets[:-1] - offsets[1:], kind="stable")
        ]
        keys = np.append(ranked_signatures, np.uint64(0))[
            : max_diff + 1 + n_extra
        ] + np.uint64(size_bucket)
        yield keys.view(np.int64), max(0, len(keys) - max_diff - 1)


def compute_centroid(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def is_near_centroid(
    shingles: np.ndarray, centroid: np.ndarray, threshold: Fraction
) -> bool:
    """Return whether a set is close enough to ``centroid`` that any two such sets must meet ``threshold``."""
    distance = len(np.setxor1d(shingles, centroid, assume_unique=True))
    return distance * (1 + threshold) <= len(shingles) * (1 - threshold)


def _xor_with_centroid(sets: Sequence[np.ndarray]) -> Sequence[np.ndarray]:
    """XOR each set with the centroid, which preserves pairwise differences and shrinks near-duplicates."""
    centroid = compute_centroid(sets)
    return [np.setxor1d(shingles, centroid, assume_unique=True) for shingles in sets]


def _build_bitmaps(values: np.ndarray, lengths: np.ndarray, n_words: int) -> np.ndarray:
    """Build one bitmap per set as a column of 64-bit words, where each shingle flips one bit."""
    bitmaps = np.zeros((n_words, len(lengths)), np.uint64)
    indices = ((values >> 6) % np.uint64(n_words)).astype(np.intp), np.arange(
        len(lengths)
    ).repeat(lengths)
    np.bitwise_xor.at(bitmaps, indices, np.uint64(1) << (values & 63))
    return bitmaps


class SortedSets:
    """Sorted arrays concatenated for vectorized one-to-many intersection."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sets = sets
        self.values = np.concatenate(sets)
        self.lengths = np.array([len(values) for values in sets])
        self._stops = self.lengths.cumsum()

    def shared(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``index`` with each set at ``other_indices``."""
        query = self.sets[index]
        lengths = self.lengths[other_indices]
        if not len(query):
            return np.zeros_like(lengths)
        stops = lengths.cumsum()
        other_values = self.values[
            (self._stops[other_indices] - stops).repeat(lengths) + np.arange(stops[-1])
        ]
        match_positions = np.flatnonzero(
            query.take(query.searchsorted(other_values), mode="clip") == other_values
        )
        return np.diff(match_positions.searchsorted(stops), prepend=0)


def find_similar_sets(
    sets: Sequence[np.ndarray], n_left: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(index, matching indices)`` for each of the first ``n_left`` sets that has a match.

    These sets are compared with the remaining sets, or with each other if none remain.

    The Hamming distance between two bitmaps never exceeds the symmetric difference of their sets, which gives an
    upper bound on the overlap (Sandes, Teodoro and Melo, 2020). Only pairs that pass this filter are intersected,
    and even that is skipped if the sizes of their deltas from the centroid already guarantee a match.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    deltas = SortedSets(_xor_with_centroid(sets))
    delta_sizes = deltas.lengths
    bitmaps = _build_bitmaps(
        deltas.values,
        delta_sizes,
        1
        + BITS_PER_DIFFERENCE * _max_set_difference(int(sizes.max()), threshold) // 64,
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    for i in range(n_left):
        start = n_left if n_left < len(sets) else i + 1
        max_diff = (
            (sizes[i] + sizes[start:])
            * (denominator - numerator)
            // (denominator + numerator)
        )
        is_match = (
            np.bitwise_count(bitmaps[:, start:] ^ bitmaps[:, i, None]).sum(
                axis=0, dtype=np.int64
            )
            <= max_diff
        )
        excess = delta_sizes[i] + delta_sizes[start:] - max_diff
        if len(candidates := np.flatnonzero(is_match & (excess > 0))):
            is_match[candidates] = (
                2 * deltas.shared(i, start + candidates) >= excess[candidates]
            )
        if is_match.any():
            yield i, start + np.flatnonzero(is_match)
