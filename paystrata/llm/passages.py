"""Extract fixed-length feature vectors from the passages of a text."""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

PASSAGE_BYTES = 512
# Longer texts are processed in chunks to bound memory usage.
CHUNK_BYTES = 1 << 18
WORD_LENGTHS = 16
WORD_BUCKETS = 128
N_FEATURES = 256 + WORD_LENGTHS + WORD_BUCKETS + 3

_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])


def _sqrt_frequencies(
    passage_ids: np.ndarray, bin_ids: np.ndarray, n_passages: int, n_bins: int
) -> np.ndarray:
    """Return the square root of each bin's relative frequency within each passage."""
    counts = np.bincount(
        passage_ids * n_bins + bin_ids, minlength=n_passages * n_bins
    ).reshape(n_passages, n_bins)
    return np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    duplicate_mask = np.ones(len(values))
    duplicate_mask[np.unique(values, return_index=True)[1]] = 0
    return duplicate_mask


def _extract_features(text: bytes) -> np.ndarray:
    byte_values = np.frombuffer(text, np.uint8)
    n_passages = max(1, round(len(byte_values) / PASSAGE_BYTES))
    byte_passage_ids = (
        np.arange(len(byte_values)) * n_passages // max(len(byte_values), 1)
    )
    starts, ends = (
        np.flatnonzero(np.diff(_IS_SPACE[byte_values], prepend=True, append=True))
        .reshape(-1, 2)
        .T
    )
    word_passage_ids = byte_passage_ids[starts]
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64).view(
        np.int64
    )
    trigram_hashes = word_hashes[2:] + 3 * word_hashes[1:-1] + 9 * word_hashes[:-2]
    n_words = np.maximum(np.bincount(word_passage_ids, minlength=n_passages), 1)
    return np.column_stack(
        [
            _sqrt_frequencies(byte_passage_ids, byte_values, n_passages, 256),
            _sqrt_frequencies(
                word_passage_ids,
                np.minimum(ends - starts, WORD_LENGTHS) - 1,
                n_passages,
                WORD_LENGTHS,
            ),
            _sqrt_frequencies(
                word_passage_ids, word_hashes % WORD_BUCKETS, n_passages, WORD_BUCKETS
            ),
            np.bincount(
                word_passage_ids,
                _is_duplicate(word_hashes + word_passage_ids),
                n_passages,
            )
            / n_words,
            np.bincount(word_passage_ids[2:], _is_duplicate(trigram_hashes), n_passages)
            / n_words,
            np.log(n_words) / np.log(PASSAGE_BYTES),
        ]
    ).astype(np.float32)


def passage_features(text: bytes) -> Iterator[np.ndarray]:
    """Split the full text into passages of roughly equal size and yield feature matrices with one row per passage.

    A row holds the passage's histograms of bytes, word lengths and hashed words, the fraction of its words already
    seen in the passage, the fraction of its word trigrams already seen in the chunk, and its log-scaled word count.
    Empty text yields a single row of zeros.
    """
    n_chunks = 1 + len(text) // CHUNK_BYTES
    for index in range(n_chunks):
        yield _extract_features(
            text[len(text) * index // n_chunks : len(text) * (index + 1) // n_chunks]
        )
