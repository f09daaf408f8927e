"""Tokenize batches of texts into flat NumPy arrays for vectorized processing on executors."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: the golden ratio constant and the SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_SLICE_BYTES = 2**19


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive ``offsets``."""
    return np.diff(sizes_to_offsets(values)[offsets])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of roughly ``target_bytes`` to limit task memory. Texts are never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = [
        0,
        *(np.flatnonzero(np.diff(starts // target_bytes)) + 1),
        len(texts),
    ]
    return (texts[start:end] for start, end in zip(split_points, split_points[1:]))


def flatten_to_bytes(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the UTF-8 buffer and its offsets."""
    string_type = pa.large_string()
    before, after, separator = (
        pa.scalar(part, string_type) for part in (before, after, "")
    )
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(string_type).fill_null(""), after, separator
    )
    offsets = np.frombuffer(wrapped.buffers()[1], np.int64, len(wrapped) + 1)
    return np.frombuffer(wrapped.buffers()[2], np.uint8, offsets[-1]), offsets


class Words:
    """The whitespace-delimited words of a batch of texts. A null text has no words.

    ``data`` holds the texts, each followed by a newline. Word ``i`` is ``data[starts[i]:
    ends[i]]``, and text ``t`` contains the word indices in ``[bounds[t], bounds[t + 1])``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_to_bytes(texts, after="\n")
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        word_boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) // 8
        offsets = 8 * ranges(np.zeros_like(chunk_counts), chunk_counts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        remaining_bytes = (np.repeat(lengths, chunk_counts) - offsets).astype(np.uint64)
        raw_chunks = uint64_view[np.repeat(self.starts, chunk_counts) + offsets]
        values = raw_chunks << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            mix(mix(values) + remaining_bytes * GOLDEN_RATIO_64),
            sizes_to_offsets(chunk_counts)[:-1],
        )

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        remaining_words = self.bounds[1:][self.text_of] - np.arange(len(self.starts))
        combined = self.hashes.copy()
        for offset in range(1, size):
            combined *= GOLDEN_RATIO_64
            combined[:-offset] += self.hashes[offset:] * (
                remaining_words[:-offset] > offset
            )
        return mix(combined)

    def equals_previous(self) -> np.ndarray:
        """Return a mask of the words that equal the previous word in the same text."""
        is_repeat = np.zeros(len(self.starts), bool)
        is_repeat[1:] = (np.diff(self.hashes) == 0) & (np.diff(self.text_of) == 0)
        return is_repeat

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Return a mask of the words in any ``size``-word n-gram that repeats within its text."""
        ngram_starts = ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))
        keys = (
            self.window_hashes(size) + self.text_of.astype(np.uint64) * GOLDEN_RATIO_64
        )[ngram_starts]
        order = np.argsort(keys)
        duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        repeated_starts = ngram_starts[
            order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        ]
        covered = np.zeros(len(self.starts), bool)
        for offset in range(size):
            covered[repeated_starts + offset] = True
        return covered
