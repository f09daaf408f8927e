"""MinHash signatures, LSH bands and exact Jaccard similarity over word shingles of texts."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.group_links import SimilarityPredicate
from daybook.llm.word_arrays import (
    GOLDEN_RATIO_64,
    Words,
    sizes_to_offsets,
    mix,
    ranges,
    iter_text_slices,
)

SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class TextSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Shingles are sequences of ``shingle_words`` consecutive words, with ASCII letters lowercased; a
    shorter text forms a single shingle. The band size and the minimum signature agreement are
    derived from ``miss_rate``, the false negative rate allowed in each of these two steps for a
    pair exactly at the threshold.
    """

    percent: int = 85
    shingle_words: int = 5
    hashes: int = 256
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )
        if self._banding_misses(1) > self.miss_rate:
            raise ValueError("so low a threshold needs more hashes")

    @cached_property
    def rows_per_band(self) -> int:
        """The largest band size that ``miss_rate`` allows, which minimises false positives."""
        band_sizes = range(1, self.hashes + 1)
        return max(
            band_size
            for band_size in band_sizes
            if self._banding_misses(band_size) <= self.miss_rate
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of MinHash values two signatures must share (a binomial quantile)."""
        trials = self.hashes
        match_prob = self.percent / 100
        pmf = (
            math.comb(trials, matches)
            * match_prob**matches
            * (1 - match_prob) ** (trials - matches)
            for matches in range(trials + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        for batch in iter_text_slices(texts):
            words = Words(pc.ascii_lower(batch))
            window_hashes = words.window_hashes(self.shingle_words)
            shingle_counts = np.maximum(
                words.counts - self.shingle_words + 1, words.counts > 0
            )
            for start, count in zip(words.bounds.tolist(), shingle_counts.tolist()):
                shingles = np.sort(window_hashes[start : start + count])
                yield np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a ``SKETCH_TYPE`` struct per text.

        The digest identifies the text's shingle set, and is null if the set is empty.
        """
        multipliers = (
            mix(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
        )
        num_banded_hashes = self.hashes - self.hashes % self.rows_per_band

        def compute_sketch(shingles: np.ndarray) -> tuple:
            if not len(shingles):
                return 0, None, None, None
            # Multiplying by an odd number is a universal hash in the upper bits of the product.
            min_hashes = multipliers * shingles[0]
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE, None]
                np.minimum(
                    min_hashes, (batch * multipliers).min(axis=0), out=min_hashes
                )
            mixed_hashes = mix(min_hashes)
            return (
                len(shingles),
                hashlib.blake2b(shingles, digest_size=16).digest(),
                mixed_hashes.astype(np.uint8).tobytes(),
                mixed_hashes[:num_banded_hashes]
                .reshape(-1, self.rows_per_band)
                .sum(axis=1)
                .view(np.int64),
            )

        return pa.array(
            map(compute_sketch, self.shingle_sets(texts)), SKETCH_TYPE, size=len(texts)
        )

    def compare_signatures(self, signatures: list[bytes]) -> SimilarityPredicate:
        """Build a predicate comparing one byte per MinHash value. Collisions only add false positives."""
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        return (
            lambda index, other_indices: (matrix[other_indices] == matrix[index]).sum(
                axis=1
            )
            >= self.least_agreement
        )

    def compare_texts(self, texts: list[str]) -> SimilarityPredicate:
        """Build a predicate for exact Jaccard similarity. All shingle sets must be non-empty."""
        shingle_sets = list(self.shingle_sets(pa.array(texts, pa.large_string())))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = sizes_to_offsets(sizes)
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )

        def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
            shingle_mask = np.zeros(len(vocabulary), bool)
            shingle_mask[shingle_ids[offsets[index] : offsets[index + 1]]] = True
            matches = shingle_mask[
                shingle_ids[ranges(offsets[other_indices], sizes[other_indices])]
            ]
            intersection_sizes = np.add.reduceat(
                matches, sizes_to_offsets(sizes[other_indices])[:-1], dtype=np.int64
            )
            return 100 * intersection_sizes >= self.percent * (
                sizes[index] + sizes[other_indices] - intersection_sizes
            )

        return is_similar

    def _banding_misses(self, band_size: int) -> float:
        return (1 - (self.percent / 100) ** band_size) ** (self.hashes // band_size)
