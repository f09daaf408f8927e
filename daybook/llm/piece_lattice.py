"""Segment words into BPE pieces using suffix-array matching and one lattice relaxation pass.

A piece sequence is the BPE encoding of its text if and only if no two adjacent pieces would merge
across their boundary (Berglund and van der Merwe, 2023). Of all edges that end at a position, only
one is therefore compatible with its preceding piece, and left-to-right edge relaxation finds it.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from daybook.llm.piece_vocabulary import NO_MERGE, Vocabulary, to_sort_keys
from daybook.llm.word_arrays import sizes_to_offsets, flatten_to_bytes, ranges

_NO_PIECE = -1

# Number of slots in the pair compatibility cache. A prime size spreads the keys evenly.
_PAIR_CACHE_SIZE = 1_048_573


class Segmenter:
    """Segments batches of words, caching the compatibility of adjacent piece pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, using byte fallback for unknown characters."""
        data, word_offsets = flatten_to_bytes(words, after="\n")
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        codes = self._vocabulary.codes[code_points]
        codes[np.searchsorted(char_offsets, word_offsets[1:] - 1)] = 0

        ends, piece_ids = self._best_path(*self._edges(codes), len(codes))
        ids = np.full(len(data), _NO_PIECE, np.int32)
        is_unknown = np.repeat(codes == 0, np.diff(char_offsets, append=len(data)))
        is_unknown[word_offsets[1:] - 1] = False
        ids[is_unknown] = self._vocabulary.byte_ids[data[is_unknown]]
        ids[char_offsets[ends - 1]] = piece_ids
        positions = np.flatnonzero(ids != _NO_PIECE)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, word_offsets), ids[positions]
        )

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every vocabulary match.

        Suffixes only need to be sorted up to the length of the longest piece.
        """
        vocabulary = self._vocabulary
        padded = np.append(codes, np.zeros(vocabulary.width - 1, codes.dtype))
        suffixes = sliding_window_view(padded, vocabulary.width)
        suffix_array = np.lexsort(suffixes.T[::-1])
        sorted_keys = to_sort_keys(suffixes[suffix_array])
        match_starts = np.searchsorted(sorted_keys, vocabulary.lowest)
        counts = (
            np.searchsorted(sorted_keys, vocabulary.highest, side="right")
            - match_starts
        )
        return suffix_array[ranges(match_starts, counts)], np.repeat(
            vocabulary.searched, counts
        )

    def _best_path(
        self, starts: np.ndarray, piece_ids: np.ndarray, num_chars: int
    ) -> tuple:
        """Return the end positions and piece ids of the edges on the BPE path.

        The text splits into independent segments at positions that no edge crosses. Segments are
        processed in lockstep, so edges are sorted by their offset within their segment.
        """
        lengths = self._vocabulary.lengths
        ends, positions = starts + lengths[piece_ids], np.arange(num_chars + 1)
        opened, closed = (
            np.bincount(idx, minlength=num_chars + 1) for idx in (starts + 1, ends)
        )
        is_boundary = np.cumsum(opened - closed) == 0
        depths = positions - np.maximum.accumulate(positions * is_boundary)
        steps = depths.astype(np.min_scalar_type(depths.max()))[starts]
        order = np.argsort(steps, kind="stable")
        starts, ends, piece_ids = starts[order], ends[order], piece_ids[order]

        last_piece = np.full(num_chars + 1, _NO_PIECE, np.int32)
        step_offsets = sizes_to_offsets(np.bincount(steps)).tolist()
        for start, end in zip(step_offsets, step_offsets[1:]):
            edges = np.arange(start, end)
            if start:
                edges = edges[
                    self._fit(last_piece[starts[start:end]], piece_ids[start:end])
                ]
            last_piece[ends[edges]] = piece_ids[edges]

        on_path = np.zeros(num_chars + 1, bool)
        cursors = np.flatnonzero(is_boundary & (last_piece != _NO_PIECE))
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - lengths[last_piece[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        return np.flatnonzero(on_path), last_piece[on_path]

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return ``_stay_apart`` results, cached as ``2 * pair_key + is_compatible``."""
        vocab_size = self._vocabulary.size
        pair_keys = left.astype(np.int64) * vocab_size + right
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                2 * keys + self._stay_apart(*np.divmod(keys, vocab_size))
            )[inverse]
            self._verdicts[slots[misses]] = entries[misses]
        return (entries & 1) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly that pair.

        Replays the merges of both pieces in rank order, leftmost first on ties, until a merge
        across the boundary takes priority or no merges remain.
        """
        vocabulary = self._vocabulary
        is_compatible = np.zeros(len(left), bool)
        active = np.arange(len(left))
        left, right = left * vocabulary.width, right * vocabulary.width
        while len(active):
            left_rank, right_rank = (
                vocabulary.merge_ranks.take(side) for side in (left, right)
            )
            cross_rank = vocabulary.merge_rank(
                vocabulary.last_parts.take(left), vocabulary.first_parts.take(right)
            )
            merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
            finished = np.minimum(left_rank, right_rank) == NO_MERGE
            is_compatible[active[finished & ~merges_across]] = True
            still_active = ~(finished | merges_across)
            left_first = left_rank <= right_rank
            left, right = (left + left_first)[still_active], (right + ~left_first)[
                still_active
            ]
            active = active[still_active]
        return is_compatible
