"""Convert a SentencePiece BPE model into lookup arrays for the lattice search."""

import numpy as np
import pyarrow as pa

NO_MERGE = np.iinfo(np.int32).max
_SPACE_MARKER = "▁"


class Vocabulary:
    """Lookup tables for the pieces of a loaded ``SentencePieceProcessor``.

    - ``spellings``: the bytes of each piece id. ``byte_ids``: the fallback id of each byte value.
    - ``codes``: a 1-based code for each code point that occurs in a piece, otherwise 0.
    - ``searched``: the ids reachable through merges. Suffixes that start with one of these pieces
      sort between its ``lowest`` and ``highest`` keys, inclusive.
    - ``merge_ranks``, ``first_parts`` and ``last_parts``: for each step of merging a piece from
      its characters, the merge rank and the ids of the first and last parts before that step.
    """

    def __init__(self, model):
        self.size = model.get_piece_size()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError("the model must fall back to bytes")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in range(self.size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        bytes_by_id = {piece_id: text.encode() for text, piece_id in ids.items()}
        bytes_by_id |= {
            piece_id: bytes([b]) for b, piece_id in enumerate(self.byte_ids.tolist())
        }
        piece_bytes = [bytes_by_id.get(piece_id, b"") for piece_id in range(self.size)]
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.width = max(map(len, ids))
        self.lengths = np.ones(self.size, np.int32)
        self.lengths[list(ids.values())] = list(map(len, ids))

        scores = np.array(model.get_score(list(range(self.size))))
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._tabulate_merges(ids, ranks)
        self._index(ids, self._replay_merges(ids, ranks))

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank (lower ranks merge first), or ``NO_MERGE`` if none."""
        pair_keys = left.astype(np.int64) * self.size + right
        indices = np.searchsorted(self._pairs[:-1], pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], NO_MERGE
        )

    def _tabulate_merges(self, ids: dict[str, int], ranks: list[int]) -> None:
        merges = sorted(
            (ids[text[:split]] * self.size + ids[text[split:]], ranks[piece_id])
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        self._pairs, self._pair_ranks = (np.array(column) for column in zip(*merges))

    def _replay_merges(self, ids: dict[str, int], ranks: list[int]) -> list[str]:
        """Record each piece's merge sequence and return the reachable pieces in sorted order."""
        shape = (self.size, self.width)
        self.merge_ranks = np.full(shape, NO_MERGE, np.int32)
        self.first_parts, self.last_parts = np.zeros(shape, np.int32), np.zeros(
            shape, np.int32
        )
        reachable = []
        for text, piece_id in ids.items():
            parts = list(text)
            for step in range(len(text)):
                self.first_parts[piece_id, step] = ids[parts[0]]
                self.last_parts[piece_id, step] = ids[parts[-1]]
                pairs = enumerate(map(str.__add__, parts, parts[1:]))
                candidates = [
                    (ranks[ids[pair]], pos, pair) for pos, pair in pairs if pair in ids
                ]
                if not candidates:
                    break
                self.merge_ranks[piece_id, step], pos, pair = min(candidates)
                parts[pos : pos + 2] = [pair]
            if parts == [text]:
                reachable.append(text)
        return sorted(reachable)

    def _index(self, ids: dict[str, int], pieces: list[str]) -> None:
        code_points = sorted(set(map(ord, "".join(pieces))))
        self.codes = np.zeros(0x110000, np.uint16)
        self.codes[code_points] = np.arange(1, len(code_points) + 1)
        self.searched = np.array([ids[text] for text in pieces], np.int32)
        piece_codes = self.codes[
            np.array(pieces, f"U{self.width}")[:, None].view(np.uint32)
        ]
        in_piece = np.arange(self.width) < self.lengths[self.searched, None]
        self.lowest, self.highest = (
            to_sort_keys(np.where(in_piece, piece_codes, padding))
            for padding in (0, 0xFFFF)
        )


def to_sort_keys(codes: np.ndarray) -> np.ndarray:
    """Encode rows of character codes as byte strings that preserve lexicographic order."""
    return np.ascontiguousarray(codes, ">u2").view(f"S{2 * codes.shape[1]}")[:, 0]
