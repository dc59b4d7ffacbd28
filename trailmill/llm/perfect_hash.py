"""Minimal perfect hash function for 16-byte digests, built as a cascade of bit arrays (Limasset et al., 2017)."""

import numpy as np
import pyarrow as pa

from trailmill.llm.arrays import sizes_to_offsets, concat_string_bytes

DIGEST_BYTES = 16
ABSENT = -1

# With two cells per digest, about 60% of the digests at each level are collision-free.
_CELLS_PER_DIGEST = 2
# The shifts and multipliers of the SplitMix64 finalizer.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class PerfectHash:
    """Maps each of n distinct digests to a unique slot from 0 to n - 1.

    At each level, a digest that hashes to a cell without a collision sets that bit, and colliding digests move to
    the next level. A digest's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    def __init__(self, digests: pa.ChunkedArray):
        pending_keys = _to_uint64_words(digests.unique())
        self._keys = np.empty_like(pending_keys)
        self._levels = []
        n_placed = 0
        while len(pending_keys):
            n_cells = (_CELLS_PER_DIGEST * len(pending_keys) // 64 + 1) * 64
            cells = _hash_to_cells(pending_keys, len(self._levels), n_cells)
            has_single_key = np.bincount(cells, minlength=n_cells) == 1
            bits = np.packbits(has_single_key, bitorder="little").view("<u8")
            self._levels.append(
                (bits, n_placed + sizes_to_offsets(np.bitwise_count(bits)))
            )
            is_placed, slots = self._probe(len(self._levels) - 1, pending_keys)
            self._keys[slots] = pending_keys[is_placed]
            pending_keys = pending_keys[~is_placed]
            n_placed = n_placed + len(slots)

    def __len__(self) -> int:
        return len(self._keys)

    def slots(self, digests: pa.ChunkedArray) -> np.ndarray:
        """Return each digest's slot, or ABSENT. Unknown digests can hit any slot, so the stored key is checked."""
        keys = _to_uint64_words(digests.combine_chunks())
        result = np.full(len(keys), ABSENT)
        pending_indices = np.arange(len(keys))
        for level in range(len(self._levels)):
            is_hit, slots = self._probe(level, keys[pending_indices])
            is_match = (self._keys[slots] == keys[pending_indices[is_hit]]).all(axis=1)
            result[pending_indices[is_hit][is_match]] = slots[is_match]
            pending_indices = pending_indices[~is_hit]
        return result

    def _probe(self, level: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that hash to a set bit at this level, and the slots of those keys."""
        bits, rank_offsets = self._levels[level]
        cells = _hash_to_cells(keys, level, 64 * len(bits))
        words = bits[cells >> 6]
        bit_masks = np.uint64(1) << (cells & 63).astype(np.uint64)
        is_hit = words & bit_masks != 0
        return (
            is_hit,
            (
                rank_offsets[cells >> 6]
                + np.bitwise_count(words & (bit_masks - np.uint64(1)))
            )[is_hit],
        )


def _to_uint64_words(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(concat_string_bytes(digests)[0], "<u8").reshape(
        len(digests), DIGEST_BYTES // 8
    )


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        hashes += word
        for shift, multiplier in _HASH_MIX_STEPS:
            hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(multiplier)
    return (hashes % np.uint64(n_cells)).astype(np.int64)
