"""Canonical, length-limited Huffman codes for token ids."""

from typing import Self

import numpy as np

from martkit.llm.texts import sliding_int_view

# The longest code that fits in 32 bits when starting at any bit offset within a byte.
MAX_CODE_BITS = 25


class HuffmanCode:
    """A canonical Huffman code built from each id's code length in bits (zero for unused ids).

    Codes are assigned in order of length and then id, so the lengths fully determine them.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.uint8)
        self._bits = max(int(lengths.max(initial=0)), 1)
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << self._bits - lengths[self._ids].astype(np.int64)
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._ids] = np.cumsum(self._spans) - self._spans
        self._codes <<= 64 - self._bits

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> Self:
        """Build an optimal code with lengths limited to ``max_bits``, using package-merge.

        See Larmore and Hirschberg (1990). When counts are tied, lower ids get the longer codes.
        """
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
            raise ValueError(
                f"{len(used_ids)} ids cannot have codes of at most {max_bits} bits"
            )
        ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
        packages, leaf_masks = counts[:0], []
        for _ in range(max_bits):
            weights = np.concatenate([counts[ids_by_count], packages])
            order = np.argsort(weights, kind="stable")
            leaf_masks.append(order < len(used_ids))
            packages = weights[order[:-1:2]] + weights[order[1::2]]
        lengths = np.zeros(len(counts), np.uint8)
        num_selected = max(2 * len(used_ids) - 2, len(used_ids))
        for is_leaf in reversed(leaf_masks):
            num_leaves = is_leaf[:num_selected].sum()
            lengths[ids_by_count[:num_leaves]] += 1
            num_selected = 2 * (num_selected - num_leaves)
        return cls(lengths)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, MSB first, and return the payload and each block's bit offset."""
        ids = ids.astype(np.intp)
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths, dtype=np.uint64)
        starts = ends - lengths
        # Codes are shorter than 32 bits, so a code starts in each word and may spill into the next.
        word_idx = starts >> 5
        first_code_idx = np.flatnonzero(np.append(True, word_idx[1:] != word_idx[:-1]))
        word_pairs = np.add.reduceat(self._codes[ids] >> (starts & 31), first_code_idx)
        packed = np.append(word_pairs >> 32, np.uint64(0))
        packed[1:] |= word_pairs & 0xFFFFFFFF
        payload = packed.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8]
        return payload, starts[::block_tokens].astype(np.int64)

    def decoding_table(self) -> np.ndarray:
        """Return a lookup table mapping the next input bits to ``id << 5 | code_length``."""
        return np.repeat(
            (self._ids << 5 | self.lengths[self._ids]).astype(np.uint32), self._spans
        )


def decode_blocks(
    payload: bytes, bit_offsets: np.ndarray, block_tokens: int, table: np.ndarray
) -> np.ndarray:
    """Decode the blocks at the given bit offsets in lockstep, returning one row of ids per block.

    Values decoded past the end of the payload are undefined.
    """
    windows = sliding_int_view(np.frombuffer(payload, np.uint8), ">u4").astype(np.int64)
    unused_bits = 33 - len(table).bit_length()
    cursors = bit_offsets.astype(np.int64)
    entries = np.empty((block_tokens, len(cursors)), np.uint32)
    for step_entries in entries:
        lookahead = windows.take(cursors >> 3, mode="clip") >> unused_bits - (
            cursors & 7
        )
        step_entries[:] = table[lookahead & len(table) - 1]
        cursors += step_entries & 31
    return entries.T >> 5
