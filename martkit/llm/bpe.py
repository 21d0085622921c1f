"""Vectorized byte-level BPE that applies merges to a corpus's distinct words in bulk.

Encoding word by word requires searching for the best pair after every merge. Instead, the words are
concatenated into one linked list of tokens, with an inverted index of mergeable pair positions.
Each merge is applied at all its positions at once, and only the two adjacent pairs are reindexed.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from martkit.llm.batches import sliced_udf
from martkit.llm.ragged import RaggedArray
from martkit.llm.word_table import (
    ID_TYPE,
    PACKED_IDS_OUTPUT,
    MAX_SHARED_WORDS,
    OutputConverters,
    encode_by_words,
)

# Pre-tokenization pattern. Merges never cross the boundaries between matches (pieces).
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_MERGE_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """Byte-string tokens in rank order. Two tokens can merge if their concatenation is a token."""

    def __init__(self, tokens: list[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (1 << 62, _NO_MERGE_RANK)]
        ).T.copy()

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a file of ``<base64 token> <rank>`` lines. Ranks must be contiguous from zero."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens[rank] for rank in range(len(tokens))])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_MERGE_RANK`` if it cannot merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_MERGE_RANK
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_shared_words: int = MAX_SHARED_WORDS,
    packed: bool = True,
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and ``ids``.

    If ``packed``, the ids are little-endian uint32 bytes; otherwise they are an integer array.
    Each match of ``SPLIT_PATTERN`` is encoded independently, merging the lowest rank first and
    breaking ties left to right. There are no special tokens. Empty or null text yields no ids,
    duplicate rows are encoded identically, and empty input returns no rows.
    """
    array_output = {
        "ids array<int>": lambda ids: ids.to_list().cast(pa.list_(pa.int32()))
    }
    return _encode(
        docs,
        vocabulary,
        max_shared_words,
        PACKED_IDS_OUTPUT if packed else array_output,
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to bytes. Null decodes to empty bytes; an unknown id is an error."""
    decode_ids = partial(_decode_ids, vocabulary.tokens)
    return sliced_udf(
        lambda packed: decode_ids(RaggedArray.from_binary(packed, ID_TYPE)), "binary"
    )(ids)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and add a ``decoded`` column, using one Python worker per task, not two."""
    outputs = {
        **PACKED_IDS_OUTPUT,
        "decoded binary": partial(_decode_ids, vocabulary.tokens),
    }
    return _encode(docs, vocabulary, MAX_SHARED_WORDS, outputs)


def _encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_shared_words: int,
    outputs: OutputConverters,
) -> DataFrame:
    def encode_words(words: pa.Array) -> RaggedArray:
        word_pieces = list(map(regex.compile(SPLIT_PATTERN).findall, words.to_pylist()))
        ids = apply_bpe_merges(
            pa.array(list(chain.from_iterable(word_pieces)), pa.string()), vocabulary
        )
        return RaggedArray(
            ids.values, ids.offsets[np.cumsum([0, *map(len, word_pieces)])]
        )

    return encode_by_words(
        docs, lambda: encode_words, ID_TYPE, max_shared_words, outputs
    )


def _decode_ids(tokens: pa.Array, ids: RaggedArray) -> pa.Array:
    token_bytes = RaggedArray.from_binary(tokens.take(ids.values))
    return RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets]).to_binary()


class _MergePairIndex:
    """Inverted index from merge rank to the positions of mergeable pairs."""

    def __init__(self, size: int) -> None:
        self.rank_at = np.full(size, _NO_MERGE_RANK, np.int32)
        self._places: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs starting at ``positions``, invalidating any previous entries for them."""
        self.rank_at[positions] = ranks
        order = ranks.argsort()
        positions = positions[order].astype(np.int32)
        ranks = ranks[order]
        run_ends = np.flatnonzero(np.append(ranks[1:], _NO_MERGE_RANK) != ranks)
        start = 0
        for rank, end in zip(ranks[run_ends].tolist(), run_ends.tolist()):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._waiting, rank)
            self._places[rank].append(positions[start : end + 1])
            start = end + 1

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its sorted positions until the index is empty."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            positions = np.concatenate(self._places.pop(rank), dtype=np.intp)
            positions = np.sort(positions[self.rank_at[positions] == rank])
            if len(positions):
                yield rank, positions


def apply_bpe_merges(pieces: pa.Array, vocabulary: Vocabulary) -> RaggedArray:
    """Return the token ids of each piece. A piece in the vocabulary maps directly to its token."""
    piece_bytes = RaggedArray.from_binary(pieces)
    # An unmergeable sentinel token separates the pieces and marks slots vacated by a merge.
    sentinel = len(vocabulary.tokens)
    tokens = np.insert(
        vocabulary.byte_ranks[piece_bytes.values], piece_bytes.offsets, sentinel
    )
    piece_starts = piece_bytes.offsets + np.arange(len(piece_bytes.offsets))
    piece_token_ids = pc.index_in(
        pieces.cast(pa.binary()), vocabulary.tokens
    ).fill_null(sentinel)
    in_vocabulary = piece_token_ids.to_numpy() != sentinel
    tokens[:-1][np.repeat(in_vocabulary, np.diff(piece_starts))] = sentinel
    tokens[piece_starts[:-1][in_vocabulary] + 1] = piece_token_ids.to_numpy()[
        in_vocabulary
    ]

    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    index = _MergePairIndex(len(tokens))
    index.put(prev_pos[1:], vocabulary.merged(tokens[:-1], tokens[1:]))
    for rank, candidates in index.drain():
        positions = _select_non_overlapping_pairs(candidates, next_pos)
        right_positions = next_pos[positions]
        before = prev_pos[positions]
        after = next_pos[right_positions]
        is_adjacent = np.append(False, after[:-1] == positions[1:])
        merged_tokens = np.full(len(positions), rank)
        left_ranks = vocabulary.merged(
            np.where(is_adjacent, rank, tokens[before]), merged_tokens
        )
        right_ranks = vocabulary.merged(merged_tokens, tokens[after])

        # A new pair with a lower rank takes priority, so defer the remaining merges in its piece.
        stops = positions[np.minimum(left_ranks, right_ranks) < rank]
        if len(stops):
            deferred = candidates[
                ~_mask_until_first_stop(stops, candidates, piece_starts)
            ]
            index.put(deferred, np.full(len(deferred), rank))
            is_ready = _mask_until_first_stop(stops, positions, piece_starts)
            positions = positions[is_ready]
            right_positions = right_positions[is_ready]
            after = after[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]
            is_adjacent = is_adjacent[is_ready]

        tokens[positions], tokens[right_positions] = rank, sentinel
        next_pos[positions], prev_pos[after] = after, positions
        index.rank_at[right_positions] = _NO_MERGE_RANK
        is_run_end = np.append(~is_adjacent[1:], True)
        index.put(
            np.concatenate([prev_pos[positions], positions[is_run_end]]),
            np.concatenate([left_ranks, right_ranks[is_run_end]]),
        )
    return RaggedArray(tokens[:-1], piece_starts).where(tokens[:-1] != sentinel)


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select every other pair, starting with the first, in overlapping runs such as ``aaaa``."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]


def _mask_until_first_stop(
    stops: np.ndarray, positions: np.ndarray, piece_starts: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the positions not preceded by a stop within the same piece."""
    enclosing_starts = piece_starts[piece_starts.searchsorted(positions) - 1]
    return stops.searchsorted(enclosing_starts) == stops.searchsorted(positions)
