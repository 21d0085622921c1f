"""Latent semantic analysis: a distributed randomised SVD of TF-IDF passages.

A passage is a fixed-width row of term IDs, where 0 marks padding or an out-of-vocabulary word.
The passage-term matrix A is never materialised. Each task multiplies its own passages by small
dense matrices, and only the partial sums of those products are shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martkit.llm.batches import sum_over_slices
from martkit.llm.ragged import RaggedArray

TERM_TYPE = "<i4"
PASSAGE_WORDS = 32

_OVERSAMPLING = 16

# Small enough for a batch's running sums to fit in the CPU cache.
_ROW_BATCH_SIZE = 256
_MAX_ADDENDS = 48


@dataclass(frozen=True)
class LatentSpace:
    """Each term's ``idf`` and the latent vector that one occurrence adds to an embedding."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(self, passages: np.ndarray) -> np.ndarray:
        return _sum_rows(self.term_vectors, passages)


def fit_latent_space(
    corpus: DataFrame, queries: np.ndarray, terms: int, rank: int
) -> LatentSpace:
    """Fit a latent space to the passages in the corpus's packed ``terms`` column and the queries.

    The queries are upweighted to match the corpus's total weight; otherwise a large corpus would
    leave no component that distinguishes them. Following Halko, Martinsson and Tropp (2011), one
    pass multiplies a random matrix by A'A to find a basis, and a second projects A onto that
    basis, leaving a small matrix to decompose. Fold-in divides by the singular values, regularised
    by the weight of one query to avoid amplifying small differences between paraphrases.
    """

    def aggregate(
        measure, shape: tuple[int, ...], query_weight: float = 1.0
    ) -> np.ndarray:
        corpus_total = sum_over_slices(
            corpus, "terms", partial(_apply_to_passages, measure), shape
        )
        return corpus_total + query_weight * measure(queries)

    frequencies = aggregate(partial(_count_passage_frequencies, terms), (terms,))
    num_passages = frequencies[0]
    idf = np.log((1 + num_passages) / np.maximum(frequencies, 1)).astype(np.float32)
    idf[0] = 0
    weight = max(num_passages / len(queries) - 1, 1)

    sketch_size = min(rank + _OVERSAMPLING, terms)
    random_matrix = np.random.default_rng(0).standard_normal(
        (terms, sketch_size), np.float32
    )
    sketch = aggregate(
        partial(_gram_product, idf, idf[:, None] * random_matrix),
        (terms, sketch_size),
        weight,
    )
    basis = idf[:, None] * np.linalg.qr(sketch).Q.astype(np.float32)
    projected = aggregate(
        partial(_projected_gram, idf, basis), (sketch_size, sketch_size), weight
    )
    eigenvalues, eigenvectors = np.linalg.eigh(projected)
    top_idx = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[-rank:]
    fold_in_matrix = eigenvectors[:, top_idx] * np.sqrt(
        weight / (weight + eigenvalues[top_idx])
    )
    return LatentSpace(idf, (basis @ fold_in_matrix).astype(np.float32))


def split_into_padded_rows(
    sequences: RaggedArray, width: int, at_least: int = 0
) -> tuple[np.ndarray, RaggedArray]:
    """Split sequences into zero-padded rows. Return the rows and each row's index in its sequence."""
    row_indices = RaggedArray.counting(
        np.maximum(-(-sequences.lengths() // width), at_least)
    )
    remaining_lengths = (
        sequences.lengths()[row_indices.owners()] - width * row_indices.values
    )
    rows = np.zeros((len(remaining_lengths), width), sequences.values.dtype)
    rows[np.arange(width) < remaining_lengths[:, None]] = sequences.values
    return rows, row_indices


def _apply_to_passages(measure, packed: pa.Array) -> np.ndarray:
    return measure(
        split_into_padded_rows(
            RaggedArray.from_binary(packed, TERM_TYPE), PASSAGE_WORDS
        )[0]
    )


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the ``table`` rows selected by each row of ``indices``. Table row 0 must be all zeros.

    Index rows are batched by their number of zeros so that the padding can be skipped.
    """
    zero_counts = (indices == 0).sum(axis=1, dtype=np.uint8)
    order = np.argsort(zero_counts, kind="stable")
    columns = np.sort(indices[order], axis=1).T.astype(np.intp, order="C")
    sums = np.empty((len(indices), table.shape[1]), np.float32)
    for start in range(0, len(indices), _ROW_BATCH_SIZE):
        batch_rows = order[start : start + _ROW_BATCH_SIZE]
        batch_sums = np.zeros((len(batch_rows), table.shape[1]), np.float32)
        for column in columns[
            zero_counts[batch_rows[0]] :, start : start + _ROW_BATCH_SIZE
        ]:
            batch_sums += table.take(column, axis=0, mode="clip")
        sums[batch_rows] = batch_sums
    return sums


def _count_terms(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, term ID and count for each distinct term in each passage."""
    sorted_terms = np.sort(passages, axis=1)
    is_run_start = np.ones(sorted_terms.shape, bool)
    is_run_start[:, 1:] = sorted_terms[:, 1:] != sorted_terms[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    return (
        run_starts // PASSAGE_WORDS,
        sorted_terms.ravel()[run_starts],
        np.diff(run_starts, append=sorted_terms.size),
    )


def _count_passage_frequencies(terms: int, passages: np.ndarray) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total number of passages."""
    frequencies = np.bincount(_count_terms(passages)[1], minlength=terms)
    frequencies[0] = len(passages)
    return frequencies


def _squared_norms(idf: np.ndarray, passages: np.ndarray) -> np.ndarray:
    passage_idx, term_ids, counts = _count_terms(passages)
    squared_norms = np.bincount(
        passage_idx, (counts * idf[term_ids]) ** 2, len(passages)
    )
    return np.maximum(squared_norms, 1e-12).astype(np.float32)[:, None]


def _gram_product(
    idf: np.ndarray, weighted: np.ndarray, passages: np.ndarray
) -> np.ndarray:
    """Compute A'AX for L2-normalised passages, where ``weighted`` is X with rows scaled by IDF."""
    passages = np.insert(passages, 0, 0, axis=0)
    projections = _sum_rows(weighted, passages)
    projections /= _squared_norms(idf, passages)
    positions = np.flatnonzero(passages)
    term_ids = passages.ravel()[positions]
    passage_idx = (
        np.sort(term_ids.astype(np.int64) << 32 | positions // PASSAGE_WORDS)
        & 0xFFFFFFFF
    )
    postings = RaggedArray.of_lengths(
        passage_idx, np.bincount(term_ids, minlength=len(idf))
    )
    # Tree reduction: sum each term's postings in chunks, then repeat until one sum remains.
    product = np.zeros(weighted.shape, np.float32)
    while len(postings.values):
        chunks, chunk_indices = split_into_padded_rows(postings, _MAX_ADDENDS)
        projections = _sum_rows(projections, np.insert(chunks, 0, 0, axis=0))
        is_done = chunk_indices.lengths() == 1
        product[is_done] = projections[chunk_indices.offsets[1:][is_done]]
        postings = chunk_indices.holding(np.arange(1, len(projections))).where(
            ~is_done[chunk_indices.owners()]
        )
    return idf[:, None] * product


def _projected_gram(
    idf: np.ndarray, weighted: np.ndarray, passages: np.ndarray
) -> np.ndarray:
    """Compute (AX)'(AX) for L2-normalised passages, where ``weighted`` is X with rows scaled by IDF."""
    projections = _sum_rows(weighted, passages) / np.sqrt(_squared_norms(idf, passages))
    return projections.T @ projections
