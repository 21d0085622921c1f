"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and benchmark items are split into overlapping passages and compared by cosine similarity
in a latent space. Candidates are verified with an IDF-weighted longest common subsequence (LCS),
and weak matches also require the item's answer to occur nearby. A verbatim quote can be too small a
part of a passage for either step to detect, so every quote-length n-gram is also matched exactly.
Case and punctuation are ignored. Document text is never shuffled.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import (
    document_key,
    select_key_and_text,
    map_arrow_batches,
    slice_batches,
    sanitize_text,
)
from martkit.llm.latent import (
    PASSAGE_WORDS,
    TERM_TYPE,
    LatentSpace,
    fit_latent_space,
    split_into_padded_rows,
)
from martkit.llm.ragged import RaggedArray
from martkit.llm.segmentation import segment_words
from martkit.llm.staging import store
from martkit.llm.texts import hash_spans, mix64, find_runs
from martkit.sources.scratch import release_materialized

log = logging.getLogger(__name__)

_STRIDE = PASSAGE_WORDS // 2
_COSINE_BATCH_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 1024
_QUOTE_BATCH_SIZE = 8192

_MATCH_SCHEMA = """
    doc_id long, text_hash long, item_id long, cosine double, overlap double, answer boolean"""

# Parallel arrays: text row, passage start in that text, benchmark passage index, cosine similarity.
_CandidatePairs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds and search settings for contamination detection.

    ``overlap`` is the fraction of a benchmark passage's IDF weight that a document repeats in
    order. Reaching ``copy_overlap`` is a match on its own, while ``paraphrase_overlap`` also
    requires the item's answer. Items without an ``answer`` use their last ``closing_words`` words
    instead. Items shorter than ``min_words`` words would match everywhere, so they are skipped and
    their count is logged as a warning. In scripts without spaces, each character counts as a word.

    An exact match of ``quote_words`` consecutive words of an item, or of the whole item if it is
    shorter, counts as contamination regardless of overlap and cosine similarity.

    A passage is a candidate if its cosine similarity to a benchmark passage, in ``rank``
    dimensions, is at least ``min_cosine`` times the similarity it would have if it contained that
    passage verbatim among its other words. The benchmark is processed in blocks of about
    ``block_bytes``, which bounds the amount of data collected and broadcast.
    """

    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    closing_words: int = 5
    min_words: int = 5
    rank: int = 128
    min_cosine: float = 0.45
    block_bytes: int = 1 << 20
    quote_words: int = 13


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    ``benchmark`` has the columns ``item_id, text[, answer]``. The output has ``doc_id``,
    ``text_hash`` (to distinguish texts that share an id), ``item_id``, the maximum ``cosine`` and
    ``overlap``, and whether the ``answer`` was found. Duplicate rows in either input count once.
    Null or empty texts and empty inputs produce no matches.
    """
    answer_col = "answer" if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        sanitize_text().alias("text"),
        sanitize_text(answer_col).alias("answer"),
    ).distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(text) + octet_length(answer) + 8)"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 0) / rules.block_bytes)
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)]
    num_skipped = 0
    for block_id in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64(*items.columns), num_blocks) == block_id
        ).toArrow()
        block = _Items.of(
            block.sort_by([(name, "ascending") for name in items.columns]), rules
        )
        num_skipped += np.count_nonzero(block.lengths < rules.min_words)
        if len(block.passages):
            match_dfs.append(_find_matches(select_key_and_text(docs), block, rules))
    if num_skipped:
        log.warning(
            "%d benchmark items have under %d words and are not searched for",
            num_skipped,
            rules.min_words,
        )
    max_aggs = [F.max(name).alias(name) for name in ("cosine", "overlap", "answer")]
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(*max_aggs)
    )


def flag_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

    The best match is given by ``item_id`` and ``overlap``, with ties broken by the lowest
    ``item_id``. Both are null for uncontaminated documents.
    """
    best_item_id = F.min(F.struct(-F.col("overlap"), "item_id"))["item_id"]
    matches = find_contamination(docs, benchmark, rules).groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    )
    matches = matches.agg(
        F.count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("overlap").alias("overlap"),
    )
    doc_keys = docs.select(document_key().alias("key"))
    return doc_keys.join(store(matches), "key", "left").selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "item_id",
        "overlap",
    )


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving all columns."""
    matched_keys = find_contamination(docs, benchmark, rules).select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    return keyed_docs.join(store(matched_keys.distinct()), "key", "left_anti").select(
        "row.*"
    )


@dataclass(frozen=True)
class _Quotes:
    """Inverted index of the benchmark items' n-grams of ``width`` terms.

    ``hashes`` holds the distinct n-gram hashes. Each has a row in ``passages`` listing the passages
    that contain it. ``places`` is aligned with ``passages.values`` and gives the n-gram's offset
    within each passage.
    """

    width: int
    hashes: np.ndarray
    passages: RaggedArray
    places: np.ndarray

    @classmethod
    def of(
        cls, texts: RaggedArray, passage_starts: RaggedArray, width: int
    ) -> "_Quotes":
        items, starts, hashes = _hash_ngrams(texts, width)
        passage_numbers = np.minimum(
            starts // _STRIDE, passage_starts.lengths()[items] - 1
        )
        passage_ids = passage_starts.offsets[items] + passage_numbers
        positions = starts - passage_starts.values[passage_ids]
        order = np.argsort(hashes, kind="stable")
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        return cls(
            width,
            unique_hashes,
            RaggedArray.of_lengths(passage_ids[order], counts),
            positions[order],
        )

    def find(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        """Yield n-gram matches as three-row arrays: text row, implied passage start, passage index."""
        rows, starts, hashes = _hash_ngrams(texts, self.width)
        ngram_ids = self._index.get_indexer(hashes)
        rows = rows[ngram_ids >= 0]
        starts = starts[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        pair_offsets = np.append(0, np.cumsum(self.passages.lengths()[ngram_ids]))
        # Many items may share an n-gram, so generate the pairs in batches to bound memory.
        for batch_start in range(0, pair_offsets[-1], _QUOTE_BATCH_SIZE):
            pair_ids = np.arange(
                batch_start, min(batch_start + _QUOTE_BATCH_SIZE, pair_offsets[-1])
            )
            hit_idx = pair_offsets.searchsorted(pair_ids, "right") - 1
            posting_idx = (
                self.passages.offsets[ngram_ids[hit_idx]]
                + pair_ids
                - pair_offsets[hit_idx]
            )
            matches = (
                rows[hit_idx],
                starts[hit_idx] - self.places[posting_idx],
                self.passages.values[posting_idx],
            )
            yield np.unique(matches, axis=1)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items. ``words`` is its vocabulary of word hashes; term ids start at 1."""

    words: np.ndarray
    ids: pa.Array
    lengths: np.ndarray
    answers: list[np.ndarray]
    passages: np.ndarray
    passage_items: np.ndarray
    quotes: list[_Quotes]

    @classmethod
    def of(cls, items: pa.Table, rules: MatchRules) -> "_Items":
        texts, answers = (
            _hash_words(items[name].combine_chunks()) for name in ("text", "answer")
        )
        vocab = np.unique(np.concatenate([texts.values, answers.values]))
        texts, answers = _to_term_ids(pd.Index(vocab), texts), _to_term_ids(
            pd.Index(vocab), answers
        )
        answers = [
            answers[i] if len(answers[i]) else texts[i][-rules.closing_words :]
            for i in range(len(items))
        ]
        last_start = np.maximum(texts.lengths() - PASSAGE_WORDS, 0)
        passage_counts = np.where(
            texts.lengths() >= rules.min_words, 1 - (-last_start // _STRIDE), 0
        )
        passage_numbers = RaggedArray.counting(passage_counts)
        passage_items = passage_numbers.owners()
        starts = np.minimum(_STRIDE * passage_numbers.values, last_start[passage_items])
        passages = _extract_windows(texts, passage_items, starts, PASSAGE_WORDS)
        widths = np.minimum(texts.lengths(), rules.quote_words) * (passage_counts > 0)
        ngram_indexes = [
            _Quotes.of(
                texts.where(widths[texts.owners()] == width),
                passage_numbers.holding(starts),
                width,
            )
            for width in np.unique(widths[widths > 0])
        ]
        ids = items["item_id"].combine_chunks()
        return cls(
            vocab, ids, texts.lengths(), answers, passages, passage_items, ngram_indexes
        )


def _find_matches(docs: DataFrame, items: _Items, rules: MatchRules) -> DataFrame:
    def encode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = pd.Index(items.words)
        for batch in slice_batches(batches):
            terms = _to_term_ids(vocab, _hash_words(batch["text"]))
            yield batch.drop_columns("text").append_column("terms", terms.to_binary())

    corpus = store(
        map_arrow_batches(
            docs, encode_terms, "doc_id long, text_hash long, terms binary"
        )
    )
    space = fit_latent_space(corpus, items.passages, len(items.words) + 1, rules.rank)
    matches = store(
        map_arrow_batches(
            corpus, partial(_match_batches, items, space, rules), _MATCH_SCHEMA
        )
    )
    release_materialized(corpus)
    return matches


def _hash_words(texts: pa.Array) -> RaggedArray:
    return hash_spans(*segment_words(texts))


def _to_term_ids(vocab: pd.Index, hashes: RaggedArray) -> RaggedArray:
    return hashes.holding((vocab.get_indexer(hashes.values) + 1).astype(TERM_TYPE))


def _extract_windows(
    texts: RaggedArray, rows: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return ``width`` terms from each row's start position, zero-padded outside the text."""
    positions = starts[:, None] + np.arange(width)
    in_bounds = (positions >= 0) & (positions < texts.lengths()[rows, None])
    windows = np.zeros(positions.shape, TERM_TYPE)
    windows[in_bounds] = texts.values[
        (texts.offsets[rows, None] + positions)[in_bounds]
    ]
    return windows


def _hash_ngrams(
    texts: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start position and 64-bit hash of each n-gram of in-vocabulary words."""
    starts, lengths, _ = find_runs(texts, texts.values != 0)
    ngram_offsets = RaggedArray.counting(np.maximum(lengths - width + 1, 0))
    starts = starts[ngram_offsets.owners()] + ngram_offsets.values
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + texts.values[starts + offset].astype(np.uint64))
    rows = texts.offsets.searchsorted(starts, "right") - 1
    return rows, starts - texts.offsets[rows], hashes


def _match_batches(
    items: _Items,
    space: LatentSpace,
    rules: MatchRules,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    queries = space.embed(items.passages)
    for batch in slice_batches(batches, "terms"):
        texts = RaggedArray.from_binary(batch["terms"], TERM_TYPE)
        latent_candidates = zip(
            _find_latent_candidates(texts, queries, space, rules.min_cosine),
            repeat(False),
        )
        ngram_candidates = zip(
            _find_ngram_candidates(texts, queries, space, items.quotes), repeat(True)
        )
        for (rows, starts, passage_ids, cosines), is_quote in chain(
            latent_candidates, ngram_candidates
        ):
            context_windows = _extract_windows(
                texts, rows, starts - _STRIDE, 2 * PASSAGE_WORDS
            )
            overlaps = weighted_lcs_overlap(
                items.passages[passage_ids], context_windows, space.idf
            )
            item_indices = items.passage_items[passage_ids]
            has_answer = np.zeros(len(rows), bool)
            for i in np.flatnonzero(overlaps >= rules.paraphrase_overlap):
                radius = 2 * (items.lengths[item_indices[i]] + PASSAGE_WORDS)
                answer = items.answers[item_indices[i]]
                has_answer[i] = _answer_occurs_near(
                    answer, texts[rows[i]], starts[i], radius
                )
            columns = batch.drop_columns("terms").take(rows).columns
            columns += [
                items.ids.take(item_indices),
                cosines.astype(float),
                overlaps,
                has_answer,
            ]
            names = ["doc_id", "text_hash", "item_id", "cosine", "overlap", "answer"]
            is_match = is_quote | has_answer | (overlaps >= rules.copy_overlap)
            yield pa.record_batch(columns, names).filter(is_match)


def _find_ngram_candidates(
    texts: RaggedArray,
    queries: np.ndarray,
    space: LatentSpace,
    ngram_indexes: list[_Quotes],
) -> Iterator[_CandidatePairs]:
    """Yield batches of pairs that share an exact n-gram, regardless of latent-space distance."""
    for rows, starts, passage_ids in chain.from_iterable(
        index.find(texts) for index in ngram_indexes
    ):
        doc_vecs = space.embed(_extract_windows(texts, rows, starts, PASSAGE_WORDS))
        query_vecs = queries[passage_ids]
        norms = np.linalg.norm(doc_vecs, axis=1) * np.linalg.norm(query_vecs, axis=1)
        yield rows, starts, passage_ids, (doc_vecs * query_vecs).sum(
            axis=1
        ) / np.maximum(norms, 1e-9)


def _find_latent_candidates(
    texts: RaggedArray, queries: np.ndarray, space: LatentSpace, min_cosine: float
) -> Iterator[_CandidatePairs]:
    """Yield batches of similar pairs: text row, passage start, query index, cosine similarity."""
    halves, half_numbers = split_into_padded_rows(texts, _STRIDE, at_least=2)
    text_rows = half_numbers.owners()
    second_halves = np.flatnonzero(half_numbers.values)
    query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1e-9)
    # A passage p that contains q verbatim has cosine |q| / |p|, so threshold on p.q / |q|^2.
    scaled_queries = (queries / query_norms[:, None] ** 2).T
    chunk_size = max(_COSINE_BATCH_SIZE // max(queries.shape), 1)
    for chunk_start in range(0, len(second_halves), chunk_size):
        chunk = second_halves[chunk_start : chunk_start + chunk_size]
        vectors = space.embed(halves[chunk[0] - 1 : chunk[-1] + 1])
        vectors = (vectors[:-1] + vectors[1:])[chunk - chunk[0]]
        scores = vectors @ scaled_queries
        candidates = np.flatnonzero(scores >= min_cosine)
        for offset in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            passage_idx, query_idx = np.divmod(
                candidates[offset : offset + _CANDIDATE_BATCH_SIZE], len(queries)
            )
            verbatim_cosines = query_norms[query_idx] / np.linalg.norm(
                vectors[passage_idx], axis=1
            )
            starts = _STRIDE * (half_numbers.values[chunk[passage_idx]] - 1)
            yield text_rows[chunk[passage_idx]], starts, query_idx, scores[
                passage_idx, query_idx
            ] * verbatim_cosines


def weighted_lcs_overlap(
    passages: np.ndarray, windows: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the IDF-weighted LCS of each row pair as a fraction of the passage's total weight."""
    windows = np.ascontiguousarray(windows.T)
    lcs = np.zeros((len(windows) + 1, len(passages)), np.float32)
    for terms in passages.T:
        np.maximum(lcs[1:], lcs[:-1] + (windows == terms) * idf[terms], out=lcs[1:])
        for step in range(len(windows).bit_length()):
            lcs[1 << step :] = np.maximum(lcs[1 << step :], lcs[: -(1 << step)])
    return np.round(lcs[-1] / idf[passages].sum(axis=1, dtype=float), 5)


def _answer_occurs_near(
    answer: np.ndarray, text: np.ndarray, position: int, radius: int
) -> bool:
    window = text[
        max(position - radius - len(answer), 0) : position + radius + len(answer)
    ]
    starts = np.flatnonzero(window == answer[0])
    return any(
        np.array_equal(window[start : start + len(answer)], answer) for start in starts
    )
