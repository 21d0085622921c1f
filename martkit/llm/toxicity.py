"""Toxicity scoring with two Kneser-Ney language models, one toxic and one non-toxic.

The models operate on lowercased words with punctuation removed, and need no word list. A long word
is tokenized as its stem followed by the full word, so insults with unseen suffixes still match.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import (
    select_id_and_text,
    release_memory,
    sliced_udf,
    sanitize_text,
)
from martkit.llm.counting import count_keys, get_most_frequent
from martkit.llm.kneser_ney import TOKEN_BITS, TOKEN_MASK, NgramCounts, LikelihoodRatio
from martkit.llm.ragged import RaggedArray
from martkit.llm.staging import store
from martkit.llm.texts import (
    Spans,
    normalize_text,
    hash_spans,
    mix64,
    find_runs,
    hash_word_shingles,
)
from martkit.sources.scratch import release_materialized

STEM_BYTES = 6

# Added to a text's token count when normalizing its log ratio, so one outlier word cannot dominate.
_PRIOR_TOKENS = 50

_FOLDS = 4
_CELLS = [f"fold_{fold}_class_{label}" for fold in range(_FOLDS) for label in (0, 1)]

ColumnArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that scores a text as a logistic function of its per-token log-likelihood ratio."""

    ratio: LikelihoodRatio
    threshold: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        documents_per_class: int = 6_000,
        max_grams: int = 500_000,
        min_evidence: float = 14.0,
    ) -> Self:
        """Train on the documents that ``labels`` marks as ``toxic`` (1) or non-toxic (0).

        Training samples at most ``documents_per_class`` documents per class by hash, and keeps at
        most ``max_grams`` each of the most frequent unigrams and bigrams. These two limits bound
        the data that is collected and broadcast. Exact and near duplicates within a class are
        reduced to roughly one copy, since all their words would otherwise look predictive of that
        class, and each n-gram is counted once per text. The threshold is calibrated on out-of-fold
        scores, with only one fold's model in memory at a time.

        Null labels are ignored, and an id with conflicting labels is treated as toxic. With no
        toxic examples every score is below 0.5; with only toxic examples all are at least 0.5.
        """
        sample = store(_sample_training_texts(docs, labels, documents_per_class))
        unigrams, bigrams = _count_ngrams(sample, max_grams)

        def fit_ratio(held_out_fold: int | None) -> LikelihoodRatio:
            release_memory()
            ratio = LikelihoodRatio.fit(
                _counts_excluding_fold(held_out_fold, unigrams, bigrams), min_evidence
            )
            release_memory()
            return ratio

        cv_scores = pa.concat_tables(
            _score_held_out_fold(sample, fold, fit_ratio(fold))
            for fold in range(_FOLDS)
        )
        release_materialized(sample)
        calibration = _fit_calibration(
            cv_scores["ratio"].to_numpy(), cv_scores["toxic"].to_numpy() == 1
        )
        return cls(fit_ratio(None), *calibration)

    def log_ratio(self, text: Column | str = "text") -> Column:
        """Return the toxic minus non-toxic log-likelihood per token, or 0 if there are no words."""
        return sliced_udf(partial(_compute_mean_log_ratios, self.ratio), "double")(
            sanitize_text(text)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return a score in [0, 1] that depends only on the text. Scores >= 0.5 mean toxic."""
        return (
            1 + F.tanh(self.slope * (self.log_ratio(text) - self.threshold) / 2)
        ) / 2


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, docs_per_class: int
) -> DataFrame:
    """Sample texts per class, deduplicate by max and min shingle hash, and assign a ``fold``.

    A near duplicate whose edit changed its minimum hash is still caught by its maximum. If kept,
    it would double-count every rare word in the text.
    """
    docs = select_id_and_text(docs)
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    non_toxic_labels, toxic_labels = (
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(docs_per_class)
        for label in (0, 1)
    )
    texts = docs.join(F.broadcast(non_toxic_labels.union(toxic_labels)), "doc_id")
    for greatest in (True, False):
        dedup_key = sliced_udf(partial(_min_or_max_shingles, greatest), "long")("text")
        texts = texts.withColumn("family", dedup_key)
        texts = texts.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    return texts.select("text", "toxic", F.pmod("family", _FOLDS).alias("fold"))


def _min_or_max_shingles(greatest: bool, texts: pa.Array) -> pa.Array:
    shingles = hash_word_shingles(texts, 5)
    indices = shingles.offsets[1:] - 1 if greatest else shingles.offsets[:-1]
    return pa.array(
        np.where(shingles.lengths() > 0, np.append(shingles.values, 0)[indices], 0)
    )


def _pairs(texts: pa.Array) -> RaggedArray:
    """Return each text's packed bigrams, with the previous token (initially 0) in the high bits."""
    normalized = normalize_text(texts)
    starts, lengths, _ = find_runs(normalized, normalized.values != 0x20)
    long_words = np.flatnonzero(lengths > STEM_BYTES)
    starts = np.insert(starts, long_words, starts[long_words])
    lengths = np.insert(lengths, long_words, STEM_BYTES)
    spans = Spans(starts, lengths, starts.searchsorted(normalized.offsets))
    hashes = hash_spans(normalized.values, spans)
    tokens = (mix64(hashes.values) >> 64 - TOKEN_BITS).view(np.int64)
    prev_tokens = np.append(0, tokens)
    prev_tokens[hashes.offsets] = 0
    return hashes.holding(prev_tokens[:-1] << TOKEN_BITS | tokens)


def _encode_ngram_keys(part: pa.RecordBatch) -> pa.Array:
    """Encode each text's distinct bigrams and unigrams as keys for counting.

    Unigrams are bitwise inverted. The low three bits of a key hold the (fold, class) cell index.
    """
    bigrams = _pairs(part["text"])
    cells = 2 * part["fold"].to_numpy() + part["toxic"].to_numpy()
    distinct_ngrams = (
        bigrams.tally()[0],
        bigrams.holding(~(bigrams.values & TOKEN_MASK)).tally()[0],
    )
    return pa.array(
        np.concatenate(
            [ngrams.values << 3 | cells[ngrams.owners()] for ngrams in distinct_ngrams]
        )
    )


def _count_ngrams(sample: DataFrame, limit: int) -> tuple[ColumnArrays, ColumnArrays]:
    """Return the top unigrams and bigrams, with their document frequencies by fold and class."""
    cell_counts = [
        F.expr(f"int(sum(if(key & 7 = {cell}, count, 0))) AS {name}")
        for cell, name in enumerate(_CELLS)
    ]
    ngrams = count_keys(sample, _encode_ngram_keys, "long").groupBy(
        F.expr("shiftright(key, 3) AS gram")
    )
    ngrams = store(ngrams.agg(F.sum("count").alias("count"), *cell_counts))
    bigrams = ngrams.where("gram >= 0")
    stack_args = (
        f"gram & {TOKEN_MASK}, 1L, 0L, shiftright(gram, {TOKEN_BITS}), 0L, count"
    )
    token_stats = bigrams.selectExpr(
        f"stack(2, {stack_args}) AS (gram, follows, starts)"
    ).groupBy("gram")
    token_stats = token_stats.agg(
        F.sum("follows").alias("continuations"), F.sum("starts").alias("context_totals")
    )
    unigrams = ngrams.where("gram < 0 AND count > 1").withColumn(
        "gram", F.expr("~gram")
    )
    unigrams = _collect_as_arrays(
        get_most_frequent(unigrams, limit).join(token_stats, "gram")
    )
    bigrams = _collect_as_arrays(get_most_frequent(bigrams.where("count > 1"), limit))
    release_materialized(ngrams)
    return unigrams, bigrams


def _collect_as_arrays(ngrams: DataFrame) -> ColumnArrays:
    """Collect the columns as NumPy arrays sorted by ``gram``, then free the Arrow batches."""
    table = ngrams.drop("count").toArrow()
    order = np.argsort(table["gram"].to_numpy())
    arrays = {name: table[name].to_numpy()[order] for name in table.column_names}
    del table
    release_memory()
    return arrays


def _counts_excluding_fold(
    fold: int | None, unigrams: ColumnArrays, bigrams: ColumnArrays
) -> NgramCounts:
    def sum_by_class(ngrams: ColumnArrays) -> np.ndarray:
        train_folds = [n for n in range(_FOLDS) if n != fold]
        return np.array(
            [
                sum(ngrams[_CELLS[2 * n + label]] for n in train_folds)
                for label in (0, 1)
            ]
        )

    return NgramCounts(
        unigrams["gram"],
        sum_by_class(unigrams),
        unigrams["continuations"],
        unigrams["context_totals"],
        bigrams["gram"],
        sum_by_class(bigrams),
    )


def _compute_mean_log_ratios(ratio: LikelihoodRatio, texts: pa.Array) -> pa.Array:
    bigrams = _pairs(texts)
    totals = bigrams.holding(ratio.of(bigrams.values)).sums(float)
    return pa.array(totals / (bigrams.lengths() + _PRIOR_TOKENS))


def _score_held_out_fold(
    sample: DataFrame, fold: int, ratio: LikelihoodRatio
) -> pa.Table:
    """Return ``ratio`` and ``toxic`` for each text in a fold, using a model trained without it."""
    log_ratios = sliced_udf(partial(_compute_mean_log_ratios, ratio), "double")(
        "text"
    ).alias("ratio")
    return sample.where(F.col("fold") == fold).select(log_ratios, "toxic").toArrow()


def _fit_calibration(
    log_ratios: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Return the threshold between the class medians that minimizes errors, and a matching slope.

    Uses the median of the candidates whose error counts are within sampling noise of the best.
    """
    if not is_toxic.any():
        return 1.0, 10.0
    if is_toxic.all():
        return -1.0, 10.0
    toxic = np.sort(log_ratios[is_toxic])
    non_toxic = np.sort(log_ratios[~is_toxic])
    lower_bound = max(np.median(non_toxic), 0)
    median_gap = max(np.median(toxic) - lower_bound, 0.01)
    candidates = lower_bound + median_gap * np.linspace(0.05, 1, 96)
    errors = (
        toxic.searchsorted(candidates)
        + len(non_toxic)
        - non_toxic.searchsorted(candidates)
    )
    threshold = np.median(
        candidates[errors <= errors.min() + np.sqrt(errors.min()) / 2]
    )
    return float(threshold), float(5 / (threshold - lower_bound))
