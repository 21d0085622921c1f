"""Two class-conditional Kneser-Ney bigram models, stored as a table of log-likelihood ratios."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd

DISCOUNT = 0.75

# Bit width of a token ID. A bigram key packs the first token into the bits above the second.
TOKEN_BITS = 29
TOKEN_MASK = (1 << TOKEN_BITS) - 1

# Pseudocount added to each class's observed and expected counts to keep the ratios finite.
_PRIOR_COUNT = 0.25


@dataclass(frozen=True)
class NgramCounts:
    """Token and bigram keys with their document frequencies, one row of counts per class.

    ``continuations`` is the number of distinct tokens that precede each token. ``context_totals``
    is the total count of bigrams starting with each token, including those absent from ``pairs``.
    Both are pooled across the two classes.
    """

    tokens: np.ndarray
    token_texts: np.ndarray
    continuations: np.ndarray
    context_totals: np.ndarray
    pairs: np.ndarray
    pair_texts: np.ndarray


@dataclass(frozen=True)
class LikelihoodRatio:
    """Likelihood ratio of class 1 to class 0 for a token given the previous token.

    Both models use interpolated Kneser-Ney smoothing (Chen and Goodman, 1999): bigram counts are
    discounted, and the discounted mass backs off to the token's continuation count. Each class's
    count is interpolated with its share of the pooled count, and gets more weight the more
    significant the difference between the classes. Rare n-grams therefore have little effect on
    the ratio, while well-attested ones shift it fully towards the class they favour.

    Each ratio array ends with a zero sentinel, which is used for unknown keys.
    """

    tokens: np.ndarray
    token_ratios: np.ndarray
    backoff_ratios: np.ndarray
    pairs: np.ndarray
    pair_ratios: np.ndarray

    @classmethod
    def fit(cls, counts: NgramCounts, min_evidence: float) -> Self:
        """Fit both models. Class counts outweigh pooled ones above a G statistic of ``min_evidence``."""
        class_totals = counts.token_texts.sum(axis=1, keepdims=True) + 1
        class_shares = class_totals / class_totals.sum()
        token_lifts = _compute_smoothed_lifts(
            counts.token_texts, class_shares, min_evidence
        )
        weights = (counts.continuations - DISCOUNT) * token_lifts
        # The discounted mass goes to out-of-vocabulary tokens and is the same for both classes.
        in_vocab_mass = 1 - DISCOUNT * len(counts.tokens) / max(
            counts.continuations.sum(), 1
        )
        token_probs = in_vocab_mass * weights / weights.sum(axis=1, keepdims=True)

        token_index = pd.Index(counts.tokens)
        first_idx = token_index.get_indexer(counts.pairs >> TOKEN_BITS)
        second_idx = token_index.get_indexer(counts.pairs & TOKEN_MASK)
        is_valid = (first_idx >= 0) & (second_idx >= 0) & counts.pair_texts.any(axis=0)
        first_idx, second_idx, doc_counts = (
            first_idx[is_valid],
            second_idx[is_valid],
            counts.pair_texts[:, is_valid],
        )
        discounted = doc_counts.sum(axis=0) - DISCOUNT
        # A bigram inherits its second token's lift, unless that token occurs only in this context.
        has_single_context = counts.continuations[second_idx] == 1
        inherited_lifts = np.where(has_single_context, 1, token_lifts[:, second_idx])
        expected = class_shares * token_lifts[:, first_idx] * inherited_lifts
        lifts = inherited_lifts * _compute_smoothed_lifts(
            doc_counts, expected / expected.sum(axis=0), min_evidence
        )
        backoff_mass = counts.context_totals - np.bincount(
            first_idx, discounted, len(token_index)
        )
        backoff_mass = np.maximum(backoff_mass, DISCOUNT)
        totals = backoff_mass + [
            np.bincount(first_idx, discounted * row, len(token_index)) for row in lifts
        ]
        backoff_weights = backoff_mass / totals
        pair_probs = discounted * lifts / totals[:, first_idx]
        pair_probs += backoff_weights[:, first_idx] * token_probs[:, second_idx]
        return cls(
            counts.tokens,
            _compute_log_ratios(token_probs),
            _compute_log_ratios(backoff_weights),
            counts.pairs[is_valid],
            _compute_log_ratios(pair_probs),
        )

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """Return the natural log of the likelihood ratio for the second token of each bigram."""
        token_index, pair_index = self._indexes
        fallback_ratios = self.backoff_ratios[
            token_index.get_indexer(pairs >> TOKEN_BITS)
        ]
        fallback_ratios += self.token_ratios[
            token_index.get_indexer(pairs & TOKEN_MASK)
        ]
        pair_idx = pair_index.get_indexer(pairs)
        return np.where(pair_idx >= 0, self.pair_ratios[pair_idx], fallback_ratios)

    @cached_property
    def _indexes(self) -> tuple[pd.Index, pd.Index]:
        return pd.Index(self.tokens), pd.Index(self.pairs)


def _compute_smoothed_lifts(
    observed: np.ndarray, class_shares: np.ndarray, min_evidence: float
) -> np.ndarray:
    """Return observed/expected ratios, shrunk towards 1 by the probability of no class difference.

    Half the G statistic is the log-likelihood ratio in favour of a difference, and half of
    ``min_evidence`` is the prior log odds against one.
    """
    expected = class_shares * observed.sum(axis=0)
    log_lifts = np.log(
        np.divide(observed, expected, out=np.ones(observed.shape), where=observed > 0)
    )
    log_odds = (observed * log_lifts).sum(axis=0) - min_evidence / 2
    posterior = (1 + np.tanh(log_odds / 2)) / 2
    return (
        1
        - posterior
        + posterior * (observed + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)
    )


def _compute_log_ratios(class_probs: np.ndarray) -> np.ndarray:
    return np.append(np.log(class_probs[1] / class_probs[0]), 0).astype(np.float32)
