"""A word unigram model with add-one smoothing, used as a baseline for language models."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import sanitize_text
from martkit.llm.counting import (
    BROADCAST_KEY_BYTES,
    MAX_BROADCAST_KEYS,
    KeyLookupTable,
    count_keys,
    get_most_frequent,
)
from martkit.llm.ragged import RaggedArray
from martkit.llm.staging import store
from martkit.llm.texts import is_ascii_whitespace, words


@dataclass(frozen=True)
class UnigramModel:
    """Exact counts of the training tokens: ASCII-lowercased words plus an end-of-text token.

    An empty or null text yields only the end-of-text token. With no training texts, every token is
    out of vocabulary.
    """

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        texts = docs.select(sanitize_text().alias("text"))
        counts = store(
            count_keys(texts, lambda batch: _tokens(batch["text"])[0], "binary")
        )
        return cls(
            counts, *counts.selectExpr("zeroifnull(sum(count))", "count(*)").first()
        )

    def token_values(self, broadcast_keys: int = MAX_BROADCAST_KEYS) -> KeyLookupTable:
        """Build the lookup table for ``compute_document_totals``.

        The resulting totals are ``n_tokens``, ``n_known`` and ``log_counts``.
        """
        select_exprs = "key", "1d AS n_known", "log10(count + 1) AS log_counts"
        short_keys = self.counts.where(F.length("key") <= BROADCAST_KEY_BYTES)
        frequent_keys = get_most_frequent(short_keys, broadcast_keys).selectExpr(
            *select_exprs
        )
        return KeyLookupTable(
            _tokens,
            frequent_keys,
            lambda _: self.counts.selectExpr(*select_exprs),
            "n_tokens",
        )

    def log_probability(self) -> Column:
        """Compute a text's log10 probability from the per-document totals of ``token_values``."""
        log_denominator = math.log10(self.tokens + self.distinct_tokens + 1)
        return F.col("log_counts") - F.col("n_tokens") * log_denominator


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, ending each with an empty token, which cannot collide with any word."""
    data, spans = words(texts)
    lengths = np.insert(spans.lengths, spans.offsets[1:], 0)
    tokens = RaggedArray.of_lengths(data[~is_ascii_whitespace(data)], lengths)
    return tokens.to_binary(), spans.offsets + np.arange(len(spans.offsets))
