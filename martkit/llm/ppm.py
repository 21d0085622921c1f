"""Language-model scoring with prediction by partial matching (PPM; Cleary and Witten, 1984).

The byte-context trie is stored as two DataFrames, so it scales with the corpus. A byte string's
key is its big-endian value prefixed with a 1 bit, which prevents collisions between strings of
different lengths. An edge is a context followed by a symbol, and ``edge >> 8`` gives the context.
Symbols are bytes, with one value reserved as the end-of-text marker.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import sanitize_text
from martkit.llm.counting import (
    MAX_BROADCAST_KEYS,
    KeyLookupTable,
    count_keys,
    get_most_frequent,
    compute_document_totals,
)
from martkit.llm.staging import store
from martkit.llm.texts import extract_byte_ngrams, lower_ascii, collapse_whitespace

ALPHABET_SIZE = 256


@dataclass(frozen=True)
class PpmModel:
    """A pretrained PPM model with escape method C (Moffat, 1990) and symbol exclusion.

    Text is normalised by lowercasing ASCII letters, collapsing whitespace and appending an
    end-of-text marker. ``edges`` holds each edge's ``count``. ``contexts`` holds each context's
    ``total`` count, its number of distinct ``symbols``, and ``excluded``: the total count of those
    symbols in the next shorter context, where they are excluded after an escape.
    """

    order: int
    edges: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 4) -> Self:
        """Count contexts of up to ``order`` bytes across all rows, including duplicates.

        Empty input produces a uniform distribution over symbols.
        """
        if not 0 <= order <= 6:
            raise ValueError("order must be between 0 and 6")
        texts = docs.select(sanitize_text().alias("text"))
        ngrams = count_keys(
            texts, lambda batch: _extract_ngrams(order, batch["text"])[0], "long"
        )
        edges = _explode_context_depths(ngrams, order).groupBy("depth", "edge")
        edges = store(edges.agg(F.sum("count").alias("count")))
        suffix_counts = edges.selectExpr("edge AS suffix", "count AS suffix_count")
        with_suffix = edges.withColumn("suffix", _last_bytes("edge", "depth"))
        with_suffix = with_suffix.join(
            suffix_counts.where(f"suffix < {_length_tag(order + 1)}"), "suffix", "left"
        )
        contexts = with_suffix.groupBy(F.expr("shiftright(edge, 8) AS context")).agg(
            F.sum("count").alias("total"),
            F.count("*").alias("symbols"),
            F.sum("suffix_count").alias("excluded"),
        )
        return cls(order, edges, store(contexts))

    def score(
        self, docs: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> DataFrame:
        """Return ``doc_id``, ``n_symbols``, ``log_probability`` (base 10) and ``bits`` for each row.

        ``bits`` is the text's ideal code length. Empty or null text is scored on the end-of-text
        marker alone.
        """
        totals = compute_document_totals(docs, self.symbol_values(broadcast_keys))
        return totals.withColumn("bits", -F.col("log_probability") * math.log2(10))

    def symbol_values(self, broadcast_keys: int = MAX_BROADCAST_KEYS) -> KeyLookupTable:
        """Build the ``compute_document_totals`` lookup for ``n_symbols`` and ``log_probability``."""
        max_order_edges = self._with_contexts(
            self.edges.where(F.col("depth") == self.order)
        )
        seen_ngrams = store(
            max_order_edges.selectExpr(
                f"edge - {_length_tag(self.order + 1)} AS key",
                "log10(count / (total + symbols)) AS log_probability",
                "count",
            )
        )

        def build_full_lookup(ngrams: DataFrame) -> DataFrame:
            unseen_ngrams = ngrams.distinct().join(seen_ngrams, "key", "left_anti")
            return seen_ngrams.drop("count").unionByName(
                store(self._after_escapes(unseen_ngrams))
            )

        frequent_ngrams = get_most_frequent(seen_ngrams, broadcast_keys).drop("count")
        return KeyLookupTable(
            partial(_extract_ngrams, self.order),
            frequent_ngrams,
            build_full_lookup,
            "n_symbols",
        )

    def _with_contexts(self, edges: DataFrame) -> DataFrame:
        return edges.join(self.contexts, F.expr("shiftright(edge, 8) = context"))

    def _after_escapes(self, ngrams: DataFrame) -> DataFrame:
        """Compute the log probability of each n-gram's last byte by escaping to shorter contexts.

        A context is used only if the symbol was not seen in any longer one. Symbols seen in the
        longer context are excluded, and the escape has no cost if no symbols remain.
        """
        backoff_path = _explode_context_depths(ngrams, self.order).join(
            self.edges, ["depth", "edge"], "left"
        )
        backoff_path = backoff_path.join(
            self.contexts, F.expr("shiftright(edge, 8) = context"), "left"
        )
        depth_aggs = [
            F.expr(
                f"zeroifnull(max({name}) FILTER (WHERE depth = {depth})) AS {name}{depth}"
            )
            for name in ("count", "total", "symbols", "excluded")
            for depth in range(self.order + 2)
        ]
        log_terms = [f"if(count0 = 0, -log10({ALPHABET_SIZE} - symbols0), 0)"]
        for depth in range(self.order + 1):
            remaining_symbols = f"(symbols{depth} - symbols{depth + 1})"
            numerator = f"if(count{depth} > 0, count{depth}, {remaining_symbols})"
            probability = f"{numerator} / (total{depth} - excluded{depth + 1} + {remaining_symbols})"
            log_terms.append(
                f"if(count{depth + 1} = 0 AND {remaining_symbols} > 0, log10({probability}), 0)"
            )
        ngram_stats = backoff_path.groupBy("key").agg(*depth_aggs)
        return ngram_stats.selectExpr(
            "key", f"{' + '.join(log_terms)} AS log_probability"
        )


def _extract_ngrams(order: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    ngrams = extract_byte_ngrams(collapse_whitespace(lower_ascii(texts)), order + 1)
    return pa.array(ngrams.values), ngrams.offsets


def _length_tag(num_bytes: int) -> int:
    return 1 << 8 * num_bytes


def _last_bytes(column: str, num_bytes_expr: str) -> Column:
    tag = f"shiftleft(1L, 8 * ({num_bytes_expr}))"
    return F.expr(f"{tag} + ({column} & ({tag} - 1))")


def _explode_context_depths(ngrams: DataFrame, order: int) -> DataFrame:
    """Return one row per n-gram and context length (``depth``), with the ``edge`` to its last byte."""
    exploded = ngrams.withColumn("depth", F.expr(f"explode(sequence(0, {order}))"))
    return exploded.withColumn("edge", _last_bytes("key", "depth + 1"))
