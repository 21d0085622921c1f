"""Count keys, such as words or n-grams, across a corpus and sum their values per document.

The full key table grows with the corpus and cannot be broadcast. Instead, a bounded number of the
most frequent keys are broadcast, covering most occurrences. Only the remaining keys go through a
join, which keeps both the bulk of the rows and the hot keys out of it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import select_id_and_text, map_arrow_batches, slice_batches
from martkit.llm.ragged import RaggedArray
from martkit.llm.staging import store

MAX_BROADCAST_KEYS = 500_000

# Longer keys are never broadcast, so limiting the key count also bounds the broadcast size.
BROADCAST_KEY_BYTES = 48

_MAX_BUFFERED_COUNTS = 600_000

# Maps an array of texts to a flat, ordered array of their keys and each text's start offset in it.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], pa.Array], key_type: str
) -> DataFrame:
    """Return the exact ``count`` per ``key``, using bounded-memory map-side aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            buffer.append(
                pa.table(extract_keys(batch).value_counts().flatten(), ["key", "count"])
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [_merged(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merged(buffer).to_batches()

    partial_counts_df = map_arrow_batches(
        df, count_partition, f"key {key_type}, count long"
    )
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def _merged(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("key", use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def get_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram, not a sort."""
    log_bucket = F.floor(8 * F.log2("count"))
    min_bucket, cumulative_rows = None, 0
    for bucket, row_count in sorted(
        counts_df.groupBy(log_bucket).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > limit:
            break
        min_bucket = bucket
    return counts_df.where(log_bucket >= F.lit(min_bucket))


@dataclass(frozen=True)
class KeyLookupTable:
    """Lookup table of numeric values for keys extracted from text. Missing keys default to zero.

    ``frequent`` is a size-bounded DataFrame with ``key`` and double columns. ``covering`` takes the
    remaining observed keys and returns their values with the same schema. ``counted_as`` is the
    name of the output column for the key count.
    """

    keys_of: KeyExtractor
    frequent: DataFrame
    covering: Callable[[DataFrame], DataFrame]
    counted_as: str

    @property
    def names(self) -> list[str]:
        return self.frequent.columns[1:]


def compute_document_totals(docs: DataFrame, *tables: KeyLookupTable) -> DataFrame:
    """Return each row's ``doc_id`` with its key count and value sums for each lookup table."""
    collected_lookups = [(table.keys_of, table.frequent.toArrow()) for table in tables]
    fields = {"doc_id": "long"}
    for i, table in enumerate(tables):
        fields[table.counted_as] = "long"
        fields[f"_rest_{i}"] = f"array<{table.frequent.dtypes[0][1]}>"
        fields |= dict.fromkeys(table.names, "double")

    def sum_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_indexes = [
            pd.Index(frequent["key"].to_numpy()) for _, frequent in collected_lookups
        ]
        for batch in slice_batches(batches):
            columns = [batch["doc_id"]]
            for (extract_keys, frequent), key_index in zip(
                collected_lookups, key_indexes
            ):
                columns += _compute_partial_totals(
                    *extract_keys(batch["text"]), frequent, key_index
                )
            yield pa.record_batch(columns, list(fields))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    partial_df = map_arrow_batches(select_id_and_text(docs), sum_frequent_keys, schema)
    partial_df = store(partial_df.withColumn("_row", F.monotonically_increasing_id()))

    values_df = partial_df.select(
        "_row", *(name for name in fields if not name.startswith("_"))
    )
    for i, table in enumerate(tables):
        rare_keys_df = partial_df.select("_row", F.explode(f"_rest_{i}").alias("key"))
        matched_df = rare_keys_df.join(
            table.covering(rare_keys_df.select("key")), "key"
        ).drop("key")
        values_df = values_df.unionByName(matched_df, allowMissingColumns=True)
    sum_exprs = [F.sum(name).alias(name) for name in values_df.columns[2:]]
    return (
        values_df.groupBy("_row")
        .agg(F.max("doc_id").alias("doc_id"), *sum_exprs)
        .drop("_row")
    )


def _compute_partial_totals(
    keys: pa.Array, offsets: np.ndarray, frequent: pa.Table, key_index: pd.Index
) -> list[pa.Array | np.ndarray]:
    """Return each text's key count, its rare keys, and the value sums of its frequent keys."""
    encoded = keys.dictionary_encode()
    positions = key_index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))
    codes = RaggedArray(encoded.indices.to_numpy().astype(np.intp), offsets)
    rare_keys = codes.where((positions < 0)[codes.values])
    rare_keys = pa.ListArray.from_arrays(
        rare_keys.offsets, encoded.dictionary.take(rare_keys.values)
    )
    value_arrays = (
        np.append(column.to_numpy(), 0)[positions] for column in frequent.columns[1:]
    )
    return [
        codes.lengths(),
        rare_keys,
        *(codes.holding(values[codes.values]).sums() for values in value_arrays),
    ]
