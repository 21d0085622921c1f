"""Helpers for running vectorized code on Spark's Arrow batches in size-bounded slices."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed overhead added to each row's size, so that slices of empty rows are also bounded.
_ROW_OVERHEAD_BYTES = 64

_SUMS_PER_ROW = 32


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, which makes Spark's default size expensive.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS, as their allocators would retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_arrow_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on small batches, releasing unused worker memory after each partition."""

    def transform_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform_and_release, schema)


def sanitize_text(column: Column | str = "text") -> Column:
    """Coerce the column to valid UTF-8, replacing null with an empty string."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and ``text_hash``, shared only by duplicate rows."""
    return F.expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the ``document_key`` fields and ``text``."""
    return docs.select(
        document_key().alias("key"), sanitize_text().alias("text")
    ).select("key.*", "text")


def iter_slice_bounds(
    values: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive row ranges of about ``limit`` bytes each. Rows are never split."""
    row_sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    total_bytes = max(row_sizes.sum(), 1)
    slice_ids = (
        (np.cumsum(row_sizes) - row_sizes) * round(total_bytes / limit) // total_bytes
    )
    return pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, based on the byte size of a string or binary column."""
    for batch in batches:
        for start, stop in iter_slice_bounds(batch[column], limit):
            yield batch[start:stop]


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a string or binary column."""

    def apply(values: pa.Array) -> pa.Array:
        bounds = iter_slice_bounds(values, limit)
        return pa.concat_arrays([func(values[start:stop]) for start, stop in bounds])

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def sum_over_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``func`` to every slice of a column and sum the resulting fixed-shape arrays.

    Each task computes a partial sum and a shuffle combines them, so the driver collects only one
    array.
    """
    size = int(np.prod(shape))
    num_rows = -(-size // _SUMS_PER_ROW)
    sum_cols = [f"sum_{i}" for i in range(_SUMS_PER_ROW)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_SUMS_PER_ROW, num_rows))
        for batch in slice_batches(batches, column):
            total.ravel()[:size] += func(batch[column]).ravel()
        nonzero_rows = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch(
            [nonzero_rows, *total[:, nonzero_rows]], ["row", *sum_cols]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in sum_cols)])
    sums = (
        map_arrow_batches(df.select(column), sum_partition, schema)
        .groupBy("row")
        .sum(*sum_cols)
        .toArrow()
    )
    total = np.zeros((_SUMS_PER_ROW, num_rows))
    total[:, sums["row"].to_numpy()] = [
        values.to_numpy() for values in sums.columns[1:]
    ]
    return total.ravel()[:size].reshape(shape)
