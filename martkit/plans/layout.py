"""Measure how the sort order within files affects the storage size of the web events.

Parquet's run-length encoding compresses consecutive equal values, so sorted rows take less space.
Every table here contains all hits, including duplicates and those with unparseable timestamps.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.parsing import parse_day
from martkit.operators.layout import (
    estimate_column_cardinalities,
    repartition_and_sort,
    build_position_index,
    search_sort_order,
    storage_profile,
)
from martkit.plans.weblog import join_device_attributes
from martkit.session import run_concurrently
from martkit.sources.raw import RAW_COLUMNS, RawTables
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

SORT_COLUMNS = ("event_date", "browser_family", "host")
LAYOUTS = {"unsorted": (), "sorted": SORT_COLUMNS}
SEARCH_COLUMNS = ("event_date", "browser_family", "host", "user_id")

_DATED_HIT_SCHEMA = f"{RAW_COLUMNS['web_events']}, event_date date"


def layout_table(warehouse: Warehouse, layout: str) -> Table:
    return warehouse.table(
        f"events_{layout}", f"{_DATED_HIT_SCHEMA}, browser_family string"
    )


def export_table(warehouse: Warehouse) -> Table:
    return warehouse.table("events_export", _DATED_HIT_SCHEMA)


def write_layout(warehouse: Warehouse, layout: str, order: Sequence[str] = ()) -> None:
    """Overwrite ``events_<layout>`` with all hits, repartitioned by date and sorted per file."""
    events = repartition_and_sort(
        _read_enriched_events(warehouse.raw), "event_date", order
    )
    layout_table(warehouse, layout).replace(events)


def export_events(warehouse: Warehouse) -> None:
    """Export all hits, globally sorted by date and host when files are read in name order."""
    # The last sort key lets the range partitioner split a skewed host within a day.
    events = _with_event_date(warehouse.raw.read("web_events"))
    export_table(warehouse).replace(
        events.orderBy("event_date", "host", "_metadata.row_index")
    )


def events_sorted_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage size of the events with and without sorting within each file."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_concurrently(
        spark,
        *(partial(write_layout, warehouse, *layout) for layout in LAYOUTS.items()),
    )
    profiles = [
        storage_profile(
            layout_table(warehouse, layout).read(), SORT_COLUMNS, "combinations"
        )
        for layout in LAYOUTS
    ]
    labelled = [
        df.selectExpr(f"'{name}' AS layout", "*") for name, df in zip(LAYOUTS, profiles)
    ]
    return reduce(DataFrame.union, labelled)


def events_global_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row range of each date and host in the globally sorted export."""
    warehouse = Warehouse.scratch(spark, data_dir)
    export_events(warehouse)
    return build_position_index(export_table(warehouse).read(), ["event_date", "host"])


def sort_order_advice(
    spark: SparkSession, data_dir: str, table: str = "web_events"
) -> DataFrame:
    """Rank a table's columns by ascending cardinality, a cheap heuristic for a good sort order."""
    return estimate_column_cardinalities(RawTables(spark, data_dir).read(table))


def sort_order_search(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SEARCH_COLUMNS,
    depth: int = 3,
) -> DataFrame:
    """Return the storage size for each sort order tried, flagging the smallest as ``chosen``.

    The events remain stored in the chosen order. Every trial writes the whole table once.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    sizes = optimise_layout(warehouse, columns, depth)
    best_order = min(sizes, key=sizes.get)
    trials = [
        (len(order), ",".join(order), size, size / sizes[()], order == best_order)
        for order, size in sizes.items()
    ]
    schema = "step int, sort_order string, size_bytes bigint, size_ratio double, chosen boolean"
    return spark.createDataFrame(trials, schema)


def optimise_layout(
    warehouse: Warehouse, columns: Sequence[str] = SEARCH_COLUMNS, depth: int = 3
) -> dict[tuple[str, ...], int]:
    """Write ``events_compact`` in the best sort order found and return each trial's byte size."""
    events = repartition_and_sort(
        _read_enriched_events(warehouse.raw), "event_date", ()
    )
    return search_sort_order(events, columns, depth, layout_table(warehouse, "compact"))


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", parse_day(F.col("event_time")))


def _read_enriched_events(raw: RawTables) -> DataFrame:
    events = join_device_attributes(
        _with_event_date(raw.read("web_events")), raw, ["browser_type"]
    )
    return events.withColumnRenamed("browser_type", "browser_family")
