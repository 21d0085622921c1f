"""Tests for jobs whose results depend on file layout, verified against the written files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martkit.operators.layout import list_data_files, build_position_index
from martkit.plans import layout, layout_sql, matches, matches_sql, website, website_sql
from martkit.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql


def read_rows_by_file(folder: Path, columns) -> list[list[tuple]]:
    """Return each Parquet file's rows in filename order, wrapping values to sort nulls first like Spark."""
    paths = sorted(folder.glob("*.parquet"))
    tables = [pq.read_table(path, columns=list(columns)) for path in paths]
    return [
        [
            tuple((value is not None, value) for value in row.values())
            for row in table.to_pylist()
        ]
        for table in tables
    ]


def test_sorting_within_files_reduces_size_and_preserves_rows(spark, sample_dir):
    report_df = layout.events_sorted_layout(spark, sample_dir)
    contents_df = report_df.drop("num_files", "size_bytes")
    assert_matches_sql(contents_df, layout_sql.LAYOUT_CONTENTS, sample_dir)
    sizes = dict(report_df.select("layout", "size_bytes").collect())
    assert 0 < sizes["sorted"] < sizes["unsorted"]


def test_sorted_layout_files_are_sorted_and_listed_with_sizes(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse.at(spark, awkward_dir, str(tmp_path))
    layout.write_layout(warehouse, "sorted", layout.SORT_COLUMNS)
    table_dir = tmp_path / "events_sorted"
    assert all(
        rows == sorted(rows)
        for rows in read_rows_by_file(table_dir, layout.SORT_COLUMNS)
    )
    listed_files = list_data_files(
        layout.layout_table(warehouse, "sorted").read()
    ).collect()
    sizes_on_disk = {
        path.name: path.stat().st_size for path in table_dir.glob("*.parquet")
    }
    assert {
        Path(row.path).name: row.size_bytes for row in listed_files
    } == sizes_on_disk


def test_export_is_globally_sorted_across_files(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    warehouse = Warehouse.at(session, awkward_dir, str(tmp_path))
    layout.export_events(warehouse)

    rows_by_file = read_rows_by_file(tmp_path / "events_export", ["event_date", "host"])
    rows = [row for file_rows in rows_by_file for row in file_rows]
    assert len(rows_by_file) > 1 and rows == sorted(rows)
    index_df = build_position_index(
        layout.export_table(warehouse).read(), ["event_date", "host"]
    )
    assert_matches_sql(index_df, layout_sql.EVENTS_GLOBAL_SORT, awkward_dir)


def test_sort_order_search_extends_best_prefix_and_selects_smallest_layout(
    spark, sample_dir
):
    report = layout.sort_order_search(
        spark, sample_dir, ["host", "user_id"], depth=2
    ).collect()
    best_col, other_col = (
        row.sort_order for row in sorted(report[1:3], key=lambda row: row.size_bytes)
    )
    assert [row.sort_order for row in report] == [
        "",
        "host",
        "user_id",
        f"{best_col},{other_col}",
    ]
    (chosen,) = [row for row in report if row.chosen]
    assert (
        chosen.size_bytes == min(row.size_bytes for row in report)
        and chosen.size_ratio < 1
    )


def test_optimise_layout_writes_all_events_in_chosen_sort_order(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse.at(spark, awkward_dir, str(tmp_path))
    sizes = layout.optimise_layout(warehouse, ["event_date"])
    assert min(sizes, key=sizes.get) == ("event_date",)
    rows_by_file = read_rows_by_file(tmp_path / "events_compact", ["event_date"])
    assert all(rows == sorted(rows) for rows in rows_by_file)
    stored_df = (
        layout.layout_table(warehouse, "compact")
        .read()
        .drop("event_date", "browser_family")
    )
    assert_matches_sql(stored_df, "SELECT * FROM web_events", awkward_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_bucketed_load_reports_counts_per_partition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = matches.matches_bucketed_load(spark, data_dir)
    counts_df = report_df.drop("num_files", "size_bytes")
    assert_matches_sql(counts_df, matches_sql.BUCKETED_PARTITION_COUNTS, data_dir)
    assert all(row.num_files <= matches.BUCKET_COUNT for row in report_df.collect())


def test_reloading_matches_from_csv_preserves_values_without_duplicates(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse.at(spark, awkward_dir, str(tmp_path))
    matches.load_matches(warehouse, buckets=2)
    matches.load_matches(
        warehouse, warehouse.export_csv("arena_matches", "match_details"), 2
    )
    matches_df = matches.matches_table(warehouse, 2).read().drop("completion_day")
    assert_matches_sql(matches_df, "SELECT * FROM arena_matches", awkward_dir)
    details_df = matches.details_table(warehouse, 2).read()
    assert_matches_sql(details_df, "SELECT * FROM match_details", awkward_dir)


@pytest.mark.parametrize(
    "fixtures", [("spark", "sample_dir"), ("cramped", "awkward_dir")]
)
def test_event_fact_matches_sql_and_has_unique_id_per_visitor(request, fixtures):
    session, data_dir = map(request.getfixturevalue, fixtures)
    facts_df = website.fct_website_events_load(session, data_dir)
    sql = website_sql.WEBSITE_EVENTS_WITHOUT_VISITOR_ID
    assert_matches_sql(facts_df.drop("logged_out_user_id"), sql, data_dir)
    visitors = (
        facts_df.select("ip", "device_id", "logged_out_user_id").distinct().collect()
    )
    visitor_ids = {row.logged_out_user_id for row in visitors}
    assert None not in visitor_ids and len(visitor_ids) == len(
        {row[:2] for row in visitors}
    ) == len(visitors)
