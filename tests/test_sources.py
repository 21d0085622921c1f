"""Test table storage: overwrite semantics and the state after rejected or interrupted writes."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from martkit.operators.joins import upsert
from martkit.sources.constraints import Constraints
from martkit.sources.csv import read_csv_text, read_csv_typed, write_csv
from martkit.sources.folders import HadoopPath
from martkit.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    release_materialized,
    create_scratch_folder,
)
from martkit.sources.tables import Table, UnfinishedMergeError
from martkit.sources.warehouse import Warehouse
from tests.awkward import EDGE_CASE_STRINGS
from tests.compare import collect_sorted
from tests.tables import create_df

TABLE_SCHEMA = "id int, label string, part int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, list(values), TABLE_SCHEMA)


@pytest.fixture
def table(warehouse_of, rows) -> Table:
    constraints = Constraints(
        {"label": "a"}, required=["id"], allowed={"label": ["a", "b"]}
    )
    table = warehouse_of().table("things", TABLE_SCHEMA, "part", constraints)
    table.replace(rows((1, "a", 1), (2, "a", 2)))
    return table


def test_unwritten_table_reads_as_empty(warehouse_of):
    assert warehouse_of().table("things", TABLE_SCHEMA, "part").read().isEmpty()


def test_replace_partition_preserves_other_partitions_and_applies_defaults(table, rows):
    table.replace_partition(rows((3, None, None)), 1)
    assert collect_sorted(table.read()) == [(2, "a", 2), (3, "a", 1)]
    table.replace_partition(rows(), 2)
    assert collect_sorted(table.read()) == [(3, "a", 1)]


@pytest.mark.parametrize(
    ("row", "message"),
    [((None, "a", 1), "id must not be null"), ((1, "c", 1), "the value c")],
)
def test_constraint_violation_leaves_partition_unchanged(table, rows, row, message):
    with pytest.raises(PySparkException, match=message):
        table.replace_partition(rows(row).repartition(2), 1)
    assert collect_sorted(table.read()) == [(1, "a", 1), (2, "a", 2)]


def test_write_with_missing_column_is_rejected(warehouse_of, rows):
    with pytest.raises(ValueError, match="label"):
        warehouse_of().table("things", TABLE_SCHEMA).replace(rows().drop("label"))


def test_merge_interrupted_during_partition_swap_loses_no_data(
    table, rows, tmp_path, monkeypatch
):
    def delete_partition_and_fail(self, stage, marker):
        shutil.rmtree(tmp_path / "warehouse" / "things" / "part=1")
        raise ConnectionError

    def merge_row(row):
        table.merge([1], lambda stored_df: upsert(stored_df, rows(row), ["id"]))

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_publish", delete_partition_and_fail)
        merge_row((5, "a", 1))
    with pytest.raises(UnfinishedMergeError):
        table.replace_partition(rows((6, "a", 1)), 1)
    with pytest.raises(UnfinishedMergeError):
        table.read()
    merge_row((5, "b", 1))
    table.recover()

    assert collect_sorted(table.read()) == [(1, "a", 1), (2, "a", 2), (5, "b", 1)]


def test_upsert_updates_only_specified_columns_even_to_null(rows):
    stored_df = rows((1, "a", 1), (2, "a", 1))
    updates_df = rows((2, None, 9), (3, "b", 9))
    merged_df = upsert(stored_df, updates_df, ["id"], update=["label"])
    assert collect_sorted(merged_df) == [(1, "a", 1), (2, None, 1), (3, "b", 9)]


def test_rejected_full_load_leaves_table_unchanged(table, rows, warehouse_of):
    snapshots = warehouse_of().snapshots(
        "snapshots", TABLE_SCHEMA, "part", table.constraints
    )
    snapshots.rebuild(rows((1, "a", 1)), 1)
    invalid_df = rows((3, "a", 1), (4, "c", 2)).repartition(2)
    with pytest.raises(PySparkException, match="the value c"):
        table.replace(invalid_df)
    with pytest.raises(PySparkException, match="the value c"):
        snapshots.rebuild(invalid_df, 2)
    assert collect_sorted(table.read()) == [(1, "a", 1), (2, "a", 2)]
    assert collect_sorted(snapshots.read()) == [(1, "a", 1)]


def test_failed_catalog_load_leaves_table_unchanged(warehouse_of, rows):
    table = warehouse_of().catalog_table("things", TABLE_SCHEMA, "part")
    table.recreate(rows((1, "a", 1)))
    failing_df = (
        rows((2, "a", 1))
        .repartition(2)
        .selectExpr("int(raise_error('no')) AS id", "label")
    )
    with pytest.raises(PySparkException):
        table.replace_partition(failing_df, 1)
    assert collect_sorted(table.read()) == [(1, "a", 1)]


def test_committed_tasks_of_interrupted_write_are_never_published(
    table, rows, warehouse_of
):
    def write_orphaned_task_output(table_path: str) -> None:
        task_path = f"{table_path}/_temporary/0/task_202301010000000000000000000000_0001_m_000000"
        rows((9, "a", 1)).write.partitionBy("part").parquet(task_path)

    write_orphaned_task_output(table.location.path)
    table.stage_partitions(rows((8, "a", 1)), [1])
    table.append(rows((3, "a", 1)))
    assert collect_sorted(table.read()) == [(1, "a", 1), (2, "a", 2), (3, "a", 1)]

    catalog_table = warehouse_of().catalog_table("named", TABLE_SCHEMA, "part")
    catalog_table.create()
    write_orphaned_task_output(catalog_table.location.path)
    catalog_table.replace_partition(rows((3, "a", 1)).drop("part"), 1)
    assert collect_sorted(catalog_table.read()) == [(3, "a", 1)]


def test_upsert_writes_only_changed_rows_and_recovers_from_interrupted_compaction(
    warehouse_of, rows, monkeypatch
):
    def upsert_rows(*values) -> None:
        table.upsert(
            rows(*values), lambda stored_df: upsert(stored_df, rows(*values), ["id"])
        )

    def fail_move(source, target):
        raise ConnectionError

    table = replace(
        warehouse_of().keyed_table("things", TABLE_SCHEMA, "id"), max_versions=2
    )
    upsert_rows((1, "a", 1), (2, "a", 1), (3, None, 1))
    initial_files = set(table.read().inputFiles())
    upsert_rows((1, "a", 1), (3, None, 1))
    assert set(table.read().inputFiles()) == initial_files
    upsert_rows((1, "a", 1), (2, "b", 1))
    assert (
        set(table.read().inputFiles()) > initial_files
        and table.versions.read().count() == 4
    )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopPath, "move_contents_to", fail_move)
        table.compact()
    upsert_rows((4, "a", 1))
    upsert_rows((1, "b", 1))
    assert table.versions.stored_partitions() == ["0"]
    assert collect_sorted(table.read()) == [
        (1, "b", 1),
        (2, "b", 1),
        (3, None, 1),
        (4, "a", 1),
    ]


def test_scratch_warehouses_share_database_but_not_tables(spark, empty_dir):
    names = [
        Warehouse.scratch(spark, empty_dir).catalog_table("t", TABLE_SCHEMA).name
        for _ in "ab"
    ]
    assert names[0] != names[1] and len({name.partition(".")[0] for name in names}) == 1


def test_release_deletes_only_materialized_files(spark, table):
    stored_df = table.read()
    materialized_df = materialize(spark.range(3))
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (stored_df, materialized_df)
    ]
    release_materialized(stored_df, materialized_df)
    assert [file.exists() for file in files] == [True, False]


def test_catalog_table_keeps_defaults_and_partitions_after_drop_and_create(
    warehouse_of, rows
):
    schema = "id int, label string DEFAULT 'none', part int"
    table = warehouse_of().catalog_table("things", schema, "part")
    table.create()
    table.append(rows((1, "a", 1), (2, "a", 2)).drop("label"))
    table.drop()
    table.create()
    table.replace_partition(rows((3, "b", None)).drop("part"), 2)
    assert collect_sorted(table.read()) == [(1, "none", 1), (3, "b", 2)]
    table.replace(rows((4, "c", 3)))
    assert collect_sorted(table.read()) == [(4, "c", 3)]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    strings = [
        *EDGE_CASE_STRINGS,
        "\r\n",
        "\n",
        "\ufeffmark",
        "nul\x00byte",
        "\\N",
        ' "a" ',
    ]
    records = [(first, "x", last) for first in strings for last in strings]
    df = create_df(spark, records, "first string, middle string, last string")
    write_csv(df, str(tmp_path))
    assert collect_sorted(read_csv_text(spark, str(tmp_path))) == collect_sorted(df)


def test_typed_csv_resolves_columns_by_name_and_rejects_invalid_values(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("word,count,code\nmany,7,007\n")
    typed_df = read_csv_typed(spark, str(tmp_path), "code string, count bigint")
    assert collect_sorted(typed_df) == [("007", 7)]
    with pytest.raises(PySparkException, match="many"):
        read_csv_typed(spark, str(tmp_path), "word int").collect()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )
