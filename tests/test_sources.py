"""Test input schemas, warehouse tables and scratch storage."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from spokehouse import settings
from spokehouse.sources.files import ConcurrentWriteError, Journal
from spokehouse.sources.inputs import TRIPS, SchemaMismatchError
from spokehouse.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    get_shared_folder,
)
from spokehouse.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.rows import frame, create_df_from_columns, trip

JANUARY = date(2021, 1, 5)
FEBRUARY = date(2021, 2, 5)


@pytest.fixture
def dated(spark, target):
    table = Warehouse(spark, target).table("dated", dated_by="day")
    table.replace(
        create_df_from_columns(spark, day=[JANUARY, FEBRUARY, None], n=[1, 2, 3])
    )
    return table


def test_schema_error_reports_both_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = (
        frame(spark, TRIPS, [trip()]).drop("gender").withColumn("bike_id", lit("B-1"))
    )
    invalid_df.write.parquet(TRIPS.location(tmp_path))
    with pytest.raises(
        SchemaMismatchError, match="bike_id is string, not bigint; gender is missing"
    ):
        TRIPS.read(spark, str(tmp_path))


def test_conform_drops_extra_columns_and_restores_column_order(spark):
    reordered_df = frame(spark, TRIPS, [trip()]).select(
        lit(1), *reversed(TRIPS.schema.names)
    )
    assert TRIPS.conform(reordered_df, "test").columns == TRIPS.schema.names


def test_rewrite_preserves_files_in_other_partitions(spark, dated):
    other_partition_files = set(dated.read(["202102", "0"]).inputFiles())
    dated.rewrite(["202101"], create_df_from_columns(spark, n=[4], day=[FEBRUARY]))
    result_df = dated.read()
    assert_same_rows(result_df, [(FEBRUARY, 2), (None, 3), (FEBRUARY, 4)])
    assert len(other_partition_files) == 2 and other_partition_files < set(
        result_df.inputFiles()
    )


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(dated):
    snapshot_df = dated.read()
    assert dated.replace(snapshot_df.filter("n > 5")).collect() == []
    assert snapshot_df.count() == 3


def test_failed_write_leaves_table_unchanged(dated):
    with pytest.raises(PySparkException, match="boom"):
        dated.replace(dated.read().withColumn("n", raise_error("boom").cast("long")))
    assert dated.read().count() == 3


def test_staging_files_does_not_create_table(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.table("half").stage(spark.range(3))
    assert warehouse.table_names() == []
    with pytest.raises(FileNotFoundError):
        warehouse.table("half").read()


def test_append_rejects_mismatched_schema(spark, dated):
    with pytest.raises(SchemaMismatchError):
        dated.append(create_df_from_columns(spark, day=[JANUARY], n=["one"]))


def test_table_keeps_partitioning_until_replaced(spark, target, dated, configure):
    configure({settings.PARTITION_PERIOD_KEY: "day"})
    table = Warehouse(spark, target).table("dated", dated_by="day")
    table.append(dated.read())
    assert set(table.version().folders) == {"202101", "202102", "0"}
    table.replace(table.read())
    assert set(table.version().folders) == {"20210105", "20210205", "0"}


def test_compaction_rewrites_fragmented_partitions_and_preserves_rows_and_progress_markers(
    spark, dated
):
    for batch_id in range(2):
        dated.append(
            create_df_from_columns(spark, day=[JANUARY], n=[4]), {"stream": batch_id}
        )
    original_df = dated.read()
    version_before = dated.version()
    dated.compact(max_folders=2)
    version_after = dated.version()
    assert len(version_after.folders["202101"]) == 1
    assert (version_after.folders["0"], version_after.marks) == (
        version_before.folders["0"],
        {"stream": 1},
    )
    assert_same_rows(dated.read(), original_df)


def test_table_is_complete_without_unused_folders(spark, dated, tmp_path):
    dated.rewrite(["0"], create_df_from_columns(spark, day=[JANUARY], n=[4]))
    (unused_folder,) = map(Path, dated.unused_folders())
    shutil.copytree(
        dated.location,
        tmp_path / "copy" / "dated",
        ignore=lambda folder, _names: (
            [unused_folder.name] if Path(folder) == unused_folder.parent else []
        ),
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path / "copy")).table("dated").read(), dated.read()
    )


def test_journal_finds_latest_entry_and_rejects_duplicate_entry_number(spark, target):
    journal = Journal(spark, target)
    for entry_number in range(1, 12):
        assert journal.last_number() == entry_number - 1
        journal.write(entry_number, {"é": entry_number})
    with pytest.raises(ConcurrentWriteError):
        journal.write(11, {})
    assert journal.read(11) == {"é": 11}


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        get_shared_folder(spark).removeprefix("file:") in uri for uri in df.inputFiles()
    )


def test_cleanup_removes_only_its_own_intermediate_files(spark):
    existing_df = materialize(spark.range(3))
    intermediate_files = []

    def compute():
        intermediate_df = materialize(existing_df.filter("id > 0"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    result_df = materialize_and_clean_up(compute)
    assert (result_df.count(), existing_df.count()) == (2, 3)
    assert intermediate_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in intermediate_files
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
