"""Tests that table writes are atomic and that scratch data goes to the shared directory."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, shared_folder
from ticketlake.sources.files import Location
from ticketlake.sources.scratch import (
    materialize_and_clean_up,
    new_scratch_path,
    materialize,
    require_shared_path,
    short_lived_stages,
)
from ticketlake.sources.stored import AppendTable, KeyedTable, MergedLog, SnapshotTable

SCHEMA = "id bigint, version int"


def _make_versioned_df(spark, start, end, version):
    return spark.range(start, end, numPartitions=2).withColumn(
        "version", F.lit(version)
    )


def _make_failing_df(spark):
    version_expr = F.when(F.col("id") == 3, F.raise_error("interrupted")).otherwise(9)
    return spark.range(4, numPartitions=2).withColumn("version", version_expr)


def test_replayed_batch_is_skipped(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.append(_make_versioned_df(spark, 0, 1, 1), batch=0, note="first")
    table.append(_make_versioned_df(spark, 0, 1, 2), batch=0, note="again")
    assert (collect_sorted_rows(table.read()), table.note()) == ([(0, 1)], "first")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    log = AppendTable(spark, f"{tmp_path}/log", SCHEMA)
    snapshot = SnapshotTable(spark, f"{tmp_path}/snapshot", SCHEMA)
    keyed = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, ["id"])
    for table, write in [
        (log, log.append),
        (snapshot, snapshot.replace),
        (keyed, keyed.upsert),
    ]:
        write(_make_versioned_df(spark, 0, 1, 1))
        with pytest.raises(PySparkException, match="interrupted"):
            write(_make_failing_df(spark))
        assert collect_sorted_rows(table.read()) == [(0, 1)]


def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], fold_after=3)
    expected = {}
    id_ranges = [(0, 9), (2, 5), (4, 6), (8, 12), (0, 0), (3, 9), (0, 1)]
    for version, (start, end) in enumerate(id_ranges):
        table.upsert(_make_versioned_df(spark, start, end, version))
        expected |= dict.fromkeys(range(start, end), version)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert 0 not in table.batches() and len(table.batches()) <= 4


def test_small_upserts_are_compacted_without_rewriting_large_base_batch(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], fold_after=3)
    table.upsert(_make_versioned_df(spark, 0, 50_000, 0))
    for version in range(1, 8):
        table.upsert(_make_versioned_df(spark, version, 9, version))
    updated_df = table.read().filter("version > 0")
    assert collect_sorted_rows(updated_df) == [(n, min(n, 7)) for n in range(1, 9)]
    assert table.read().count() == 50_000
    assert table.batches()[0] == 0 and len(table.batches()) <= 5
    assert spark.read.parquet(str(tmp_path)).filter("batch > 0").count() < 50


def test_merged_log_limits_scanned_directories_as_batches_accumulate(spark, tmp_path):
    def get_input_dirs(df):
        return {file.rpartition("/")[0] for file in df.inputFiles()}

    def open_log():
        return MergedLog(spark, str(tmp_path), SCHEMA, F.col("id"), merge_after=3)

    log = open_log()
    for batch in range(22):
        log = open_log() if batch == 5 else log
        log.append(
            _make_versioned_df(spark, 10 * batch, 10 * batch + 2 * (batch != 7), batch),
            batch,
        )
        assert (
            len(get_input_dirs(log.read_between(10 * batch - 10, 10 * batch + 10))) <= 2
        )
        assert len(get_input_dirs(log.read())) <= 7
    log.append(_make_versioned_df(spark, 0, 1, -1), batch=4)

    assert len(list(tmp_path.iterdir())) < 16
    assert collect_sorted_rows(log.read_between(1, 10)) == [(1, 0), (10, 1)]
    assert collect_sorted_rows(log.read_between(201, 999, before=21)) == [(201, 20)]
    assert (
        collect_sorted_rows(
            log.read_between(*log.key_range(_make_versioned_df(spark, 0, 0, 0)))
        )
        == []
    )
    expected = [
        (10 * batch + n, batch) for batch in range(22) if batch != 7 for n in (0, 1)
    ]
    assert collect_sorted_rows(open_log().read()) == expected


def test_snapshot_writer_deletes_only_its_own_batches(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        _make_versioned_df(spark, 0, 1, 0)
    )
    second_writer = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for version in (1, 2, 3):
        second_writer.replace(_make_versioned_df(spark, 0, 1, version))
    assert (second_writer.batches(), collect_sorted_rows(second_writer.read())) == (
        [0, 2, 3],
        [(0, 3)],
    )


def test_lists_directory_with_special_characters_in_name(spark, tmp_path):
    directory = Location(spark, f"{tmp_path}/1,2 a")
    assert directory.names() == []
    (directory / "7").write_text("é")
    assert (directory.names(), (directory / "7").read_text()) == (["7"], "é")
    with pytest.raises(OSError):
        (directory / "7").write_text("again")


def test_staging_uses_shared_directory_and_cleans_up_short_lived_tables(
    spark, tmp_path
):
    with shared_folder(spark, str(tmp_path)):
        retained_df = materialize(spark.range(3))
        with short_lived_stages():
            materialize(spark.range(5))
            assert len(list(tmp_path.iterdir())) == 2
    assert (len(list(tmp_path.iterdir())), retained_df.count()) == (1, 3)


def test_materialize_and_clean_up_keeps_only_final_result(spark, tmp_path):
    with shared_folder(spark, str(tmp_path)):
        result_df = materialize_and_clean_up(
            lambda: materialize(spark.range(9)).filter("id < 2")
        )
    assert (len(list(tmp_path.iterdir())), collect_sorted_rows(result_df)) == (
        1,
        [(0,), (1,)],
    )


def test_shared_directory_is_required_outside_local_mode(spark, monkeypatch):
    with shared_folder(spark, ""):
        assert materialize(spark.range(3)).count() == 3
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            new_scratch_path(spark, "job")


def test_relative_local_data_dir_is_rejected_on_cluster(spark, monkeypatch):
    require_shared_path(spark, "data_output")
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    require_shared_path(spark, "/mnt/shared/tickets")
    with pytest.raises(OSError, match="all executors share"):
        require_shared_path(spark, "data_output")
