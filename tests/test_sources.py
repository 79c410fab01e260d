"""Test file I/O, staging storage and database extraction (against embedded Derby)."""

import csv
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id
from tablewright.session import concurrently, settings
from tablewright.sources.files import read_external_files, read_table, save
from tablewright.sources.scratch import get_checkpoint_dir, stage, temporary_staging
from tests.comparison import assert_same_rows
from tests.sizes import list_staged_folders


def test_csv_round_trips_edge_cases_in_spark_and_python_readers(frame, tmp_path):
    # Synthetic values that exercise CSV writer edge cases.
    notes = [
        'a,"b"',
        "c:\\",
        '\\"',
        "x\r\ny\rz\n.",
        "#no comment",
        " pad ",
        "Жé😀",
        "n" * 9000,
    ]
    notes += ["a\0b", 'a\0"b', '"\0\0,\0']
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 7)
    rows = [(note, 2**63 - 1, 0.1 + 0.2, timestamp) for note in notes] + [
        (None, 1, None, None)
    ]
    df = frame(rows, "note string, id long, amount double, seen timestamp_ntz")
    assert_same_rows(save(df, str(tmp_path), "csv"), df)
    actual = []
    for part_path in tmp_path.glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            actual += [record["note"] for record in csv.DictReader(csv_file)]
    assert sorted(actual) == sorted([*notes, ""])


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_staging_cleans_up_all_but_retained_result(spark):
    dirs_before = list_staged_folders(spark)
    with temporary_staging() as retain:
        (intermediate_df,) = concurrently(spark, [lambda: stage(spark.range(3))])
        result_df = retain(stage(intermediate_df))
    assert len(list_staged_folders(spark) - dirs_before) == 1
    assert result_df.count() == 3


@pytest.mark.parametrize(("cell", "is_split"), [('a,""b""', True), ("a\nb", False)])
def test_csv_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, cell, is_split
):
    (tmp_path / "sheet.csv").write_text("id,note\n" + f'1,"{cell}"\n' * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        df = read_external_files(spark, str(tmp_path), "csv").select(
            "note", spark_partition_id()
        )
        notes, partition_ids = zip(*df.collect())
    assert notes == (cell.replace('""', '"'),) * 1000
    assert (len(set(partition_ids)) > 1) == is_split
