"""Streaming jobs must match the batch result for any file arrival order and after a crash."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from tablewright.sources.catalog import (
    EMPLOYEE_INTAKE,
    EMPLOYEES,
    ORDER_FEED,
    ORDER_SHEETS,
)
from tablewright.streaming import batches, ledgers, orders, quality, staff
from tablewright.streaming.upserts import ChangeLog
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.tables import ALL_TABLES, make_edge_case_tables, write_table

STREAMS = {
    orders.stream_clean_orders: ORDER_FEED,
    orders.stream_upsert_orders: ORDER_FEED,
    orders.stream_daily_order_totals: ORDER_FEED,
    quality.stream_missing_report: ORDER_SHEETS,
    quality.stream_intake_violations: EMPLOYEE_INTAKE,
    staff.stream_department_payroll: EMPLOYEES,
    staff.stream_top_earners: EMPLOYEES,
}

REJECTED_ROW_PREDICATES = {
    orders.stream_clean_orders: "order_id + customer_id + product_id IS NULL OR quantity < 0",
    orders.stream_upsert_orders: "order_id IS NULL OR quantity < 0",
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_crash_between_write_and_commit(
    spark, tmp_path, monkeypatch, job
):
    tables = make_edge_case_tables(seed=4)
    source = STREAMS[job]
    data_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    for table in set(ALL_TABLES) - {source}:
        write_table(data_dir / f"{table.name}.parquet", table, tables[table.name])
    rows = random.Random(0).sample(tables[source.name], len(tables[source.name]))

    def write_input_file(part):
        write_table(
            data_dir / f"{source.name}.parquet" / f"{part}.parquet",
            source,
            rows[part::3],
        )

    def run_with_crash(stream_df, write_batch, *args, original=batches.work_off):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("simulated crash")

        original(stream_df, write_and_crash, *args)

    write_input_file(0)
    write_input_file(1)
    with monkeypatch.context() as patch:
        for module in (batches, orders):
            patch.setattr(module, "work_off", run_with_crash)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job(spark, str(data_dir), out_dir, files_per_batch=1)
    write_input_file(2)
    result_df = job(spark, str(data_dir), out_dir, files_per_batch=1)

    assert_matches_sql(result_df, get_reference_sql(job), str(data_dir))
    if job in REJECTED_ROW_PREDICATES:
        expected_sql = (
            f"SELECT DISTINCT * FROM order_feed WHERE {REJECTED_ROW_PREDICATES[job]}"
        )
        quarantine_df = spark.read.parquet(f"{out_dir}/quarantine").drop("load")
        assert_matches_sql(quarantine_df, expected_sql, str(data_dir))


def test_compaction_preserves_versions_and_recovers_from_failed_write(
    spark, frame, tmp_path
):
    def open_log():
        return ChangeLog(
            spark, str(tmp_path), frame([], schema).schema, "key", ["version"]
        )

    def read_current_state():
        return {row.key: row.note for row in open_log().applied_to(target_df).collect()}

    schema = "key long, version int, note string"
    target_df = frame([(1, "stored"), (2, "stored")], "key long, note string")
    log = open_log()
    log.append(
        frame([(1, 5, "new"), (1, 4, "old"), (3, 1, "added")], schema), batch_id=0
    )
    log.fold()
    log.append(frame([(1, 3, "late"), (3, 2, "corrected")], schema), batch_id=1)
    expected = {1: "new", 2: "stored", 3: "corrected"}
    assert read_current_state() == expected

    open_log().fold()
    (tmp_path / "folded-1" / "_SUCCESS").unlink()
    assert read_current_state() == expected
    for _ in range(2):
        open_log().fold()
        assert read_current_state() == expected


def test_upsert_stream_writes_parquet_table_and_cleans_up_batches(
    spark, awkward_dir, tmp_path
):
    job = orders.stream_upsert_orders
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/orders"), get_reference_sql(job), awkward_dir
    )
    assert not list((tmp_path / "changes" / "batches").iterdir())


def test_daily_totals_read_only_affected_state_partitions(spark, tmp_path, monkeypatch):
    def make_message(index):
        return (
            index * 2**18 - 5,
            datetime(2025, 1, 1 + index // 40),
            None,
            None,
            index % 3,
            1,
        )

    def write_input_file(batch_id):
        on_time = [n for n in range(40 * batch_id, 40 * batch_id + 40) if n % 40]
        late_and_duplicate = [40 * batch_id - 40, 40 * batch_id - 1] if batch_id else []
        path = tmp_path / "in" / "order_feed.parquet" / f"{batch_id}.parquet"
        write_table(
            path, ORDER_FEED, list(map(make_message, on_time + late_and_duplicate))
        )

    def record_partition_reads(
        merge_table, entries, original=ledgers.MergeTable.touched_by
    ):
        df = original(merge_table, entries)
        partitions_read.append({file.rpartition("/")[0] for file in df.inputFiles()})
        return df

    partitions_read = []
    job = orders.stream_daily_order_totals
    monkeypatch.setattr(ledgers.MergeTable, "touched_by", record_partition_reads)
    for batch_id in range(6):
        write_input_file(batch_id)
        result_df = job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_matches_sql(result_df, get_reference_sql(job), f"{tmp_path}/in")
    assert (
        max(map(len, partitions_read))
        <= 5
        < len(list(tmp_path.glob("out/seen/keys/key*")))
    )


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "in" / "employees.parquet").mkdir(parents=True)
    top_earners_df = staff.stream_top_earners(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert top_earners_df.columns == ["emp_id", "dep_id", "name", "salary", "rnk"]
    assert top_earners_df.isEmpty()


def test_stream_restores_session_config_and_stops_queries(spark, sample_dir):
    partitions_before = spark.conf.get("spark.sql.shuffle.partitions")
    staff.stream_department_payroll(spark, sample_dir)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions_before
    assert not spark.streams.active
