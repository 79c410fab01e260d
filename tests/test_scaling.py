"""Test shuffle volume, staging writes and task parallelism. All rows here are synthetic."""

import re
from datetime import date
from itertools import product

import pytest

from tablewright.jobs import JOBS
from tablewright.operators import sizing
from tablewright.operators.changes import upsert
from tablewright.operators.cleaning import CleaningRun
from tablewright.operators.linking import link_one_edit_apart
from tablewright.session import settings
from tests.sizes import executed_plans, moved_rows
from tests.tables import write_tables

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "32k"}
ORDER_COUNT = 5000


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write a shop dataset with far more orders than customers or products."""
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        customers=[(n, f"buyer {n}", "town", "2021-01-01") for n in range(50)],
        products=[(n, f"item {n}", "tools", "2", "9", "2021-01-01") for n in range(19)],
        shop_orders=[
            (n, n % 50, n % 19, 1, date(2024, 1 + n % 3, 5)) for n in range(ORDER_COUNT)
        ],
    )


def test_large_upsert_avoids_shuffling_most_target_rows(spark):
    target_df = spark.range(200_000).selectExpr("nullif(id, 7) AS key", "1 AS version")
    changes_df = spark.range(0, 220_000, 10).selectExpr("id AS key", "2 AS version")
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), moved_rows(spark) as metrics:
        version_counts = (
            upsert(target_df, changes_df, "key").groupBy("version").count().collect()
        )
    assert dict(version_counts) == {1: 180_000, 2: 22_000}
    assert metrics["shuffled"] < 100_000


def test_incomplete_rows_join_avoids_shuffling_most_lookup_rows(spark):
    orders_df = spark.range(10_000).selectExpr(
        "id * 20 AS buyer_id", "bigint(NULL) AS item_id"
    )
    buyers_df = spark.range(200_000).selectExpr("id AS buyer_id", "string(id) AS name")
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), moved_rows(spark) as metrics:
        rows = (
            CleaningRun(orders_df, {"buyer_id": buyers_df}, dropped=())
            .incomplete()
            .collect()
        )
    assert sorted(rows) == [(n, None, str(n)) for n in range(0, 200_000, 20)]
    assert metrics["shuffled"] < 100_000


def test_names_with_common_prefix_are_not_shuffled_once_per_character(
    spark, as_if_large
):
    df = spark.range(2000).selectExpr(
        "id", "md5(string(id DIV 4)) || md5(string(id)) AS name"
    )
    with moved_rows(spark) as metrics:
        assert link_one_edit_apart(df, "id", "name", []).collect() == []
    assert metrics["shuffled"] < 10 * 2000


def test_dense_and_sparse_blocks_link_to_first_record_per_edit_pattern(frame, any_size):
    short_names = [
        "".join(letters) for n in range(5) for letters in product("ab", repeat=n)
    ]
    names = [*short_names, *(f"customer number {n}" for n in range(300))]
    first_keys, expected = {}, set()
    for key, name in enumerate(names):
        for pos in range(2 * len(name) + 1):
            first_key = first_keys.setdefault(
                (name[: pos // 2], name[(pos + 1) // 2 :]), key
            )
            if first_key != key:
                expected.add((key, first_key))
    df = frame(list(enumerate(names)), "id int, name string")
    assert (
        set(map(tuple, link_one_edit_apart(df, "id", "name", []).collect())) == expected
    )


def test_consolidated_orders_are_written_once(spark, shop_dir, as_if_large):
    with moved_rows(spark) as metrics:
        assert JOBS["consolidate_order_book"](spark, shop_dir).count() == ORDER_COUNT
    assert metrics["written"] < 1.5 * ORDER_COUNT


@pytest.fixture
def run_in_tiny_tasks(spark, shop_dir, as_if_large, monkeypatch):
    """Return a function that runs a job with a small target task size.

    The function returns the job's rows and the minimum partition count of its shuffles by
    customer or product.
    """
    monkeypatch.setattr(sizing, "TASK_BYTES", 2048)

    def run_job(job_name):
        with executed_plans(spark) as plans:
            rows = JOBS[job_name](spark, shop_dir).collect()
        order_plans = "".join(plan for plan in plans if "order_date" in plan)
        shuffle_pattern = (
            r"hashpartitioning\(.*(?:customer_id|product_id)#.*, (\d+)\), [A-Z]"
        )
        return rows, min(map(int, re.findall(shuffle_pattern, order_plans)))

    return run_job


def test_buyer_count_partitions_scale_with_order_volume(spark, run_in_tiny_tasks):
    rows, num_partitions = run_in_tiny_tasks("monthly_category_revenue")
    assert [row.buyers for row in rows] == [50] * 3
    assert num_partitions > sizing.get_shuffle_partitions(spark)


def test_customer_aggregation_partitions_scale_with_order_volume(
    spark, run_in_tiny_tasks
):
    rows, num_partitions = run_in_tiny_tasks("customer_loyalty_ranking")
    assert sorted(rows) == [(n, "town", 100, 3, 200, 200, 1) for n in range(50)]
    assert num_partitions > sizing.get_shuffle_partitions(spark)


def test_missing_value_join_partitions_scale_with_order_volume(
    spark, run_in_tiny_tasks
):
    rows, num_partitions = run_in_tiny_tasks("missing_by_month")
    assert [row.missing_count for row in rows] == [0] * 27
    assert num_partitions > sizing.get_shuffle_partitions(spark)


def test_seeded_orders_are_staged_once_and_not_joined_to_customers(spark, shop_dir):
    low_broadcast_threshold = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    )
    with low_broadcast_threshold, moved_rows(spark) as metrics:
        key_map_df = JOBS["seed_empty_database"](spark, shop_dir)
    orders_df = key_map_df.filter("table_name = 'shop_orders'").drop(
        "table_name", "dep_id"
    )
    assert sorted(orders_df.collect()) == [
        (n, n + 1, n % 50, n % 19 + 1) for n in range(ORDER_COUNT)
    ]
    assert metrics["written"] < 3.5 * ORDER_COUNT
    assert metrics["shuffled"] < 3.5 * ORDER_COUNT
