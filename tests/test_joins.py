"""Lookup joins must match standard joins and distribute hot keys across partitions."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import collate, expr, spark_partition_id

from tablewright.operators import joins
from tablewright.operators.joins import join_lookup
from tablewright.operators.sizing import get_broadcast_threshold
from tablewright.session import settings
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 500 END"
    return spark.range(6000).selectExpr("id", f"int({key_expr}) AS key")


@pytest.fixture
def lookup(spark):
    """Return a lookup table with one null key and a wider join key type than `skewed`."""
    return spark.range(400).selectExpr("nullif(id, 0) AS key", "id * 10 AS detail")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(skewed, lookup, as_if_large, how, null_safe):
    right_df = lookup.withColumnRenamed("key", "other")
    expected = skewed.join(
        right_df, expr("key <=> other" if null_safe else "key = other"), how
    )
    assert_same_rows(
        join_lookup(skewed, lookup, "key", how, null_safe), expected.drop("other")
    )


@pytest.mark.parametrize("hot", ["key = 7", "key IS NULL"])
def test_hot_key_is_distributed_across_partitions(
    spark, skewed, lookup, as_if_large, hot
):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_lookup(skewed, lookup, "key").withColumn(
            "task", spark_partition_id()
        )
        counts = [
            row["count"]
            for row in joined_df.filter(hot).groupBy("task").count().collect()
        ]
    assert max(counts) < 0.4 * sum(counts)


def test_small_lookup_is_broadcast_without_triggering_a_job(spark, skewed, lookup):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    plan = (
        join_lookup(skewed, lookup, "key")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert set(get_job_ids()) <= job_ids_before
    assert "BroadcastHashJoin" in plan


def test_join_respects_key_collation(frame, as_if_large):
    df = frame([(n, "aA"[n % 2]) for n in range(40)], "id int, key string")
    collated_key = collate("key", "UNICODE_CI")
    lookup_df = frame([("A", 1)], "key string, detail int").withColumn(
        "key", collated_key
    )
    assert (
        join_lookup(
            df.withColumn("key", collated_key), lookup_df, "key", "inner"
        ).count()
        == 40
    )


def test_all_variants_of_collated_hot_key_are_salted(spark, frame, as_if_large):
    key_expr = "IF(id % 3 = 0, elt(int(id % 2) + 1, 'Zoë', 'ZOE'), string(id))"
    df = spark.range(6000).selectExpr(
        "id", f"collate({key_expr}, 'UNICODE_CI_AI') AS key"
    )
    lookup_df = frame([("zoe", 1), ("1", 2)], "key string, detail int")
    lookup_df = lookup_df.withColumn("key", collate("key", "UNICODE_CI_AI"))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        rows = (
            join_lookup(df, lookup_df, "key")
            .select("detail", spark_partition_id())
            .collect()
        )
    assert Counter(detail for detail, _ in rows) == {1: 2000, 2: 1, None: 3999}
    assert (
        max(
            Counter(
                partition_id for detail, partition_id in rows if detail == 1
            ).values()
        )
        < 800
    )


def test_small_input_prefilters_large_lookup_with_broadcast_semi_join(spark, frame):
    df = frame([3, 3, None, -1], "key long")
    lookup_df = spark.range(3_000_000).selectExpr("id AS key", "-id AS detail")
    joined_df = join_lookup(df, lookup_df, "key")
    assert sorted(joined_df.collect(), key=repr) == [
        (-1, None),
        (3, -3),
        (3, -3),
        (None, None),
    ]
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert re.search("BroadcastHashJoin.*LeftSemi", plan)


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("512", 512), ("10485760b", 10 << 20), ("64MB", 64 << 20)],
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit


def test_hot_bucket_count_is_not_capped(spark):
    df = spark.range(7000).selectExpr("id % 700 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": 1000}):
        hot_buckets = joins._find_hot_buckets(
            df, {0: joins.Lookup(df.distinct(), ["key"])}
        )
    assert sum(map(len, hot_buckets[0].values())) > 690
