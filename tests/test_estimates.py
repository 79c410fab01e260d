"""Approximate results must stay within their stated error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.operators.sketches import find_frequent_values
from tablewright.plans import (
    filling,
    filling_sql,
    order_quality,
    salary_analytics,
    sales,
)
from tablewright.plans.order_cleaning import build_order_cleaning_run
from tablewright.plans.staff import read_staff
from tablewright.sources.catalog import ORDERS
from tablewright.sources.files import read_table
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, probability):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (probability + 0.01) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - 0.01) * len(values) - 1
    )


def test_approx_salary_quartiles(spark, data_dir):
    salaries = defaultdict(list)
    for row in read_staff(spark, data_dir).dropna(subset="salary").collect():
        salaries[row.dep_name].append(row.salary)
    actual = salary_analytics.approx_salary_quartiles(spark, data_dir).collect()
    assert {row[0]: row.salary_count for row in actual} == {
        k: len(v) for k, v in salaries.items()
    }
    for name, _, *quartiles in actual:
        assert quartiles == sorted(quartiles)
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_quantile(estimate, salaries[name], probability)


def test_approx_distinct_counts(spark, data_dir):
    clean_table = build_order_cleaning_run(spark, data_dir).clean().toArrow()
    actual = order_quality.approx_distinct_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(clean_table.column_names)
    for name, value_count, estimate in actual:
        values = clean_table[name].drop_null()
        assert value_count == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.05, abs=1)


def test_approx_median_imputation(spark, data_dir, tmp_path):
    clean_df = build_order_cleaning_run(spark, data_dir).clean()
    clean_table = clean_df.toArrow()
    imputation_log = order_quality.approx_fill_median(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert len(imputation_log) == 3
    for name, value_count, filled_count, fill_value in imputation_log:
        values = clean_table[name].drop_null().to_pylist()
        assert (value_count, filled_count) == (
            len(values),
            clean_table[name].null_count,
        )
        if values:
            assert_near_quantile(fill_value, values, 0.5)
            clean_df = clean_df.fillna(fill_value, name)
        else:
            assert fill_value is None
    assert_same_rows(spark.read.parquet(str(tmp_path / "clean_data")), clean_df)


def test_approx_frequent_ids(spark, data_dir):
    orders = read_table(spark, data_dir, ORDERS).toArrow()
    actual = sales.approx_frequent_values(spark, data_dir).collect()
    for name in ("customer_id", "product_id"):
        exact = Counter(orders[name].drop_null().to_pylist())
        total = exact.total()
        reported = {row.id_value: row for row in actual if row.column_name == name}
        assert {key for key, count in exact.items() if count >= 0.005 * total} <= set(
            reported
        )
        for key, row in reported.items():
            assert row.value_count == total
            assert exact[key] >= 0.0025 * total >= abs(row.approx_count - exact[key])


def test_saturated_sketch_retains_value_at_frequency_threshold(spark):
    df = spark.range(400_000).selectExpr(
        "IF(id % 200 = 0, -1, IF(id % 401 = 0, -2, id)) AS id"
    )
    actual = find_frequent_values(df, {"id": col("id")}, 0.005).collect()
    assert [(row.value, row.approx_count) for row in actual] == [
        (-1, pytest.approx(2000, abs=500))
    ]


def test_outlier_clipping_iterates_until_convergence(spark, larger_dir):
    result_df = filling.price_outlier_clipping(spark, larger_dir)
    assert_matches_sql(result_df, filling_sql.PRICE_OUTLIER_CLIPPING_SQL, larger_dir)
    assert result_df.agg(F.max("removed_in_round")).first()[0] > 1
