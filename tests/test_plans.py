"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from tablewright.jobs import JOBS
from tests.sizes import executed_plans


def get_formatted_plan(spark, data_dir, job_name):
    result_df = JOBS[job_name](spark, data_dir)
    return spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )


def get_executed_plan_nodes(spark, data_dir, job_name):
    """Run a job and yield the description of each executed plan node across its queries."""
    with executed_plans(spark) as plans:
        JOBS[job_name](spark, data_dir).collect()
    for plan in plans:
        tree, *nodes = re.split(r"\n\n+(?=\(\d+\) )", plan)
        final_node_ids = set(
            re.findall(r"\(\d+\)", tree.partition("== Initial Plan ==")[0])
        )
        if "CollectLimit" not in tree or "Aggregate" in tree:
            yield from (node for node in nodes if node.split()[0] in final_node_ids)


def test_scans_prune_unused_columns(spark, sample_dir):
    plan = get_formatted_plan(spark, sample_dir, "department_payroll")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "dep_id:bigint,salary:decimal(10,2)",
        "dep_id:bigint,dep_name:string",
    }


def test_revenue_report_does_not_scan_customers(spark, sample_dir):
    assert "customers.parquet" not in get_formatted_plan(
        spark, sample_dir, "monthly_category_revenue"
    )


def test_quarantine_filter_is_pushed_down(spark, sample_dir):
    plan = get_formatted_plan(spark, sample_dir, "incomplete_orders")
    assert re.search(r"PushedFilters: .*IsNull\(customer_id\)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "normalize_text",
        "parse_mixed_dates",
        "coerce_ids",
        "parse_number_words",
        "tenure_tiers",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, name):
    assert not re.search("Exchange|Python", get_formatted_plan(spark, sample_dir, name))


@pytest.mark.parametrize(
    "name",
    [
        "company_salary_ranking",
        "department_top_three",
        "gap_to_department_mean",
        "high_quantity_orders",
    ],
)
def test_large_table_plans_avoid_broadcasts_and_windows(
    spark, sample_dir, as_if_large, name
):
    plan = get_formatted_plan(spark, sample_dir, name)
    assert not re.search("Broadcast|Window|SinglePartition|Cartesian", plan)


@pytest.mark.parametrize("name", ["coerce_ids", "parse_mixed_dates", "normalize_text"])
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, name):
    """The JVM does not JIT-compile methods over 8000 bytes, so they run several times slower."""
    execution = JOBS[name](spark, sample_dir)._jdf.queryExecution()
    code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize("name", ["company_salary_ranking", "fill_dates_forward"])
def test_row_windows_are_partitioned_by_block_in_all_queries(
    spark, sample_dir, as_if_large, name
):
    windows = [
        node
        for node in get_executed_plan_nodes(spark, sample_dir, name)
        if ") Window\n" in node
    ]
    summary_pattern = re.compile(
        r"Input \[\d\]: \[(product_id#\w+, )?_place#\w+, _value#\w+\]"
    )
    assert windows
    assert all("_block" in node or summary_pattern.search(node) for node in windows)


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("clean_orders_report", "shop_orders", 5),
        ("salary_analytics_run", "employees", 2),
        ("approx_fill_median", "products", 1),
    ],
)
def test_large_table_scan_count_is_bounded(
    spark, sample_dir, as_if_large, name, table, most
):
    nodes = get_executed_plan_nodes(spark, sample_dir, name)
    assert (
        0
        < sum(") Scan" in node and f"/{table}.parquet" in node for node in nodes)
        <= most
    )


@pytest.mark.parametrize("name", ["approx_frequent_values", "approx_salary_quartiles"])
def test_sketches_preserve_scan_parallelism(spark, sample_dir, name):
    assert "Coalesce" not in get_formatted_plan(spark, sample_dir, name)
