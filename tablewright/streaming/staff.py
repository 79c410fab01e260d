"""Staff metrics that update incrementally as employee records arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.means import amount_totals, pooled_totals, with_mean
from tablewright.operators.ranking import top_levels
from tablewright.sources.catalog import DEPARTMENTS, EMPLOYEES
from tablewright.sources.files import read_table
from tablewright.sources.scratch import resolve_output_dir
from tablewright.streaming.batches import maintain_summary, read_stream


def stream_department_payroll(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain headcount, payroll and salary statistics per department name in ``payroll``."""
    aggregate_salaries = partial(amount_totals, amount="salary", groups=["dep_id"])
    merge_totals = partial(pooled_totals, amount="salary", groups=["dep_id"])

    def aggregate_by_department_name(totals_df: DataFrame) -> DataFrame:
        joined_df = totals_df.join(read_table(spark, data_dir, DEPARTMENTS), "dep_id")
        stats_df = with_mean(pooled_totals(joined_df, "salary", ["dep_name"]), "salary")
        return stats_df.withColumnRenamed("row_count", "emp_count")

    employee_stream = read_stream(spark, data_dir, EMPLOYEES, files_per_batch)
    output_root = resolve_output_dir(spark, out_dir, data_dir)
    return maintain_summary(
        employee_stream,
        output_root,
        "payroll",
        aggregate_salaries,
        merge_totals,
        aggregate_by_department_name,
    )


def stream_top_earners(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    n: int = 3,
) -> DataFrame:
    """Maintain the employees with each department's top ``n`` distinct salaries in ``leaders``.

    Ranks never improve as rows arrive, so each batch is ranked only against the current top ``n``.
    """

    def drop_null_salaries(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("salary IS NOT NULL")

    employee_stream = read_stream(spark, data_dir, EMPLOYEES, files_per_batch)
    salary_stream = employee_stream.select("emp_id", "dep_id", "name", "salary")
    select_top_earners = partial(top_levels, value="salary", n=n, groups=["dep_id"])
    return maintain_summary(
        salary_stream,
        resolve_output_dir(spark, out_dir, data_dir),
        "leaders",
        drop_null_salaries,
        select_top_earners,
    )
