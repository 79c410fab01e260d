"""Imputation and record matching using models trained on the input table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tablewright.models import category, matching, salary
from tablewright.models.holdout import held_out, is_training
from tablewright.operators.joins import join_lookup
from tablewright.operators.profiling import profile_text_columns
from tablewright.operators.quantiles import MEDIAN, quantiles
from tablewright.plans.deduplication import read_customer_records
from tablewright.plans.filling import read_cleaned
from tablewright.plans.staff import CLOSING_DATE
from tablewright.sources.catalog import EMPLOYEES, MONEY, PRODUCTS
from tablewright.sources.files import dataset_name, read_table, save_all
from tablewright.sources.scratch import resolve_output_dir, stage, temporary_staging


def learned_category_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every product's category from its name and price, and return the predictions.

    Writes the products with only the missing categories imputed, plus ``evaluation``, which
    compares the model's holdout accuracy with a most-frequent-category baseline.
    """
    products = read_cleaned(
        spark, data_dir, PRODUCTS, "product_name", "category", "price"
    )
    products = products.withColumn("held_out", held_out("product_id", "category"))
    train_df = products.filter(is_training("category"))
    predicted = category.predict(products, category.train(train_df), "product_id")
    predictions = stage(predicted.drop("product_name", "price"))

    replacements = predictions.filter("category IS NULL").select(
        "product_id", "predicted_category"
    )
    filled = (
        join_lookup(
            read_table(spark, data_dir, PRODUCTS),
            replacements,
            "product_id",
            balanced=True,
        )
        .withColumn("category", coalesce("predicted_category", "category"))
        .drop("predicted_category")
    )
    mode_category = (
        profile_text_columns(train_df, ["category"]).select("mode_value").scalar()
    )
    evaluation = (
        predictions.filter("held_out")
        .withColumn("usual", mode_category)
        .selectExpr(
            "count(*) AS held_out_rows",
            "avg(int(predicted_category = category)) AS model_accuracy",
            "avg(int(usual = category)) AS most_frequent_accuracy",
        )
    )
    outputs = {dataset_name(PRODUCTS): filled, "evaluation": evaluation}
    save_all(outputs, resolve_output_dir(spark, out_dir, data_dir))
    return predictions


def learned_salary_fill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = CLOSING_DATE,
) -> DataFrame:
    """Predict every salary from department, age and tenure, and return the predictions.

    Writes the employees with only the missing salaries imputed, plus ``evaluation``, which
    compares the model's mean absolute error on the holdout set with a median baseline.
    """
    employees = read_table(spark, data_dir, EMPLOYEES)
    employees = employees.withColumn("held_out", held_out("emp_id", "salary"))
    train_df = employees.filter(is_training("salary"))
    median = quantiles(train_df, "salary", MEDIAN).first()["median"]
    if model := salary.train(train_df, as_of):
        predicted = model.predict(employees)
    else:
        fallback = None if median is None else 0.0
        predicted = employees.withColumn(
            "predicted_salary", lit(fallback).cast("double")
        )

    filled = predicted.withColumn(
        "salary", coalesce("salary", col("predicted_salary").try_cast(MONEY))
    )
    evaluation = (
        predicted.filter("held_out")
        .withColumn("median", lit(median).cast("double"))
        .selectExpr(
            "count(*) AS held_out_rows",
            "avg(abs(predicted_salary - salary)) AS model_error",
            "avg(abs(median - salary)) AS median_error",
        )
    )
    outputs = {
        dataset_name(EMPLOYEES): filled.select(EMPLOYEES.columns),
        "evaluation": evaluation,
    }
    save_all(outputs, resolve_output_dir(spark, out_dir, data_dir))
    return predicted.select("emp_id", "salary", "held_out", "predicted_salary")


@temporary_staging()
def learned_customer_matching(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score candidate duplicate customer pairs with a learned match probability.

    Returns ``customer_id``, the earlier record's ``matched_id``, the per-field comparisons and
    ``match_probability``. Writes the pairs to ``matches`` and the model parameters to ``model``.
    """
    records = read_customer_records(spark, data_dir)
    record_count = records.count()
    pairs = stage(matching.compare_candidate_pairs(records, record_count))
    model = matching.train(pairs, record_count)
    matches = (
        pairs.withColumn("match_probability", model.probability())
        .withColumnRenamed("first_id", "matched_id")
        .drop("log_chance")
    )
    outputs = {"matches": matches, "model": model.as_table(spark)}
    return save_all(outputs, resolve_output_dir(spark, out_dir, data_dir))["matches"]
