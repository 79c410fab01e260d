"""Profile, clean and export manually maintained spreadsheets whose columns are all strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tablewright.functions.columns import named
from tablewright.operators.cleaning import (
    CLEAN,
    CleaningRun,
    drop_empty_rows,
    find_all_null_columns,
)
from tablewright.operators.profiling import null_counts, profile_text_columns
from tablewright.operators.reshape import conform_to_schema, stack
from tablewright.operators.roles import (
    CleaningOptions,
    ColumnRole,
    normalize_headers,
    normalize_column_name,
    normalize_text_columns,
)
from tablewright.operators.sizing import repartition_small_input
from tablewright.sources.catalog import ORDER_SHEETS
from tablewright.sources.files import (
    read_external_files,
    read_table,
    validate_output_paths,
    save,
    save_all,
)
from tablewright.sources.scratch import resolve_output_dir, temporary_staging

DATA_COLUMNS = ORDER_SHEETS.columns[1:]

# Sheet columns that are not part of the order schema.
_SHEET_ONLY_COLUMNS = ("coupon", "remarks")


def _build_sheet_cleaning_run(spark: SparkSession, data_dir: str) -> CleaningRun:
    return CleaningRun(
        read_table(spark, data_dir, ORDER_SHEETS), carried=[ORDER_SHEETS.key]
    )


@temporary_staging()
def clean_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the sheets, save clean_data, incomplete and summary, and return the clean orders."""
    run = _build_sheet_cleaning_run(spark, data_dir)
    datasets = {**run.datasets(), "summary": run.summary()}
    saved = save_all(datasets, resolve_output_dir(spark, out_dir, data_dir))
    return conform_to_schema(saved[CLEAN], run.clean_schema).drop(*_SHEET_ONLY_COLUMNS)


@temporary_staging()
def clean_sheets_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the sheets, impute nulls, save the five-part report and return the imputed orders."""
    run = _build_sheet_cleaning_run(spark, data_dir)
    saved = save_all(
        run.report(fill=True), resolve_output_dir(spark, out_dir, data_dir)
    )
    return conform_to_schema(saved[CLEAN], run.clean_schema).drop(*_SHEET_ONLY_COLUMNS)


@temporary_staging()
def clean_file(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    file_format: str = "csv",
    fill: bool = False,
    day_first: bool = False,
    strict_numbers: bool = False,
    role: Sequence[str] = (),
    guess_dates: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean a CSV or Parquet table, save the five-part report in that format and return its summary.

    Column roles are inferred from names; override them with a ``role`` such as ``provider=text``.
    ``date_formats`` lists additional Spark datetime patterns to try, and ``guess_dates`` infers the
    format of any dates that remain unparsed, such as 24.09.2021.
    """
    role_overrides = (assignment.rpartition("=") for assignment in role)
    roles = {
        normalize_column_name(column): ColumnRole(name)
        for column, _, name in role_overrides
    }
    options = CleaningOptions(
        roles, day_first, tuple(date_formats), strict_numbers, guess_dates
    )
    report = CleaningRun(
        read_external_files(spark, path, file_format), options=options
    ).report(fill)
    output_dir = resolve_output_dir(spark, out_dir, path)
    validate_output_paths(spark, path, [f"{output_dir}/{name}" for name in report])
    return save_all(report, output_dir, file_format)["summary"]


def export_clean_sheets_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned sheets as CSV for spreadsheet users and return the exported rows."""
    cleaned = (
        _build_sheet_cleaning_run(spark, data_dir).clean().drop(*_SHEET_ONLY_COLUMNS)
    )
    return save(
        cleaned, f"{resolve_output_dir(spark, out_dir, data_dir)}/{CLEAN}", "csv"
    )


def drop_empty_rows_and_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop all-null rows and columns, save the sheets and return a per-column report."""
    sheets = read_table(spark, data_dir, ORDER_SHEETS)
    empty_columns = find_all_null_columns(sheets, DATA_COLUMNS)
    pruned = drop_empty_rows(sheets, DATA_COLUMNS).drop(*empty_columns)
    saved = save(
        pruned, f"{resolve_output_dir(spark, out_dir, data_dir)}/{ORDER_SHEETS.name}"
    )
    return null_counts(conform_to_schema(saved, sheets.schema), DATA_COLUMNS).select(
        "column_name",
        expr("row_count - missing_count AS non_null_rows"),
        (~named("column_name").isin(empty_columns)).alias("kept"),
        expr("row_count AS rows_kept"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and mode of each normalized sheet column."""
    sheets = read_table(spark, data_dir, ORDER_SHEETS)
    return profile_text_columns(
        normalize_text_columns(repartition_small_input(sheets, ORDER_SHEETS.key)),
        DATA_COLUMNS,
    )


def header_report(
    sheet: DataFrame, options: CleaningOptions | None = None
) -> DataFrame:
    """Report each column's raw name, normalized name, role and non-null count.

    Previews how a cleaning run would treat the sheet. Raises ValueError if normalized names collide.
    """
    renamed = normalize_headers(sheet)
    get_role = (options or CleaningOptions()).role_of
    counts = renamed.agg(*(count(named(name)).alias(name) for name in renamed.columns))
    entries = {
        field.name: [
            lit(ordinal),
            lit(raw_name),
            lit(get_role(field).value),
            named(field.name),
        ]
        for ordinal, (raw_name, field) in enumerate(
            zip(sheet.columns, renamed.schema), start=1
        )
    }
    return stack(
        counts, entries, ["column_name", "ordinal", "raw_name", "role", "non_null_rows"]
    )
