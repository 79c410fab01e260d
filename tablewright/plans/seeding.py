"""Seed an empty database, generating new surrogate keys."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.functions.columns import named
from tablewright.operators.constraints import (
    LOWER_CASE,
    cast_to_table_schema,
    find_constraint_violations,
)
from tablewright.operators.joins import Lookup, join_lookup, join_lookups
from tablewright.operators.reshape import union_with_labels
from tablewright.operators.running import TOTAL, running
from tablewright.plans.loading import offered_staff, parents_first
from tablewright.plans.staff import define_tenure_views
from tablewright.sources.catalog import CUSTOMERS, EMPLOYEE_INTAKE, EMPLOYEES
from tablewright.sources.definitions import Table
from tablewright.sources.files import dataset_name, read_table, save, save_all
from tablewright.sources.scratch import resolve_output_dir, stage, temporary_staging

_KEY_MAP_COLUMNS = (
    "table_name",
    "source_id",
    "new_id",
    "dep_id",
    "customer_id",
    "product_id",
)
_KEY_PRESERVING_TABLES = (CUSTOMERS,)


def seed_empty_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Populate five empty tables with new surrogate keys, loading employees from the intake table.

    Customers keep their keys. All other rows are numbered from 1 in source ID order, and foreign
    keys are remapped to the new parent keys. Emails must be unique, ignoring case. Rows that
    violate a constraint still consume a sequence number and are written to ``rejected/<table>``,
    as are their child rows. Omitted join dates are set to ``load_time``, which defaults to now.

    Creates the tenure views and returns ``key_map``: each input row's ``source_id`` with its
    ``new_id`` and stored foreign keys, which are null if rejected. A rerun overwrites all outputs.
    """
    output_dir = resolve_output_dir(spark, out_dir, data_dir)
    intake = offered_staff(spark, data_dir, load_time or datetime.now())
    staff = intake.withColumn("emp_id", named("intake_id")).select(EMPLOYEES.columns)
    accepted: dict[Table, DataFrame] = {}
    key_maps: dict[str, DataFrame] = {}

    def load_table(table: Table) -> None:
        source_df = staff if table is EMPLOYEES else read_table(spark, data_dir, table)
        valid_df, rejected_df = _validate_and_assign_keys(source_df, table, accepted)
        accepted[table] = stage(
            _remap_foreign_keys(valid_df, source_df, table, accepted)
        )
        output_df = cast_to_table_schema(
            accepted[table].withColumn(table.key, named("new_id")), table
        )
        save_all(
            {dataset_name(table): output_df, f"rejected/{table.name}": rejected_df},
            output_dir,
        )

        source_table = EMPLOYEE_INTAKE if table is EMPLOYEES else table
        key_maps[source_table.name] = (
            accepted[table]
            .select(table.key, "new_id", *table.parents)
            .unionByName(rejected_df.select(table.key), allowMissingColumns=True)
            .withColumnRenamed(table.key, "source_id")
        )

    with temporary_staging():
        parents_first(spark, load_table)
        key_map = save(
            union_with_labels(key_maps, "table_name").select(*_KEY_MAP_COLUMNS),
            f"{output_dir}/key_map",
        )
    define_tenure_views(read_table(spark, output_dir, EMPLOYEES), as_of)
    return key_map


def _validate_and_assign_keys(
    df: DataFrame, table: Table, accepted: dict[Table, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows with ``new_id`` and rejected rows with ``broken_rules``."""
    violations = stage(
        find_constraint_violations(df, table, table.key, accepted, collation=LOWER_CASE)
    )
    if table in _KEY_PRESERVING_TABLES:
        keyed_df = df.withColumn("new_id", named(table.key))
    else:
        keyed_df = running(df, TOTAL, lit(1), "new_id", table.key)
    return (
        join_lookup(keyed_df, violations, table.key, "left_anti", balanced=True),
        join_lookup(df, violations, table.key, "inner", balanced=True),
    )


def _remap_foreign_keys(
    valid_df: DataFrame,
    source_df: DataFrame,
    table: Table,
    accepted: dict[Table, DataFrame],
) -> DataFrame:
    """Remap foreign keys to the new surrogate keys of their parent tables.

    Valid rows reference only loaded parents, so references to preserved keys need no remapping.
    Hot keys are counted in ``source_df``, which can be read without key assignment or validation.
    """
    rekeyed_parents = {
        c: parent
        for c, parent in table.parents.items()
        if parent not in _KEY_PRESERVING_TABLES
    }
    if not rekeyed_parents:
        return valid_df
    key_lookups = [
        Lookup(
            accepted[parent].select(parent.key, "new_id").toDF(column, f"_{column}"),
            [column],
            uses=source_df.withColumn("count", lit(1)),
        )
        for column, parent in rekeyed_parents.items()
    ]
    joined = join_lookups(valid_df, key_lookups, row_id=table.key, sized=True)
    remapped = joined.withColumns(
        {column: named(f"_{column}") for column in rekeyed_parents}
    )
    return remapped.select(valid_df.columns)
