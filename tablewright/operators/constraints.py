"""Row validation against a table's declared constraints.

Unlike a database, which rejects an invalid write, these checks return every violating row so that
a load can quarantine those rows and continue.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    collate,
    count,
    count_if,
    expr,
    floor,
    length,
    lit,
)
from pyspark.sql.types import DecimalType, StringType

from tablewright.functions.columns import any_of, named
from tablewright.functions.text import lower_case
from tablewright.operators.joins import join_lookup
from tablewright.operators.reshape import stack, union_all
from tablewright.operators.sizing import is_small, stage_for_size_stats
from tablewright.sources.definitions import Field, Table

# Pass instead of a Spark collation name to compare strings by their lowercase form.
LOWER_CASE = "lower_case"


class ConstraintType(Enum):
    REQUIRED = "required"
    LENGTH = "length"
    PRECISION = "precision"
    RANGE = "range"
    ALLOWED = "allowed"
    UNIQUE = "unique"
    PARENT = "parent"

    def on(self, column: str) -> str:
        """Return the violation label for this constraint on a column, such as ``age:range``."""
        return f"{column}:{self.value}"


@dataclass(frozen=True)
class RowCheck:
    """A row-level constraint and the condition under which it is violated."""

    rule: ConstraintType
    column: str
    broken: Column


def to_stored_value(field: Field) -> Column:
    """Return the value as it would be stored, with decimals rounded half away from zero."""
    if isinstance(field.type, DecimalType):
        return F.round(named(field.name), field.type.scale)
    return named(field.name)


def cast_to_table_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns from validated rows and cast them to their declared types."""
    return df.select(
        [to_stored_value(f).cast(f.type).alias(f.name) for f in table.fields]
    )


def _size(field: Field) -> tuple[ConstraintType, Column, int] | None:
    """Return the constraint type, actual size (characters or integer digits) and limit, if any."""
    if field.max_length is not None:
        return ConstraintType.LENGTH, char_length(named(field.name)), field.max_length
    if isinstance(field.type, DecimalType):
        digits = length(floor(F.abs(to_stored_value(field))).cast("string"))
        return ConstraintType.PRECISION, digits, field.type.precision - field.type.scale
    return None


@cache
def row_checks(table: Table) -> tuple[RowCheck, ...]:
    """Build the checks for the table's row-level constraints."""
    checks = []
    for field in table.fields:
        value = to_stored_value(field)
        out_of_range = [value < field.minimum] if field.minimum is not None else []
        out_of_range += [value > field.maximum] if field.maximum is not None else []
        if field.required:
            checks.append(RowCheck(ConstraintType.REQUIRED, field.name, value.isNull()))
        if size := _size(field):
            rule, actual_size, max_size = size
            checks.append(RowCheck(rule, field.name, actual_size > max_size))
        if out_of_range:
            checks.append(
                RowCheck(ConstraintType.RANGE, field.name, any_of(out_of_range))
            )
        if field.allowed is not None:
            checks.append(
                RowCheck(
                    ConstraintType.ALLOWED, field.name, ~value.isin(*field.allowed)
                )
            )
    return tuple(checks)


def flag_rows(
    df: DataFrame,
    conditions: Mapping[str, Column],
    label_col: str,
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Return ``keep_cols`` and the condition's label, once per input row and matching condition."""
    entries = {name: [condition] for name, condition in conditions.items()}
    flagged = df.filter(any_of(conditions.values()))
    return (
        stack(flagged, entries, [label_col, "_met"], keep_cols)
        .filter("_met")
        .drop("_met")
    )


def violations(
    df: DataFrame,
    table: Table,
    rules: Collection[ConstraintType],
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Return ``keep_cols`` and ``column_name`` for each value violating the row-level ``rules``."""
    checks = [check for check in row_checks(table) if check.rule in rules]
    conditions = {
        column: any_of(check.broken for check in checks if check.column == column)
        for column in dict.fromkeys(check.column for check in checks)
    }
    return flag_rows(df, conditions, "column_name", keep_cols)


def find_oversized_values(
    df: DataFrame, table: Table, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """List oversized values as ``keep_cols``, ``column_name``, ``actual_size``, ``allowed_size``."""
    sizes = {
        f.name: [size[1], lit(size[2])] for f in table.fields if (size := _size(f))
    }
    output_cols = ["column_name", "actual_size", "allowed_size"]
    return stack(df, sizes, output_cols, keep_cols).filter("actual_size > allowed_size")


def find_duplicate_values(
    incoming: DataFrame,
    column: str,
    order_col: str,
    existing: DataFrame | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Find incoming rows whose non-null value also occurs in another incoming or existing row.

    Returns ``order_col``, which must not be null, along with the value's ``stored_rows`` and
    ``offered_rows`` counts and its ``first_arrival``. Strings are compared exactly unless a
    collation such as UNICODE_CI_AI, or :data:`LOWER_CASE`, is given.
    """
    value = named(column)
    if collation and isinstance(incoming.schema[column].dataType, StringType):
        value = (
            lower_case(value) if collation == LOWER_CASE else collate(value, collation)
        )
    value = value.alias("_value")
    incoming_values = incoming.select(named(order_col), value).filter(
        "_value IS NOT NULL"
    )
    all_values = incoming_values
    if existing is not None:
        existing_values = existing.select(value)
        if is_small(incoming_values) and not is_small(existing_values):
            existing_values = existing_values.join(
                incoming_values, "_value", "left_semi"
            )
        all_values = union_all([incoming_values, existing_values])
    duplicates = (
        all_values.groupBy("_value")
        .agg(
            count_if(named(order_col).isNull()).alias("stored_rows"),
            count(named(order_col)).alias("offered_rows"),
            F.min(named(order_col)).alias("first_arrival"),
        )
        .filter("offered_rows > 0 AND stored_rows + offered_rows > 1")
    )
    return join_lookup(
        incoming_values,
        stage_for_size_stats(duplicates),
        "_value",
        "inner",
        row_id=order_col,
    ).drop("_value")


def find_case_conflicts(
    incoming: DataFrame, existing: DataFrame, column: str
) -> DataFrame:
    """Find values that differ only by case.

    Returns the lowercase value (``folded``) and its ``spellings``, ``stored_rows`` and
    ``offered_rows`` counts.
    """
    all_values = union_all(
        df.select(named(column).alias("spelling"), lit(is_stored).alias("is_stored"))
        for df, is_stored in ((existing, True), (incoming, False))
    )
    return (
        all_values.filter("spelling IS NOT NULL")
        .groupBy(lower_case("spelling").alias("folded"))
        .agg(
            expr("count(DISTINCT spelling) AS spellings"),
            expr("count_if(is_stored) AS stored_rows"),
            expr("count_if(NOT is_stored) AS offered_rows"),
        )
        .filter("spellings > 1")
    )


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null ``foreign_key`` has no match in the parent table.

    When both sides are large, only the child's distinct keys are shuffled. The missing keys, which
    are usually few, are then used to filter the child rows.
    """
    parent_keys = parent_df.select(named(parent_key).alias(foreign_key))
    non_null_df = child_df.filter(named(foreign_key).isNotNull())
    if is_small(parent_keys) or is_small(non_null_df):
        return join_lookup(non_null_df, parent_keys, foreign_key, "left_anti")
    missing_keys = (
        non_null_df.select(named(foreign_key))
        .distinct()
        .join(parent_keys, foreign_key, "left_anti")
    )
    return join_lookup(
        non_null_df, stage_for_size_stats(missing_keys), foreign_key, "left_semi"
    )


def find_constraint_violations(
    incoming: DataFrame,
    table: Table,
    order_col: str,
    parents: Mapping[Table, DataFrame],
    existing: DataFrame | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Check all constraints and return ``order_col`` and ``broken_rules`` for each invalid row.

    When rows share a value in a unique column, the first by ``order_col`` passes, unless the value
    is already in ``existing``. If ``order_col`` is the primary key itself, every row with a null or
    duplicate key fails. Each check shuffles only the columns it needs. ``collation`` controls
    string comparison, as in :func:`find_duplicate_values`.
    """

    def label_violations(rule: ConstraintType, column: str, df: DataFrame) -> DataFrame:
        return df.select(named(order_col), lit(rule.on(column)).alias("rule"))

    conditions = {
        check.rule.on(check.column): check.broken for check in row_checks(table)
    }
    unique_cols = [field.name for field in table.fields if field.unique]
    violation_dfs = []
    if order_col == table.key:
        conditions[ConstraintType.REQUIRED.on(order_col)] = named(order_col).isNull()
        key_counts = incoming.groupBy(named(order_col)).agg(
            count(named(order_col)).alias("_uses")
        )
        violation_dfs.append(
            label_violations(
                ConstraintType.UNIQUE, order_col, key_counts.filter("_uses > 1")
            )
        )
    else:
        unique_cols.append(table.key)
    if conditions:
        violation_dfs.append(
            flag_rows(incoming, conditions, "rule", [named(order_col)])
        )
    non_null_df = incoming.filter(named(order_col).isNotNull())
    for column in unique_cols:
        duplicates = find_duplicate_values(
            non_null_df, column, order_col, existing, collation
        )
        already_seen = (named("stored_rows") > 0) | (
            named(order_col) > named("first_arrival")
        )
        violation_dfs.append(
            label_violations(
                ConstraintType.UNIQUE, column, duplicates.filter(already_seen)
            )
        )
    for column, parent in table.parents.items():
        foreign_keys = incoming.select(named(order_col), named(column))
        orphans = find_orphans(foreign_keys, column, parents[parent], parent.key)
        violation_dfs.append(label_violations(ConstraintType.PARENT, column, orphans))
    broken_rules = expr("sort_array(collect_set(rule)) AS broken_rules")
    return union_all(violation_dfs).groupBy(named(order_col)).agg(broken_rules)
