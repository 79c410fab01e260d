"""Infer each column's role from its name and type, and apply the matching cleaning rule."""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, when
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.columns import named
from tablewright.functions.dates import parse_date
from tablewright.functions.free_dates import guess_date
from tablewright.functions.ids import parse_id
from tablewright.functions.numbers import parse_number, parse_number_strictly
from tablewright.functions.text import WHITE_SPACE, tidy
from tablewright.operators.date_guessing import day_first_separators

# Column names that are inferred to be numeric.
NUMBER_COLUMNS = ("price", "stock", "quantity")


class ColumnRole(Enum):
    DATE = "date"
    ID = "id"
    NUMBER = "number"
    TEXT = "text"
    OTHER = "other"


@dataclass(frozen=True)
class CleaningOptions:
    """Options that control how column values are parsed.

    Attributes:
        roles: role overrides for misleading column names, such as ``provider``, which contains "id".
        day_first: parse ``04-09-2021`` as 4 September instead of 9 April.
        date_formats: additional Spark datetime patterns to try.
        strict_numbers: preserve signs, and reject strings that contain multiple numbers.
        guess_dates: heuristically parse dates that match no known format, such as ``24.09.2021``.
        date_habits: per column, the separators that imply day-first order in heuristic parsing.
    """

    roles: Mapping[str, ColumnRole] = field(default_factory=dict)
    day_first: bool = False
    date_formats: tuple[str, ...] = ()
    strict_numbers: bool = False
    guess_dates: bool = False
    date_habits: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def fitted_to(self, df: DataFrame) -> "CleaningOptions":
        """If ``guess_dates`` is set, infer ``date_habits`` for date columns that have no entry."""
        if not self.guess_dates:
            return self
        string_fields = [
            column for column in df.schema if isinstance(column.dataType, StringType)
        ]
        date_columns = [
            c.name for c in string_fields if self.role_of(c) is ColumnRole.DATE
        ]
        unfitted = [name for name in date_columns if name not in self.date_habits]
        return replace(
            self, date_habits={**self.date_habits, **day_first_separators(df, unfitted)}
        )

    def with_roles(self, roles: Mapping[str, ColumnRole]) -> "CleaningOptions":
        """Return a copy of these options with additional role overrides."""
        return replace(self, roles={**self.roles, **roles})

    def role_of(self, column: StructField) -> ColumnRole:
        """Return the role override, or the first role matching the normalized name and type."""
        if column.name in self.roles:
            return self.roles[column.name]
        if "date" in column.name:
            return ColumnRole.DATE
        if "id" in column.name:
            return ColumnRole.ID
        if column.name in NUMBER_COLUMNS:
            return ColumnRole.NUMBER
        return (
            ColumnRole.TEXT
            if isinstance(column.dataType, StringType)
            else ColumnRole.OTHER
        )

    def reading(self, column: StructField) -> Column:
        """Return the expression that cleans the column according to its role."""
        return _PARSERS_BY_ROLE[self.role_of(column)](column, self)


def normalize_column_name(name: str) -> str:
    """Trim and lowercase a column name."""
    return name.strip(WHITE_SPACE).lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising ValueError if any of them collide."""
    names = [normalize_column_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Column names become equal when tidied: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    float_columns = [
        c.name for c in df.schema if isinstance(c.dataType, (FloatType, DoubleType))
    ]
    if not float_columns:
        return df
    return df.withColumns(
        {name: when(~isnan(named(name)), named(name)) for name in float_columns}
    )


def clean_columns_by_role(
    df: DataFrame,
    roles: Collection[ColumnRole] = tuple(ColumnRole),
    options: CleaningOptions | None = None,
) -> DataFrame:
    """Apply role-specific cleaning to columns whose role is in ``roles``. Supports streaming."""
    options = options or CleaningOptions()
    exprs = [
        (
            options.reading(column)
            if options.role_of(column) in roles
            else named(column.name)
        )
        for column in df.schema
    ]
    return df.select(exprs).toDF(*df.columns)


def normalize_text_columns(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Normalize all string columns not in ``exclude``, regardless of role. Supports streaming."""
    string_columns = [c.name for c in df.schema if isinstance(c.dataType, StringType)]
    roles = {
        name: ColumnRole.OTHER if name in exclude else ColumnRole.TEXT
        for name in string_columns
    }
    return clean_columns_by_role(df, [ColumnRole.TEXT], CleaningOptions(roles))


def _as_text(column: StructField) -> Column | str:
    is_string = isinstance(column.dataType, StringType)
    return column.name if is_string else named(column.name).cast("string")


def _parse_date_column(column: StructField, options: CleaningOptions) -> Column:
    if isinstance(column.dataType, (DateType, TimestampType, TimestampNTZType)):
        return named(column.name).cast("timestamp_ntz")
    parsed = parse_date(
        _as_text(column), options.day_first, tuple(options.date_formats)
    )
    if not options.guess_dates:
        return parsed
    return coalesce(
        parsed, guess_date(_as_text(column), options.date_habits.get(column.name, ()))
    )


def _parse_id_column(column: StructField, options: CleaningOptions) -> Column:
    if isinstance(column.dataType, IntegralType):
        return named(column.name).cast("long")
    return parse_id(_as_text(column))


def _parse_number_column(column: StructField, options: CleaningOptions) -> Column:
    if isinstance(column.dataType, NumericType):
        value = named(column.name).cast("double")
        return value if options.strict_numbers else F.abs(value)
    return (parse_number_strictly if options.strict_numbers else parse_number)(
        _as_text(column)
    )


_PARSERS_BY_ROLE = {
    ColumnRole.DATE: _parse_date_column,
    ColumnRole.ID: _parse_id_column,
    ColumnRole.NUMBER: _parse_number_column,
    ColumnRole.TEXT: lambda column, options: tidy(_as_text(column)),
    ColumnRole.OTHER: lambda column, options: named(column.name),
}
