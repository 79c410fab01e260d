"""Cleaning pipeline: normalize a table, quarantine rows with null ids, impute nulls and report."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import desc, explode, lit, when
from pyspark.sql.types import IntegralType, StructType

from tablewright.functions.columns import (
    all_not_null,
    any_not_null,
    literal_map,
    named,
    quoted,
)
from tablewright.operators.imputation import (
    FORWARD_FILL_METHOD,
    FillValue,
    apply_fills,
    plan_fills,
)
from tablewright.operators.joins import Lookup, join_lookup, join_lookups
from tablewright.operators.profiling import (
    empty_columns,
    null_counts,
    with_missing_share,
)
from tablewright.operators.reshape import with_pushdown_barrier, stack, union_all
from tablewright.operators.roles import (
    CleaningOptions,
    ColumnRole,
    nan_to_null,
    clean_columns_by_role,
    normalize_headers,
    normalize_text_columns,
)
from tablewright.operators.sizing import stage_for_size_stats, repartition_small_input
from tablewright.session import concurrently
from tablewright.sources.scratch import stage

# Output dataset names for the complete and incomplete rows.
CLEAN, INCOMPLETE = "clean_data", "incomplete"

# The number of clean rows that each row of a weighted part represents.
WEIGHT_COLUMN = "_uses"

_KEY_SAMPLE_SIZE = 200

_ROW_COUNT_EXPRS = (
    "count(*) AS total_rows",
    "count_if(_is_clean) AS clean_rows",
    "count_if(_has_value AND NOT _is_clean) AS incomplete_rows",
)


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which all of the given columns are null."""
    return df.filter(any_not_null(columns))


def find_all_null_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that are null in every row, or an empty list if there are no rows."""
    null_cols = empty_columns(df, columns)
    return [] if len(null_cols) == len(columns) and df.isEmpty() else null_cols


class CleaningRun:
    """Cleans a table as if its lookups had been left-joined to it first.

    Logically, it drops all-null rows and columns, normalizes headers and text, parses dates and
    ids, quarantines rows with a null id and parses numbers in the remaining rows. Physically, each
    lookup is cleaned before the join, so its rows are processed only once, and statistics weight
    each lookup row by its reference count, so no report needs the joined table. Every step is
    evaluated lazily.

    Args:
        df: the table to clean.
        lookups: maps each integer id column of the table to the lookup table keyed by it.
        carried: passthrough columns that identify a row but aren't data, such as a line number.
        options: settings for assigning column roles and parsing values.
        dropped: the columns to treat as all-null, for when ``df`` is only a subset of the data.
            By default they are detected from ``df``.
    """

    def __init__(
        self,
        df: DataFrame,
        lookups: Mapping[str, DataFrame] | None = None,
        carried: Sequence[str] = (),
        options: CleaningOptions | None = None,
        dropped: Sequence[str] | None = None,
    ) -> None:
        passthrough_roles = dict.fromkeys(carried, ColumnRole.OTHER)
        self._spark = df.sparkSession
        self._options = (options or CleaningOptions()).with_roles(passthrough_roles)
        self._table = nan_to_null(normalize_headers(df))
        self._lookups = {
            key: nan_to_null(normalize_headers(t)) for key, t in (lookups or {}).items()
        }
        self._carried = list(carried)
        self._given_dropped = dropped
        self._has_text = any(
            dtype == "string" for _, dtype in self._table.drop(*carried).dtypes
        )
        self._weighed: dict[str, DataFrame] = {}
        self._own = [name for name in self._table.columns if name not in carried]
        self._roles = {
            name: self._options.role_of(self._table.schema[name]) for name in self._own
        }
        for key, lookup in self._lookups.items():
            self._roles |= self._lookup_roles(key, lookup)
        for input_df in (self._table, *self._lookups.values()):
            self._options = self._options.fitted_to(input_df)

    # Columns

    def _lookup_roles(self, key: str, lookup: DataFrame) -> dict[str, ColumnRole]:
        roles = {
            c.name: self._options.role_of(c) for c in lookup.schema if c.name != key
        }
        is_integer = isinstance(self._table.schema[key].dataType, IntegralType)
        if (
            not is_integer
            or self._roles.get(key) is not ColumnRole.ID
            or ColumnRole.ID in roles.values()
        ):
            raise ValueError(
                f"Join the lookup on {key!r} first: it must have one id, an integer"
            )
        if duplicate_cols := sorted(roles.keys() & self._roles.keys()):
            raise ValueError(
                f"The lookup on {key!r} repeats columns: {', '.join(duplicate_cols)}"
            )
        return roles

    def _details(self, key: str) -> list[str]:
        return [name for name in self._lookups[key].columns if name != key]

    def _keys_for(self, columns: Sequence[str]) -> list[str]:
        """Return the join keys of lookups containing any of ``columns``, or all keys if empty."""
        return [
            key
            for key in self._lookups
            if not columns or {*columns} & {*self._details(key)}
        ]

    @cached_property
    def dropped(self) -> list[str]:
        """The columns that are null in every joined row before cleaning."""
        if self._given_dropped is not None:
            return list(self._given_dropped)
        lookup_tasks = [partial(self._dropped_details, key) for key in self._lookups]
        results = concurrently(self._spark, [lambda: self._dropped_own, *lookup_tasks])
        return [name for names in results for name in names]

    @cached_property
    def _dropped_own(self) -> list[str]:
        if self._given_dropped is not None:
            return [name for name in self._given_dropped if name in self._own]
        return find_all_null_columns(self._table, self._own)

    def _dropped_details(self, key: str) -> list[str]:
        """Return the lookup columns that are null in every referenced row.

        A small sample of keys usually rules out every column; only the rest need a full scan.
        """
        lookup = self._lookups[key]
        foreign_keys = self._table.select(named(key)).dropna()
        sample_keys = ", ".join(
            str(row[0]) for row in foreign_keys.take(_KEY_SAMPLE_SIZE)
        )
        if not sample_keys:
            return [] if self._table.isEmpty() else self._details(key)
        sample_df = lookup.filter(f"{quoted(key)} IN ({sample_keys})")
        candidate_cols = empty_columns(sample_df, self._details(key))
        return empty_columns(
            lookup.join(foreign_keys.distinct(), key, "left_semi"), candidate_cols
        )

    @property
    def roles(self) -> Mapping[str, ColumnRole]:
        """The role of each data column of the table and its lookups."""
        return self._roles

    @property
    def required_ids(self) -> list[str]:
        """The id columns that must be non-null for a row to count as complete."""
        retained_cols = [name for name in self._own if name not in self._dropped_own]
        return [name for name in retained_cols if self._roles[name] is ColumnRole.ID]

    @property
    def clean_schema(self) -> StructType:
        """The schema of :meth:`clean`, which does not depend on the data."""
        lookup_fields = [
            c
            for key in self._lookups
            for c in self._cleaned(key).schema
            if c.name != key
        ]
        return StructType([*self._complete.schema, *lookup_fields])

    # Rows

    def clean(self, *columns: str) -> DataFrame:
        """Return the complete rows before imputation. Pass ``columns`` to skip unneeded joins.

        Dropped columns are still present, as nulls.
        """
        joined = self._with_clean_details(self._complete, self._keys_for(columns))
        return joined.select(*map(named, columns)) if columns else joined

    def filled(self) -> DataFrame:
        """Like :meth:`clean`, with nulls imputed from the statistics of all complete rows."""
        fills = self._all_fills
        return apply_fills(
            self._with_clean_details(self._parsed, list(self._lookups)), fills
        )

    def gaps(self) -> DataFrame:
        """Like :meth:`clean`, with non-null lookup values replaced by true, for counting nulls."""
        lookups = []
        for key in self._lookups:
            not_null_flags = {
                name: when(all_not_null([name]), True) for name in self._details(key)
            }
            lookups.append(
                Lookup(self._cleaned(key).withColumns(not_null_flags), [key])
            )
        return join_lookups(self._complete, lookups, sized=True)

    def incomplete(self) -> DataFrame:
        """Return rows missing an id, with text normalized and dates parsed but numbers left raw."""
        return self._as_set_aside(
            stage_for_size_stats(self._lacking) if self._lookups else self._lacking
        )

    def datasets(self, fill: bool = False) -> dict[str, DataFrame]:
        """Return the clean and incomplete output datasets, without the dropped columns."""
        outputs = {
            CLEAN: self.filled() if fill else self.clean(),
            INCOMPLETE: self.incomplete(),
        }
        return {name: df.drop(*self.dropped) for name, df in outputs.items()}

    def preview(self, n: int, order_by: str) -> dict[str, DataFrame]:
        """Return the first ``n`` imputed and incomplete rows, applying the limit before joining."""
        fills = self._all_fills
        complete_df, incomplete_df = (
            stage_for_size_stats(df.orderBy(named(order_by)).limit(n))
            for df in (self._parsed, self._lacking)
        )
        return {
            CLEAN: apply_fills(
                self._with_clean_details(complete_df, list(self._lookups)), fills
            ),
            INCOMPLETE: self._as_set_aside(incomplete_df),
        }

    @cached_property
    def _with_ids(self) -> DataFrame:
        """The non-empty rows, with ids parsed and all other columns still raw."""
        df = drop_empty_rows(self._table, self._own)
        if not self._has_text:
            return clean_columns_by_role(df, [ColumnRole.ID], self._options)
        id_fields = [
            field for field in df.schema if self._roles.get(field.name) is ColumnRole.ID
        ]
        parse_exprs = {field.name: self._options.reading(field) for field in id_fields}
        return with_pushdown_barrier(df, parse_exprs)

    @cached_property
    def _is_complete(self) -> Column:
        return all_not_null(self.required_ids)

    @cached_property
    def _complete(self) -> DataFrame:
        df = self._with_ids.filter(self._is_complete)
        return self._read(
            repartition_small_input(df, *self._carried) if self._has_text else df
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        """The complete rows, staged for reuse if the table has text columns."""
        return stage(self._complete) if self._has_text else self._complete

    @cached_property
    def _lacking(self) -> DataFrame:
        return self._with_ids.filter(~self._is_complete)

    def _read(self, df: DataFrame) -> DataFrame:
        return clean_columns_by_role(
            df, [ColumnRole.DATE, ColumnRole.NUMBER, ColumnRole.TEXT], self._options
        )

    def _cleaned(self, key: str) -> DataFrame:
        """Return a cleaned lookup, reusing its staged rows if available to avoid reparsing."""
        if key in self._weighed:
            return self._weighed[key].drop(WEIGHT_COLUMN)
        return self._read(repartition_small_input(self._lookups[key], key))

    def _with_clean_details(
        self, complete_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        if keys and not self._has_text:
            # Repartition first: the join makes narrow rows much wider, multiplying downstream work.
            complete_df = repartition_small_input(complete_df, *self.required_ids)
        key_counts = {
            key: df.withColumn("count", named(WEIGHT_COLUMN))
            for key, df in self._weighed.items()
        }
        lookups = [
            Lookup(self._cleaned(key), [key], uses=key_counts.get(key)) for key in keys
        ]
        return join_lookups(complete_df, lookups, sized=True)

    def _as_set_aside(self, incomplete_df: DataFrame) -> DataFrame:
        """Join lookups to the incomplete rows, then clean. With so few rows, this order is cheaper."""
        lookups = [Lookup(df, [key]) for key, df in self._lookups.items()]
        joined = join_lookups(incomplete_df, lookups, sized=True)
        return normalize_text_columns(
            clean_columns_by_role(joined, [ColumnRole.DATE], self._options),
            self._carried,
        )

    # Statistics

    def weighted_parts(self, *columns: str) -> list[tuple[DataFrame, list[str]]]:
        """Return the clean data as (DataFrame, column names) pairs covering ``columns`` (default: all).

        The parts are the table and each lookup's referenced rows, with a :data:`WEIGHT_COLUMN`.
        """
        keys = self._keys_for(columns)
        complete_df = self._parsed
        self._weigh([key for key in keys if key not in self._weighed])
        parts = [(complete_df.withColumn(WEIGHT_COLUMN, lit(1)), self._own)]
        parts += [(self._weighed[key], self._details(key)) for key in keys]
        return [
            (part, [c for c in part_cols if not columns or c in columns])
            for part, part_cols in parts
        ]

    def _weigh(self, keys: Sequence[str]) -> None:
        """Count references for all join keys in one pass and stage each lookup's referenced rows."""
        if not keys:
            return
        references = stack(
            self._parsed, {key: [named(key)] for key in keys}, ["_lookup", "_key"]
        )
        key_counts = stage_for_size_stats(references.groupBy("_lookup", "_key").count())

        def stage_weighted_lookup(key: str) -> DataFrame:
            weights = (
                key_counts.filter(named("_lookup") == key)
                .drop("_lookup")
                .toDF(key, WEIGHT_COLUMN)
            )
            return stage(join_lookup(weights, self._cleaned(key), key, balanced=True))

        self._weighed |= zip(
            keys,
            concurrently(
                self._spark, [partial(stage_weighted_lookup, k) for k in keys]
            ),
        )

    def fills(self, *columns: str) -> dict[str, FillValue]:
        """Return the fill values for the given columns (default: all)."""
        date_cols = [name for name in self._own_dates if not columns or name in columns]
        tasks = [
            partial(
                plan_fills,
                part,
                {c: self._roles[c] for c in part_cols if c not in date_cols},
                WEIGHT_COLUMN,
            )
            for part, part_cols in self.weighted_parts(*columns)
        ]
        tasks.append(partial(self._latest_dates, date_cols))
        dropped, *fill_plans = concurrently(self._spark, [lambda: self.dropped, *tasks])
        return {
            name: fills[name]
            for fills in fill_plans
            for name in fills
            if name not in dropped
        }

    def _latest_dates(self, columns: Sequence[str]) -> dict[str, FillValue]:
        latest = {
            name: self._census.latest[self._own_dates.index(name)] for name in columns
        }
        return {
            name: FillValue(FORWARD_FILL_METHOD, date)
            for name, date in latest.items()
            if date
        }

    @property
    def _own_dates(self) -> list[str]:
        return [name for name in self._own if self._roles[name] is ColumnRole.DATE]

    @cached_property
    def _marked(self) -> DataFrame:
        """All rows, with ``_has_value`` and ``_is_clean`` flags."""
        df = self._table.withColumn("_has_value", any_not_null(self._own))
        df = clean_columns_by_role(df, [ColumnRole.ID], self._options)
        return df.withColumn("_is_clean", named("_has_value") & self._is_complete)

    @cached_property
    def _census(self) -> Row:
        """Row counts, plus the ``nulls`` and ``latest`` dates of the clean rows, in a single pass.

        If the table has text columns, only the staged clean rows are counted, to avoid reparsing.
        """
        if self._has_text:
            df = self._parsed.selectExpr("*", "true AS _has_value", "true AS _is_clean")
        else:
            df = self._read(self._marked)
        nulls = ", ".join(
            f"count_if(_is_clean AND {quoted(name)} IS NULL)" for name in self._own
        )
        latest = ", ".join(
            f"max(IF(_is_clean, {quoted(name)}, NULL))" for name in self._own_dates
        )
        agg_exprs = f"array({nulls}) AS nulls", f"array({latest}) AS latest"
        return df.selectExpr(*_ROW_COUNT_EXPRS, *agg_exprs).first()

    @cached_property
    def _all_fills(self) -> dict[str, FillValue]:
        return self.fills()

    @cached_property
    def _null_counts(self) -> DataFrame:
        (_, *lookup_parts), stats = self.weighted_parts(), self._census
        table_counts = self._listed(
            dict(zip(self._own, stats.nulls)), "column_name", "missing_count"
        )
        table_counts = table_counts.withColumn(
            "row_count", lit(stats.clean_rows).cast("long")
        )
        counts = union_all(
            [
                table_counts,
                *(null_counts(*part, WEIGHT_COLUMN) for part in lookup_parts),
            ]
        )
        return counts.filter(~named("column_name").isin(self.dropped))

    def _listed(self, counts: Mapping[str, int], *names: str) -> DataFrame:
        entries = explode(literal_map(counts, "bigint")).alias(*names)
        return self._spark.range(0, 1, 1, 1).select(entries)

    # Reports

    def summary(self) -> DataFrame:
        """Return the input and output row and column counts as ``metric`` and ``value``."""
        counts = (
            self._marked.selectExpr(*_ROW_COUNT_EXPRS).first()
            if self._has_text
            else self._census
        )
        metrics = {
            "total_rows": counts.total_rows,
            "total_columns": len(self._roles),
            "clean_rows": counts.clean_rows,
            "clean_columns": len(self._roles) - len(self.dropped),
            "incomplete_rows": counts.incomplete_rows,
        }
        return self._listed(metrics, "metric", "value")

    def missing_report(self) -> DataFrame:
        """Return each retained column's null count before imputation, highest percentage first."""
        return _build_missing_value_report(self._null_counts)

    def fill_log(self) -> DataFrame:
        """Return ``column_name``, ``method`` and ``filled_values`` for each imputed column."""
        return _build_imputation_log(self._all_fills, self._null_counts)

    def report(self, fill: bool) -> dict[str, DataFrame]:
        """Return the :meth:`datasets` and their three reports, keyed by name."""
        empty_fill_log = self._spark.range(0).selectExpr(
            "'' AS column_name", "'' AS method", "id AS filled_values"
        )
        # Build the reports first: they stage the cleaned lookups, which the datasets then join.
        reports = {
            "fill_log": self.fill_log() if fill else empty_fill_log,
            "missing_report": self.missing_report(),
            "summary": self.summary(),
        }
        return self.datasets(fill) | reports


class CombinedCleaningRun:
    """Unions a run's clean rows with ``precleaned_df`` and imputes them as one table.

    The statistics come from the run's weighted parts, so the joined rows are never staged.
    """

    def __init__(self, run: CleaningRun, precleaned_df: DataFrame) -> None:
        unit_weight_df = precleaned_df.withColumn(WEIGHT_COLUMN, lit(1))
        parts = [
            (
                union_all(
                    df.select(*map(named, retained_cols), WEIGHT_COLUMN)
                    for df in (part, unit_weight_df)
                ),
                retained_cols,
            )
            for part, part_cols in run.weighted_parts()
            if (
                retained_cols := [name for name in part_cols if name not in run.dropped]
            )
        ]
        tasks = [
            partial(
                plan_fills,
                part,
                {name: run.roles[name] for name in part_cols},
                WEIGHT_COLUMN,
            )
            for part, part_cols in parts
        ]
        fill_plans = concurrently(precleaned_df.sparkSession, tasks)
        self._fills = {
            name: fill for fills in fill_plans for name, fill in fills.items()
        }
        self._null_counts = stage(
            union_all(null_counts(*part, WEIGHT_COLUMN) for part in parts)
        )
        self._rows = run.clean().unionByName(precleaned_df)

    def filled(self) -> DataFrame:
        """Return all rows, with nulls imputed from the combined statistics."""
        return apply_fills(self._rows, self._fills)

    def missing_report(self) -> DataFrame:
        """Like :meth:`CleaningRun.missing_report`, for the combined rows."""
        return _build_missing_value_report(self._null_counts)

    def fill_log(self) -> DataFrame:
        """Like :meth:`CleaningRun.fill_log`, for the combined rows."""
        return _build_imputation_log(self._fills, self._null_counts)


def _build_missing_value_report(counts: DataFrame) -> DataFrame:
    report = with_missing_share(counts).drop("row_count")
    return report.orderBy(desc("missing_pct"), "column_name")


def _build_imputation_log(
    fills: Mapping[str, FillValue], counts: DataFrame
) -> DataFrame:
    methods = literal_map({name: fill.method for name, fill in fills.items()}, "string")
    return (
        counts.withColumn("method", methods[named("column_name")])
        .selectExpr("column_name", "method", "missing_count AS filled_values")
        .filter("method IS NOT NULL AND filled_values > 0")
    )
