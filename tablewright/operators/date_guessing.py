"""Free-form date parsing that infers day/month order from similarly formatted values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.columns import named
from tablewright.functions.dates import parse_date
from tablewright.functions.free_dates import (
    date_separator,
    date_tokens,
    fits_day_first,
    fits_month_first,
    infer_timestamp,
    time_of_day,
)
from tablewright.operators.joins import join_lookup
from tablewright.operators.reshape import stack
from tablewright.operators.sizing import stage_for_size_stats
from tablewright.sources.scratch import stage


def guess_dates(
    df: DataFrame, text_col: str, source_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``guessed`` (a nullable timestamp without time zone) and ``basis`` (how it was parsed).

    ``03.04.2021`` is ambiguous, but if its source also contains ``24.09.2021`` and nothing like
    ``09.24.2021``, that source's dot-separated dates are day-first. The order is chosen by majority
    vote of the unambiguous values, per source and separator; ties default to month-first.
    ``basis`` is "only reading", "day first", "month first" or "unreadable".

    Args:
        source_cols: columns that identify a value's source, such as its table and column.
    """
    features = stage(_with_format_features(df, text_col))
    group_cols = [*source_cols, "_separator"]
    basis = expr("""CASE WHEN guessed IS NULL THEN 'unreadable'
                WHEN NOT (_day_fits AND _month_fits) OR day(guessed) = month(guessed)
                     THEN 'only reading'
                WHEN _day_wins THEN 'day first' ELSE 'month first' END""")
    return (
        join_lookup(
            features,
            stage_for_size_stats(_vote_on_date_order(features, group_cols)),
            group_cols,
            null_safe=True,
        )
        .withColumn("guessed", infer_timestamp("_tokens", "_time", named("_day_wins")))
        .select(*map(named, df.columns), "guessed", basis.alias("basis"))
    )


def day_first_separators(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[str, ...]]:
    """Return the separators that :func:`guess_dates` would treat as day-first, per text column.

    As in that function, only values that match no known date format count toward the vote.
    """
    if not columns:
        return {}
    unpivoted = stack(df, {name: [named(name)] for name in columns}, ["column", "text"])
    unparsed = stage(
        unpivoted.filter(named("text").isNotNull() & parse_date("text").isNull())
    )
    votes = _vote_on_date_order(
        _with_format_features(unparsed, "text"), ["column", "_separator"]
    )
    day_first_rows = sorted(votes.filter("_day_wins").collect())
    return {
        name: tuple(sep for column, sep, _ in day_first_rows if column == name)
        for name in columns
    }


def _with_format_features(df: DataFrame, text_col: str) -> DataFrame:
    extractors = {
        "_tokens": date_tokens,
        "_time": time_of_day,
        "_separator": date_separator,
    }
    return df.withColumns(
        {name: extract(text_col) for name, extract in extractors.items()}
    ).withColumns(
        {
            "_day_fits": fits_day_first("_tokens"),
            "_month_fits": fits_month_first("_tokens"),
        }
    )


def _vote_on_date_order(features: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    is_day_first = expr("count_if(_day_fits) > count_if(_month_fits) AS _day_wins")
    return features.groupBy(*group_cols).agg(is_day_first)
