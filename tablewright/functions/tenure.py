"""Column expressions for years of service and tenure tiers."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import current_date, timestamp_diff, when

from tablewright.functions.columns import accepts_name
from tablewright.functions.dates import timestamp_ntz_literal

# Minimum completed years of service for each tier above Bronze.
SILVER_MIN_TENURE = 3
GOLD_MIN_TENURE = 6


@accepts_name
def completed_years(since: Column, as_of: datetime | None = None) -> Column:
    """Count whole years from ``since`` to ``as_of`` (default today); negative if ``since`` is later.

    A year is complete once the anniversary's month, day and time are reached.
    """
    end = current_date() if as_of is None else timestamp_ntz_literal(as_of)
    return timestamp_diff("YEAR", since, end).cast("int")


@accepts_name
def tenure_tier(years: Column, null_tier: str | None = "Gold") -> Column:
    """Map completed years to Bronze, Silver or Gold, using ``null_tier`` for nulls."""
    return (
        when(years < SILVER_MIN_TENURE, "Bronze")
        .when(years < GOLD_MIN_TENURE, "Silver")
        .when(years >= GOLD_MIN_TENURE, "Gold")
        .otherwise(null_tier)
    )
