"""Ridge regression of log salary on age and tenure, with a separate intercept per department.

Training needs a single aggregation, which computes each department's sufficient statistics. The
slopes are solved from the pooled within-department covariances, a fixed-size matrix. The
intercepts stay in a DataFrame, so the model scales to any number of departments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, element_at, exp, expr, lit, when

from tablewright.functions.dates import epoch_seconds, timestamp_ntz_literal
from tablewright.operators.joins import join_lookup
from tablewright.sources.scratch import stage

_SECONDS_PER_DECADE = 10 * 365.25 * 86400

# Age and tenure are in decades. Nulls are imputed as 0 and flagged by a missing-value indicator.
_FEATURES = (
    "zeroifnull(_age)",
    "zeroifnull(_age * _age)",
    "double(_age IS NULL)",
    "zeroifnull(_tenure)",
    "zeroifnull(_tenure * _tenure)",
    "double(_tenure IS NULL)",
)

# A small L2 penalty keeps the slopes finite when features are constant or there are few rows.
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class SalaryModel:
    """Feature slopes, department intercepts (``dep_id``, ``_level``) and a fallback intercept."""

    as_of: datetime
    slopes: tuple[float, ...]
    levels: DataFrame
    common_level: float

    def predict(self, employees: DataFrame) -> DataFrame:
        """Add a ``predicted_salary`` column."""
        intercept = coalesce("_level", lit(self.common_level))
        return (
            join_lookup(_with_features(employees, self.as_of), self.levels, "dep_id")
            .withColumn(
                "predicted_salary",
                exp(intercept + _weighted_sum(self.slopes, _FEATURES)),
            )
            .drop("_age", "_tenure", "_level")
        )


def train(training_df: DataFrame, as_of: datetime) -> SalaryModel | None:
    """Fit the model on employees with a positive salary, or return None if there are none."""
    terms = [*_FEATURES, "ln(salary)"]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    means = ", ".join(f"avg(t{i})" for i in range(len(terms)))
    moments = ", ".join(f"sum(t{i} * t{j}) - sum(t{i}) * avg(t{j})" for i, j in pairs)
    department_stats = stage(
        _with_features(training_df.filter("salary > 0"), as_of)
        .selectExpr("dep_id", *(f"{term} AS t{i}" for i, term in enumerate(terms)))
        .groupBy("dep_id")
        .agg(
            expr("count(*) AS n"),
            expr(f"array({means}) AS means"),
            expr(f"array({moments}) AS moments"),
        )
    )
    pooled_means = ", ".join(f"sum(n * means[{i}]) / sum(n)" for i in range(len(terms)))
    pooled_moments = ", ".join(f"sum(moments[{i}])" for i in range(len(pairs)))
    global_means, packed_moments = department_stats.selectExpr(
        f"array({pooled_means})", f"array({pooled_moments})"
    ).first()
    if global_means[0] is None:
        return None

    scatter = np.zeros((len(terms), len(terms)))
    for (i, j), moment in zip(pairs, packed_moments):
        scatter[i, j] = scatter[j, i] = moment
    ridge = _RIDGE_PENALTY * np.eye(len(_FEATURES))
    slopes = tuple(
        np.linalg.solve(scatter[:-1, :-1] + ridge, scatter[:-1, -1]).tolist()
    )
    explained = _weighted_sum(slopes, [f"means[{i}]" for i in range(len(_FEATURES))])
    intercepts = department_stats.select(
        "dep_id", (element_at("means", -1) - explained).alias("_level")
    )
    return SalaryModel(
        as_of,
        slopes,
        intercepts,
        global_means[-1] - float(np.dot(slopes, global_means[:-1])),
    )


def _with_features(employees: DataFrame, as_of: datetime) -> DataFrame:
    """Add age and tenure features, clamped to plausible ranges so outliers can't distort the fit."""
    tenure = (
        epoch_seconds(timestamp_ntz_literal(as_of)) - epoch_seconds("join_date")
    ) / _SECONDS_PER_DECADE
    return employees.withColumns(
        {"_age": _clamp(expr("age / 10 - 4"), -3, 4), "_tenure": _clamp(tenure, 0, 5)}
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _weighted_sum(weights: Sequence[float], terms: Sequence[str]) -> Column:
    return expr(
        " + ".join(f"{weight!r}D * {term}" for weight, term in zip(weights, terms))
    )
