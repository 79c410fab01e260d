"""Probabilistic record linkage for customer records (Fellegi and Sunter, JASA 1969).

Each field of a pair is assigned a comparison level (its ``grade``), weighted by how much likelier
that level is for a true match than for a random pair. The probability of random agreement depends
on the value's frequency, so a shared "counter guest" or capital city is weak evidence. The level
probabilities for true matches (m-probabilities) are learned without labels, by expectation
maximisation over the counts of the comparison patterns.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, when

from tablewright.functions.columns import named
from tablewright.operators.joins import Lookup, join_lookups
from tablewright.operators.linking import link_equal, link_one_edit_apart
from tablewright.operators.reshape import union_all
from tablewright.operators.sizing import stage_for_size_stats
from tablewright.session import concurrently
from tablewright.sources.scratch import stage

# Maps each compared field to its fuzzy level (between "same" and "different") and SQL condition.
_FUZZY_MATCH_RULES = {
    "name": ("typo", "levenshtein(name, first_name, 2) >= 0"),
    "city": ("typo", "levenshtein(city, first_city, 1) >= 0"),
    "signup_day": ("swapped", "either_way = first_either_way"),
}
FIELDS = tuple(_FUZZY_MATCH_RULES)

# A numeric date key that is unchanged when the day and month are swapped.
_SWAP_INVARIANT_DATE_KEY = """year(signup_day) * 10000 + least(month(signup_day), day(signup_day)) * 100
                 + greatest(month(signup_day), day(signup_day))"""

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 1000


def _comparison_levels(field: str) -> tuple[str, str, str]:
    return "same", _FUZZY_MATCH_RULES[field][0], "different"


@dataclass(frozen=True)
class MatchModel:
    """The prior log odds that a random pair matches, and each comparison level's m-probability."""

    prior_log_odds: float
    grade_probabilities: dict[str, dict[str, float]]

    def probability(self) -> Column:
        """Return the match probability for a row of :func:`compare_candidate_pairs`."""
        log_likelihood_terms = [
            f"IF({field}_grade = '{level}', ln({probability!r}D), 0)"
            for field, levels in self.grade_probabilities.items()
            for level, probability in levels.items()
        ]
        log_odds = f"{self.prior_log_odds!r}D - log_chance + {' + '.join(log_likelihood_terms)}"
        return expr(f"1 / (1 + exp(-({log_odds})))")

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per field and comparison level, with its probability among true matches."""
        rows = [
            {"field": field, "grade": level, "probability": probability}
            for field, levels in self.grade_probabilities.items()
            for level, probability in levels.items()
        ]
        df = spark.createDataFrame(pa.Table.from_pylist(rows))
        return df.withColumn("prior_log_odds", lit(self.prior_log_odds))


def compare_candidate_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Return candidate pairs of cleaned customer records, with comparison levels and ``log_chance``.

    Each record is paired with the first record that has the same name. It is also paired with the
    first whose name is equal or one edit away, blocking on city, on signup day (allowing a
    day/month swap), or on both city and signup day.
    """
    records = records.withColumn("either_way", expr(_SWAP_INVARIANT_DATE_KEY))
    blocking_passes = [partial(link_equal, records, "customer_id", ["name"])]
    for blocking_keys in (["city"], ["either_way"], ["city", "signup_day"]):
        blocking_passes.append(
            partial(link_equal, records, "customer_id", ["name", *blocking_keys])
        )
        blocking_passes.append(
            partial(link_one_edit_apart, records, "customer_id", "name", blocking_keys)
        )
    candidate_dfs = concurrently(records.sparkSession, blocking_passes)
    links_df = stage(union_all(candidate_dfs).distinct())

    first_df = records.withColumnRenamed("customer_id", "id")
    first_df = first_df.toDF(*(f"first_{name}" for name in first_df.columns))
    frequency_lookups = [
        Lookup(
            stage_for_size_stats(
                first_df.groupBy(key).agg(count("*").alias(f"{key}_count"))
            ),
            [key],
        )
        for key in (f"first_{field}" for field in FIELDS)
    ]
    pairs_df = join_lookups(
        links_df, [Lookup(records, ["customer_id"]), Lookup(first_df, ["first_id"])]
    )
    level_columns = {f"{field}_grade": _grade(field) for field in FIELDS}
    compared_df = pairs_df.withColumns(level_columns).drop(
        *FIELDS, "either_way", "first_either_way"
    )
    compared_df = join_lookups(
        stage_for_size_stats(compared_df), frequency_lookups, row_id="customer_id"
    )
    log_chance = " + ".join(
        _log_random_match_probability(field, record_count) for field in FIELDS
    )
    return compared_df.selectExpr(
        "customer_id", "first_id", *level_columns, f"{log_chance} AS log_chance"
    )


def _grade(field: str) -> Column:
    fuzzy_level, condition = _FUZZY_MATCH_RULES[field]
    is_exact_match = named(field) == named(f"first_{field}")
    return (
        when(is_exact_match, "same")
        .when(expr(condition), fuzzy_level)
        .when(~is_exact_match, "different")
        .otherwise("unknown")
    )


def _log_random_match_probability(field: str, record_count: int) -> str:
    """Return SQL for the log u-probability, estimated from the value's frequency outside the pair."""
    other_count = f"first_{field}_count - IF({field}_grade = 'same', 2, 1)"
    frequency = f"({other_count} + 0.5D) / {max(record_count, 1)}"
    return f"IF({field}_grade IN ('same', '{_FUZZY_MATCH_RULES[field][0]}'), ln({frequency}), 0)"


def train(pairs: DataFrame, record_count: int) -> MatchModel:
    """Fit the model from pair counts per comparison pattern, collecting a few thousand rows at most."""
    level_columns = [f"{field}_grade" for field in FIELDS]
    rounded_log_chance = expr("round(log_chance, 1) AS log_chance")
    patterns = pairs.groupBy(*level_columns, rounded_log_chance).count().collect()
    counts = np.array([row["count"] for row in patterns], dtype=float)
    log_chance = np.array([row["log_chance"] for row in patterns], dtype=float)
    one_hot_levels = np.array(
        [
            [
                [row[f"{f}_grade"] == level for level in _comparison_levels(f)]
                for f in FIELDS
            ]
            for row in patterns
        ],
        dtype=float,
    ).reshape(len(patterns), len(FIELDS), 3)

    total_pairs = record_count * (record_count - 1) / 2
    posterior = np.full(len(patterns), 0.5)
    for _ in range(_MAX_ITERATIONS):
        expected_matches = posterior * counts
        prior_log_odds = np.log(
            (expected_matches.sum() + 1) / (total_pairs - expected_matches.sum() + 1)
        )
        level_counts = np.tensordot(expected_matches, one_hot_levels, axes=1) + 1
        likelihood = level_counts / level_counts.sum(axis=1, keepdims=True)
        log_odds = (
            prior_log_odds
            - log_chance
            + np.tensordot(one_hot_levels, np.log(likelihood))
        )
        previous_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.allclose(posterior, previous_posterior, rtol=0, atol=_TOLERANCE):
            break
    else:
        logging.getLogger(__name__).warning(
            "The match model had not settled after %d iterations", _MAX_ITERATIONS
        )
    m_probabilities = {
        f: dict(zip(_comparison_levels(f), row))
        for f, row in zip(FIELDS, likelihood.tolist())
    }
    return MatchModel(float(prior_log_odds), m_probabilities)
