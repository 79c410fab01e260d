"""Deterministic train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64

from tablewright.functions.columns import named

HOLDOUT_FRACTION = 0.2


def held_out(key: str, label: str) -> Column:
    """Return true for about 20% of the labelled rows, selected by a hash of the key alone."""
    threshold = int(-(2**63) + HOLDOUT_FRACTION * 2**64)
    return named(label).isNotNull() & (xxhash64(named(key)) < threshold)


def is_training(label: str) -> Column:
    """Return true for the labelled rows whose ``held_out`` column is false."""
    return named(label).isNotNull() & ~named("held_out")
