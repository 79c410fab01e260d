"""Test block-wise prefix scans, ranks and quantiles against single-task Spark windows and NumPy."""

import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, last

from tablewright.operators.imputation import forward_fill, get_forward_filled_rows
from tablewright.operators.profiling import describe
from tablewright.operators.quantiles import quantiles
from tablewright.operators.ranking import dense_rank, top_levels
from tablewright.operators.running import TOTAL, position, running
from tests.comparison import assert_same_rows

INFINITY = float("inf")


@pytest.fixture(scope="module")
def scattered(frame):
    """Return rows with keys spanning the 64-bit range, skewed groups and long runs of nulls."""
    rng = random.Random(7)
    keys = {-(2**63), 2**63 - 1} | {
        rng.choice([-1, 1]) * rng.getrandbits(rng.choice([6, 17, 20, 34, 50, 63]))
        for _ in range(400)
    }
    rows = [
        (
            key,
            rng.choice(["hot", "hot", None, f"g{rng.randrange(40)}"]),
            rng.choice([None] * 6 + [5, rng.randrange(-(10**12), 10**12)]),
        )
        for key in keys
    ]
    return frame(rows, "key long, team string, value long")


@pytest.mark.parametrize(
    ("value_type", "rising"),
    [
        (
            "double",
            [-INFINITY, -1e308, -1, -5e-324, 0, 5e-324, 1, 1.0000001, 1e308, INFINITY],
        ),
        (
            "decimal(10,2)",
            [Decimal("-0.01"), Decimal(0), Decimal("0.01"), Decimal("99999999.99")],
        ),
        ("date", [date(1, 1, 1), date(1970, 1, 1), date(9999, 12, 31)]),
        (
            "timestamp_ntz",
            [datetime(y, 1, 1, microsecond=n) for y in (1969, 2025) for n in (0, 1)],
        ),
    ],
)
def test_position_preserves_sort_order(frame, value_type, rising):
    df = frame(rising, f"value {value_type}")
    positions = [
        pos for (pos,) in df.orderBy("value").select(position(df, "value")).collect()
    ]
    assert positions == sorted(set(positions))


def test_position_rejects_string_columns(frame):
    with pytest.raises(TypeError, match="no number or time"):
        position(frame(["a"], "value string"), "value")


def test_running_total_in_descending_order(scattered, any_size):
    window = Window.orderBy(desc("key")).rowsBetween(Window.unboundedPreceding, 0)
    totals_df = running(scattered, TOTAL, col("value"), "total", "key", descending=True)
    assert_same_rows(
        totals_df, scattered.withColumn("total", F.sum("value").over(window))
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_forward_fill_propagates_across_empty_blocks(scattered, any_size, groups):
    window = (
        Window.partitionBy(*groups)
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = scattered.withColumn(
        "value", last("value", ignorenulls=True).over(window)
    )
    assert_same_rows(
        forward_fill(scattered.repartition(5), "value", "key", groups), expected
    )


def test_forward_fill_distinguishes_keys_with_same_position(frame):
    close_rows = [(Decimal(10**19 + n), n) for n in (2, 5, 1, 3)]
    df = frame(
        [*close_rows, (Decimal(10**25), None), (None, None)],
        "key decimal(30), value int",
    )
    filled_df = forward_fill(df, "value", "key")
    assert sorted(row.value for row in filled_df.collect()) == [1, 2, 3, 5, 5, 5]


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_dense_rank_and_top_levels_match_window_rank(scattered, any_size, groups):
    window = Window.partitionBy(*groups).orderBy(desc_nulls_last("value"))
    expected = scattered.withColumn("rnk", F.dense_rank().over(window).cast("long"))
    assert_same_rows(dense_rank(scattered, "value", groups), expected)
    for n in (1, 3):
        assert_same_rows(
            top_levels(scattered, "value", n, groups), expected.filter(f"rnk <= {n}")
        )


def test_top_levels_for_extreme_n(scattered):
    assert top_levels(scattered, "value", 0).count() == 0
    assert top_levels(scattered, "value", 5000).count() == scattered.count()


def test_quantiles_are_exact(frame, any_size):
    rng = random.Random(3)
    samples = {
        "wide": [rng.lognormvariate(0, 30) * rng.choice([-1, 1]) for _ in range(201)],
        "dense": [1e9 + rng.randrange(300) / 1000 for _ in range(200)],
        "tied": [0.0] * 50 + [1.0, 2.0],
        None: [1.0, 2.0, 4.0, 9.0],
        "single": [3.0],
    }
    rows = [
        (team, value) for team, values in samples.items() for value in [*values, None]
    ]
    df = frame([*rows, ("empty", None)], "team string, value double")
    probs = {"lowest": 0, "tenth": 0.1, "median": 0.5, "highest": 1}
    actual = {
        team: rest for team, *rest in quantiles(df, "value", probs, ["team"]).collect()
    }
    assert actual == {
        team: pytest.approx(
            np.quantile(values, list(probs.values())).tolist(), rel=1e-14
        )
        for team, values in samples.items()
    }


def test_describe(frame):
    df = frame(
        [
            (
                10**15 + 1,
                Decimal("10.00"),
                float("nan"),
                datetime(1970, 1, 1, 0, 1),
                "x",
            ),
            (10**15 + 3, Decimal("10.05"), None, datetime(1970, 1, 1, 0, 2), "y"),
        ],
        "big long, pay decimal(10,2), nothing double, seen timestamp_ntz, note string",
    )
    stats = {row.column_name: row for row in describe(df).collect()}
    assert set(stats) == {"big", "pay", "nothing", "seen"}
    assert (stats["big"].mean, stats["big"].std) == (10**15 + 2, 1.41)
    assert (stats["pay"].mean, stats["pay"].median) == (10.02, 10.02)
    assert tuple(stats["nothing"])[1:] == (0, *[None] * 7)
    assert (stats["seen"].q1, stats["seen"].std) == (75, None)


def test_describe_rounds_large_decimals_half_to_even(frame):
    df = frame([Decimal("53355.82"), Decimal("74671279.23")], "pay decimal(10,2)")
    (stats,) = describe(df).collect()
    assert (stats.mean, stats.median, stats.q1) == (
        37362317.52,
        37362317.52,
        18707836.67,
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_filling_only_null_rows_matches_full_forward_fill(
    scattered, groups, monkeypatch
):
    expected = forward_fill(scattered, "value", "key", groups, "filled").filter(
        "value IS NULL"
    )
    monkeypatch.setattr(
        "tablewright.operators.running.is_small", lambda df: "_end" in df.columns
    )
    assert_same_rows(
        get_forward_filled_rows(scattered, "value", "key", "filled", groups), expected
    )
