"""Test the operators that split large groups against plain Python reference implementations."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from airside.operators.ordered import (
    materialize_with_position,
    position_bucket,
    with_preceding_aggregates,
    with_previous_row,
)
from airside.operators.quantiles import exact_quantiles, value_counts
from airside.operators.rotations import resolve_chains
from airside.session import temporary_settings
from tests.comparison import assert_same_rows, sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[float]]:
    rng = Random(3)
    group_sizes = {"hot": 400, None: 31, "pair": 2, "single": 1}
    return {
        key: [rng.randint(-200, 200) / 4 for _ in range(size)]
        for key, size in group_sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        (key, step, value)
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    return spark.createDataFrame(records, "key string, step int, value double")


@pytest.mark.parametrize("piece_size", [1, 7, 1000])
def test_running_totals_accumulate_across_buckets(rows, groups, piece_size):
    totals_df = with_preceding_aggregates(
        rows,
        ["key"],
        ["step"],
        floor(col("step") / piece_size),
        F.sum,
        total=col("value"),
    )
    expected = [
        (key, *entry)
        for key, values in groups.items()
        for entry in enumerate([None, *accumulate(values[:-1])])
    ]
    assert collect_sorted_rows(totals_df.select("key", "step", "total")) == sort_rows(
        expected
    )


def test_finds_previous_row_when_hot_key_is_split_across_buckets(spark, rows, groups):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        positioned_df = materialize_with_position(rows, ["key", "step"])
    assert (
        positioned_df.filter("key = 'hot'").select(position_bucket()).distinct().count()
        == 4
    )

    lagged_df = with_previous_row(
        positioned_df, ["key"], ["position"], position_bucket(), ["value"]
    )
    expected = [
        (key, *entry)
        for key, values in groups.items()
        for entry in enumerate([None, *values[:-1]])
    ]
    assert collect_sorted_rows(
        lagged_df.select("key", "step", "previous.value")
    ) == sort_rows(expected)


def test_quantiles_use_linear_interpolation(rows, groups):
    probabilities = {"lowest": 0.0, "median": 0.5, "tail": 0.99, "highest": 1.0}
    quantiles_df = exact_quantiles(
        value_counts(rows, ["key"], col("value")), ["key"], probabilities
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(quantiles_df), sort_rows(expected))


def test_weighted_values_propagate_along_long_chain(spark):
    links = [
        (position, position - 1 if position % 20 else None, 0.9, position + 1.0)
        for position in range(30)
    ]
    chains_df = spark.createDataFrame(
        links, "position long, parent long, weight double, minutes double"
    )
    expected = {}
    for position, parent, weight, minutes in links:
        expected[position] = minutes + weight * expected.get(parent, 0)
    assert_same_rows(
        collect_sorted_rows(
            resolve_chains(chains_df, ["minutes"]).select("position", "minutes")
        ),
        list(expected.items()),
    )
