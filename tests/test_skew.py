"""Test that skew-aware joins match regular joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from airside.operators.skew import (
    MAX_BROADCAST_BYTES,
    broadcast_or_salted_join,
    bloom_filter_predicate,
    with_group_totals,
)
from airside.sources.scratch import Step
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where half the rows share one key, with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    for name, value in {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session.range(4000).selectExpr(
        "struct(if(id % 2 = 0, NULL, id % 500) AS value) AS key", "id"
    )


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_group_totals_match_window_aggregation(rows):
    totals_df = with_group_totals(
        rows, "key", "id", having=col("total") > 16_000, total=F.sum("id")
    )
    expected_df = rows.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    ).filter("total > 16000")
    assert collect_sorted_rows(totals_df.drop("key")) == collect_sorted_rows(
        expected_df.drop("key")
    )
    assert get_max_partition_rows(totals_df) < 500


@pytest.mark.parametrize("max_bytes", [MAX_BROADCAST_BYTES, 0])
def test_broadcast_and_salted_joins_match_regular_join(rows, max_bytes):
    lookup = Step(rows.filter("id < 100").groupBy("key").count())
    joined_df = broadcast_or_salted_join(rows, lookup, "key", "id", "left", max_bytes)
    assert collect_sorted_rows(joined_df.drop("key")) == collect_sorted_rows(
        rows.join(lookup.rows, "key", "left").drop("key")
    )
    assert get_max_partition_rows(joined_df) <= 500


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(100_000).filter(
        bloom_filter_predicate(Step(spark.range(1000)), "id")
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() < 1300
    )
    assert (
        spark.range(100)
        .filter(bloom_filter_predicate(Step(spark.range(0)), "id"))
        .isEmpty()
    )
