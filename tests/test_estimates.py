"""Test that sketch estimates stay within their error bounds relative to the exact results."""

from collections import Counter
from random import Random

import numpy as np

from airside.operators.events import live_events
from airside.reports.queries import (
    approx_distinct_aircraft,
    approx_route_delay_quantiles,
)
from airside.streaming.totals import NoisyFlights
from tests.builders import MicroBatchFeeder, make_event
from tests.comparison import collect_sorted_rows


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    job = NoisyFlights(str(tmp_path / "noisy"))
    feeder = MicroBatchFeeder(
        spark,
        tmp_path,
        "flight_events",
        lambda df, progress: job.start(live_events(df), progress),
    )
    frequent_counts_per_batch = [
        {"EARLY": 51, "STEADY": 17, "QUIET": 39},
        {"STEADY": 17, "STUCK": 3000},
        {"STEADY": 17, "LATE": 51},
    ]
    exact_counts = Counter()
    for batch_index, frequent_counts in enumerate(frequent_counts_per_batch):
        batch_counts = Counter(frequent_counts) + Counter(
            f"RARE{batch_index}-{i}" for i in range(2300)
        )
        records = [
            make_event(offset, 0, flight_id=flight_id)
            for offset, flight_id in enumerate([None, *batch_counts.elements()])
        ]
        feeder.deliver_twice(*records)
        exact_counts += batch_counts

    heavy_hitters = collect_sorted_rows(job.read(spark))
    assert [flight_id for flight_id, _, _ in heavy_hitters] == [
        "EARLY",
        "LATE",
        "STEADY",
        "STUCK",
    ]
    for flight_id, estimate, total in heavy_hitters:
        assert total == exact_counts.total()
        assert 0 <= exact_counts[flight_id] - estimate <= job.max_error * total
    assert spark.read.parquet(f"{job.folder}/*").count() <= 2 / job.max_error
