"""Test model accuracy on held-out flights and check that held-out data never leaks into training."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, xxhash64

from airside.dataset import Dataset
from airside.models import queries
from airside.models.arrival_delay import ArrivalDelayModel
from airside.models.peer_groups import airport_peer_groups
from airside.models.rotation_repair import repair_rotations
from airside.models.traffic_forecast import backtest
from airside.operators.cleaning import clean
from airside.operators.enrichment import enrich
from airside.schema import FLIGHT_KEY
from tests.builders import make_df, make_report, write_dataset
from tests.comparison import assert_same_rows, collect_sorted_rows

FLIGHT_NUMBER_COLUMN = "flight_number_reporting_airline"


@pytest.fixture(scope="module")
def sample_dir(samples):
    return str(samples / "sf0.01")


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_arrival_model_beats_departure_delay_baseline(spark, sample_dir):
    flights = queries.arrival_delay_model(spark, sample_dir).toArrow().to_pandas()
    mae = (
        flights[["predicted_arrdelay", "depdelay"]]
        .sub(flights.arrdelay, axis=0)
        .abs()
        .mean()
    )
    assert np.isfinite(flights.predicted_arrdelay).all()
    assert mae.predicted_arrdelay <= 0.75 * mae.depdelay


@pytest.mark.parametrize(
    "query", [queries.delay_risk_model, queries.arrival_delay_model]
)
def test_latest_year_outcomes_do_not_leak_into_predictions(
    spark, tmp_path_factory, query
):
    def make_completed_flight(number: int, delay: int, **overrides: object) -> dict:
        return make_report(
            number,
            depdelay="5",
            arrdelay=str(delay),
            arrdelayminutes=str(delay),
            airtime=str(delay),
            **overrides,
        )

    def get_predictions(delay: int) -> list[tuple]:
        training = [
            make_completed_flight(number, number % 30, flightdate="2023-03-04")
            for number in range(60)
        ]
        holdout = [
            make_completed_flight(1, delay),
            make_completed_flight(
                2, delay, origin="NEW", reporting_airline=None, crsdeptime=None
            ),
        ]
        predictions_df = query(
            spark,
            write_dataset(
                tmp_path_factory.mktemp("years"), flights_raw=training + holdout
            ),
        )
        return collect_sorted_rows(
            predictions_df.select(FLIGHT_NUMBER_COLUMN, predictions_df.columns[-1])
        )

    on_time_predictions = get_predictions(delay=0)
    assert len(on_time_predictions) == 2 and all(
        np.isfinite(value) for _, value in on_time_predictions
    )
    assert_same_rows(get_predictions(delay=300), on_time_predictions)


def test_reloaded_arrival_model_matches_fitted_model(spark, tmp_path):
    reports = [
        make_report(number, depdelay=str(number), arrdelay=str(number - 10))
        for number in range(200)
    ]
    flights_df = clean(make_df(spark, "flights_raw", reports))
    predictions_df = ArrivalDelayModel.train(
        flights_df, str(tmp_path / "model")
    ).predict(flights_df)
    assert collect_sorted_rows(
        ArrivalDelayModel.load(str(tmp_path / "model")).predict(flights_df)
    ) == collect_sorted_rows(predictions_df)
    assert predictions_df.where("abs(predicted_arrdelay - arrdelay) > 0.5").isEmpty()


def test_peer_group_clusters_are_converged_and_compact(spark, sample_dir):
    airports = queries.airport_delay_clusters(spark, sample_dir).toArrow().to_pandas()
    features = airports.drop(columns=["origin", "cluster_id"])
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(airports.cluster_id).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == airports.cluster_id).all()
    assert squared_distances.min(axis=1).sum() <= 0.65 * (scaled.to_numpy() ** 2).sum()


def test_airports_with_identical_features_share_a_cluster(spark):
    flight_counts = {"AAA": 20, "BBB": 25, "SMALL": 19}
    reports = [
        make_report(number, origin=origin)
        for origin, count in flight_counts.items()
        for number in range(count)
    ]
    clusters_df = airport_peer_groups(
        enrich(clean(make_df(spark, "flights_raw", reports))), restarts=1
    )
    assert collect_sorted_rows(clusters_df) == [
        (origin, 0.0, 0.0, 0.0, 0.0, 0) for origin in ("AAA", "BBB")
    ]


def test_held_out_days_do_not_leak_into_forecasts(spark):
    training = [
        make_report(flightdate=str(date(2024, 1, 1) + timedelta(day)))
        for day in range(28)
    ]
    holdout_spike = [
        make_report(number, flightdate="2024-02-25", origin=code)
        for number in range(50)
        for code in ("AAA", "NEW")
    ]
    forecasts = collect_sorted_rows(
        backtest(enrich(clean(make_df(spark, "flights_raw", training + holdout_spike))))
    )
    expected = [
        ("AAA", date(2024, 1, 29) + timedelta(day), 50 * (day == 27), 1.0)
        for day in range(28)
    ]
    assert_same_rows(forecasts, expected)


def test_assigns_legs_to_aircraft_with_matching_rotation_gap(spark, tmp_path):
    def make_rotation(airports: str, tails: list[str | None]) -> list[dict]:
        return [
            make_report(
                origin=origin,
                dest=dest,
                tail_number=tail,
                crsdeptime=f"{hour}00",
                crselapsedtime="30",
            )
            for hour, (origin, dest, tail) in enumerate(
                zip(airports, airports[1:], tails), 1
            )
        ]

    reports = (
        make_rotation("ABCD", ["T1", None, "T1"])
        + make_rotation("EFGHIJKLMN", ["T2"] * 4 + ["TYPO"] + ["T2"] * 4)
        + make_rotation("OPQRSTUVWXY", ["T3"] * 4 + ["SPARE"] * 2 + ["T3"] * 4)
        + make_rotation("ZA", [""])
    )
    airports = [
        {"airport_code": leg["origin"], "utc_offset_minutes": 0} for leg in reports
    ]
    repaired_df = queries.aircraft_rotation_repair(
        spark, write_dataset(tmp_path, flights_raw=reports, airports=airports)
    )
    assert repaired_df.count() == len(reports)
    assert collect_sorted_rows(
        repaired_df.where("repair != 'kept'").select(
            "origin", "reported_tail", "tail_number", "repair"
        )
    ) == [
        ("B", None, "T1", "filled"),
        ("I", "TYPO", "T2", "corrected"),
        ("S", "SPARE", "T3", "swapped"),
        ("T", "SPARE", "T3", "swapped"),
        ("Z", "", None, "unresolved"),
    ]


def test_recovers_most_masked_tail_numbers(spark, sample_dir):
    flights_df = Dataset(spark, sample_dir).timed_flights("tail_number")
    is_masked = (xxhash64(*FLIGHT_KEY) % 100 == 0) & (col("tail_number") != "")
    repaired_df = repair_rotations(
        flights_df.withColumn("tail_number", when(~is_masked, col("tail_number")))
    )
    ground_truth_df = flights_df.where(is_masked).select(
        *FLIGHT_KEY, col("tail_number").alias("truth")
    )
    comparison_df = repaired_df.join(ground_truth_df, list(FLIGHT_KEY)).selectExpr(
        "tail_number = truth"
    )
    outcomes = Counter(is_correct for (is_correct,) in comparison_df.collect())
    assert outcomes[True] >= 0.8 * outcomes.total()
    assert outcomes[False] <= 0.03 * outcomes.total()
