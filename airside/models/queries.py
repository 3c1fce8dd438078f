"""Entry points that run each model on a dataset directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from airside.dataset import Dataset
from airside.models.arrival_delay import ArrivalDelayModel, mean_absolute_errors
from airside.models.delay_risk import DelayRiskModel, area_under_roc
from airside.models.features import (
    SCHEDULE_FEATURES,
    split_at_latest_year,
    with_departure_hour,
)
from airside.models.peer_groups import airport_peer_groups
from airside.models.rotation_repair import repair_rotations
from airside.models.traffic_forecast import backtest
from airside.schema import FLIGHT_KEY
from airside.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)


def delay_risk_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on earlier years and score the latest year's flights with their probability of arriving late."""
    train_df, test_df = split_at_latest_year(
        with_departure_hour(Dataset(spark, data_dir).flights("arrdelayminutes"))
    )
    model = DelayRiskModel.train(
        train_df, SCHEDULE_FEATURES, model_path or _scratch_path(spark)
    )
    was_delayed = when(col("arrdelayminutes").isNotNull(), col("isdelayed")).alias(
        "was_delayed"
    )
    scored_df = model.score(test_df).select(
        *FLIGHT_KEY, was_delayed, "delay_probability"
    )
    log.info(
        "Area under the ROC curve on the latest year: %.4f",
        area_under_roc(scored_df, "was_delayed"),
    )
    return scored_df


def arrival_delay_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on earlier years and predict the latest year's arrival delays from data available at departure."""
    delay_cols = ("depdelay", "arrdelay")
    flights = Dataset(spark, data_dir).flights(
        *delay_cols, "crselapsedtime", "distance"
    )
    train_df, test_df = split_at_latest_year(flights.dropna(subset=delay_cols))
    model = ArrivalDelayModel.train(train_df, model_path or _scratch_path(spark))
    predictions = model.predict(test_df).select(
        *FLIGHT_KEY, *delay_cols, "predicted_arrdelay"
    )
    log.info(
        "Mean absolute errors on the latest year: %s", mean_absolute_errors(predictions)
    )
    return predictions


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into four groups by delay and cancellation behaviour."""
    return airport_peer_groups(
        Dataset(spark, data_dir).flights(
            "depdelayminutes", "arrdelayminutes", "cancelled"
        )
    )


def daily_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's forecast and actual departures for the last four weeks of history."""
    return backtest(Dataset(spark, data_dir).flights())


def aircraft_rotation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scheduled leg, inferring the tail number where the reported one is missing or breaks a rotation."""
    return repair_rotations(Dataset(spark, data_dir).timed_flights("tail_number"))


def _scratch_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/fitted"
