"""Feature engineering and train/test splitting for the delay models."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airside.functions.calendar import hour_of_day
from airside.operators.enrichment import filter_valid_dates
from airside.sources.scratch import materialize

# Categorical features available from the schedule alone.
SCHEDULE_FEATURES = (
    "reporting_airline",
    "origin",
    "dest",
    "dep_hour",
    "dayofweek",
    "month",
)

_HASHED_FEATURES = 2**14


def category_hasher(columns: Sequence[str]) -> FeatureHasher:
    """Build a hasher from categorical columns to ``features``. It needs no vocabulary or handling of unseen values."""
    return FeatureHasher(
        inputCols=columns,
        categoricalCols=columns,
        numFeatures=_HASHED_FEATURES,
        outputCol="features",
    )


def with_departure_hour(flights: DataFrame) -> DataFrame:
    """Add ``dep_hour`` so that enriched flights have all `SCHEDULE_FEATURES`."""
    return flights.withColumn("dep_hour", hour_of_day(col("crsdeptime")))


def split_at_latest_year(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flights with valid dates into a training set (earlier years) and a test set (the latest year)."""
    flights = materialize(filter_valid_dates(flights))
    latest_year = flights.agg(F.max("year")).first()[0]
    return flights.filter(col("year") < latest_year), flights.filter(
        col("year") == latest_year
    )
