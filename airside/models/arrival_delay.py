"""Predict arrival delay at gate departure as the departure delay plus a learned en-route change."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

from airside.functions.numbers import clamp
from airside.models.features import category_hasher
from airside.sources.scratch import materialize

_FEATURES = ("reporting_airline", "origin", "dest", "slack_band", "depdelay_band")

# Clip the label so that outliers (rare long holds, reporting errors) do not skew the least-squares fit.
_MAX_CHANGE_MINUTES = 40

# Regularization strength: a category with about this many flights has its observed effect shrunk by half.
_PRIOR_FLIGHTS = 30

_CRUISE_MILES_PER_MINUTE = 8


@dataclass(frozen=True)
class ArrivalDelayModel:
    """A fitted ridge regression."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, flights: DataFrame, path: str) -> "ArrivalDelayModel":
        """Train on flights where both signed delays are non-null, and save the model to a new directory.

        Flights with identical features are aggregated into one weighted sample, which preserves the least-squares fit.
        """
        delay_change = clamp(
            col("arrdelay") - col("depdelay"), -_MAX_CHANGE_MINUTES, _MAX_CHANGE_MINUTES
        )
        samples = (
            _with_bands(flights).filter(delay_change.isNotNull()).groupBy(*_FEATURES)
        )
        samples = samples.agg(
            avg(delay_change).alias("label"), count("*").alias("count")
        )
        # Two pseudo-samples with null features and labels centred on zero keep the model defined on empty input.
        smoothing = flights.sparkSession.range(2, numPartitions=1).selectExpr(
            "id - 0.5D AS label", "1L AS count"
        )
        samples = materialize(samples.unionByName(smoothing, allowMissingColumns=True))
        penalty = _PRIOR_FLIGHTS / samples.agg(F.sum("count")).first()[0]
        regression = LinearRegression(
            weightCol="count",
            regParam=penalty,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        )
        pipeline = Pipeline(stages=[category_hasher(_FEATURES), regression]).fit(
            samples
        )
        pipeline.save(path)
        return cls(pipeline)

    @classmethod
    def load(cls, path: str) -> "ArrivalDelayModel":
        """Load a model saved by `train`."""
        return cls(PipelineModel.load(path))

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add ``predicted_arrdelay`` in minutes. It is null only where ``depdelay`` is null."""
        prediction = (col("depdelay") + col("prediction")).alias("predicted_arrdelay")
        return self.pipeline.transform(_with_bands(flights)).select(
            *flights.columns, prediction
        )


def mean_absolute_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the MAE in minutes of the ``model`` and of a ``baseline`` that predicts no change in delay."""
    prediction_cols = {"model": "predicted_arrdelay", "baseline": "depdelay"}
    errors = [
        avg(F.abs(col(column) - col("arrdelay"))).alias(name)
        for name, column in prediction_cols.items()
    ]
    return predictions.agg(*errors).first().asDict()


def _with_bands(flights: DataFrame) -> DataFrame:
    slack = col("crselapsedtime") - col("distance") / _CRUISE_MILES_PER_MINUTE
    return flights.withColumns(
        {
            "slack_band": floor(clamp(slack, 0, 120) / 3),
            "depdelay_band": floor(clamp(col("depdelay"), -10, 120) / 10),
        }
    )
