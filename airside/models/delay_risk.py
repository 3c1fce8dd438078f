"""Predict the probability of a late arrival by logistic regression on categorical features known in advance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airside.models.features import category_hasher
from airside.sources.scratch import materialize

# Precision of the zero-mean prior on each category's effect. Shrinkage weakens as the category's flight count grows.
_PRIOR_PRECISION = 25


@dataclass(frozen=True)
class DelayRiskModel:
    """A fitted delay classifier. Scoring is a plain projection, so it works on batch and streaming DataFrames."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls, flights: DataFrame, features: Sequence[str], path: str
    ) -> "DelayRiskModel":
        """Fit ``isdelayed`` on categorical ``features``, save to a new directory and return the reloaded model.

        Flights with identical features and label are aggregated into one weighted sample, so the cost of an optimizer
        pass does not grow with flight volume.
        """
        label = col("isdelayed").cast("long").alias("label")
        samples = flights.dropna(subset="arrdelayminutes").groupBy(*features, label)
        # One pseudo-sample per class, with null features, keeps the model defined on empty or single-class input.
        smoothing = flights.sparkSession.range(2, numPartitions=1).selectExpr(
            "id AS label", "1L AS count"
        )
        samples = materialize(
            samples.count().unionByName(smoothing, allowMissingColumns=True)
        )
        penalty = _PRIOR_PRECISION / samples.agg(F.sum("count")).first()[0]
        regression = LogisticRegression(
            weightCol="count",
            regParam=penalty,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        Pipeline(stages=[category_hasher(features), regression]).fit(samples).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "DelayRiskModel":
        """Load a model saved by `train`."""
        return cls(PipelineModel.load(path))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``delay_probability``. Null features are ignored."""
        probability = vector_to_array("probability")[1].alias("delay_probability")
        return self.pipeline.transform(df).select(*df.columns, probability)


def area_under_roc(scored_df: DataFrame, label_col: str) -> float:
    """Return the ROC AUC of ``delay_probability`` where the boolean ``label_col`` is non-null. Chance level is 0.5."""
    labelled_df = scored_df.select(
        "delay_probability", col(label_col).cast("double").alias("label")
    ).dropna()
    return BinaryClassificationEvaluator(rawPredictionCol="delay_probability").evaluate(
        labelled_df
    )
