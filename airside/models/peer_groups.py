"""Cluster airports by delay and cancellation behaviour using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit

from airside.functions.numbers import or_zero
from airside.session import run_concurrently
from airside.sources.scratch import materialize


def airport_peer_groups(
    flights: DataFrame, num_groups: int = 4, min_flights: int = 20, restarts: int = 4
) -> DataFrame:
    """Return the delay profile and ``cluster_id`` of each origin with at least ``min_flights`` enriched flights.

    Features are standardized. K-means runs until cluster assignments stop changing. Because it can converge to a poor
    local optimum, the lowest-cost model of several ``restarts`` is used.
    """
    category = col("delaycategory")
    features = {
        "delay_rate": count_if("isdelayed") / count("*"),
        "cancel_rate": count_if(category == "Cancelled") / count("*"),
        "severe_rate": count_if(category == "Severe") / count("*"),
        "avg_dep_delay_min": or_zero(avg("depdelayminutes")),
    }
    profiles = materialize(
        flights.groupBy("origin")
        .agg(
            count("*").alias("flights"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .filter(col("flights") >= min_flights)
        .drop("flights")
        .sortWithinPartitions("origin")
    )
    # Spark's k-means fails with fewer than two distinct points.
    if len(profiles.drop("origin").distinct().take(2)) < 2:
        return profiles.withColumn("cluster_id", lit(0))

    vectors = VectorAssembler(inputCols=list(features), outputCol="profile").transform(
        profiles
    )
    scaled = (
        StandardScaler(inputCol="profile", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    k_means = partial(
        KMeans, k=num_groups, tol=0.0, maxIter=500, predictionCol="cluster_id"
    )
    fit_jobs = {
        f"seed {seed}": partial(k_means(seed=seed).fit, scaled)
        for seed in range(restarts)
    }
    best = min(
        run_concurrently(flights.sparkSession, fit_jobs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return best.transform(scaled).drop("profile", "features")
