"""Hash-ordered running totals and row replication for groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, shiftright

from airside.session import get_shuffle_partitions


def hash_range_bucket(spark: SparkSession, hash_value: Column) -> Column:
    """Map a 64-bit hash to equal-width, order-preserving buckets, with at least one bucket per shuffle partition."""
    return shiftright(hash_value, 64 - get_shuffle_partitions(spark).bit_length())


def explode_copies(df: DataFrame, key: str) -> DataFrame:
    """Replicate each row ``copies`` times with a zero-based ``copy`` index, spreading large counts across tasks."""
    last_index = col("copies") - 1
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        df.withColumn(
            "copy",
            explode(sequence(lit(0), least(last_index, lit(num_partitions - 1)))),
        )
        .repartition(num_partitions, key, "copy")
        .withColumn("copy", explode(sequence("copy", last_index, lit(num_partitions))))
        .drop("copies")
    )


def bucket_offsets(df: DataFrame, key: str, amount: Column) -> DataFrame:
    """Sum ``amount`` per ``key`` and bucket (``piece``) as ``piece_total``, and add each bucket's ``piece_offset``.

    The offset is the total of the key's preceding buckets. Adding it to a running total within the bucket gives the
    running total for the whole key.
    """
    totals = df.groupBy(key, "piece").agg(F.sum(amount).alias("piece_total"))
    running_total = F.sum("piece_total").over(Window.partitionBy(key).orderBy("piece"))
    return totals.withColumn("piece_offset", running_total - col("piece_total"))
