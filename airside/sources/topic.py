"""Kafka and file sources for status records, all conforming to `TOPIC_RECORD_SCHEMA`."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airside.schema import TOPIC_RECORD_SCHEMA

# Without this limit, the connector uses a single task per topic partition regardless of volume.
_RECORDS_PER_TASK = 500_000


@dataclass(frozen=True)
class KafkaTopic:
    """A topic read from the earliest offset unless resuming from a checkpoint. Requires Spark's Kafka connector."""

    servers: str
    topic: str
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return the Kafka connector options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
            **self.extra_options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's retained records as a batch."""
        return from_kafka_rows(spark.read.load(format="kafka", **self.options()))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        return from_kafka_rows(spark.readStream.load(format="kafka", **self.options()))


@dataclass(frozen=True)
class RecordFolder:
    """A landing folder for Parquet files of topic records, such as the topic's archive."""

    path: str
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all files in the folder as a batch."""
        return spark.read.load(
            self.path,
            format="parquet",
            schema=TOPIC_RECORD_SCHEMA,
            **self.extra_options,
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read unprocessed files as a stream, oldest first."""
        return spark.readStream.load(
            self.path,
            format="parquet",
            schema=TOPIC_RECORD_SCHEMA,
            **self.extra_options,
        )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match `TOPIC_RECORD_SCHEMA`."""
    return kafka_df.select(
        col("partition").cast("long").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("broker_time"),
        col("value").cast("string").alias("payload"),
    )
