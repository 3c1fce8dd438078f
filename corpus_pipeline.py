"""Build training shards from a document corpus: clean, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

CORPUS must contain ``documents.parquet`` and ``benchmark.parquet``. OUTPUT must not exist yet.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from airside.llm.decontamination import drop_contaminated
from airside.llm.mixing import cycled_weights, mix_documents
from airside.llm.near_duplicates import drop_near_duplicates
from airside.llm.quality_rules import drop_poor_documents
from airside.llm.queries import (
    MIXTURE_CONFIG,
    SHARDS,
    SOURCE_WEIGHTS,
    prepare_session,
    read_table,
)
from airside.llm.sharding import with_shards, write_shards
from airside.session import make_session
from airside.sources.scratch import Step


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or an outlier for its language and source.

    Identical rows are either all kept or all dropped.
    """
    prepare_session(spark)
    return drop_poor_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Documents with no words never count as duplicates."""
    prepare_session(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each document appears at most twice and keeps its id. Documents with no words are dropped.
    """
    return mix_documents(docs, cycled_weights(SOURCE_WEIGHTS), MIXTURE_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``size``, ``shard`` and ``slot`` columns for every row, including duplicates."""
    return with_shards(docs, SHARDS)


# Every stage preserves extra columns, accepts nulls in any column, and returns empty output for empty input.
STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixture", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory for the next."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        checkpoint = checkpoint.followed_by(result) if checkpoint else Step(result)
        docs = checkpoint.rows
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("corpus")
    parser.add_argument("output")
    args = parser.parse_args()
    write_shards(run(make_session("corpus-pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
