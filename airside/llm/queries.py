"""Queries that run the operators with production settings on a directory of corpus tables.

The directory must contain the tables a query reads, each stored as ``<name>.parquet``: ``documents`` (doc_id, text,
lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from airside.llm.decontamination import with_contamination
from airside.llm.expressions import text_or_empty
from airside.llm.identifiers import IDENTIFIERS
from airside.llm.language_id import train_language_model, with_language
from airside.llm.licenses import with_licenses
from airside.llm.mixing import MixtureConfig, cycled_weights, plan_mixture
from airside.llm.near_duplicates import duplicate_groups
from airside.llm.personal_data import TERM_KIND, risky_terms, with_sanitized_text
from airside.llm.quality_classifier import train_quality_model, with_quality_score
from airside.llm.quality_rules import (
    learn_thresholds,
    sketch_signals,
    with_quality_metrics,
    with_verdict,
)
from airside.llm.sharding import with_shards
from airside.llm.url_filter import with_url_verdict
from airside.sources.scratch import materialize

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
MIXTURE_CONFIG = MixtureConfig(volume=1.5, max_epochs=2, shards=SHARDS)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a limit is already configured.

    Each task holds several copies of a batch off-heap, which causes executor memory pressure at Spark's default size.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read a Parquet table from the corpus directory."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from `URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = with_url_verdict(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity and whether deduplication keeps it."""
    return duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram benchmark matches, with a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        col("longest_match.n_words").alias("longest_match_words"),
        col("longest_match.start").alias("longest_match_start"),
        col("longest_match.item_id").alias("longest_match_item"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mixture of 1.5x the corpus size, in at most two epochs."""
    plan = plan_mixture(
        read_table(spark, data_dir, "documents"),
        cycled_weights(SOURCE_WEIGHTS),
        MIXTURE_CONFIG,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of the identifier spans, and all spans to mask."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_sanitized_text(docs, risky_terms(docs)).select(
        "doc_id",
        *[count_spans(identifier.kind) for identifier in IDENTIFIERS],
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of near-equal byte size, with a checksum for verifying stored shards."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return with_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text", checksum),
        SHARDS,
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and verdict under the base rules and its language and source thresholds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    metrics = materialize(with_quality_metrics(docs).drop("text"))
    return with_verdict(metrics, learn_thresholds(sketch_signals(metrics))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_in_fold(4, 2).alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_in_fold(5, 0).alias("held_out")
    )
    model = train_quality_model(
        docs.filter("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return with_quality_score(docs, model).select(
        "doc_id", "held_out", "score", predicted
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions a tracked license, and all terms of use detected in it."""
    return with_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        array_join(array_sort(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )


def _is_in_fold(num_folds: int, fold_index: int) -> Column:
    """Check whether the CRC32 of the document id maps to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold_index
    )
