"""Quality rules with adaptive thresholds for each language and source.

Typical values vary by group: German words are long, and recipe sources repeat lines. The distribution of each signal
is therefore sketched per language and source, and a document is rejected if it falls far outside its group's
interquartile range. Unlike a fixed percentile cutoff, this rejects nothing from a group without outliers.

A sketch is a histogram with logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019). Sketches merge by adding
counts, so the thresholds are independent of partitioning and task completion order.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    inline,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from airside.llm.expressions import with_struct_fields
from airside.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    get_bytes_and_offsets,
    apply_text_udf,
    split_words,
    segment_sums,
)
from airside.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    unique_column_name,
)
from airside.sources.scratch import Step, materialize

SYMBOLS = b"#*$%&|<>"

# Each bucket spans 2%. Values below the minimum go in the first bucket, so a sketch has at most about 1,500 buckets.
_BUCKET_GROWTH, _SMALLEST_VALUE = 1.02, 1e-4

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Signal:
    """A ratio of two metrics. ``min_spread`` is the minimum interquartile range, since both quartiles are often 0."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=0.6, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", min_spread=0.03),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.12),
    Signal("repeated_words", "n_repeat_words", "n_words", min_spread=0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two global base rules and for deriving thresholds from sketches.

    Each threshold is ``spreads`` interquartile ranges beyond its quartile. A group with fewer than ``min_group``
    documents falls back to the merged sketch of its language, or to the corpus sketch if that is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.0
    min_group: int = 100


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics for the full text, tokenized on whitespace. All metrics are 0 for null or blank texts.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in a trigram that
    occurs more than once in the text).
    """
    return with_struct_fields(docs, apply_text_udf(_compute_metrics, _METRICS_SCHEMA))


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Count non-blank ``documents`` per ``lang``, ``source``, ``signal`` and ``bucket``.

    The union of sketches from several corpora is a sketch of the combined corpus, so new batches can be added
    incrementally without rescanning earlier ones.
    """

    def bucketize(signal: Signal) -> Column:
        value = greatest(_signal_value(signal), lit(_SMALLEST_VALUE))
        return struct(
            lit(signal.name).alias("signal"),
            ceil(log(_BUCKET_GROWTH, value)).alias("bucket"),
        )

    buckets = metrics.where("n_words > 0").select(
        "lang", "source", inline(array(*map(bucketize, SIGNALS)))
    )
    return buckets.groupBy(buckets.columns).agg(count("*").alias("documents"))


def learn_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``limits`` per ``lang`` and ``source``: a map from each signal to its ``low`` and ``high`` thresholds."""
    keys = ["signal", "bucket"]
    merged = sketches.groupingSets(
        [[*keys, "lang", "source"], [*keys, "lang"], keys], *keys, "lang", "source"
    )
    merged = merged.agg(
        F.sum("documents").alias("documents"),
        (2 - bit_count(grouping_id())).alias("level"),
    )
    limits = materialize(_compute_limits(merged, ["level", "lang", "source"], rules))

    reliable_limits = when(col("documents") >= rules.min_group, col("limits"))
    language_key = struct("lang").alias("language")
    group_limits = limits.where("level = 2").select(
        "lang", "source", language_key, reliable_limits.alias("of_group")
    )
    language_limits = limits.where("level = 1").select(
        language_key, reliable_limits.alias("of_language")
    )
    corpus_limits = limits.where("level = 0").select("limits").scalar()
    return salted_join(group_limits, language_limits, "language", "source").select(
        "lang",
        "source",
        map_from_entries(coalesce("of_group", "of_language", corpus_limits)).alias(
            "limits"
        ),
    )


def with_verdict(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Join the output of `with_quality_metrics` to its thresholds and add ``base_failed``, ``outliers`` and ``kept``.

    ``outliers`` lists the signals outside their inclusive limits. A document is kept if it has no outliers and passes
    the base rules, which null and blank texts fail. A null language or source forms its own group, and groups without
    thresholds are checked against the base rules only. Identical rows get identical verdicts.
    """
    key_col = unique_column_name(metrics, "group")
    limits_col = unique_column_name(metrics, "limits")
    join_key = struct("lang", "source")
    lookup = Step(
        thresholds.select(join_key.alias(key_col), col("limits").alias(limits_col))
    )
    joined = broadcast_or_salted_join(
        metrics.withColumn(key_col, join_key), lookup, key_col, "doc_id", "left"
    )

    def flag_outlier(signal: Signal) -> Column:
        limit = col(limits_col)[signal.name]
        value = _signal_value(signal)
        return when(
            (value > limit["high"]) | ((value < limit["low"]) & signal.two_sided),
            signal.name,
        )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    outliers = array_compact(array(*map(flag_outlier, SIGNALS)))
    verdict = {
        "base_failed": base_failed,
        "outliers": outliers,
        "kept": ~base_failed & (size(outliers) == 0),
    }
    return joined.withColumns(verdict).drop(key_col, limits_col)


def drop_poor_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the unmodified rows that pass `with_verdict`, using thresholds learned from the whole input.

    Duplicate rows each count toward the sketches, and empty input returns no rows. Metrics are computed twice to
    avoid storing or shuffling the texts.
    """
    metrics = with_quality_metrics(
        docs.select(struct("*").alias("document"), "doc_id", "text", "lang", "source")
    )
    thresholds = learn_thresholds(sketch_signals(metrics), rules)
    return with_verdict(metrics, thresholds, rules).where("kept").select("document.*")


def _signal_value(signal: Signal) -> Column:
    return try_divide(signal.numerator, signal.denominator)


def _compute_limits(
    sketches: DataFrame, keys: list[str], rules: QualityRules
) -> DataFrame:
    sketch_window = Window.partitionBy(*keys, "signal")
    cdf = F.sum("documents").over(sketch_window.orderBy("bucket")) / F.sum(
        "documents"
    ).over(sketch_window)

    def get_limits(signal: Signal) -> Column:
        buckets = when(col("signal") == signal.name, col("bucket"))
        q1, q3 = (
            F.pow(_BUCKET_GROWTH, F.min(when(col("rank") >= q, buckets)) - 0.5)
            for q in (0.25, 0.75)
        )
        margin = rules.spreads * greatest(q3 - q1, lit(signal.min_spread))
        return struct(
            lit(signal.name),
            struct((q1 - margin).alias("low"), (q3 + margin).alias("high")),
        )

    n_docs = (F.sum("documents") / len(SIGNALS)).alias("documents")
    return (
        sketches.withColumn("rank", cdf)
        .groupBy(keys)
        .agg(n_docs, array(*map(get_limits, SIGNALS)).alias("limits"))
    )


def _compute_metrics(texts: pa.Array) -> tuple:
    words = split_words(texts, WHITESPACE, fold_case=False)
    vocab_bytes, offsets = get_bytes_and_offsets(words.vocabulary)

    def count_per_document(byte_mask: np.ndarray) -> np.ndarray:
        return segment_sums(segment_sums(byte_mask, offsets)[words.ids], words.bounds)

    starts_code_point = (vocab_bytes & 0xC0) != 0x80
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))[vocab_bytes]
    lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.fill_null("").cast("binary").to_pylist()
    ]
    return (
        words.counts(),
        count_per_document(starts_code_point),
        count_per_document(is_symbol),
        [len(doc_lines) for doc_lines in lines],
        [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        segment_sums(_repeated_trigram_mask(words), words.bounds),
    )


def _repeated_trigram_mask(words: TokenizedTexts) -> np.ndarray:
    ids = words.ids
    doc_indices = words.owners()
    vocab_size = len(words.vocabulary)
    bigram_ids, _ = pd.factorize(
        (doc_indices[:-2] * vocab_size + ids[:-2]) * vocab_size + ids[1:-1]
    )
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    repeated_starts = starts[
        pd.Index(bigram_ids[starts] * vocab_size + ids[starts + 2]).duplicated(
            keep=False
        )
    ]
    mask = np.zeros(len(ids), bool)
    mask[repeated_starts] = mask[repeated_starts + 1] = mask[repeated_starts + 2] = True
    return mask
