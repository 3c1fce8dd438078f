"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks, entirely in the JVM.

Each source's documents are concatenated in seeded order into a circular sequence (``ring``), which is split into
blocks. The mixture's blocks are allocated to sources by highest quotient, shard by shard, so every shard reflects the
overall proportions. A source fills its quotas starting from a seeded block and uses every word before repeating any.

Only tables with a few rows per source and shard are processed in a single partition. Documents are partitioned by
their sampling hash (``lot``), and duplicate rows are shuffled as one row with a count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from airside.llm.expressions import WHITESPACE_TOKEN_PATTERN, let, text_or_empty, total
from airside.llm.pieces import explode_copies, hash_range_bucket, bucket_offsets
from airside.operators.skew import broadcast_or_salted_join, unique_column_name
from airside.sources.scratch import Step, materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture of ``volume`` times the corpus word count, using each word up to ``max_epochs`` times."""

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 128
    shards: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or min(self.max_epochs, self.block_words, self.shards) < 1:
            raise ValueError(
                f"The volume must not be negative, and the counts must be at least 1: {self}"
            )


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def plan_mixture(
    docs: DataFrame, weight: Column, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Plan which words to sample from each row, given a ``weight`` such as `named_weights` or `cycled_weights`.

    Returns ``doc_id``, ``source``, the sampling hash ``lot``, the word count ``size``, the source's ``source_size`` and
    ``target``, the sampled ``segments`` and their total length, ``taken``. Each segment has a ``shard``, a ``lap``
    (pass over the ring), and ``start`` and exclusive ``end`` word offsets within the document. Each source's total is
    within about one block of its target.

    Null and blank texts have size 0 and are not sampled, and long texts span multiple blocks. A null source is its own
    group, and sources without a positive weight are not sampled. Each duplicate row gets its own offset, and ids may be
    null. Quotient ties are broken by source order. Empty input returns no rows, and other columns are ignored.
    """
    size = regexp_count(text_or_empty(), lit(WHITESPACE_TOKEN_PATTERN)).cast("long")
    doc_sizes = docs.select(
        "doc_id",
        struct("source").alias("ring"),
        _sampling_hash(config).alias("lot"),
        size.alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("copies"))
    )
    doc_sizes = doc_sizes.withColumn(
        "piece", hash_range_bucket(docs.sparkSession, col("lot"))
    )
    n_words = col("size") * col("copies")
    sources = (
        doc_sizes.groupBy("ring")
        .agg(F.sum(n_words).alias("source_size"))
        .select("*", "ring.source")
    )
    targets = materialize(source_targets(sources, weight, config))
    word_ranges = materialize(
        targets.join(
            _quota_word_ranges(block_quotas(targets, config), config), "ring", "left"
        )
    )

    buckets = bucket_offsets(doc_sizes, "ring", n_words).join(word_ranges, "ring")
    buckets = buckets.withColumn(
        "runs", _clip_ranges(coalesce("runs", array()), "piece_offset", "piece_total")
    )
    bucket_window = Window.partitionBy("ring", "piece").orderBy("lot", "doc_id", "size")
    offset = (
        F.sum(n_words).over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
        - n_words
    )
    doc_offsets = doc_sizes.join(buckets, ["ring", "piece"]).withColumn(
        "offset", offset
    )
    return (
        explode_copies(doc_offsets, "lot")
        .withColumn("offset", col("offset") + col("copy") * col("size"))
        .withColumn("segments", _clip_ranges(col("runs"), "offset", "size"))
        .withColumn(
            "taken",
            total(
                transform("segments", lambda segment: segment["end"] - segment["start"])
            ),
        )
        .select(
            "doc_id",
            "source",
            "lot",
            "size",
            "source_size",
            "target",
            "segments",
            "taken",
        )
    )


def mix_documents(
    docs: DataFrame, weight: Column, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Sample whole documents using `plan_mixture`, emitting a row each time its middle word is sampled.

    Each pass over a source selects a range of sampling hashes, so the texts are filtered in place. Rows with the same
    id, text and source share a hash and are emitted equally often, at most ``max_epochs`` times. Texts with no words
    are dropped.
    """
    midpoint = floor(col("size") / 2)
    join_key = unique_column_name(docs, "ring")
    ranges_col = unique_column_name(docs, "laps")
    hash_ranges = (
        plan_mixture(docs, weight, config)
        .select("source", "lot", "size", inline("segments"))
        .filter((col("start") <= midpoint) & (midpoint < col("end")))
        .groupBy("source", "lap")
        .agg(F.min("lot").alias("first"), F.max("lot").alias("last"))
        .groupBy(struct("source").alias(join_key))
        .agg(collect_list(struct("first", "last")).alias(ranges_col))
    )
    non_empty_docs = docs.filter(
        col("text").rlike(WHITESPACE_TOKEN_PATTERN)
    ).withColumn(join_key, struct("source"))
    matching_ranges = let(
        _sampling_hash(config),
        lambda doc_hash: F.filter(
            ranges_col, lambda bounds: doc_hash.between(bounds["first"], bounds["last"])
        ),
    )
    copies = explode(F.slice(matching_ranges, 1, config.max_epochs))
    return (
        broadcast_or_salted_join(
            non_empty_docs, Step(hash_ranges), join_key, _sampling_hash(config)
        )
        .withColumn(ranges_col, copies)
        .drop(join_key, ranges_col)
    )


def source_targets(
    sources: DataFrame, weight: Column, config: MixtureConfig
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight
    (water-filling). Sources saturate in order of capacity per unit weight, so the final words per unit weight is the
    maximum obtained by treating each prefix of that order as saturated.
    """
    weighted = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    capacity = config.max_epochs * col("source_size")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    saturated_words = (
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - capacity
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + col("weight")
    )
    remaining_words = (
        config.volume * F.sum("source_size").over(global_window) - saturated_words
    )
    return (
        weighted.withColumn(
            "level",
            when(
                col("weight") > 0, try_divide(remaining_words, remaining_weight)
            ).otherwise(0.0),
        )
        .withColumn(
            "target",
            least(
                capacity.cast("double"),
                col("weight") * F.max("level").over(global_window),
            ),
        )
        .drop("level")
    )


def block_quotas(targets: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``blocks`` and the cumulative ``blocks_so_far`` per ``shard`` for each source with a positive target.

    A source's n-th block has the quotient target / (2n - 1), and each prefix of the shards holds the highest
    quotients. Rounding changes a source's allocation by at most half a block, so all but a few blocks per source are
    guaranteed. Only the remaining few are enumerated and ranked.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    total_words = F.sum("target").over(global_window)
    totals = {
        "share": col("target") / total_words,
        "all_blocks": F.round(total_words / config.block_words).cast("long"),
        "doubt": count("*").over(global_window) / 2 + 1,
    }

    def rounded_share(blocks: Column) -> Column:
        return floor(col("share") * greatest(blocks, lit(0)) + 0.5)

    quotient_window = shard_window.orderBy(
        desc(col("target") / (2 * col("nth") - 1)), asc_nulls_last("source")
    )
    previous_blocks = lag("blocks_so_far", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return (
        targets.filter("target > 0")
        .withColumns(totals)
        .withColumn("shard", explode(sequence(lit(0), lit(config.shards - 1))))
        .withColumn("house", expr(f"all_blocks * (shard + 1) DIV {config.shards}"))
        .withColumn("sure", rounded_share(col("house") - col("doubt")))
        .withColumn("contested", col("house") - F.sum("sure").over(shard_window))
        .withColumn(
            "nth",
            explode(
                sequence(
                    col("sure") + 1, rounded_share(col("house") + col("doubt")) + 1
                )
            ),
        )
        .withColumn("won", row_number().over(quotient_window) <= col("contested"))
        .groupBy("source", "source_size", "shard")
        .agg((F.max("sure") + count_if("won")).alias("blocks_so_far"))
        .withColumn("blocks", col("blocks_so_far") - previous_blocks)
    )


def _sampling_hash(config: MixtureConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "text")


def _quota_word_ranges(quotas: DataFrame, config: MixtureConfig) -> DataFrame:
    """Convert block quotas to word ranges (``runs``) for each ``ring``, one per shard and pass over the source."""
    size = col("source_size")
    block_words = config.block_words
    base_offset = block_words * pmod(
        xxhash64(lit(config.seed), "source"), ceil(size / block_words)
    )
    start = base_offset + block_words * (col("blocks_so_far") - col("blocks"))
    end = base_offset + least(
        block_words * col("blocks_so_far"), config.max_epochs * size
    )
    pass_offset = col("lap") * size
    word_range = struct(
        "shard",
        "lap",
        (col("begin") - pass_offset).alias("start"),
        (col("finish") - pass_offset).alias("end"),
    )
    return (
        quotas.withColumns({"begin": start, "finish": end})
        .filter("begin < finish")
        .withColumn(
            "lap",
            explode(
                expr("sequence(begin DIV source_size, (finish - 1) DIV source_size)")
            ),
        )
        .groupBy(struct("source").alias("ring"))
        .agg(array_sort(collect_list(word_range)).alias("runs"))
    )


def _clip_ranges(ranges: Column, offset_col: str, length_col: str) -> Column:
    """Clip word ranges to [offset, offset + length), make them relative to the offset, and drop empty ones."""

    def clip(span: Column) -> Column:
        start = span["start"] - col(offset_col)
        end = span["end"] - col(offset_col)
        return span.withField("start", greatest(start, lit(0))).withField(
            "end", least(end, col(length_col))
        )

    return F.filter(transform(ranges, clip), lambda span: span["start"] < span["end"])
