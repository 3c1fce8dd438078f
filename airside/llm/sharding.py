"""Partition a corpus into shards, minimizing the largest shard while keeping identical texts together.

Groups of identical texts are ordered by hash, and each shard is a contiguous range of groups. The minimum
feasible capacity is found by binary search with a greedy feasibility check.

The search avoids collecting all groups. It runs on per-hash-range totals and assumes that a multi-group range can be
split at any byte, a relaxation that can only lower the capacity. Spark then refines the ranges around those split
points, and the search is repeated. Once every split point falls between two groups, the capacity is both a lower bound
and feasible, so it is optimal. The number of totals grows with the shard count and the logarithm of the group count.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, row_number, xxhash64

from airside.llm.expressions import count_at_most, text_or_empty
from airside.llm.pieces import hash_range_bucket, bucket_offsets
from airside.operators.skew import unique_column_name
from airside.sources.scratch import materialize, steps

# The initial ranges use a 10-bit hash prefix. Each refinement adds 6 bits until all 64 are used.
_FIRST_BITS, _SPLIT_BITS = 10, 6

# Split points move slightly after refinement, so this many neighbouring ranges on each side are refined too.
_NEIGHBOURS = 4

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


class ShardBoundaries(NamedTuple):
    """The size of the largest shard and the minimum group hash of each non-empty shard after the first."""

    capacity: int
    first_groups: list[int]


def with_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1 for a separator), a zero-based ``shard`` and the row's ``slot`` in that shard.

    Slots are consecutive from 0, in a seeded random order that spreads duplicate texts across their shard. This also
    applies to repeated rows, so a model does not see multiple epochs of one document back to back.

    Null text is treated as empty. Groups are never split, so a group larger than an even share determines the capacity,
    and shards stay empty if there are too few groups. Ids may be null, and each repeated row gets its own slot. Empty
    input returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, not {num_shards}")
    size = octet_length(text_or_empty()).cast("long") + 1
    group = xxhash64(lit(seed), text_or_empty())
    sort_key = xxhash64(group, "doc_id")
    bucket_col = unique_column_name(docs, "piece")
    offset_col = unique_column_name(docs, "offset")
    bucket = hash_range_bucket(docs.sparkSession, sort_key)

    with steps() as store:
        sizes = store(
            docs.select(group.alias("group"), size.alias("size"), bucket.alias("piece"))
        ).rows
        boundaries = find_minimax_boundaries(sizes, num_shards).first_groups
        offsets = bucket_offsets(
            sizes.withColumn("shard", _shard_for_group(col("group"), boundaries)),
            "shard",
            lit(1),
        )
        offsets = materialize(offsets)
    rows_per_shard = dict(offsets.groupBy("shard").agg(F.sum("piece_total")).collect())
    row_counts = [rows_per_shard.get(shard, 1) for shard in range(num_shards)]
    offsets = offsets.select(
        "shard", col("piece").alias(bucket_col), col("piece_offset").alias(offset_col)
    )

    rank_in_bucket = row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy("slot", "doc_id")
    )
    return (
        docs.withColumns(
            {
                "size": size,
                "shard": _shard_for_group(group, boundaries),
                "slot": sort_key,
                bucket_col: bucket,
            }
        )
        .join(offsets, ["shard", bucket_col])
        .withColumn(
            "slot", _permute_ranks(col(offset_col) + rank_in_bucket - 1, row_counts)
        )
        .drop(bucket_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `with_shards` output to a new path, partitioned by shard. File names sort in slot order within a shard."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(sizes: DataFrame, num_shards: int) -> ShardBoundaries:
    """Find the boundaries that minimize the largest shard.

    ``sizes`` needs a 64-bit ``group`` and a positive ``size``, and is scanned several times.
    """
    ranges = _range_totals(sizes, lit(64 - _FIRST_BITS))
    while ranges:
        layout = _RangeLayout(ranges)
        capacity = layout.smallest_capacity(num_shards)
        splits = layout.even_cuts(num_shards, capacity)
        indices = [layout.range_at(split) for split in splits]
        unaligned = [
            i for i, split in zip(indices, splits) if layout.bounds[i] != split
        ]
        if not unaligned:
            return ShardBoundaries(
                capacity, [ranges[i].first for i in indices if i < len(ranges)]
            )
        nearby = [
            hash_range
            for i in unaligned
            for hash_range in ranges[max(i - _NEIGHBOURS, 0) : i + _NEIGHBOURS + 1]
        ]
        to_refine = {hash_range for hash_range in nearby if hash_range.is_divisible()}
        ranges = sorted(
            [*(set(ranges) - to_refine), *_range_totals(sizes, _finer_shift(to_refine))]
        )
    return ShardBoundaries(0, [])


class _HashRange(NamedTuple):
    """A range of groups whose hashes differ only in the lowest ``shift`` bits."""

    first: int
    last: int
    size: int
    shift: int

    def is_divisible(self) -> bool:
        return self.first < self.last


class _RangeLayout:
    """Cumulative byte offsets of sorted hash ranges. A split point is a byte offset that cannot fall inside a group."""

    def __init__(self, ranges: list[_HashRange]) -> None:
        self.ranges = ranges
        self.bounds = [0, *accumulate(hash_range.size for hash_range in ranges)]
        self.total = self.bounds[-1]

    def range_at(self, offset: int) -> int:
        return bisect_right(self.bounds, offset) - 1

    def cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid split points at or before ``offset`` and at or after it."""
        offset = min(max(offset, 0), self.total)
        index = self.range_at(offset)
        if self.bounds[index] == offset or self.ranges[index].is_divisible():
            return offset, offset
        return self.bounds[index], self.bounds[index + 1]

    def smallest_capacity(self, num_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(num_shards):
                offset = self.cuts_around(offset + capacity)[0]
            return offset == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def even_cuts(self, num_shards: int, capacity: int) -> list[int]:
        """Return balanced split points that keep every shard within ``capacity``.

        Greedy packing would underfill the last shards, so each split targets an even share of the remaining bytes and
        leaves a range for every later shard where possible.
        """
        min_splits = [self.total]
        for _ in range(num_shards - 1):
            min_splits.append(self.cuts_around(min_splits[-1] - capacity)[1])
        splits, start = [], 0
        for remaining in range(num_shards, 1, -1):
            target = min(
                start + (self.total - start) // remaining,
                self.bounds[max(len(self.bounds) - remaining, 0)],
            )
            before, after = self.cuts_around(max(target, start + 1))
            nearest = (
                before
                if before > start and target - before <= after - target
                else after
            )
            start = min(
                max(nearest, min_splits[remaining - 1]),
                self.cuts_around(start + capacity)[0],
            )
            splits.append(start)
        return splits


def _range_totals(sizes: DataFrame, shift: Column) -> list[_HashRange]:
    """Aggregate the rows with a non-null ``shift`` into sorted hash ranges."""
    totals = (
        sizes.withColumn("shift", shift)
        .filter("shift IS NOT NULL")
        .groupBy("shift", expr("shiftright(`group`, shift)"))
        .agg(
            F.min("group").alias("first"),
            F.max("group").alias("last"),
            F.sum("size").alias("size"),
        )
    )
    return sorted(
        _HashRange(*row) for row in totals.select(*_HashRange._fields).collect()
    )


def _finer_shift(ranges: Iterable[_HashRange]) -> Column:
    """Return the shift that refines each row's hash range, or null for rows outside ``ranges``."""
    prefixes = defaultdict(list)
    for hash_range in ranges:
        prefixes[hash_range.shift].append(f"{hash_range.first >> hash_range.shift}L")
    cases = [
        f"WHEN shiftright(`group`, {shift}) IN ({', '.join(values)}) THEN {shift - _SPLIT_BITS}"
        for shift, values in prefixes.items()
    ]
    return expr(f"CASE {' '.join(cases)} END")


def _permute_ranks(rank: Column, row_counts: list[int]) -> Column:
    """Permute the ranks within each shard so that adjacent ranks end up far apart.

    A stride coprime to the shard's row count visits every slot once, and the golden ratio spreads runs evenly.
    """

    def find_coprime_stride(num_rows: int) -> int:
        return next(
            stride
            for stride in count(round(num_rows * _GOLDEN_SECTION))
            if math.gcd(stride, num_rows) == 1
        )

    def lookup(values: list[int]) -> Column:
        return lit(values).cast("array<long>")[col("shard")]

    return (
        rank.cast("decimal(18)")
        * lookup(list(map(find_coprime_stride, row_counts)))
        % lookup(row_counts)
    ).cast("long")


def _shard_for_group(group: Column, boundaries: list[int]) -> Column:
    return count_at_most(lit(boundaries).cast("array<long>"), group)
