"""Exact set similarity filters that find candidates across components without enumerating all pairs.

The filters never reject a pair that meets the threshold. They are the prefix and positional filters (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008) and the bitmap filter (Sandes, Teodoro and Melo,
"Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    row_number,
    size,
    struct,
    xxhash64,
)

from airside.llm.minhash import BITMAP_WORDS
from airside.operators.skew import salted_join, with_group_totals


def prefix_filter_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return an entry for each ``shingle`` that could be the rarest one a ``node`` shares with a similar set.

    The number of shingles from that one onward is an upper bound on the overlap, which determines ``reach``, the
    maximum size of a matching set.
    """
    shingles = sets.select(
        "node", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared = with_group_totals(
        shingles, "shingle", "node", having=col("holders") > 1, holders=count("*")
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    return (
        shared.withColumn("overlap", max_overlap)
        .filter(f"100 * overlap >= {percent}L * size")
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"overlap * {100 + percent} DIV {percent} - size AS reach",
        )
        .join(sets.select("node", "bitmap"), "node")
    )


def summarize_cells(entries: DataFrame, top_n: int) -> DataFrame:
    """Aggregate entries into cells and return up to ``top_n`` cells per ``shingle``, by ``rank``.

    A ``cell`` groups the entries with the same shingle, ``component`` and set size. It is accepted or rejected as a
    whole, based on its maximum reach and the bits that are identical across its members (the ``agreed`` mask). This
    avoids pairwise comparisons within a large component.
    """
    words = [col("partner_bitmap")[i] for i in range(BITMAP_WORDS)]
    aggregations = (
        F.max("partner_reach").alias("partner_reach"),
        array(*map(bit_and, words)).alias("partner_bitmap"),
        array(
            *[bit_and(word).bitwiseOR(bitwise_not(bit_or(word))) for word in words]
        ).alias("agreed"),
    )
    cells = (
        _as_partners(entries)
        .groupBy("cell")
        .agg(*aggregations)
        .select("cell.shingle", "*")
    )
    return _top_n_per_key(top_n, cells, "shingle", xxhash64("cell"))


def find_candidate_cells(
    entries: DataFrame, cells: DataFrame, percent: int, top_n: int
) -> DataFrame:
    """Find the cells from `summarize_cells` that may match each ``node``, in up to ``top_n`` other components."""
    candidates = salted_join(entries, cells, "shingle", "node").filter(
        expr("cell.component != component AND cell.size <= least(size, reach)")
        & _may_be_similar(percent, "agreed")
    )
    sort_key = xxhash64("node", "cell.component")
    return _top_n_per_key(
        top_n, candidates.select("node", "size", "bitmap", "cell"), "node", sort_key
    )


def top_candidate_partners(
    entries: DataFrame, cells: DataFrame, percent: int, top_n: int
) -> DataFrame:
    """Return each node's ``top_n`` partners in the cells from `find_candidate_cells`, ranked by Hamming distance."""
    pairs = salted_join(_as_partners(entries), cells, "cell", "partner").filter(
        _may_be_similar(percent)
    )
    pairs = pairs.select("node", "partner", _hamming_distance().alias("distance"))
    return _top_n_per_key(
        top_n, pairs, "node", "distance", xxhash64("node", "partner")
    ).distinct()


def _as_partners(entries: DataFrame) -> DataFrame:
    """Build the partner side of the join. The partner is the smaller set of a pair, so it needs ``size <= reach``."""
    return entries.filter("size <= reach").select(
        struct("shingle", "component", "size").alias("cell"),
        col("node").alias("partner"),
        col("reach").alias("partner_reach"),
        col("bitmap").alias("partner_bitmap"),
    )


def _hamming_distance(mask: str | None = None) -> Column:
    masks = enumerate(f"{mask}[{i}]" if mask else "-1L" for i in range(BITMAP_WORDS))
    return expr(
        " + ".join(
            f"bit_count((bitmap[{i}] ^ partner_bitmap[{i}]) & {bits})"
            for i, bits in masks
        )
    )


def _may_be_similar(percent: int, mask: str | None = None) -> Column:
    """Check the size and bitmap bounds. Each differing bit implies a shingle that is in only one of the two sets."""
    scaled_limit = (100 - percent) * (col("size").cast("long") + col("cell.size"))
    return (col("size") <= col("partner_reach")) & (
        (100 + percent) * _hamming_distance(mask) <= scaled_limit
    )


def _top_n_per_key(
    top_n: int, df: DataFrame, key: str, *order_by: Column | str
) -> DataFrame:
    """Keep rows with a dense ``rank`` up to ``top_n`` per key. Only keys that reach that rank may be truncated."""
    ranked = df.withColumn(
        "rank", dense_rank().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= top_n)
