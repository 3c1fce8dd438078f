"""Near-duplicate document detection using tensored MinHash LSH, with candidates verified on full shingle sets.

An LSH bucket may hold a large part of the corpus, so its pairs are never enumerated:

1. Documents with identical shingle sets are deduplicated into one node, so exact duplicates add no further cost.
2. Bucket keys are built only from half signatures shared with another node. Most nodes get no key at all.
3. Each node is compared with the most central node that it shares a bucket with, which connects most groups.
4. Where a bucket still spans several components, exact filters select the cross-component pairs that could reach
   the threshold. These are verified in several passes, skipping pairs that are already connected.

The resulting connected components are the same as those from an all-pairs comparison within every bucket.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from airside.llm.components import connected_components
from airside.llm.minhash import TensoredMinHash, explode_lsh_buckets
from airside.llm.set_filters import (
    top_candidate_partners,
    prefix_filter_shingles,
    find_candidate_cells,
    summarize_cells,
)
from airside.operators.skew import (
    salted_join,
    bloom_filter_predicate,
    unique_column_name,
    with_group_totals,
)
from airside.sources.scratch import Step, materialize, steps

# Candidates per node in the first pass, the growth factor between passes, and cells checked per candidate. These
# only control how the work is split across passes and do not affect the result.
_FIRST_WIDTH = 16
_WIDENING = 8
_CELLS_PER_PARTNER = 8


def duplicate_groups(
    docs: DataFrame, percent: int = 80, minhash: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Group near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``percent``. With the
    default banding, the false negative rate is one in two million at exactly 85 percent and one in 17,000 at 80.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that is the row's own id.

    Null or blank texts have an empty shingle set and match nothing. Long texts are not truncated. Matching uses only
    the text, and each duplicate row or id gets its own output row. Null ids sort last. Empty input returns no rows,
    and other columns are ignored.
    """
    return _with_canonical_rows(docs, percent, minhash).select(
        "row.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("row.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, minhash: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each group found by `duplicate_groups`."""
    key = unique_column_name(docs, "row")
    canonical = (
        _with_canonical_rows(docs, percent, minhash)
        .filter("row = keeper")
        .select(col("row").alias(key))
    )
    return (
        docs.withColumn(key, _row_key())
        .join(canonical, key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids by text hash and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _with_canonical_rows(
    docs: DataFrame, percent: int, minhash: TensoredMinHash
) -> DataFrame:
    """Return each ``row`` key with its ``n_shingles`` and ``keeper``, the smallest key in its component."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    texts = docs.select(_row_key().alias("row"), "text")
    with steps() as store:
        sketches = store(
            texts.select("row", minhash.sketch().alias("sketch")).select(
                "row", "sketch.*"
            )
        ).rows
        nodes = store(_deduplicate_sketches(sketches)).rows
        pivots = store(_bucket_pivots(store(_shared_half_signatures(nodes)).rows)).rows
        candidates = store(
            nodes.join(pivots, "node", "left_semi").select("row", "node", "fingerprint")
        )
        sets = store(_candidate_shingle_sets(texts, candidates, minhash)).rows
        forest = _build_components(pivots, sets, percent, store)

        grouped = with_group_totals(
            _with_component(nodes, forest),
            "component",
            "node",
            having=col("members") > 1,
            keeper=F.min("row"),
            members=F.sum("copies"),
        )
        canonical = store(grouped.select("fingerprint", "keeper")).rows
        forest.discard()
        joined = salted_join(
            sketches.drop("halves"), canonical, "fingerprint", "row", "left"
        )
        return materialize(
            joined.select(
                "row", "n_shingles", coalesce("keeper", "row").alias("keeper")
            )
        )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("row").alias("row"),
            count("*").alias("copies"),
            first("halves").alias("halves"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _shared_half_signatures(nodes: DataFrame) -> DataFrame:
    """Return nodes with their shared ``halves``. The original of many variants has the highest ``centrality``."""
    halves = nodes.select("node", "copies", explode("halves").alias("half"))
    return (
        with_group_totals(
            halves, "half", "node", having=col("holders") > 1, holders=count("*")
        )
        .groupBy("node", "copies")
        .agg(collect_list("half").alias("halves"), F.sum("holders").alias("centrality"))
        .filter(size("halves") > 1)
    )


def _bucket_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` (most central node) of each of its non-singleton buckets."""
    pivot = F.max(struct("centrality", "copies", "node"))
    buckets = with_group_totals(
        explode_lsh_buckets(nodes),
        "bucket",
        "node",
        having=col("members") > 1,
        members=count("*"),
        pivot=pivot,
    )
    return buckets.select("node", "pivot").distinct()


def _candidate_shingle_sets(
    texts: DataFrame, candidates: Step, minhash: TensoredMinHash
) -> DataFrame:
    """Recompute shingle sets for the few candidate nodes, which is cheaper than storing all sets."""
    candidate_texts = (
        texts.filter(bloom_filter_predicate(candidates, "row"))
        .join(candidates.rows, "row")
        .distinct()
    )
    return (
        candidate_texts.select(
            "node", "fingerprint", minhash.shingle_set().alias("set")
        )
        .filter("set.fingerprint = fingerprint")
        .select("node", "set.shingles", "set.bitmap")
    )


def _build_components(
    pivots: DataFrame, sets: DataFrame, percent: int, store: Callable[..., Step]
) -> Step:
    pivot_pairs = (
        pivots.groupBy("node")
        .agg(F.max("pivot")["node"].alias("partner"))
        .filter("node != partner")
    )
    forest = connected_components(_confirmed(store(pivot_pairs).rows, sets, percent))

    split_groups = with_group_totals(
        _with_component(pivots, forest),
        "pivot",
        "node",
        having=col("is_divided"),
        is_divided=F.min("component") != F.max("component"),
    )
    pending = store(sets.join(split_groups, "node", "left_semi")).rows
    return _merge_remaining_components(
        forest, store(prefix_filter_shingles(pending, percent)).rows, pending, percent
    )


def _merge_remaining_components(
    forest: Step, prefix_entries: DataFrame, sets: DataFrame, percent: int
) -> Step:
    """Add all remaining edges that connect different components.

    Each pass raises the candidate limit per node until no candidates are truncated. In a dense group, the first few
    edges merge the components, so the remaining pairs are never compared.
    """
    top_n = _FIRST_WIDTH
    while True:
        with steps() as store:
            entries = _with_component(prefix_entries, forest)
            cells = store(
                summarize_cells(entries, _CELLS_PER_PARTNER * top_n), last=F.max("rank")
            )
            candidate_cells = store(
                find_candidate_cells(entries, cells.rows, percent, top_n),
                last=F.max("rank"),
            )
            pairs = store(
                top_candidate_partners(entries, candidate_cells.rows, percent, top_n),
                last=F.max("rank"),
            )
            if (edges := store(_confirmed(pairs.rows, sets, percent))).count:
                previous_forest, forest = forest, connected_components(
                    forest.rows.union(edges.rows)
                )
                previous_forest.discard()
        limits = {
            cells: _CELLS_PER_PARTNER * top_n,
            candidate_cells: top_n,
            pairs: top_n,
        }
        if all(step.metrics["last"] != limit for step, limit in limits.items()):
            return forest
        top_n *= _WIDENING


def _with_component(rows: DataFrame, forest: Step) -> DataFrame:
    return (
        rows.join(forest.rows, "node", "left")
        .withColumn("component", coalesce("parent", "node"))
        .drop("parent")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the (``node``, ``partner``) pairs whose exact Jaccard similarity is at least ``percent``."""
    partners = sets.selectExpr("node AS partner", "shingles AS others")
    joined = salted_join(pairs, partners, "partner", "node").join(sets, "node")
    overlap = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    return joined.filter((100 + percent) * overlap >= percent * total_size).select(
        "node", "partner"
    )
