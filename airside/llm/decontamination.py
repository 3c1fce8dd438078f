"""Detect and remove benchmark-contaminated documents using suffix arrays over the training texts.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every suffix of
every benchmark item. The corpus is never shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    min_by,
    octet_length,
    struct,
    transform,
    zip_with,
)

from airside.llm.expressions import max_preceding_end, let, total
from airside.llm.suffix_array import SuffixArray
from airside.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    TokenizedTexts,
    concatenated_ranges,
    apply_text_udf,
    slice_by_bytes,
    split_words,
)
from airside.operators.skew import unique_column_name
from airside.sources.scratch import Step, materialize

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

_CONTAMINATION_SCHEMA = (
    "n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>, "
    "match_words long, match_start long, match_item string"
)
_LONGEST_MATCH_SCHEMA = (
    "item_id string, n_words long, item_start long, doc_id long, doc_start long"
)


def with_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark_df``, which has ``item_id`` and ``text`` columns.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A document matches an item if
    it contains ``window`` consecutive words of it, or the whole of a shorter item. The added columns are:

    - ``n_words``, ``n_hit`` (the number of words covered by matches), and ``contaminated``;
    - ``hit_spans``: sorted, disjoint match spans, with ``start`` and exclusive ``end`` as zero-based word offsets;
    - ``item_ids``: the ids of the matched items, as sorted distinct strings;
    - ``longest_match``: the ``n_words``, ``start`` and ``item_id`` of the longest match (earliest on ties), or null.

    The benchmark is broadcast in blocks of at most ``block_bytes``, or one oversized item, and each block takes one
    pass over the corpus. A shard holds up to ``shard_bytes`` of text, or one whole oversized document.

    Null and empty texts have no words, so they never match. Each row is evaluated on its text alone, regardless of
    its id or any duplicates. Items that share an id are listed once, and an item with a null id produces hits but is
    omitted from ``item_ids``. An empty benchmark leaves all documents clean, and an empty corpus returns no rows.
    """
    matches_df, matches_col = _with_block_matches(
        docs_df, benchmark_df, window, shard_bytes, block_bytes
    )
    block_matches = col(matches_col)
    spans = let(
        array_sort(flatten(block_matches["hit_spans"])), _trim_overlapping_spans
    )
    matches = transform(
        F.filter(block_matches, lambda block: block["match_words"] > 0),
        lambda block: struct(
            (-block["match_words"]).alias("rank"),
            block["match_start"],
            block["match_item"],
        ),
    )
    sorted_matches = transform(
        array_sort(
            matches.cast("array<struct<rank: long, start: long, item_id: string>>")
        ),
        lambda match: struct(
            (-match["rank"]).alias("n_words"),
            match["start"].alias("start"),
            match["item_id"].alias("item_id"),
        ),
    )
    new_columns = {
        "n_words": block_matches[0]["n_words"],
        "n_hit": total(transform(spans, lambda span: span["end"] - span["start"])),
        "contaminated": _is_contaminated(block_matches),
        "hit_spans": spans,
        "item_ids": array_sort(
            array_distinct(array_compact(flatten(block_matches["item_ids"])))
        ),
        "longest_match": get(sorted_matches, 0),
    }
    return matches_df.withColumns(new_columns).drop(matches_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `with_contamination` would flag and return the rest unchanged."""
    matches_df, matches_col = _with_block_matches(
        docs_df, benchmark_df, window, shard_bytes, block_bytes
    )
    return matches_df.where(~_is_contaminated(col(matches_col))).drop(matches_col)


def longest_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the longest word sequence of each ``item_id`` that appears in any document, with no minimum length.

    This shows which items a model trained on the corpus may have seen. The match is ``n_words`` long and starts at
    word ``item_start`` of the item and word ``doc_start`` of ``doc_id``. Ties are broken by ascending ``item_start``,
    ``doc_id`` and ``doc_start``, nulls first. Items that share no word with the corpus are omitted.
    """
    texts_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    block_match_dfs = []
    for block in map(
        docs_df.sparkSession.sparkContext.broadcast,
        _iter_benchmark_blocks(benchmark_df, block_bytes),
    ):
        shard_matches_df = texts_df.mapInArrow(
            partial(_find_longest_matches_per_shard, block, shard_bytes),
            _LONGEST_MATCH_SCHEMA,
        )
        block_match_dfs.append(materialize(_longest_match_per_item(shard_matches_df)))
        block.destroy()
    return _longest_match_per_item(reduce(DataFrame.union, block_match_dfs))


def _longest_match_per_item(matches_df: DataFrame) -> DataFrame:
    best_match = min_by(
        struct("*"), struct(-col("n_words"), "item_start", "doc_id", "doc_start")
    )
    return matches_df.groupBy("item_id").agg(best_match.alias("best")).select("best.*")


def _is_contaminated(block_matches: Column) -> Column:
    return array_max(block_matches["match_words"]) > 0


def _trim_overlapping_spans(spans: Column) -> Column:
    """Trim sorted spans to make them disjoint, since spans from different blocks may overlap."""
    trimmed = zip_with(
        spans,
        max_preceding_end(spans),
        lambda span, end: span.withField("start", greatest(span["start"], end)),
    )
    return F.filter(trimmed, lambda span: span["start"] < span["end"])


def _with_block_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> tuple[DataFrame, str]:
    """Add an array column of match results per benchmark block, and return the DataFrame and the column name."""
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")

    def match_block(block: Broadcast) -> Column:
        return array(
            apply_text_udf(
                lambda texts: _search_shard(texts, window, *block.value),
                _CONTAMINATION_SCHEMA,
                shard_bytes,
            )
        )

    matches_col = unique_column_name(docs_df, "findings")
    checkpoint = None
    blocks = map(
        docs_df.sparkSession.sparkContext.broadcast,
        _iter_benchmark_blocks(benchmark_df, block_bytes),
    )
    block = next(blocks)
    matches_df = docs_df.withColumn(matches_col, match_block(block))
    for next_block in blocks:
        checkpoint = (
            checkpoint.followed_by(matches_df) if checkpoint else Step(matches_df)
        )
        block.destroy()
        block = next_block
        matches_df = checkpoint.rows.withColumn(
            matches_col, concat(matches_col, match_block(block))
        )
    return matches_df, matches_col


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[tuple]:
    """Yield (vocabulary, word ids, item offsets, item ids) for each block of items. Always yields at least one."""

    def encode_block(items: list) -> tuple:
        items.sort(key=lambda item: (item.item_id is not None, item.item_id))
        words = split_words(
            pa.array([item.text for item in items], pa.string()),
            WHITESPACE_AND_PUNCTUATION,
            True,
        )
        item_ids = pa.array([item.item_id for item in items], pa.string())
        return words.vocabulary, *_insert_sentinels(words, words.ids + 1), item_ids

    items_df = benchmark_df.where(col("text").isNotNull()).select(
        col("item_id").cast("string"), "text"
    )
    block, used_bytes = [], 0
    for item in items_df.withColumn(
        "size", octet_length(concat_ws(" ", "item_id", "text")) + 1
    ).toLocalIterator():
        if block and used_bytes + item.size > block_bytes:
            yield encode_block(block)
            block, used_bytes = [], 0
        block.append(item)
        used_bytes += item.size
    yield encode_block(block)


def _insert_sentinels(
    words: TokenizedTexts, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids with a 0 sentinel after each text, and the new start offsets followed by the total length."""
    return np.insert(word_ids, words.bounds[1:], 0).astype(
        np.int32
    ), words.bounds + np.arange(len(words.bounds))


def _build_suffix_array(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[SuffixArray, np.ndarray]:
    """Encode a shard with a block's vocabulary, and return its suffix array and text boundaries."""
    words = split_words(texts, WHITESPACE_AND_PUNCTUATION, fold_case=True)
    shard_to_block_id = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy() + 1
    )
    word_ids, bounds = _insert_sentinels(words, shard_to_block_id[words.ids])
    return SuffixArray(word_ids), bounds


def _find_longest_matches_per_shard(
    block: Broadcast, shard_bytes: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    vocabulary, item_word_ids, item_bounds, item_ids = block.value
    for batch in batches:
        batch = batch.sort_by("doc_id", null_placement="at_start")
        doc_ids = batch["doc_id"]
        for texts in slice_by_bytes(batch["text"], shard_bytes):
            suffix_array, bounds = _build_suffix_array(texts, vocabulary)
            best_matches = np.zeros((4, len(item_ids)), np.int64)
            for length, positions, low, high in suffix_array.matches(item_word_ids):
                item_idx, first_idx = np.unique(
                    _find_text_indices(item_bounds, positions), return_index=True
                )
                best_matches[:, item_idx] = (
                    np.full(len(item_idx), length),
                    positions[first_idx],
                    low[first_idx],
                    high[first_idx],
                )

            item_idx = np.flatnonzero(best_matches[0])
            lengths, positions, lows, highs = best_matches[:, item_idx]
            shard_positions = np.array(
                [suffix_array.starts[low:high].min() for low, high in zip(lows, highs)],
                np.int64,
            )
            doc_idx = _find_text_indices(bounds, shard_positions)
            item_columns = {
                "item_id": item_ids.take(item_idx),
                "n_words": lengths,
                "item_start": positions - item_bounds[item_idx],
            }
            yield pa.record_batch(
                item_columns
                | {
                    "doc_id": doc_ids.take(doc_idx),
                    "doc_start": shard_positions - bounds[doc_idx],
                }
            )
            doc_ids = doc_ids[len(texts) :]


def _search_shard(
    texts: pa.Array,
    window: int,
    vocabulary: pa.Array,
    item_word_ids: np.ndarray,
    item_bounds: np.ndarray,
    item_ids: pa.Array,
) -> tuple:
    suffix_array, bounds = _build_suffix_array(texts, vocabulary)

    # For each shard position, track the length and item index of the longest match that starts there.
    match_lengths, match_items = np.zeros((2, bounds[-1]), np.int64)
    pair_pdfs = [pd.DataFrame({"doc": [], "item": []}, dtype=np.int64)]
    min_lengths = np.minimum(np.diff(item_bounds) - 1, window)
    for length, positions, low, high in suffix_array.matches(item_word_ids):
        item_idx = _find_text_indices(item_bounds, positions)
        is_long_enough = min_lengths[item_idx] <= length
        item_idx = item_idx[is_long_enough]
        low = low[is_long_enough]
        high = high[is_long_enough]
        # Identical n-grams share a suffix array range, so deduplicate to visit each range only once.
        lows, first_idx = np.unique(low, return_index=True)
        range_sizes = high[first_idx] - lows
        shard_positions = suffix_array.starts[concatenated_ranges(lows, range_sizes)]
        match_lengths[shard_positions], match_items[shard_positions] = (
            length,
            np.repeat(item_idx[first_idx], range_sizes),
        )
        if (is_min_length := min_lengths[item_idx] == length).any():
            doc_ngrams_pdf = pd.DataFrame(
                {
                    "low": np.repeat(lows, range_sizes),
                    "doc": _find_text_indices(bounds, shard_positions),
                }
            ).drop_duplicates()
            item_ngrams_pdf = pd.DataFrame(
                {"low": low[is_min_length], "item": item_idx[is_min_length]}
            ).drop_duplicates()
            pair_pdfs.append(doc_ngrams_pdf.merge(item_ngrams_pdf)[["doc", "item"]])

    doc_item_pdf = pd.concat(pair_pdfs).drop_duplicates().sort_values("doc")
    offsets = np.searchsorted(doc_item_pdf["doc"], np.arange(len(bounds)))
    best_positions = np.array(
        [
            start + match_lengths[start:end].argmax()
            for start, end in zip(bounds, bounds[1:])
        ]
    )
    return (
        np.diff(bounds) - 1,
        _covered_spans(match_lengths, bounds),
        pa.ListArray.from_arrays(
            offsets, item_ids.take(doc_item_pdf["item"].to_numpy())
        ),
        match_lengths[best_positions],
        best_positions - bounds[:-1],
        item_ids.take(
            pa.array(
                match_items[best_positions], mask=match_lengths[best_positions] == 0
            )
        ),
    )


def _covered_spans(match_lengths: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Merge overlapping and adjacent matches into a list of word spans for each text."""
    starts = np.flatnonzero(match_lengths)
    running_max_end = np.maximum.accumulate(starts + match_lengths[starts])
    is_span_start = starts > np.concatenate([[-1], running_max_end])[:-1]
    starts = starts[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]
    text_starts = bounds[_find_text_indices(bounds, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, bounds), spans)


def _find_text_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, "right") - 1
