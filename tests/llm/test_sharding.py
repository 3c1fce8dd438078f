"""Test that shards are as balanced as range partitioning on group boundaries allows."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from airside.llm.queries import balanced_shards, read_table
from airside.llm.sharding import find_minimax_boundaries, with_shards, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm import corpus


def smallest_capacity(sizes, n_shards):
    def is_feasible(capacity):
        shards_used, load = 1, 0
        for size in sizes:
            shards_used, load = (
                (shards_used + 1, size)
                if load + size > capacity
                else (shards_used, load + size)
            )
        return capacity >= max(sizes) and shards_used <= n_shards

    return bisect_left(range(sum(sizes) + 1), True, key=is_feasible)


def assert_valid_placement(rows):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@pytest.mark.parametrize(
    ("groups", "shards", "bits", "giant"),
    [
        (40_000, 8, 63, 0),
        (9000, 8, 63, 3_000_000),
        (3000, 37, 40, 0),
        (5, 8, 3, 0),
        (50, 1, 63, 0),
    ],
)
def test_boundaries_minimize_max_shard_size(spark, groups, shards, bits, giant):
    rng = random.Random(groups)
    sizes = {
        rng.randrange(-(1 << bits), 1 << bits): int(rng.lognormvariate(6, 1)) + 1
        for _ in range(groups)
    }
    sizes[next(iter(sizes))] += giant
    boundaries = find_minimax_boundaries(
        corpus.table(spark, list(sizes.items()), "group long, size long"), shards
    )
    loads = Counter()
    for group, size in sizes.items():
        loads[bisect_right(boundaries.first_groups, group)] += size
    assert (
        max(loads.values())
        == boundaries.capacity
        == smallest_capacity([sizes[key] for key in sorted(sizes)], shards)
    )
    assert sorted(loads) == list(range(min(shards, len(sizes))))


def test_assigns_each_row_once_with_edge_cases_and_skew(spark):
    rng = random.Random(12)
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        *["copy " * 20] * 300,
        *[corpus.generate_text(rng, 20) for _ in range(600)],
    ]
    texts.append("é" * 2_000_000)
    rows = [*enumerate(texts), (None, "nameless"), (5, "twice"), (5, "twice")]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows), "shard", "slot", "size"
    )
    sharded_df = with_shards(docs_df, 4)
    assert_valid_placement(sharded_df.collect())
    assert collect_sorted_rows(
        sharded_df.select("doc_id", "text")
    ) == collect_sorted_rows(docs_df.select("doc_id", "text"))
    assert collect_sorted_rows(
        with_shards(docs_df.repartition(5), 4)
    ) == collect_sorted_rows(sharded_df)
    corpus.assert_conflicting_columns_preserved(sharded_df)


def test_document_epochs_are_spaced_apart_within_shard(spark):
    rng = random.Random(26)
    docs_df = corpus.make_documents_df(
        spark, [(doc_id, corpus.generate_text(rng, 9)) for doc_id in range(300)] * 3
    )
    rows = with_shards(docs_df, 2).collect()
    slots_by_doc = defaultdict(list)
    assert_valid_placement(rows)
    for row in rows:
        slots_by_doc[row.doc_id].append(row.slot)
    assert (
        min(
            later - earlier
            for slots in slots_by_doc.values()
            for earlier, later in pairwise(sorted(slots))
        )
        > 80
    )


def test_empty_input_produces_no_shards(spark):
    assert with_shards(corpus.make_documents_df(spark, []), 8).collect() == []


def test_sample_corpus_shards_are_balanced(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        balanced_shards(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert_valid_placement(rows)
    loads = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert len(rows) == 1000 and max(loads) < 1.1 * min(loads)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    rng = random.Random(13)
    sharded_df = with_shards(
        corpus.make_documents_df(
            spark, [(doc_id, corpus.generate_text(rng, 9)) for doc_id in range(200)]
        ),
        3,
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    texts_per_file = [
        pq.read_table(path)["text"].to_pylist()
        for path in sorted(tmp_path.glob("out/shard=*/*.parquet"))
    ]
    assert sum(texts_per_file, []) == [
        row.text for row in sharded_df.orderBy("shard", "slot").collect()
    ]
