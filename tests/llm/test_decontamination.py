"""Test suffix array decontamination against a brute-force scan of all positions."""

import hashlib
import random
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airside.llm.decontamination import (
    drop_contaminated,
    longest_matches,
    with_contamination,
)
from airside.llm.queries import benchmark_contamination, read_table
from airside.llm.suffix_array import SuffixArray
from tests.comparison import collect_sorted_rows
from tests.llm import corpus

word_ids = st.lists(st.sampled_from([0, 1, 1, 1, 1, 1, 2, 2, 90]), max_size=70).map(
    lambda ids: [*ids, 0]
)


def make_benchmark_df(spark, items):
    return corpus.table(spark, items, "item_id long, text string")


def compute_expected_contamination(text, items, window):
    """Return the word count, matched word positions and matched benchmark item IDs, computed by brute force."""
    words = corpus.tokenize_normalized(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = corpus.tokenize_normalized(item_text)
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        }
        for pos in range(len(words) - width + 1) if item_words else ():
            if tuple(words[pos : pos + width]) in ngrams:
                hit_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(word_ids, word_ids)
def test_suffix_array_finds_all_ngram_occurrences(ids, patterns):
    index = SuffixArray(np.array(ids))
    actual = {
        (position, length, start)
        for length, *ranges in index.matches(np.array(patterns))
        for position, low, high in zip(*ranges)
        for start in index.starts[low:high]
    }
    expected = set()
    for position in range(len(patterns)):
        for start in range(len(ids)):
            length = 0
            while 0 != patterns[position + length] == ids[start + length]:
                length += 1
                expected.add((position, length, start))
    assert actual == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 120}])
def test_hits_match_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    rng = random.Random(3)

    def generate_small_vocab_text(word_count):
        return "".join(
            rng.choice("aBbéÉ") + rng.choice([" ", ", ", "\n", "-"])
            for _ in range(word_count)
        )

    items = [(i % 11, generate_small_vocab_text(rng.randint(3, 12))) for i in range(14)]
    items += [(None, "x"), (20, None), (21, "..."), (22, "z z z z z z z")]
    rows = list(
        enumerate(
            [
                *[generate_small_vocab_text(rng.randint(1, 40)) for _ in range(150)],
                "z " * 50,
                *corpus.EDGE_CASE_TEXTS,
            ]
        )
    )
    result = with_contamination(
        corpus.make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        window=5,
        **sizes,
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        n_words, hit_positions, matched_ids = compute_expected_contamination(
            row.text, items, 5
        )
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hit_positions),
            matched_ids,
            bool(hit_positions),
        )
        assert [pos for span in row.hit_spans for pos in range(*span)] == hit_positions


def test_locates_longest_match_without_crossing_document_boundaries(spark):
    rng = random.Random(4)
    item_words = corpus.generate_text(rng, 30).split()
    long_text = corpus.generate_text(rng, 800_000)
    texts = [
        [*item_words[:10], "break", *item_words[5:25]],
        item_words[:9],
        item_words[9:18],
        [long_text, *item_words],
    ]
    docs = corpus.make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    result = with_contamination(
        docs, make_benchmark_df(spark, [(7, " ".join(item_words))])
    ).select("doc_id", "longest_match.*")
    assert collect_sorted_rows(result) == [
        (0, 20, 11, "7"),
        (1, None, None, None),
        (2, None, None, None),
        (3, 30, 800_000, "7"),
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "block_bytes": 100}])
def test_finds_longest_match_per_item_across_shards(spark, sizes):
    rng = random.Random(26)
    items = [
        (item_id, " ".join(rng.choices("abcde", k=rng.randint(1, 12))))
        for item_id in range(10)
    ]
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 20))))
        for doc_id in rng.sample(range(99), 60)
    ]
    expected = []
    for item_id, item_text in items:
        matches = [
            (
                -len(
                    commonprefix(
                        [item_text.split()[item_start:], text.split()[doc_start:]]
                    )
                ),
                item_start,
                doc_id,
                doc_start,
            )
            for doc_id, text in rows
            for item_start, doc_start in product(range(12), range(20))
        ]
        if (longest := min(matches))[0]:
            expected.append((str(item_id), -longest[0], *longest[1:]))
    docs = corpus.make_documents_df(spark, [*rows, (None, None)])
    assert (
        collect_sorted_rows(
            longest_matches(
                docs, make_benchmark_df(spark, [*items, (50, "unseen")]), **sizes
            )
        )
        == expected
    )


def test_sample_corpus_contamination_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    items = read_table(spark, data_dir, "benchmark").collect()
    expected = []
    for row in read_table(spark, data_dir, "documents").collect():
        n_words, hit_positions, matched_ids = compute_expected_contamination(
            row.text, items, 10
        )
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected.append(
            (
                row.doc_id,
                n_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert [
        row[:6] for row in collect_sorted_rows(benchmark_contamination(spark, data_dir))
    ] == sorted(expected)


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "The Answer!"),
        (1, "fine"),
        (2, "fine"),
        (2, "fine"),
        (None, "the answer"),
        (None, None),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows), "contaminated"
    )
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, [(1, "the answer")]))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs.select("doc_id", "text")) == [
        (None, None),
        (1, "fine"),
        (2, "fine"),
        (2, "fine"),
    ]
    corpus.assert_conflicting_columns_preserved(clean_docs, "contaminated")


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            corpus.make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        with_contamination(
            corpus.make_documents_df(spark, []), make_benchmark_df(spark, [(1, "text")])
        ).collect()
        == []
    )
