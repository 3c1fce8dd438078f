"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from airside.llm import near_duplicates
from airside.llm.components import connected_components
from airside.llm.minhash import TensoredMinHash, explode_lsh_buckets
from airside.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from tests.comparison import collect_sorted_rows
from tests.llm import corpus


def make_shingles(text):
    words = corpus.split_on_whitespace(corpus.lowercase_ascii(text))
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }


def compute_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates_brute_force(rows, threshold_percent):
    shingles_by_id = {doc_id: make_shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            shingles_by_id.items(), 2
        )
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    component_ids = compute_component_ids(shingles_by_id, edges)
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingles_by_id.items()
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], ["of"], [corpus.generate_text(rng, 1)]]
        )
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 85])
def test_dense_groups_and_transitive_chains_match_brute_force(spark, percent):
    rng = random.Random(percent)
    original = corpus.generate_text(rng, 120)
    excluded_original = corpus.generate_text(rng, 70)
    shared_prefix = corpus.generate_text(rng, 60)
    chain = [corpus.generate_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *[apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(200)],
        *[apply_random_edits(rng, excluded_original, 2) for _ in range(150)],
        *[
            f"{shared_prefix} {corpus.generate_text(rng, rng.randint(1, 30))}"
            for _ in range(60)
        ],
        *chain,
        *[original.upper(), "one two", "ONE\ttwo", "one two three", "É é", "é é"],
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    assert collect_sorted_rows(
        duplicate_groups(corpus.make_documents_df(spark, rows), percent)
    ) == find_near_duplicates_brute_force(rows, percent)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    words_a = corpus.generate_text(rng, 104).split()
    words_b = corpus.generate_text(rng, 104).split()
    long_text = corpus.generate_text(rng, 200_000)
    texts = [
        words_a,
        words_a[:89],
        words_b,
        words_b[:88],
        [long_text],
        [long_text, "end"],
        [long_text, corpus.generate_text(rng, 60_000)],
    ]
    docs = corpus.make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    assert [row[2] for row in collect_sorted_rows(duplicate_groups(docs, 85))] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (None, "A b c"),
        (7, "other"),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows), "kept"
    )
    assert collect_sorted_rows(duplicate_groups(docs)) == [
        (None, 1, None, True),
        (None, 1, 7, False),
        *[(7, 1, 7, True)] * 3,
        (8, 0, 8, True),
        (9, 0, 9, True),
    ]
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert collect_sorted_rows(deduplicated_docs.select("doc_id", "text")) == [
        (None, "alone"),
        (7, "a b c"),
        (7, "other"),
        (8, None),
        (9, None),
    ]
    corpus.assert_conflicting_columns_preserved(deduplicated_docs, "kept")


def test_empty_input_returns_no_groups(spark):
    assert duplicate_groups(corpus.make_documents_df(spark, [])).isEmpty()


def test_each_pair_of_half_keys_yields_one_lsh_bucket(spark):
    minhash = TensoredMinHash()
    half_keys = corpus.make_documents_df(spark, [(1, "some words")]).select(
        minhash.sketch()["halves"].alias("halves")
    )
    assert explode_lsh_buckets(half_keys).distinct().count() == 24 * 23 // 2
    assert (
        minhash.miss_probability(0.85) < 1e-6 and minhash.miss_probability(0.8) < 1e-4
    )
    assert minhash.miss_probability(0.2) > 0.999


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *[(node, node + 1) for node in range(300)],
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2999, node) for node in range(2000, 2300)],
        *[(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(300)],
    ]
    expected = compute_component_ids({node for edge in edges for node in edge}, edges)
    components = connected_components(
        corpus.table(spark, edges, "one long, other long")
    )
    assert collect_sorted_rows(components.rows) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_dense_group_without_original_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng, comparison_counts = random.Random(24), []
    words = corpus.generate_text(rng, 100).split()
    edit_positions = [rng.randrange(10, 90) for _ in range(3000)]
    rows = [
        (doc_id, " ".join([*words[:pos], f"own{doc_id}", *words[pos + 1 :]]))
        for doc_id, pos in enumerate(edit_positions)
    ]
    verify_pairs = near_duplicates._confirmed

    def count_and_verify_pairs(pairs, *args):
        comparison_counts.append(pairs.count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)
    assert collect_sorted_rows(
        duplicate_groups(corpus.make_documents_df(spark, rows), 85)
        .groupBy("component_id")
        .count()
    ) == [(0, 3000)]
    assert sum(comparison_counts) < 20 * len(rows)
