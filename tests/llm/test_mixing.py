"""Test that block quotas match sequential Sainte-Laguë apportionment and that the mixture meets its targets."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from airside.llm.mixing import (
    MixtureConfig,
    block_quotas,
    cycled_weights,
    mix_documents,
    named_weights,
    plan_mixture,
)
from airside.llm.queries import read_table, source_mixture
from tests.comparison import collect_sorted_rows
from tests.llm import corpus


def compute_expected_targets(sizes, weights, volume, max_epochs):
    capped = set()
    while True:
        remaining_budget = volume * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes.keys() - capped
        }
        if not (
            over_cap := {
                source
                for source, target in targets.items()
                if target > max_epochs * sizes[source]
            }
        ):
            return targets | {source: max_epochs * sizes[source] for source in capped}
        capped |= over_cap


def generate_source_rows(rng, counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, corpus.generate_text(rng, rng.randint(1, 60)), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "targets", [[5300, 2400, 2300], [700] * 5, [90_000, 12, 7, 333, 4100, 51, 49, 0]]
)
def test_block_quotas_match_sequential_apportionment(spark, targets):
    config = MixtureConfig(block_words=100, shards=6)
    allocated = [0] * len(targets)
    expected = []
    for shard in range(config.shards):
        prev_allocated = list(allocated)
        while sum(allocated) < round(sum(targets) / 100) * (shard + 1) // config.shards:
            allocated[
                max(
                    range(len(targets)),
                    key=lambda i: targets[i] / (2 * allocated[i] + 1),
                )
            ] += 1
        expected += [
            (str(i), shard, allocated[i] - prev_allocated[i])
            for i in range(len(targets))
            if targets[i]
        ]
    rows = [(str(i), target, float(target)) for i, target in enumerate(targets)]
    quotas = block_quotas(
        corpus.table(spark, rows, "source string, source_size long, target double"),
        config,
    )
    assert collect_sorted_rows(quotas.select("source", "shard", "blocks")) == sorted(
        expected
    )


def test_sample_corpus_meets_targets_without_python_udfs(spark, samples):
    data_dir = str(samples / "sf0.01")
    sizes = Counter()
    sampled_words = Counter()
    plan = source_mixture(spark, data_dir)
    for row in read_table(spark, data_dir, "documents").collect():
        sizes[row.source] += len(corpus.split_on_whitespace(row.text))
    targets = compute_expected_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    for row in plan.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=128)
    assert not corpus.uses_python_udf(plan)


def test_shards_match_target_mixture_and_words_do_not_repeat_within_epoch(spark):
    docs = corpus.make_documents_df(
        spark,
        generate_source_rows(random.Random(9), {"hot": 600, "rare": 150, None: 150}),
    )
    weight = named_weights({"hot": 2, "rare": 1, None: 1})
    config = MixtureConfig(max_epochs=3, block_words=16, shards=4)
    plan = plan_mixture(docs, weight, config).collect()
    word_counts = Counter()
    for row in plan:
        sample_counts = Counter(
            pos for segment in row.segments for pos in range(segment.start, segment.end)
        )
        assert {sample_counts[pos] for pos in range(row.size)} <= (
            {0, 1} if row.source == "hot" else {1, 2}
        )
        for segment in row.segments:
            word_counts[row.source, segment.shard] += segment.end - segment.start
    assert word_counts == pytest.approx(
        {(row.source, shard): row.target / 4 for row in plan for shard in range(4)},
        abs=32,
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = corpus.make_documents_df(
        spark, generate_source_rows(random.Random(10), {"a": 200, "b": 200})
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            plan_mixture(
                df, cycled_weights([3, 1]), MixtureConfig(0.5, seed=seed)
            ).select("doc_id", "taken")
        )
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_mix_documents_samples_whole_rows_according_to_plan(spark):
    rows = generate_source_rows(
        random.Random(11), {"a": 100, "b": 300, "c": 300, None: 50}
    )
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows), "taken"
    )
    weight = cycled_weights([5, 2, 1])
    config = MixtureConfig(volume=1.5, max_epochs=2)
    mixed_docs = mix_documents(docs, weight, config)
    copy_counts = Counter(row.doc_id for row in mixed_docs.collect())
    plan = plan_mixture(docs, weight, config).collect()
    for row in plan:
        assert copy_counts[row.doc_id] == sum(
            segment.start <= row.size // 2 < segment.end for segment in row.segments
        )
    assert {copy_counts[row.doc_id] for row in plan} == {0, 1, 2}
    assert mixed_docs.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(mixed_docs, "taken")


def test_duplicate_rows_respect_max_epochs(spark):
    docs = corpus.make_documents_df(spark, [(1, "the same row", None, "a")] * 200)
    assert (
        mix_documents(
            docs,
            cycled_weights([1]),
            MixtureConfig(volume=2, max_epochs=2, block_words=1),
        ).count()
        == 400
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs = corpus.make_documents_df(spark, [(None, "the same row", None, "a")] * 3000)
    plan = plan_mixture(
        docs, cycled_weights([1]), MixtureConfig(volume=0.5, block_words=3)
    )
    rows = plan.select("taken", spark_partition_id().alias("task")).collect()
    assert Counter(row.taken for row in rows) == {0: 1500, 3: 1500}
    assert len({row.task for row in rows}) > 1


def test_plan_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "w " * 300_000, None, "x"),
        (2, None, None, "x"),
    ]
    rows += [(3, " ", None, "blank"), (4, "not wanted", None, "unweighted")]
    plan = plan_mixture(
        corpus.make_documents_df(spark, rows),
        named_weights({"x": 1, "blank": 1}),
        MixtureConfig(9, 2, block_words=1),
    )
    assert collect_sorted_rows(plan.select("doc_id", "size", "taken", "target")) == [
        (None, 300_000, 600_000, 600_008.0),
        *[(1, 2, 4, 600_008.0)] * 2,
        (2, 0, 0, 600_008.0),
        (3, 0, 0, 0.0),
        (4, 2, 0, 0.0),
    ]


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_documents(
            corpus.make_documents_df(spark, []), cycled_weights([1])
        ).collect()
        == []
    )
