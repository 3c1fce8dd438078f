"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from airside.sources.scratch import materialize
from tests.llm import corpus


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a directory of clean (0-199), junk (300+), duplicate (400+) and benchmark-contaminated (500) documents."""
    rng = random.Random(25)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [corpus.generate_text(rng, 150) for _ in range(200)]
    benchmark_text = corpus.generate_text(rng, 20)
    rows = [
        (doc_id, text, "en", ("a", "b", "b", "c", None)[doc_id % 5])
        for doc_id, text in enumerate(clean_texts)
    ]
    junk_texts = [
        *corpus.EDGE_CASE_TEXTS,
        "buy now " * 60,
        corpus.generate_text(rng, 150).replace(" ", "### "),
    ]
    rows += [(300 + i, text, None, "a") for i, text in enumerate(junk_texts)]
    rows += [
        rows[7],
        (None, clean_texts[8]),
        (400, clean_texts[0].upper()),
        (401, f"{clean_texts[1]} and a little more"),
    ]
    rows.append(
        (500, f"{corpus.generate_text(rng, 100_000)} {benchmark_text}", "en", "c")
    )
    corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows), "kept"
    ).write.parquet(str(data_dir / "documents.parquet"))
    corpus.table(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_filters_expected_rows_and_preserves_columns(
    spark, planted, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(session, docs_df, data_dir):
            stage_inputs[name] = materialize(docs_df)
            return stage(session, docs_df, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, planted)
    input_ids = {
        name: Counter(row.doc_id for row in df.select("doc_id").collect())
        for name, df in stage_inputs.items()
    }

    assert all(
        df.columns == stage_inputs["quality_rules"].columns
        for df in stage_inputs.values()
    )
    assert input_ids["near_duplicates"] == Counter(
        [*range(200), 7, None, 400, 401, 500]
    )
    assert input_ids["decontamination"] == Counter([*range(200), 500])
    assert input_ids["source_mixture"] == Counter(range(200))
    source_counts = dict(stage_inputs["sharding"].groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"a": 80, "b": 280 / 3, "c": 140 / 3, None: 80}, abs=2
    )
    assert Counter(row.doc_id for row in result_df.collect()) == input_ids["sharding"]
    assert result_df.select("doc_id", "shard").distinct().count() == len(
        input_ids["sharding"]
    )
    assert {row.shard for row in result_df.collect()} == set(range(8))
    corpus.assert_conflicting_columns_preserved(result_df, "kept")


def test_every_stage_handles_empty_input(spark, planted):
    docs_df = corpus.make_documents_df(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, planted))
        assert docs_df.isEmpty()
