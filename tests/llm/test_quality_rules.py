"""Test that quality metrics match a Python reference and that thresholds are learned per language and source."""

import random
from collections import Counter

import numpy as np
import pytest

from airside.llm.quality_rules import (
    QualityRules,
    drop_poor_documents,
    learn_thresholds,
    sketch_signals,
    with_quality_metrics,
)
from airside.llm.queries import quality_rules, read_table
from tests.comparison import collect_sorted_rows
from tests.llm import corpus


def compute_expected_counts(text):
    words = corpus.split_on_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if corpus.split_on_whitespace(line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_quality_metrics_match_reference_counts(spark):
    rng = random.Random(5)
    fragments = ["a", "A", "é", "#", "<b>", " ", " ", " ", "\n", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "x x x x",
        f"p q r {corpus.generate_text(rng, 300_000)} p q r",
    ]
    metrics_df = with_quality_metrics(
        corpus.make_documents_df(spark, list(enumerate(texts)))
    )
    result_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_outlier_thresholds_are_learned_per_source(spark):
    rng = random.Random(6)

    def make_table_text():
        return corpus.generate_text(rng, 60).replace(" ", "| ")

    rows = [
        (doc_id, corpus.generate_text(rng, 60), "en", "news") for doc_id in range(500)
    ]
    rows += [(doc_id, make_table_text(), "en", None) for doc_id in range(500, 620)]
    rows += [
        (900, make_table_text(), "en", "news"),
        (901, make_table_text(), "en", "tiny"),
        (902, make_table_text(), None, "tiny"),
    ]
    rows += [
        (903, corpus.generate_text(rng, 50), None, "tiny"),
        (904, corpus.generate_text(rng, 49), "en", "news"),
    ]
    filtered_df = drop_poor_documents(corpus.make_documents_df(spark, rows))
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id in [*range(620), 903]
    ]


def test_thresholds_from_merged_sketches_match_full_dataset(spark):
    rng = random.Random(7)
    lengths = [rng.randint(10, 200) for _ in range(300)]
    rows = [
        (doc_id, "x" * length, "en", "web") for doc_id, length in enumerate(lengths)
    ]
    metrics_df = with_quality_metrics(corpus.make_documents_df(spark, rows))
    sketches_df = sketch_signals(metrics_df.filter("doc_id < 90")).union(
        sketch_signals(metrics_df.filter("doc_id >= 90"))
    )
    [expected] = learn_thresholds(
        sketch_signals(metrics_df), QualityRules(spreads=0)
    ).collect()
    assert learn_thresholds(sketches_df, QualityRules(spreads=0)).collect() == [
        expected
    ]
    assert expected.limits["word_length"] == pytest.approx(
        np.quantile(lengths, [0.25, 0.75]), rel=0.02
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    valid_text = corpus.generate_text(random.Random(8), 80)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
        *[(1, text) for text in corpus.EDGE_CASE_TEXTS],
        (2, "again and " * 40),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows), "kept", "n_words"
    )
    filtered_df = drop_poor_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == [
        (None, valid_text),
        (1, valid_text),
        (1, valid_text),
    ]
    corpus.assert_conflicting_columns_preserved(filtered_df, "kept", "n_words")


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_returns_no_rows(spark, rows):
    assert drop_poor_documents(corpus.make_documents_df(spark, rows)).collect() == []


def test_retains_high_quality_documents_in_sample_corpus(spark, samples):
    data_dir = str(samples / "sf0.01")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    result = (
        quality_rules(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert sorted(row[:6] for row in result) == [
        (doc_id, *compute_expected_counts(texts[doc_id])) for doc_id in sorted(texts)
    ]
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in result
    )
    assert (
        np.mean(
            [row.kept for row in result if row.quality == 1 and not row.base_failed]
        )
        > 0.98
    )
    assert np.mean([row.kept for row in result if row.quality == 0]) < 0.1
