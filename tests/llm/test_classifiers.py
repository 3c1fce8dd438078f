"""Test the language and quality models for held-out accuracy and edge case handling."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from airside.llm import language_id, quality_classifier
from airside.llm.classifier import TrainingConfig, draw_sample, sampling_columns
from airside.llm.language_id import train_language_model, with_language
from airside.llm.quality_classifier import train_quality_model, with_quality_score
from airside.llm.queries import language_predictions, quality_scores, read_table
from tests.comparison import collect_sorted_rows
from tests.llm import corpus

ALPHABETS = {"aa": "aeioulmnrst", "bb": "aeioubdgkpt", "cc": "aeiouäöüßst"}
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(17)
    languages = rng.choices(list(ALPHABETS), [6, 3, 1], k=600)
    rows = [
        (0, corpus.generate_text(rng, rng.choice([1, 3, 40]), ALPHABETS[lang]), lang)
        for lang in languages
    ]
    rows += [(None, None, "aa"), (1, "123", "digits"), (2, "unlabelled", None)]
    return train_language_model(
        corpus.with_conflicting_columns(
            corpus.make_documents_df(spark, rows), "label", "size"
        )
    )


@pytest.mark.parametrize(
    "subwords", [language_id.SUBWORDS, quality_classifier.SUBWORDS]
)
def test_batch_scoring_matches_per_document_training_features(subwords):
    texts = [
        "Ab ab ab ab",
        "ab",
        *[text or "" for text in corpus.EDGE_CASE_TEXTS],
        corpus.generate_text(random.Random(18), 300),
    ]
    weights = np.random.default_rng(0).normal(size=(2, subwords.buckets))
    feature_bags = [subwords.bags(pa.array([text]))[0] for text in texts]
    expected = np.array(
        [weights[:, features] @ frequencies for features, frequencies in feature_bags]
    )
    assert subwords.averages(pa.array(texts), weights)[0] == pytest.approx(
        expected, abs=1e-6
    )


def test_training_sample_is_bounded_untruncated_and_order_independent(spark):
    rng = random.Random(19)
    rows = [(doc_id, corpus.generate_text(rng, 20), "aa") for doc_id in range(200)] + [
        (0, "copy", "bb")
    ] * 500
    docs = corpus.make_documents_df(spark, rows)

    def sample(df, config):
        return draw_sample(
            df.select(*sampling_columns(config), col("lang").alias("label")), df, config
        )

    row_limited = sample(docs, TrainingConfig(max_rows=30))
    assert len(set(row_limited)) == 30 and row_limited == sample(
        docs.repartition(5), TrainingConfig(max_rows=30)
    )
    byte_limited = sample(docs, TrainingConfig(max_bytes=3000))
    assert 2800 < sum(len(text) for text, _ in byte_limited) <= 3000 and set(
        byte_limited
    ) <= {row[1:] for row in rows}


def test_learns_rare_languages_from_small_sample_of_large_corpus(spark):
    rng = random.Random(27)
    rows = [
        (0, corpus.generate_text(rng, 20, ALPHABETS[lang]), lang)
        for lang in ["aa"] * 20_000 + ["bb", "cc"] * 12
    ]
    model = train_language_model(
        corpus.make_documents_df(spark, rows), TrainingConfig(max_rows=60)
    )
    held_out_rows = [
        (0, corpus.generate_text(rng, 40, ALPHABETS[lang]), lang)
        for lang in list(ALPHABETS) * 20
    ]
    assert (
        with_language(corpus.make_documents_df(spark, held_out_rows), model)
        .filter("lang_pred != lang")
        .isEmpty()
    )


def test_language_model_handles_edge_case_and_long_texts(spark, language_model):
    rng = random.Random(20)
    mixed_language_text = (
        corpus.generate_text(rng, 30_000, ALPHABETS["aa"])
        + " "
        + corpus.generate_text(rng, 200_000, ALPHABETS["cc"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 😀 !"),
        *[(None, corpus.generate_text(rng, 30, ALPHABETS["bb"]).upper(), "aa")] * 2,
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, [*rows, (4, mixed_language_text)]), "score"
    )
    result = with_language(docs, language_model)
    assert collect_sorted_rows(
        result.select("doc_id", "lang_pred", "accepted", col("score") == 0)
    ) == [
        *[(None, "bb", True, False)] * 2,
        *[(doc_id, "und", False, True) for doc_id in (1, 2, 3)],
        (4, "cc", True, False),
    ]
    corpus.assert_conflicting_columns_preserved(result)


def test_scores_are_calibrated_and_unknown_script_is_rejected(spark, language_model):
    rng = random.Random(21)
    known_language_rows = [
        (0, corpus.generate_text(rng, rng.choice([1, 3, 40]), ALPHABETS[lang]), lang)
        for lang in list(ALPHABETS) * 300
    ]
    rows = with_language(
        corpus.make_documents_df(spark, known_language_rows), language_model
    ).collect()
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.06)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.accepted]) > 0.97
    cyrillic_docs = corpus.make_documents_df(
        spark, [(0, corpus.generate_text(rng, 40, "абвгдежзик")) for _ in range(50)]
    )
    assert with_language(cyrillic_docs, language_model).filter("accepted").isEmpty()


def test_models_without_training_data_return_defaults(spark):
    empty_docs = corpus.make_documents_df(spark, [])
    docs = corpus.make_documents_df(spark, [(1, "some text")])
    lang_model = train_language_model(empty_docs)
    quality_model = train_quality_model(docs, corpus.table(spark, [], LABEL_SCHEMA))
    assert collect_sorted_rows(
        with_language(docs, lang_model).select("lang_pred", "score")
    ) == [("und", 0.0)]
    assert collect_sorted_rows(
        with_quality_score(docs, quality_model).select("score")
    ) == [(0.5,)]
    assert (
        with_language(empty_docs, lang_model).collect()
        == with_quality_score(empty_docs, quality_model).collect()
        == []
    )


def test_quality_model_tolerates_duplicate_and_invalid_labels(spark):
    rng = random.Random(22)
    texts = [
        (
            corpus.generate_text(rng, 60)
            if doc_id % 2
            else f"{corpus.generate_text(rng, 6)} " * 10
        )
        for doc_id in range(300)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, None),
        (300, ""),
        (301, corpus.generate_text(rng, 200_000)),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows), "quality", "label", "score"
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] * 2 + [
        (None, 1),
        (5, None),
        (7, 9),
        (300, 0),
        (999, 1),
    ]
    result = with_quality_score(
        docs, train_quality_model(docs, corpus.table(spark, labels, LABEL_SCHEMA))
    )
    scores = dict(result.select("doc_id", "score").collect())
    assert all(
        (scores[doc_id] > 0.5) == doc_id % 2 for doc_id in [*range(200, 300), 301]
    )
    assert scores[None] == scores[300] == 0 and result.count() == len(rows)
    corpus.assert_conflicting_columns_preserved(result, "quality", "label")


def test_language_accuracy_on_held_out_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        language_predictions(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000 and all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_quality_recall_per_class_on_held_out_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    rows = (
        quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )
