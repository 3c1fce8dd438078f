"""Test the keyword-prefiltered license scan against brute-force matching of every signature on every text."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airside.llm.license_signatures import SIGNATURES, Signature
from airside.llm.licenses import WATCHED_PHRASES, with_licenses
from airside.llm.queries import license_scan, read_table
from tests.llm import corpus

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "Dual: GPLv3 or the BSD 3-Clause license": ["gpl-3.0", "bsd-3-clause"],
    "see https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "© 2020 Beispiel. Alle Rechte vorbehalten.": [
        "copyright-notice",
        "all-rights-reserved",
    ],
    "It is not released under the GPL, and is not in the public domain.": [],
    "Das ist mit der Zeit gekommen; submit license plates.": [],
}


def mentions(text):
    words = corpus.tokenize_normalized(text)
    phrases = [(phrase.split(), label) for phrase, label in WATCHED_PHRASES.items()]
    return [
        (pos, label)
        for pos in range(len(words))
        for tokens, label in phrases
        if words[pos : pos + len(tokens)] == tokens
    ]


def detections(text):
    normalized = f" {' '.join(corpus.tokenize_normalized(text))} "
    signature_by_span = {}
    for signature in SIGNATURES:
        for match in re.finditer(f" (?:{signature.pattern})(?= )", normalized):
            signature_by_span.setdefault(
                (
                    normalized.count(" ", 0, match.start()),
                    normalized.count(" ", 0, match.end()),
                ),
                signature,
            )

    def is_contained(span):
        return any(
            span != other and other[0] <= span[0] < span[1] <= other[1]
            for other in signature_by_span
        )

    def is_suppressed(span):
        overlapping = [
            other
            for other in signature_by_span
            if other[0] < span[1] and span[0] < other[1] and not is_contained(other)
        ]
        return is_contained(span) or any(
            signature_by_span[other].priority > signature_by_span[span].priority
            for other in overlapping
        )

    resolved_spans = [
        span
        for span in sorted(signature_by_span)
        if signature_by_span[span].label and not is_suppressed(span)
    ]
    return [
        (*span, signature_by_span[span].label, signature_by_span[span].score)
        for span in resolved_spans
    ]


@pytest.fixture(scope="module")
def examples():
    """Generate (signature, matching text) pairs for every signature."""
    pairs = []

    @settings(
        max_examples=6,
        derandomize=True,
        database=None,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.data())
    def draw_examples(signature, data):
        alphabet = sorted(
            {
                *"abcdefghijklmnopqrstuvwxyz0123456789 ",
                *re.findall(r"[^\x00-\x7F]", signature.pattern),
            }
        )
        strategy = st.from_regex(
            signature.pattern, fullmatch=True, alphabet="".join(alphabet)
        )
        pairs.append((signature, data.draw(strategy)))

    for signature in SIGNATURES:
        draw_examples(signature)
    return pairs


def test_keyword_prefilter_has_no_false_negatives(examples):
    assert [
        text
        for signature, text in examples
        if not set(signature.keywords) & set(text.split())
    ] == []


def test_resolves_overlapping_matches_for_all_signatures(spark, examples):
    rng = random.Random(23)
    snippets = sorted({text for _, text in examples})
    filler_words = ["the", "gnu", "2 0", "license"] * 200
    texts = snippets + [
        ", ".join(rng.choices(snippets + filler_words, k=6)).title() for _ in range(300)
    ]
    rows = with_licenses(
        corpus.make_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.detections, row.mentions) == (
            detections(row.text),
            mentions(row.text),
        )


def test_detects_common_license_notices(spark):
    rows = with_licenses(
        corpus.make_documents_df(spark, list(enumerate(NOTICES)))
    ).collect()
    assert {
        row.text: [detection.label for detection in row.detections] for row in rows
    } == NOTICES


def test_resolves_partial_overlaps_by_priority_and_ties_by_signature_order(spark):
    rules = [
        ("weak", "a b", 1),
        ("strong", "b c", 2),
        ("first", "x", 1),
        ("second", "x", 1),
    ]
    rules += [("inner", "p", 9), ("outer", "p q", 1)]
    signatures = [
        Signature(label, pattern.split(), pattern, priority, 1.0)
        for label, pattern, priority in rules
    ]
    [row] = with_licenses(
        corpus.make_documents_df(spark, [(1, "a b c x p q")]), signatures, {}
    ).collect()
    assert row.licenses == ["first", "outer", "strong"]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = "CC-BY é " * 20_000 + "word " * 200_000 + "MIT\nLicense"
    rows = [
        *[(None, text) for text in corpus.EDGE_CASE_TEXTS],
        (1, long_text),
        (1, long_text),
    ]
    result = with_licenses(
        corpus.with_conflicting_columns(
            corpus.make_documents_df(spark, rows), "n_words", "mentions"
        )
    )
    for row in result.collect():
        expected = (20_001, ["cc-by", "mit"], 0.7) if row.doc_id else (0, [], 0.0)
        assert (len(row.detections), row.licenses, row.license_score) == expected
        assert (row.n_words, row.mentions) == (
            len(corpus.tokenize_normalized(row.text)),
            mentions(row.text),
        )
    corpus.assert_conflicting_columns_preserved(result.filter("doc_id IS NULL"))
    assert with_licenses(corpus.make_documents_df(spark, [])).collect() == []


def test_scans_sample_corpus_without_python_udfs(spark, samples):
    data_dir = str(samples / "sf0.01")
    result = license_scan(spark, data_dir)
    rows = result.join(read_table(spark, data_dir, "documents"), "doc_id").collect()
    assert len(rows) == 1000 and not corpus.uses_python_udf(result)
    for row in rows:
        label_by_position = dict(mentions(row.text))
        assert (row.n_words, row.n_base) == (
            len(corpus.tokenize_normalized(row.text)),
            len(label_by_position),
        )
        assert (row.first_word, row.last_word) == (
            min(label_by_position, default=None),
            max(label_by_position, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(label_by_position.values())))
        assert set(label_by_position.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
