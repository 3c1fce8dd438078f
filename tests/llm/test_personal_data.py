"""Test PII and risky-term detection against Python reference implementations. All personal data is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from airside.llm.personal_data import RedactionPolicy, risky_terms, with_sanitized_text
from airside.llm.queries import personal_data, read_table
from tests.comparison import collect_sorted_rows
from tests.llm import corpus


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def passes_luhn(value):
    weighted_digits = [
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        13 <= len(weighted_digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_expected_disclosures(texts, min_texts):
    def extract_terms(text):
        return {
            term
            for word in corpus.tokenize_normalized(text)
            for term in (word.upper(), word.upper()[:3] + "*")
        }

    def extract_pairs(text):
        return {
            (text[start:end], term)
            for _, start, end in find_pii_spans(text)
            for term in extract_terms(text)
        }

    term_counts = Counter(term for text in texts for term in extract_terms(text))
    entity_counts = Counter(
        entity for text in texts for entity in dict(extract_pairs(text))
    )
    support = Counter(pair for text in set(texts) for pair in extract_pairs(text))
    max_scores = {}
    for (entity, term), joint_count in Counter(
        pair for text in texts for pair in extract_pairs(text)
    ).items():
        if support[entity, term] >= min_texts:
            pmi = math.log(
                joint_count * len(texts) / entity_counts[entity] / term_counts[term]
            )
            max_scores[term] = max(
                max_scores.get(term, -math.inf),
                pmi / math.log(len(texts) / entity_counts[entity]),
            )
    return max_scores


def make_empty_terms_df(spark):
    return corpus.table(spark, [], "term string")


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(15)
    fragments = ["a", "😀", "@", ".", "-", "+", " ", "(", "1", "256", "007"]
    fragments += ["x@y.z", "1.2.3.4", "4111 1111 1111 1111", "+49 30 55"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "a@b.c+d@e.f",
        "+4222222222222",
        "é 10.0.0.1" * 3000,
    ]
    result = with_sanitized_text(
        corpus.make_documents_df(spark, list(enumerate(texts))),
        make_empty_terms_df(spark),
    ).collect()
    assert len(result) == len(texts)
    assert {span.kind for row in result for span in row.spans} == PII_RULES.keys()
    for row in result:
        assert [span[:3] for span in row.spans] == find_pii_spans(row.text)
        masked_offsets = {i for span in row.spans for i in range(span.start, span.end)}
        unmasked_text = "".join(
            char for i, char in enumerate(row.text or "") if i not in masked_offsets
        )
        assert re.sub(r"\[\w+\]", "", row.sanitized_text or "") == unmasked_text


def test_long_repeated_sequences_cause_no_overflow_or_missed_emails(spark):
    texts = [
        token * 300_000 + " a@b.example" for token in ["1", "1 ", "a", "a.", "1."]
    ] + ["x@" + "y." * 300_000 + "z"]
    result = with_sanitized_text(
        corpus.make_documents_df(spark, list(enumerate(texts))),
        make_empty_terms_df(spark),
    ).collect()
    assert all(row.sanitized_text.endswith("[email]") for row in result)


def test_disclosure_scores_match_brute_force_reference(spark):
    rng = random.Random(16)
    vocabulary = corpus.generate_text(rng, 150, "abcé").split()
    addresses = (
        [f"p{i}@mail.example" for i in range(12)]
        + ["q@mail.example 10.0.0.1"]
        + [""] * 30
    )
    texts = [
        " ".join([*rng.sample(vocabulary, 12), *rng.sample(addresses, 2)])
        for _ in range(250)
    ]
    texts += texts[:40] + [None, ""]
    actual = dict(
        risky_terms(
            corpus.make_documents_df(spark, list(enumerate(texts))),
            RedactionPolicy(0.3, 3),
        ).collect()
    )
    expected = {
        term: score
        for term, score in compute_expected_disclosures(texts, 3).items()
        if score >= 0.3
    }
    assert len(expected) > 50 and actual == pytest.approx(expected)


def test_generalizes_or_redacts_risky_terms_and_preserves_clean_text(spark):
    rows = [
        (doc_id, f"the baker Quorvax of Marlinweg wrote {doc_id} zq@mail.example")
        for doc_id in range(9)
    ]
    rows += [
        (9, "ask Quorvax"),
        *[(10, "copied page of Xenobia, xe@mail.example")] * 5,
        (None, None),
    ]
    rows += [
        (doc_id, f"the baker of the market wrote a mail, for example {doc_id}")
        for doc_id in range(20, 900)
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, rows), "spans", "term"
    )
    risky_terms_df = risky_terms(docs_df)
    subset_df = with_sanitized_text(
        docs_df.filter("doc_id IN (0, 9)"), risky_terms_df
    ).select("sanitized_text")
    assert collect_sorted_rows(subset_df) == [
        ("ask [removed]",),
        ("the baker [removed] of mar* wrote 0 [email]",),
    ]
    result_df = with_sanitized_text(docs_df, risky_terms_df)
    texts = {row.doc_id: row.sanitized_text for row in result_df.collect()}
    assert texts.pop(0) == "the baker [removed] of mar* wrote 0 [email]"
    assert (texts.pop(9), texts.pop(10), texts.pop(None)) == (
        "ask [removed]",
        "copied page of Xenobia, [email]",
        None,
    )
    assert all(texts[doc_id] == text for doc_id, text in rows[-880:])
    assert result_df.count() == len(rows)
    corpus.assert_conflicting_columns_preserved(result_df, "term")


def test_query_detects_risky_terms_in_texts_without_identifiers(spark, tmp_path):
    # The name, street and email address are fictitious.
    rows = [
        (doc_id, f"Quorvax of Marlinweg wrote {doc_id} zq@mail.example")
        for doc_id in range(9)
    ]
    rows += [(9, "ask Quorvax"), (None, "the baker of Marlinweg"), (10, None)]
    rows += [
        (doc_id, f"the baker of the market wrote a mail, for example {doc_id}")
        for doc_id in range(20, 900)
    ]
    corpus.make_documents_df(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = personal_data(spark, str(tmp_path)).collect()
    expected = dict.fromkeys(range(9), "email:29:44,term:0:7,term:11:20") | {
        9: "term:4:11",
        None: "term:13:22",
    }
    assert len(result) == len(rows)
    assert {row.doc_id: row.spans for row in result if row.spans} == expected


@pytest.mark.parametrize(
    "rows", [[], [(doc_id, f"all name a@b.example {doc_id}") for doc_id in range(4)]]
)
def test_no_risky_terms_without_an_informative_entity(spark, rows):
    docs_df = corpus.make_documents_df(spark, rows)
    risky_terms_df = risky_terms(docs_df)
    assert risky_terms_df.isEmpty() and with_sanitized_text(
        docs_df, risky_terms_df
    ).count() == len(rows)


def test_sample_corpus_scan_matches_reference_without_python_udfs(spark, samples):
    data_dir = str(samples / "sf0.01")
    result_df = personal_data(spark, data_dir)
    rows = result_df.join(read_table(spark, data_dir, "documents"), "doc_id").collect()
    assert len(rows) == 1000 and not corpus.uses_python_udf(result_df)
    for row in rows:
        spans = find_pii_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in PII_RULES] == [
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
    assert not any(row.spans.startswith("term") for row in rows)
