"""Detect licenses and rights notices with prioritized signature rules, in a single JVM pass with no shuffle.

Each text's words are first intersected with the keywords of all signatures. Only signatures with a keyword hit are
evaluated, so most texts skip pattern matching entirely. Overlapping detections are then resolved, so "CC BY-NC" is not
detected as "CC BY", and "not released under the GPL" is not detected as GPL.
"""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    transform,
    upper,
    when,
)

from airside.llm.expressions import (
    WORD_PATTERN,
    ascii_lower,
    max_preceding_end,
    let,
    regex_match_spans,
    text_or_empty,
    with_struct_fields,
)
from airside.llm.license_signatures import SIGNATURES, Signature

# Every occurrence of these phrases is reported, even where a signature would suppress it.
WATCHED_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_SIGNATURE_SCHEMA = "struct<rank: int, label: string, keywords: array<string>, pattern: string, priority: int, score: double>"


def with_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    phrases: Mapping[str, str] = WATCHED_PHRASES,
) -> DataFrame:
    """Scan each full ``text`` and add license detection columns. Positions are zero-based word offsets.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. The added columns are:

    - ``n_words``: the word count;
    - ``mentions``: the ``start`` and ``label`` of every occurrence of the lowercase ``phrases``;
    - ``detections``: the ``start``, exclusive ``end``, ``label`` and ``score`` of the resolved signature matches.
      Matches contained in another are dropped first, then those that overlap a higher-priority match. Ties between
      identical spans are broken by priority, then by signature order;
    - ``licenses``: the sorted distinct labels of the mentions and detections;
    - ``license_score``: the highest detection score, or 0 if there are no detections.

    Null text is treated as empty and has no matches. Rows are processed independently, including duplicates, and no
    other column is read. Empty input returns no rows.
    """
    whole_word_signatures = [
        signature._replace(pattern=f" (?:{signature.pattern})(?= )")
        for signature in signatures
    ]
    phrase_signatures = [
        Signature(
            label, [max(phrase.split(), key=len)], f" (?={re.escape(phrase)} )", 0, 0.0
        )
        for phrase, label in phrases.items()
    ]
    keywords = sorted(
        {
            keyword.upper()
            for signature in whole_word_signatures + phrase_signatures
            for keyword in signature.keywords
        }
    )

    def scan(words: Column) -> Column:
        def scan_with_keywords(keyword_hits: Column) -> Column:
            def match_text(text: Column) -> Column:
                mentions = transform(
                    _match_signatures(text, keyword_hits, phrase_signatures),
                    lambda match: _fields(match, "start", "label"),
                )
                return F.struct(
                    size(words).cast("long").alias("n_words"),
                    mentions.alias("mentions"),
                    _resolved(
                        _match_signatures(text, keyword_hits, whole_word_signatures)
                    ).alias("detections"),
                )

            return let(when(size(keyword_hits) > 0, _normalized_text()), match_text)

        return let(
            array_intersect(words, _array_literal(keywords, "array<string>")),
            scan_with_keywords,
        )

    # Full case folding is much faster than ASCII-only folding, and it preserves word boundaries and keyword hits.
    scanned = with_struct_fields(
        docs, let(_extract_words(upper(text_or_empty())), scan)
    )
    labels = array_sort(array_union("mentions.label", "detections.label"))
    score = coalesce(array_max("detections.score"), lit(0.0))
    return scanned.withColumns({"licenses": labels, "license_score": score})


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _normalized_text() -> Column:
    """Join the lowercased words with a space before each and after the last, so space counts give word offsets."""
    return concat(
        lit(" "), array_join(_extract_words(ascii_lower(col("text"))), " "), lit(" ")
    )


def _array_literal(value: list, data_type: str) -> Column:
    """Encode a list of any length as a single JSON literal, which the optimizer parses once."""
    return from_json(lit(json.dumps(value)), data_type)


def _match_signatures(
    text: Column, keyword_hits: Column, signatures: Sequence[Signature]
) -> Column:
    """Return matches of the signatures with a keyword hit, sorted by start, then by descending length and priority."""
    rules = [
        {
            **signature._asdict(),
            "rank": rank,
            "keywords": [keyword.upper() for keyword in signature.keywords],
        }
        for rank, signature in enumerate(
            sorted(signatures, key=lambda signature: -signature.priority)
        )
    ]

    def count_spaces(substring: Column) -> Column:
        return octet_length(substring) - octet_length(replace(substring, lit(" ")))

    def match_rule(rule: Column) -> Column:
        return transform(
            regex_match_spans(text, rule["pattern"], count_spaces),
            lambda match: F.struct(
                match["start"].alias("start"),
                (-match["end"]).alias("longer_first"),
                *[
                    rule[name].alias(name)
                    for name in ("rank", "priority", "label", "score")
                ],
                match["end"].alias("end"),
            ),
        )

    candidate_rules = F.filter(
        _array_literal(rules, f"array<{_SIGNATURE_SCHEMA}>"),
        lambda rule: arrays_overlap(rule["keywords"], keyword_hits),
    )
    return when(
        size(keyword_hits) > 0,
        sort_array(flatten(transform(candidate_rules, match_rule))),
    ).otherwise(array())


def _resolved(matches: Column) -> Column:
    def drop_contained(spans: Column) -> Column:
        return let(
            max_preceding_end(spans),
            lambda ends: F.filter(spans, lambda match, i: match["end"] > ends[i]),
        )

    def drop_lower_priority(spans: Column) -> Column:
        def has_top_priority(match: Column, i: Column) -> Column:
            # Starts and ends are now strictly increasing, so an n-word match overlaps at most n neighbours per side.
            n_words = (match["end"] - match["start"]).cast("int")
            return ~exists(
                F.slice(spans, greatest(i - n_words, lit(0)) + 1, 2 * n_words + 1),
                lambda other: (other["priority"] > match["priority"])
                & (
                    greatest(other["start"], match["start"])
                    < least(other["end"], match["end"])
                ),
            )

        return F.filter(spans, has_top_priority)

    labelled = F.filter(
        let(let(matches, drop_contained), drop_lower_priority),
        lambda match: match["label"].isNotNull(),
    )
    return transform(
        labelled, lambda match: _fields(match, "start", "end", "label", "score")
    )


def _fields(struct: Column, *names: str) -> Column:
    return F.struct(*[struct[name].alias(name) for name in names])
