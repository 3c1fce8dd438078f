"""Redaction of personal data (PII) and of terms that could re-identify it. Runs entirely in the JVM.

The protected entities are the identifiers found in the corpus. Masking one is not enough if a nearby word, such as
a surname or a street name, rarely occurs without it. Following Sánchez and Batet ("C-sanitized: a privacy model for
document redaction and sanitization", 2016), the disclosure risk of a term t for an entity c is:

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

where p is the fraction of all documents. The risk is 1 if the term never occurs without the entity, and 0 if they are
independent. A word over the threshold is generalized to its stem, or removed if the stem is over the threshold too.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    signum,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from airside.llm.expressions import (
    WORD_PATTERN,
    count_at_most,
    max_preceding_end,
    let,
    regex_match_spans,
    text_or_empty,
)
from airside.llm.identifiers import identifier_spans
from airside.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    bloom_filter_predicate,
    unique_column_name,
    with_group_totals,
)
from airside.sources.scratch import Step, materialize, steps

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[removed]"

_STEM_LENGTH = 3


@dataclass(frozen=True)
class RedactionPolicy:
    """A term is risky if it reaches ``max_disclosure`` for an entity and they co-occur in at least ``min_texts`` texts.

    Only distinct texts count, since any rare word on a duplicated page would otherwise appear to disclose that
    page's identifiers.
    """

    max_disclosure: float = 0.97
    min_texts: int = 3


def risky_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each ``term`` that reaches the policy threshold, with its maximum ``disclosure`` across entities.

    Terms are uppercased words and their stems, such as ``MAIN`` and ``MAI*``. Every row counts as a document, including
    duplicates and null texts. An entity that appears in every document carries no information and makes no term risky.
    """
    texts = docs.select(text_or_empty().alias("text"))
    with steps() as store:
        entity_texts = store(
            texts.withColumn(
                "entities",
                explode(F.filter(array(_extract_entities()), lambda x: size(x) > 0)),
            )
            .groupBy("text", "entities")
            .agg(count("*").alias("copies"))
            .withColumn("carrier", monotonically_increasing_id())
        ).rows
        information = log(docs.count() / col("with_entity"))
        pairs = store(
            _co_occurrences(entity_texts, policy)
            .withColumn("information", information)
            .filter("information > 0")
        )

        doc_frequencies = (
            texts.select(explode(_extract_terms()).alias("term"))
            .filter(bloom_filter_predicate(pairs, "term"))
            .groupBy("term")
            .agg(count("*").alias("with_term"))
        )
        disclosure = 1 + log(col("with_both") / col("with_term")) / col("information")
        return materialize(
            salted_join(pairs.rows, doc_frequencies, "term", "circle")
            .groupBy("term")
            .agg(F.max(disclosure).alias("disclosure"))
            .filter(col("disclosure") >= policy.max_disclosure)
        )


def with_sanitized_text(docs: DataFrame, risky_terms_df: DataFrame) -> DataFrame:
    """Add the ``spans`` of identifiers and risky terms, and ``sanitized_text`` with those spans replaced.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``. Spans are ordered
    by kind, with terms last, and then by start. A word that starts inside an identifier gets no span of its own.
    Every text is searched for risky terms, since they can identify a person even when no identifier is present.

    Each row's result depends only on its full text, regardless of ``doc_id`` or duplicates. Texts without spans,
    including null texts, are unchanged. Empty input returns no rows.
    """
    row_key = xxhash64("doc_id", "text")
    key = unique_column_name(docs, "key")
    terms = unique_column_name(docs, "terms")
    with steps() as store:
        lookup = store(risky_terms_df.select("term"))
        doc_terms = docs.select(row_key.alias(key), "text").select(
            key, explode(_extract_terms()).alias("term")
        )
        hits = salted_join(
            store(doc_terms.filter(bloom_filter_predicate(lookup, "term"))).rows,
            lookup.rows,
            "term",
            key,
        )
        terms_per_row = hits.groupBy(key).agg(
            array_sort(collect_set("term")).alias(terms)
        )
        joined = broadcast_or_salted_join(
            docs.withColumn(key, row_key), Step(terms_per_row), key, "doc_id", "left"
        )

    masks = transform(
        identifier_spans(text_or_empty()),
        lambda span: span.dropFields("entity").withField(
            "replacement", concat(lit("["), span["kind"], lit("]"))
        ),
    )
    spans = let(
        masks,
        lambda masks: concat(
            masks, _exclude_masked_spans(masks, _term_spans(col(terms)))
        ),
    )
    sanitized = when(size("spans") > 0, _redact_spans(col("spans"))).otherwise(
        col("text")
    )
    return (
        joined.withColumn("spans", spans)
        .withColumn("sanitized_text", sanitized)
        .drop(key, terms)
    )


def _extract_entities() -> Column:
    return array_distinct(identifier_spans(col("text"))["entity"])


def _extract_terms() -> Column:
    words = array_distinct(regexp_extract_all(upper("text"), lit(WORD_PATTERN), 0))
    return let(
        words, lambda words: concat(words, array_distinct(transform(words, _stem)))
    )


def _stem(word: Column) -> Column:
    return concat(substring(word, 1, _STEM_LENGTH), lit("*"))


def _co_occurrences(entity_texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Count documents ``with_entity`` and ``with_both`` for each term-entity pair seen in at least ``min_texts`` texts.

    Entities that appear in exactly the same texts share a group key, ``circle``, and are counted once. Otherwise a
    few versions of an address book would produce the cross product of its entries and its words.
    """
    mentions = with_group_totals(
        entity_texts.select("carrier", "copies", explode("entities").alias("entity")),
        "entity",
        "carrier",
        having=col("texts") >= policy.min_texts,
        texts=count("*"),
        with_entity=F.sum("copies"),
        circle=bit_xor(xxhash64("carrier")),
    )
    entity_groups = mentions.groupBy("carrier").agg(
        collect_set(struct("circle", "with_entity")).alias("circles")
    )
    return (
        entity_texts.join(entity_groups, "carrier")
        .select("copies", "circles", _extract_terms().alias("terms"))
        .select("copies", "terms", inline("circles"))
        .withColumn("term", explode("terms"))
        .groupBy("term", "circle", "with_entity")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("texts"))
        .filter(col("texts") >= policy.min_texts)
    )


def _term_spans(terms: Column) -> Column:
    """Return a span for each word where the word or its stem is in ``terms``, which must be a sorted array."""

    def is_risky(term: Column) -> Column:
        return get(terms, count_at_most(terms, term) - 1).eqNullSafe(term)

    def build_span(word: Column) -> Column:
        term = upper(word["value"])
        generalized = when(F.length(term) > _STEM_LENGTH, lower(_stem(term))).otherwise(
            REDACTION_PLACEHOLDER
        )
        replacement = when(is_risky(_stem(term)), REDACTION_PLACEHOLDER).when(
            is_risky(term), generalized
        )
        bounds = word["start"].alias("start"), word["end"].alias("end")
        return struct(
            lit(TERM_KIND).alias("kind"), *bounds, replacement.alias("replacement")
        )

    spans = transform(regex_match_spans(col("text"), lit(WORD_PATTERN)), build_span)
    return when(terms.isNull(), array()).otherwise(
        F.filter(spans, lambda word: word["replacement"].isNotNull())
    )


def _sort_spans(spans: Column) -> Column:
    """Stable-sort spans by start and add ``covered``, the maximum end offset of all preceding spans."""
    ordered = array_sort(
        spans, lambda left, right: signum(left["start"] - right["start"]).cast("int")
    )
    return let(
        ordered,
        lambda arr: zip_with(
            arr,
            max_preceding_end(arr),
            lambda span, end: span.withField("covered", end),
        ),
    )


def _exclude_masked_spans(masks: Column, term_spans: Column) -> Column:
    ordered = _sort_spans(concat(masks, term_spans))
    unmasked = F.filter(
        ordered,
        lambda span: (span["kind"] == TERM_KIND) & (span["covered"] <= span["start"]),
    )
    return transform(unmasked, lambda span: span.dropFields("covered"))


def _redact_spans(spans: Column) -> Column:
    """Replace each span in the text. Slices a character array, since indexing into UTF-8 requires a linear scan."""

    def replace_spans(characters: Column) -> Column:
        def build_segment(span: Column) -> Column:
            length = greatest(span["start"] - span["covered"], lit(0))
            prefix = F.slice(
                characters, (span["covered"] + 1).cast("int"), length.cast("int")
            )
            return when(
                span["end"] > span["covered"],
                concat(array_join(prefix, ""), span["replacement"]),
            )

        return array_join(transform(_sort_spans(spans), build_segment), "")

    suffix = substr("text", (array_max(spans["end"]) + 1).cast("int"))
    return concat(let(split("text", ""), replace_spans), suffix)
