"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from airside.llm.expressions import regex_match_spans, total


class IdentifierRule(NamedTuple):
    """A detection rule for one kind of identifier. Invalid matches are dropped without retrying a shorter match."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]

    def spans(self, text: Column) -> Column:
        """Return the valid matches, each with its ``kind``, ``start``, ``end`` and canonical value as ``entity``."""
        valid_matches = F.filter(
            regex_match_spans(text, lit(self.pattern)),
            lambda match: self.is_valid(match["value"]),
        )
        return transform(
            valid_matches,
            lambda match: struct(
                lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                self.canonical(match["value"]).alias("entity"),
            ),
        )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: octet.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _passes_luhn(number: Column) -> Column:
    doubled_digit_sums = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(_extract_digits(number)), "").cast("array<int>")
    weighted_digits = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled_digit_sums[digit]).otherwise(digit),
    )
    return length(_extract_digits(number)).between(13, 19) & (
        total(weighted_digits) % 10 == 0
    )


def _has_valid_phone_length(number: Column) -> Column:
    return length(_extract_digits(number)).between(9, 15)


# Lookbehinds and possessive quantifiers don't affect results. They avoid quadratic time and stack growth on long runs.
IDENTIFIERS = (
    IdentifierRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda address: lit(True),
        lower,
    ),
    IdentifierRule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        lambda address: address,
    ),
    IdentifierRule("card", r"[0-9](?:[\x20-]?[0-9])++", _passes_luhn, _extract_digits),
    IdentifierRule(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _has_valid_phone_length, _extract_digits
    ),
)


def identifier_spans(text: Column) -> Column:
    """Return the spans matched by `IDENTIFIERS`, ordered by rule, then start. Spans of different kinds may overlap."""
    return when(
        text.rlike("[0-9@]"), concat(*[rule.spans(text) for rule in IDENTIFIERS])
    ).otherwise(array())
