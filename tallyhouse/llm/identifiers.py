"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers.

The patterns use possessive quantifiers and are anchored to the start of a character run. They match
the same text as their backtracking equivalents, but in linear time and without recursion,
regardless of run length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tallyhouse.llm.expressions import one_based_range, let, matches


@dataclass(frozen=True)
class Detector:
    """A regex detector for one ``kind`` of protected entity.

    ``entity`` normalizes a match of ``pattern``, or returns null to reject it. ``clue`` is a cheap
    prefilter pattern: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    entity: Callable[[Column], Column] = lower
    clue: str = ""

    @classmethod
    def of_names(cls, kind: str, names: Sequence[str]) -> Detector:
        """Create a detector that matches the given names as whole words, ignoring case."""
        choices = (
            "|".join(map(re.escape, sorted(names, key=len, reverse=True))) or "(?!)"
        )
        return cls(
            kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{choices})(?![\p{{L}}\p{{N}}])"
        )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _parse_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return when(forall(octets, lambda octet: octet.try_cast("int") <= 255), value)


def _parse_card_number(value: Column) -> Column:
    def validate(digits: Column) -> Column:
        def add_luhn_term(acc: Column, position: Column) -> Column:
            term = substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return acc + when(term > 9, term - 9).otherwise(term)

        luhn_sum = aggregate(one_based_range(length(digits)), lit(0), add_luhn_term)
        return when(length(digits).between(12, 19) & (luhn_sum % 10 == 0), digits)

    return let(_extract_digits(value), validate)


def _parse_phone_number(value: Column) -> Column:
    return when(length(_extract_digits(value)).between(9, 15), _extract_digits(value))


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

DETECTORS = (
    Detector("email", _EMAIL_PATTERN, lower, clue="@"),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _parse_ip_address,
        clue=r"[0-9]\.[0-9]",
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _parse_card_number, clue="[0-9]"),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _parse_phone_number, clue=r"\+[0-9]"),
)


def find_identifier_spans(
    text: Column, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return ``start``, ``end``, ``kind`` and ``entity`` for each identifier in a non-null text.

    Matches of one kind are leftmost and non-overlapping, and substrings of a rejected match are not
    retried. Spans are sorted by start and then by ``rank``, the index of their detector.
    """

    def detect_spans(rank: int, detector: Detector) -> Column:
        def to_span(match: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(detector.kind).alias("kind"),
                detector.entity(match["value"]).alias("entity"),
            )

        spans = transform(matches(text, detector.pattern), to_span)
        valid_spans = F.filter(spans, lambda span: span["entity"].isNotNull())
        return when(text.rlike(detector.clue), valid_spans).otherwise(array())

    return sort_array(concat(*(detect_spans(*entry) for entry in enumerate(detectors))))
