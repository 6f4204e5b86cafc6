"""Direct identifiers: protected entities that can be detected with regular expressions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from pairwell.llm.expressions import let
from pairwell.llm.pii.spans import sort_by_start, find_matches, empty_spans, span


class Identifier(NamedTuple):
    """A protected entity type, defined by a Java regex ``pattern`` and an ``is_valid`` check.

    Matches that fail validation are dropped, not retried. ``signs`` is an optional prefilter: texts
    containing none of these substrings cannot match and are skipped.
    """

    kind: str
    pattern: str
    signs: Sequence[str] = ("",)
    is_valid: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    def passes_luhn(digits: Column) -> Column:
        weighted_digits = transform(split(reverse(digits), ""), apply_luhn_weight)
        checksum = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
        return length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They keep the search linear
# and avoid stack overflows on very long runs of letters or digits.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Identifier(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "0123456789", _is_ipv4_address
    ),
    Identifier("card", r"[0-9](?:[\x20-]?[0-9])++", "0123456789", _is_card_number),
    Identifier("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number),
)


def identifier_spans(text: Column, identifiers: Sequence[Identifier]) -> Column:
    """Return all identifier spans, sorted by start offset and then by order in ``identifiers``.

    Each span's replacement is a placeholder for its kind, such as ``<EMAIL>``.
    """
    return sort_by_start(
        concat(*(_find_spans(text, identifier) for identifier in identifiers))
    )


def _find_spans(text: Column, identifier: Identifier) -> Column:
    kind = lit(identifier.kind)
    placeholder = lit(f"<{identifier.kind.upper()}>")
    valid_matches = F.filter(
        find_matches(text, identifier.pattern),
        lambda match: identifier.is_valid(match.value),
    )
    may_match = exists(
        lit(list(identifier.signs)), lambda substring: text.contains(substring)
    )
    spans = transform(valid_matches, lambda match: span(match, kind, placeholder))
    return when(may_match, spans).otherwise(empty_spans())
