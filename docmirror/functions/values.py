"""Expressions for scalar validation, type conversion and exact totals."""

import json
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    char_length,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract,
    transform,
    translate,
    trim,
    when,
)

from docmirror.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def differs(left: Column, right: Column) -> Column:
    """Check null-safe inequality: null equals null and differs from any non-null value."""
    return ~left.eqNullSafe(right)


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(**conditions: Column) -> Column:
    """Return the names of all true conditions as an array."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return array_compact(array(*labels))


def too_long(text: Column, max_length: int) -> Column:
    """Check whether ``text`` exceeds ``max_length`` code points."""
    return char_length(text) > max_length


def is_decimal_number(text: Column) -> Column:
    """Check for digits with an optional minus sign, fractional part and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_price(text: Column) -> Column:
    """Parse a price, rounding half away from zero to the cent; null if invalid or on overflow."""
    # Digits beyond the third decimal place cannot affect rounding.
    truncated = regexp_extract(text, r"-?[0-9]+(\.[0-9]{1,3})?", 0)
    return when(is_decimal_number(text), truncated.try_cast(MONEY_TYPE))


def has_fraction_of_cent(text: Column) -> Column:
    """Check whether a decimal string has a nonzero digit beyond the second decimal place."""
    return text.rlike(r"\.[0-9]{2}0*[1-9]")


def parse_quantity(text: Column) -> Column:
    """Parse a signed 32-bit integer written in plain digits; return null for any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def normal_email(email: Column) -> Column:
    """Normalize an email by trimming spaces and lowercasing A-Z; return null if it is blank."""
    normalized = translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)
    return nullif(normalized, lit(""))


def or_zero(name: str) -> Column:
    """Return the count column ``name``, replacing nulls from an outer join with 0."""
    return expr(f"bigint(coalesce(`{name}`, 0)) AS `{name}`")


def money_total(amount: Column) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def bigint_array_literal(numbers: Iterable[int]) -> Column:
    """Build a constant ``bigint`` array as a single query plan node, regardless of length."""
    return from_json(lit(json.dumps(list(numbers))), "array<bigint>")


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than ``value`` using binary search.

    ``sorted_array`` must be in ascending order and have at most ``max_length`` elements.
    """
    steps = array(*(lit(1 << bit) for bit in range(max_length.bit_length(), -1, -1)))

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even when a lambda uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as a comma-separated string of decimal numbers."""
    return array_join(ids.cast("array<string>"), ",", "null")
