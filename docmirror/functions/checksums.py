"""Order-independent, duplicate-sensitive checksums for groups of rows.

A row checksum is a 128-bit hash split into four words, and a group checksum is their word-wise
sum. Sums support partial aggregation before a shuffle and can be re-aggregated, so a group never
needs to be sorted or collected in one place.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    expr,
    isnull,
    lit,
    md5,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

_CHECKSUM_WORDS = ("a", "b", "c", "d")


def row_checksum(*fields: Column | str) -> Column:
    """Compute the checksum of a single row."""
    # Spark's hash skips nulls, so pair each field with an is-null flag.
    hash_inputs = [part for field in fields for part in (field, isnull(field))]
    hashes = [xxhash64(lit(seed), *hash_inputs) for seed in range(2)]
    halves = (
        shiftright(shiftleft(hash64, shift), 32)
        for hash64 in hashes
        for shift in (0, 32)
    )
    return struct(*(half.alias(word) for word, half in zip(_CHECKSUM_WORDS, halves)))


def sum_checksums(checksum: Column) -> Column:
    """Aggregate row or subgroup checksums into a group checksum."""
    return _build_checksum_struct(lambda word: coalesce(F.sum(checksum[word]), lit(0)))


def sum_checksum_array(checksums: Column) -> Column:
    """Sum an array of row checksums into a group checksum, treating a null array as empty."""

    def add(acc: Column, checksum: Column) -> Column:
        return _build_checksum_struct(lambda word: acc[word] + checksum[word])

    return coalesce_checksum(aggregate(checksums, _empty_checksum(), add))


def coalesce_checksum(checksum: Column) -> Column:
    """Replace a null ``checksum`` with the checksum of an empty group."""
    return coalesce(checksum, _empty_checksum())


def checksum_to_hex(checksum: Column) -> Column:
    """Return a 32-character hex digest of a checksum."""
    return md5(
        concat_ws(":", *(checksum[word].cast("string") for word in _CHECKSUM_WORDS))
    )


def _empty_checksum() -> Column:
    return _build_checksum_struct(lambda _: expr("0L"))


def _build_checksum_struct(value_fn: Callable[[str], Column]) -> Column:
    return struct(*(value_fn(word).alias(word) for word in _CHECKSUM_WORDS))
