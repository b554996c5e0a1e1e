"""Split rows by membership in a large key set, without shuffling the rows.

When the keys are too large to broadcast, a regular join shuffles every row, however wide, just
to test membership. This module broadcasts a Bloom filter of the keys instead. Its few false
positives are found by joining only the key columns and are broadcast with it, so the result
is exact.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnotnull, lit, struct, xxhash64

from docmirror.operators.bloom import KeyFilter
from docmirror.operators.skew import is_broadcastable
from docmirror.operators.staging import stage

# The filter and its false positives are broadcast to every executor. These limits allow for
# 39 million keys in the filter and 100 million non-matching keys.
_MAX_FILTER_BYTES = 64 << 20
_MAX_STRANGERS = 500_000


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(matched, unmatched)``, like a semi and an anti join with ``keys``.

    The key columns of ``rows`` may be scanned an extra time, so they must not change between
    reads. Falls back to regular joins if either side is small or the filter is too large to
    broadcast.
    """
    key_cols = keys.columns
    if (
        is_broadcastable(keys)
        or is_broadcastable(rows)
        or rows.select(key_cols).dtypes != keys.dtypes
    ):
        return _split_by_join(rows, keys)
    keys = stage(keys)
    key_hash = xxhash64(*key_cols).alias("_code")
    bloom = KeyFilter.build(keys.select(key_hash), "_code")
    if is_broadcastable(keys) or bloom.size_bytes > _MAX_FILTER_BYTES:
        return _split_by_join(rows, keys)
    bloom = replace(bloom, blocks=broadcast(stage(bloom.blocks)))

    candidates = (
        bloom.admit(rows.select(*key_cols, key_hash), "_code")
        .select(key_cols)
        .distinct()
    )
    # Wrap the key in a struct to make the join null-safe.
    key_struct = struct(*key_cols).alias("_key")
    false_positives = stage(
        candidates.join(keys, key_cols, "left_anti").select(key_struct)
    )
    if false_positives.count() > _MAX_STRANGERS:
        return _split_by_join(rows, keys)

    hashed = rows.select("*", key_hash, key_struct)
    flags = broadcast(false_positives.withColumn("_stranger", lit(True)))
    matched = bloom.admit(hashed, "_code").join(flags, "_key", "left_anti")
    unmatched = bloom.refuse(
        hashed.join(flags, "_key", "left"), "_code", isnotnull("_stranger")
    )
    return matched.select(rows.columns), unmatched.select(rows.columns)


def _split_by_join(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    matched, unmatched = (
        rows.join(keys, keys.columns, how) for how in ("left_semi", "left_anti")
    )
    return matched.select(rows.columns), unmatched.select(rows.columns)
