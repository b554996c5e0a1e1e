"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if no downstream operator relies on the
join's partitioning, and otherwise skips skew handling for every join in the plan. Joins on
commonly skewed keys, such as a best seller or a wholesale customer, are salted explicitly.
"""

import re
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from docmirror.functions.values import bigint_array_literal

HOT_KEY_SETTING = "spark.docmirror.hotKeyRows"
_DEFAULT_HOT_KEY_THRESHOLD = 50_000
# Expected number of sampled rows for a key right at the hot key threshold.
_HOT_KEY_DETECTION_ROWS = 500
# Salts are hash partitioned, so several small buckets per task balance better than one.
_SALTS_PER_TASK = 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_THRESHOLD)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions a hot key can be distributed across."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the ``key`` column, stored as a mapping from hash to salt count."""

    key: str
    salts: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, key: str) -> "HotKeys | None":
        """Return the hot keys in ``df``, or None if there are none. Null counts as a key.

        Sampled counts are sufficient because they only affect partitioning. At most one key
        per shuffle partition is collected, as no more can exceed the average partition size.
        """
        threshold = get_hot_key_threshold(df.sparkSession)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        fraction = min(1.0, _HOT_KEY_DETECTION_ROWS / max(threshold, 1))
        counts = df.select(key).sample(fraction, seed=0).groupBy(xxhash64(key)).count()
        hot_counts = (
            counts.filter(col("count") > threshold * fraction)
            .orderBy(desc("count"))
            .take(num_partitions)
        )
        if not hot_counts:
            return None
        rows_per_salt = sum(count for _, count in hot_counts) / (
            num_partitions * _SALTS_PER_TASK
        )
        return cls(
            key,
            {key_hash: ceil(count / rows_per_salt) for key_hash, count in hot_counts},
        )

    @property
    def is_hot(self) -> Column:
        """Whether the row's key is hot; never null."""
        return expr(f"xxhash64(`{self.key}`) IN ({', '.join(map(str, self.salts))})")

    @property
    def salt_count(self) -> Column:
        """The number of salts for the row's key; 1 if the key is not hot."""
        salt_counts = map_from_arrays(
            bigint_array_literal(self.salts), bigint_array_literal(self.salts.values())
        )
        return when(self.is_hot, salt_counts[xxhash64(self.key)]).otherwise(1)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread: Column | str,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per ``key``, salting hot keys.

    Supports inner, left, semi and anti joins. Rows with a hot key are salted by the hash of
    ``spread``, and the matching ``lookup`` rows are replicated for each salt. If ``df`` is
    expensive to compute, pass its source table as ``drawn_from`` to detect hot keys there.
    Detection is skipped if Spark estimates that either side is small enough to broadcast.
    """
    key_source = df if drawn_from is None else drawn_from
    hot_keys = (
        None
        if is_broadcastable(lookup) or is_broadcastable(key_source)
        else HotKeys.find(key_source, key)
    )
    if hot_keys is None:
        return df.join(lookup, key, how)
    if df.schema[key].dataType != lookup.schema[key].dataType:
        raise TypeError(
            f"{key} must have one type on both sides, or its hashes would differ"
        )
    salted = df.withColumn("_salt", pmod(xxhash64(spread), hot_keys.salt_count))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), hot_keys.salt_count - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, *, spread: Column | str
) -> DataFrame:
    """Left join ``parents`` to ``children``, which may be heavily skewed on ``key``."""
    unmatched = parents.join(children.select(key).distinct(), key, "left_anti")
    matched = skew_join(children, parents, key, spread=spread)
    return unmatched.unionByName(matched, allowMissingColumns=True)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    spark = df.sparkSession
    # The no-op filter prevents Spark from uncaching ``df`` when it drops the temporary view.
    ((plan,),) = spark.sql(
        "EXPLAIN COST TABLE {rows}", rows=df.filter("true")
    ).collect()
    size_match = re.search(r"sizeInBytes=([^,)]+)", plan)
    threshold = _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    return size_match is not None and _parse_byte_size(size_match[1]) <= threshold


def _parse_byte_size(size: str) -> float:
    """Parse a Spark size string, such as ``10m``, ``-1`` or ``1.5 KiB``, into bytes."""
    number, unit = re.fullmatch(
        r"(.*\d) ?([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit or " ")
