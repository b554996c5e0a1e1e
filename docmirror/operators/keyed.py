"""Helpers for keyed DataFrames. Each one pre-aggregates before its shuffle or joins on a key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from docmirror.functions.values import holds
from docmirror.operators.skew import skew_join


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; nulls sort first."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``; nulls sort first."""
    return _select_row_per_key(df, keys, order_by, max_by)


def flag_matches(
    df: DataFrame, keys: DataFrame, flag_col: str, spread: str | None = None
) -> DataFrame:
    """Add ``flag_col``, true if the row's key is in ``keys``, a single column of unique values.

    If the join key may be skewed, pass a column to salt the join with as ``spread``.
    """
    (key,), lookup = keys.columns, keys.withColumn(flag_col, lit(True))
    if spread is None:
        flagged = df.join(lookup, key, "left")
    else:
        flagged = skew_join(df, lookup, key, "left", spread=spread)
    return flagged.withColumn(flag_col, holds(col(flag_col)))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(column for column in df.columns if column not in keys))
    selected = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_chosen")
    )
    return selected.select(*keys, "_chosen.*")
