"""Assign consecutive global row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, monotonically_increasing_id, shiftright

from docmirror.functions.values import bigint_array_literal
from docmirror.operators.staging import stage

# monotonically_increasing_id() puts the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33


def numbered(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Stage ``df`` and add ``output_col``, the row number by ``order_by``, counting from ``start``.

    Each task numbers one range partition. Only the partition sizes are collected to the driver,
    to compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so materialize the partitions before anything uses them.
    staged_df = stage(sorted_df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_offset = col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)

    sizes = dict(staged_df.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    partition_starts = bigint_array_literal(accumulate(preceding_sizes, initial=start))
    return staged_df.withColumn(
        output_col, get(partition_starts, partition_id) + row_offset
    )
