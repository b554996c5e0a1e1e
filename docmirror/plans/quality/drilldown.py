"""Locate drift by comparing checksums of id ranges, from wide ranges down to single ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from docmirror.functions.checksums import sum_checksums, checksum_to_hex, row_checksum
from docmirror.operators.keyed import union_all
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import select_document_headers
from docmirror.sources.collection import read_documents
from docmirror.sources.tables import read_table

RANGE_WIDTHS = (1_000_000, 10_000, 100)

_SIDES = ("source", "stored")
_MISMATCH_CONDITION = "source_rows != stored_rows OR source_sum != stored_sum"


def find_mismatched_ranges(customers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the id ranges of each width, and the single ids, whose counts or checksums differ.

    The first scan aggregates the narrowest ranges, which are rolled up into the wider ones.
    A second scan compares single ids, but only within the mismatched narrow ranges.
    """
    row_checksums = union_all(
        [
            _compute_row_checksums(customers, "id", "source"),
            _compute_row_checksums(select_document_headers(documents), "_id", "stored"),
        ]
    )
    min_width = RANGE_WIDTHS[-1]
    range_checksums = stage(_aggregate_ranges(row_checksums, min_width))
    candidate_ranges = range_checksums.filter(_MISMATCH_CONDITION).selectExpr(
        "range_start AS suspect"
    )
    candidate_rows = row_checksums.join(
        candidate_ranges, _range_start(min_width) == col("suspect"), "left_semi"
    )

    levels = [
        *(_aggregate_ranges(range_checksums, width) for width in RANGE_WIDTHS[:-1]),
        range_checksums,
    ]
    mismatched_ranges = union_all(
        [*levels, _aggregate_ranges(candidate_rows, 1)]
    ).filter(_MISMATCH_CONDITION)
    return mismatched_ranges.select(
        "width",
        "range_start",
        *(f"{side}_rows" for side in _SIDES),
        *(
            checksum_to_hex(col(f"{side}_sum")).alias(f"{side}_checksum")
            for side in _SIDES
        ),
    )


def checksum_drilldown(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Locate mismatches between customers and documents using checksums of id ranges.

    Checksums cover names, emails and deletion status. Returns each mismatched range, at widths
    from a million ids down to one, with the row count and checksum of each side.
    """
    customers = read_table(spark, data_dir, "shop_customers")
    return find_mismatched_ranges(
        customers, read_documents(spark, data_dir, collection)
    )


def _compute_row_checksums(df: DataFrame, key_col: str, side: str) -> DataFrame:
    return df.select(
        col(key_col).alias("range_start"),
        lit(1).alias(f"{side}_rows"),
        row_checksum(key_col, "name", "email", isnull("deleted_at")).alias(
            f"{side}_sum"
        ),
    )


def _range_start(width: int) -> Column:
    return expr(f"range_start - pmod(range_start, {width})")


def _aggregate_ranges(ranges: DataFrame, width: int) -> DataFrame:
    aggregated = ranges.groupBy(_range_start(width).alias("range_start")).agg(
        *(expr(f"coalesce(sum({side}_rows), 0) AS {side}_rows") for side in _SIDES),
        *(sum_checksums(col(f"{side}_sum")).alias(f"{side}_sum") for side in _SIDES),
    )
    return aggregated.withColumn("width", lit(width).cast("bigint"))
