"""Customer and order CDC feeds. Each row is an after-image: the full record after one change.

Delivery is at-least-once and unordered. Images of the same record are ordered by
``committed_at``, with ``change_id`` as the tiebreaker.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from docmirror.functions.times import micros_between
from docmirror.sources.tables import read_table, stream_table

COMMIT_ORDER_COLUMNS = ("committed_at", "change_id")
IS_CUSTOMER_FEED = "feed = 'customers'"
IS_ORDER_FEED = "feed = 'orders'"


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of both feeds, adding the source ``feed`` and the primary key ``row_id``."""
    return _union_feeds(read_table, spark, data_dir)


def stream_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feeds as a single stream with the same schema as ``read_feeds``."""
    return _union_feeds(stream_table, spark, data_dir)


def commit_lag() -> Column:
    """Return ``lag_micros``, the time from ``updated_at`` to ``committed_at`` (may be negative)."""
    return micros_between(col("updated_at"), col("committed_at")).alias("lag_micros")


def _union_feeds(
    read_fn: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    customers = read_fn(spark, data_dir, "customer_changes")
    orders = read_fn(spark, data_dir, "order_changes")
    return customers.selectExpr(
        "'customers' AS feed", "customer_id AS row_id", "*"
    ).unionByName(
        orders.selectExpr("'orders' AS feed", "order_id AS row_id", "*"),
        allowMissingColumns=True,
    )
