"""Derive the current state of rows from the row images in a change data capture (CDC) feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from docmirror.operators.keyed import last_per_key
from docmirror.operators.staging import stage
from docmirror.sources.feeds import COMMIT_ORDER_COLUMNS


def get_latest_images(images: DataFrame, key: str) -> DataFrame:
    """Return the latest row image for each ``key``, by commit order."""
    return last_per_key(images, [key], COMMIT_ORDER_COLUMNS)


def get_newer_images(images: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the latest image for each ``key``, unless ``existing`` has one at least as recent."""
    latest = stage(get_latest_images(images, key))
    matched = existing.join(latest, key, "left_semi")
    existing_positions = matched.select(
        col(key).alias("_key"), struct(*COMMIT_ORDER_COLUMNS).alias("_position")
    )
    is_superseded = [
        col(key) == col("_key"),
        struct(*COMMIT_ORDER_COLUMNS) <= col("_position"),
    ]
    return latest.join(existing_positions, is_superseded, "left_anti")


def images_to_rows(images: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """Project row images onto the columns of their shop ``table``, renaming ``key`` to ``id``."""
    return images.withColumnRenamed(key, "id").select(table.columns)


def apply_latest_images(
    table: DataFrame, latest: DataFrame, key: str, ids: DataFrame | None = None
) -> DataFrame:
    """Return the shop ``table`` with the ``latest`` row images upserted.

    If ``ids`` is given, both sides are filtered to those ids first, so neither is fully shuffled.
    """
    updates = images_to_rows(latest, key, table)
    if ids is not None:
        table, updates = (df.join(ids, "id", "left_semi") for df in (table, updates))
    return table.join(updates, "id", "left_anti").unionByName(updates)
