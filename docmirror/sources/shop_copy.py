"""A writable copy of the shop tables. The input directory is never modified."""

from pyspark.sql import SparkSession

from docmirror.sources.collection import DOCUMENTS, read_documents
from docmirror.sources.store import Store, Version
from docmirror.sources.tables import Shop, read_table

SHOP_TABLES = ("customers", "orders", "order_products", "products")


def open_shop_copy(
    spark: SparkSession, data_dir: str, target: str | None, *tables: str
) -> Version:
    """Return the latest store version at ``target``, with ``tables`` seeded from ``data_dir``."""
    seeds = {
        name: read_table(spark, data_dir, f"shop_{name}")
        for name in tables
        if name != DOCUMENTS
    }
    if DOCUMENTS in tables:
        seeds[DOCUMENTS] = read_documents(spark, data_dir)
    return Store(spark, target, seeds).version()


def read_shop_version(version: Version) -> Shop:
    """Read the four shop tables from a store version."""
    return Shop(*map(version.read, SHOP_TABLES))
