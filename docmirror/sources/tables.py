"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docmirror.schemas import TABLE_SCHEMAS
from docmirror.sources.files import SharedPath


@dataclass(frozen=True)
class Shop:
    """The four source tables. ``lines`` is the junction table between orders and products."""

    customers: DataFrame
    orders: DataFrame
    lines: DataFrame
    products: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by their names in the source database."""
        return {
            "customers": self.customers,
            "orders": self.orders,
            "order_products": self.lines,
            "products": self.products,
        }


def read_table(
    spark: SparkSession, data_dir: str, name: str, added_columns: bool = False
) -> DataFrame:
    """Read a table with its declared schema, plus any extra columns if ``added_columns`` is set."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    if not added_columns:
        return df
    merged_schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    extra_fields = [field for field in merged_schema if field.name not in df.columns]
    return spark.read.schema(StructType([*df.schema, *extra_fields])).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def read_shop(spark: SparkSession, data_dir: str, added_columns: bool = False) -> Shop:
    """Read the four source tables.

    With ``added_columns``, extra customer and order columns propagate to the documents.
    """
    return Shop(
        read_table(spark, data_dir, "shop_customers", added_columns),
        read_table(spark, data_dir, "shop_orders", added_columns),
        *read_tables(spark, data_dir, "shop_order_products", "shop_products"),
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream that picks up new files in its directory."""
    path = f"{data_dir}/{name}.parquet"
    if SharedPath(spark, path).is_file():
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(path)
