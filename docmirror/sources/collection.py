"""The document collection: a table with one nested document per customer, keyed by ``_id``."""

from pyspark.sql import DataFrame, SparkSession

from docmirror.schemas import TABLE_SCHEMAS
from docmirror.sources.store import Store
from docmirror.sources.tables import read_table

DOCUMENTS = "documents"


def read_documents(
    spark: SparkSession, data_dir: str, collection: str | None = None
) -> DataFrame:
    """Read documents from the store at ``collection``, defaulting to the ``customer_docs`` dump."""
    if collection is not None:
        return Store(spark, collection).read(DOCUMENTS)
    return read_table(spark, data_dir, "customer_docs")


def create_empty_collection(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the ``customer_docs`` schema."""
    null_document = spark.sql(
        f"SELECT CAST(NULL AS struct<{TABLE_SCHEMAS['customer_docs']}>) AS document"
    )
    return null_document.select("document.*").limit(0)


def open_collection(spark: SparkSession, data_dir: str, target: str | None) -> Store:
    """Open the store at ``target``, using the dump in ``data_dir`` as its initial collection."""
    return Store(spark, target, {DOCUMENTS: read_documents(spark, data_dir)})
