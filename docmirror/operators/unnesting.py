"""Flatten nested documents into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode_outer,
    expr,
    posexplode,
    posexplode_outer,
    zip_with,
)

from docmirror.functions.elements import count_order_lines, count_present, order_key
from docmirror.operators.keyed import first_per_key


def filter_documents_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``_id`` is in ``ids``."""
    return documents.join(ids, "_id", "left_semi")


def select_document_headers(documents: DataFrame) -> DataFrame:
    """Return the top-level fields of each document, without ``orders``."""
    return documents.drop("orders")


def select_headers_with_length(documents: DataFrame) -> DataFrame:
    """Replace ``orders`` with its length, ``order_elements``, which is null for a null array."""
    element_count = array_size("orders.order_id").cast("bigint")
    return documents.withColumn("order_elements", element_count).drop("orders")


def compute_document_sizes(documents: DataFrame, *fields: str) -> DataFrame:
    """Return ``_id``, ``fields``, ``order_count`` (elements with a key) and ``line_count``."""
    order_keys = zip_with(
        "orders.order_id",
        "orders.id",
        lambda order_id, legacy_id: coalesce(order_id, legacy_id),
    )
    return documents.select(
        "_id",
        *fields,
        count_present(order_keys).alias("order_count"),
        count_order_lines(col("orders")).alias("line_count"),
    )


def prune_element_fields(documents: DataFrame, *element_fields: str) -> DataFrame:
    """Prune each element to its key and ``element_fields``; null elements get a null key.

    Spark reads every field of an exploded array unless the array is pruned first.
    """
    fields = (
        col("orders")[name].alias(name) for name in ("order_id", "id", *element_fields)
    )
    return documents.withColumn("orders", arrays_zip(*fields))


def order_elements(
    documents: DataFrame, *fields: Column | str, outer: bool = False
) -> DataFrame:
    """Explode ``orders`` into ``element``, ``order_id`` and a 1-based ``order_pos``.

    Null elements are included. With ``outer``, a document without elements produces one row
    with nulls in these columns.
    """
    explode_fn = posexplode_outer if outer else posexplode
    exploded = documents.select(
        "_id", *fields, explode_fn("orders").alias("_pos", "element")
    )
    return exploded.withColumns(
        {"order_pos": expr("_pos + 1L"), "order_id": order_key(col("element"))}
    ).drop("_pos")


def explode_non_null_orders(documents: DataFrame, *fields: str) -> DataFrame:
    """Return one row per non-null ``element``, or a single row for a document with none."""
    element = explode_outer(array_compact("orders")).alias("element")
    exploded = documents.select("_id", *fields, element)
    return exploded.withColumn("order_id", order_key(col("element")))


def explode_keyed_elements(documents: DataFrame, *element_fields: str) -> DataFrame:
    """Return ``_id``, ``order_id``, ``order_pos`` and ``element_fields`` per element with a key."""
    keyed_elements = order_elements(
        prune_element_fields(documents, *element_fields)
    ).filter("order_id IS NOT NULL")
    fields = (f"element.{name}" for name in element_fields)
    return keyed_elements.select("_id", "order_id", "order_pos", *fields)


def held_orders(documents: DataFrame) -> DataFrame:
    """Return ``_id`` and ``order_id`` for every element with a key, including duplicates."""
    return explode_keyed_elements(documents).select("_id", "order_id")


def deduplicate_elements(keyed_elements: DataFrame) -> DataFrame:
    """Deduplicate ``explode_keyed_elements`` output by document and order, keeping the first."""
    return first_per_key(keyed_elements, ["_id", "order_id"], ["order_pos"]).drop(
        "order_pos"
    )


def product_elements(elements: DataFrame) -> DataFrame:
    """Explode each order ``element`` into ``product`` and 1-based ``product_pos``, keeping nulls."""
    exploded = elements.select(
        "*", posexplode("element.products").alias("product_pos", "product")
    )
    return exploded.withColumn("product_pos", col("product_pos") + 1).drop("element")
