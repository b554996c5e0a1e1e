"""Upserts, soft deletes and partial updates of stored documents.

Each operation returns an ``Edit`` containing only the modified documents, ready to replace the
stored ones. Arrays are exploded, edited as rows and nested again, so changes are never
collected into a per-customer list.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from docmirror.functions.values import differs
from docmirror.operators.keyed import union_all
from docmirror.operators.nesting import (
    build_documents,
    content_hash,
    to_customer_fields,
    nest_orders,
)
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage
from docmirror.operators.unnesting import (
    select_document_headers,
    filter_documents_by_ids,
    held_orders,
    prune_element_fields,
    order_elements,
    product_elements,
)
from docmirror.sources.collection import DOCUMENTS
from docmirror.sources.store import Transaction, Version
from docmirror.sources.tables import Shop

_ORDER_KEY_COLUMNS = ["_id", "order_id"]


@dataclass(frozen=True)
class Edit:
    """Replacement ``documents`` for the given ``ids``; an id with no replacement is deleted."""

    ids: DataFrame
    documents: DataFrame

    def plus(self, other: "Edit") -> "Edit":
        """Combine two edits, which must affect disjoint sets of documents."""
        return Edit(
            union_all([self.ids, other.ids]),
            union_all([self.documents, other.documents]),
        )

    def write(self, tx: Transaction) -> None:
        """Merge the edit into the collection as part of a larger transaction."""
        tx.replace(DOCUMENTS, self.ids, self.documents)

    def commit(self, version: Version) -> DataFrame:
        """Merge the edit into the version it was computed from, and return the whole collection."""
        with version.transaction() as tx:
            self.write(tx)
        return tx.read(DOCUMENTS)


def upsert_documents(stored: DataFrame, source: Shop, run_time: datetime) -> Edit:
    """Upsert the documents of the ``source`` customers, preserving target-only fields."""
    ids = source.customers.selectExpr("id AS _id")
    existing_headers = select_document_headers(stored).join(ids, "_id", "left_semi")
    return Edit(ids, build_documents(source, run_time, extra_fields=existing_headers))


def upsert_fields(stored: DataFrame, customers: DataFrame) -> Edit:
    """Upsert every field present in ``customers``, preserving all other fields.

    A customer without a document gets one with no orders.
    """
    updates = to_customer_fields(customers)
    existing = filter_documents_by_ids(
        stored.drop(*customers.columns), updates
    ).withColumn("_stored", lit(True))
    orders = when(col("_stored"), col("orders")).otherwise(array())
    merged = (
        updates.join(existing, "_id", "left")
        .withColumn("orders", orders)
        .drop("_stored")
    )
    return Edit(
        updates.select("_id"),
        merged.withColumn("_hash", content_hash(customers.columns)),
    )


def mark_deleted(stored: DataFrame, customers: DataFrame, run_time: datetime) -> Edit:
    """Soft-delete the existing documents of ``customers``, setting ``deleted_at`` to ``run_time``."""
    ids = customers.selectExpr("id AS _id")
    affected_docs = filter_documents_by_ids(stored, ids)
    return Edit(ids, affected_docs.withColumn("deleted_at", lit(run_time.isoformat())))


def pull_orders(stored: DataFrame, orders: DataFrame) -> Edit:
    """Remove every occurrence of each order from the document matching its ``customer_id``."""
    matched_orders = held_orders(stored).join(
        _select_order_keys(orders), _ORDER_KEY_COLUMNS, "left_semi"
    )
    ids = stage(matched_orders.select("_id").distinct())
    return Edit(ids, drop_orders(filter_documents_by_ids(stored, ids), orders))


def drop_orders(documents: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all ``documents`` with ``orders`` removed, matching on customer id and order id."""
    remaining = order_elements(documents).join(
        _select_order_keys(orders), _ORDER_KEY_COLUMNS, "left_anti"
    )
    return rebuild_documents(select_document_headers(documents), remaining)


def patch_orders(
    stored: DataFrame,
    outdated: DataFrame,
    added: DataFrame,
    customers: DataFrame,
    run_time: datetime,
) -> Edit:
    """Drop null elements and ``outdated`` order ids from all documents, then append ``added``.

    ``added`` has ``_id``, ``order_id`` and ``element``. A missing target document is created
    from ``customers``, with its content hash and ``synced_at`` set to ``run_time``.
    """
    ids = union_all(
        [
            held_orders(stored).join(outdated, "order_id", "left_semi").select("_id"),
            stored.filter("exists(orders, element -> element IS NULL)").select("_id"),
            added.select("_id"),
        ]
    )
    ids = stage(ids.distinct())
    affected_docs = filter_documents_by_ids(stored, ids)
    missing_ids = ids.join(select_document_headers(affected_docs), "_id", "left_anti")
    new_headers = to_customer_fields(customers).join(missing_ids, "_id", "left_semi")
    headers = union_all(
        [
            select_document_headers(affected_docs),
            new_headers.withColumn("_new", lit(True)),
        ]
    )
    remaining = order_elements(affected_docs).filter("element IS NOT NULL")
    remaining = remaining.join(outdated, "order_id", "left_anti")
    elements = union_all(
        [
            remaining.selectExpr("_id", "array(0, order_pos) AS order_pos", "element"),
            added.selectExpr("_id", "array(1, order_id) AS order_pos", "element"),
        ]
    )
    metadata = {
        "_hash": content_hash(customers.columns),
        "synced_at": lit(run_time.isoformat()),
    }
    patched = rebuild_documents(headers, elements).withColumns(
        {
            name: when(col("_new"), value).otherwise(col(name))
            for name, value in metadata.items()
        }
    )
    return Edit(ids, patched.drop("_new"))


def find_outdated_products(stored: DataFrame, products: DataFrame) -> DataFrame:
    """Return the stored ``product`` elements that differ from ``products`` in name or price."""
    current = products.selectExpr(
        "id AS product_id", "name AS new_name", "price AS new_price"
    )
    elements = order_elements(prune_element_fields(stored, "products"))
    embedded = product_elements(elements).select("*", "product.product_id")
    return skew_join(
        embedded, current, "product_id", spread=struct("_id", "order_pos")
    ).filter(
        differs(col("product.name"), col("new_name"))
        | differs(col("product.price"), col("new_price"))
    )


def refresh_products(stored: DataFrame, outdated: DataFrame) -> Edit:
    """Update embedded products with the new names and prices from ``find_outdated_products``."""
    ids = stage(outdated.select("_id").distinct())
    affected_docs = filter_documents_by_ids(stored, ids)
    updates = outdated.groupBy("_id", "order_pos").agg(
        expr(
            "map_from_entries(collect_list((product_pos, (new_name, new_price)))) AS news"
        )
    )

    def refresh_product(product: Column, index: Column) -> Column:
        update = try_element_at("news", index + 1)
        refreshed = product.withField("name", update["new_name"]).withField(
            "price", update["new_price"]
        )
        return when(update.isNull(), product).otherwise(refreshed)

    elements = order_elements(affected_docs).join(updates, ["_id", "order_pos"], "left")
    elements = elements.withColumn(
        "element",
        col("element").withField(
            "products", transform("element.products", refresh_product)
        ),
    )
    return Edit(
        ids, rebuild_documents(select_document_headers(affected_docs), elements)
    )


def rebuild_documents(headers: DataFrame, elements: DataFrame) -> DataFrame:
    """Rebuild documents from top-level fields and ``element`` rows, sorted by ``order_pos``."""
    return nest_orders(headers, elements, ["order_pos"], col("element"))


def _select_order_keys(orders: DataFrame) -> DataFrame:
    return orders.select("customer_id", "id").toDF(*_ORDER_KEY_COLUMNS)
