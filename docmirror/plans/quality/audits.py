"""Audits of the shop's constraints, which Parquet tables and load files do not enforce."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    trim,
)

from docmirror import schemas
from docmirror.defaults import RUN_TIME
from docmirror.functions.values import (
    all_matching_labels,
    first_matching_label,
    has_fraction_of_cent,
    is_decimal_number,
    parse_price,
    too_long,
)
from docmirror.operators.changes import NOT_DELETED, any_after
from docmirror.operators.keyed import union_all
from docmirror.operators.unnesting import (
    select_document_headers,
    held_orders,
    prune_element_fields,
    order_elements,
    product_elements,
)
from docmirror.schemas import TIME_COLUMNS
from docmirror.sources.collection import read_documents
from docmirror.sources.tables import read_shop, read_table, read_tables


def audit_duplicate_keys(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Find values that violate, or would violate, unique constraints in the source or target.

    Returns each duplicate value with its ``rule``: an email among existing and new customers or
    among documents, a product within the basket of the line in ``scope``, or an order anywhere
    in the collection.
    """
    customers, new_customers, new_orders = read_tables(
        spark, data_dir, "shop_customers", "new_customers", "new_orders"
    )
    documents = read_documents(spark, data_dir, collection)
    return union_all(
        [
            _count_duplicates(
                "customer_email", union_all([customers, new_customers]), "email"
            ),
            _count_duplicates(
                "document_email", select_document_headers(documents), "email"
            ),
            _count_duplicates(
                "basket_product",
                _explode_baskets(new_orders),
                "product_id",
                scope="line_no",
            ),
            _count_duplicates("document_order", held_orders(documents), "order_id"),
        ]
    )


def audit_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows whose foreign key references a missing or soft-deleted parent.

    Rows without a parent appear in no document, and a soft delete does not cascade. Returns one
    row per foreign key and parent id with the number of orphan rows.
    """
    shop = read_shop(spark, data_dir)
    new_orders = read_table(spark, data_dir, "new_orders")
    return union_all(
        [
            _find_orphans(
                "orders",
                shop.orders,
                "customer_id",
                shop.customers,
                left_behind=NOT_DELETED,
            ),
            _find_orphans("new_orders", new_orders, "customer_id", shop.customers),
            _find_orphans("order_products", shop.lines, "order_id", shop.orders),
            _find_orphans("order_products", shop.lines, "product_id", shop.products),
            _find_orphans(
                "new_orders", _explode_baskets(new_orders), "product_id", shop.products
            ),
        ]
    )


def audit_required_values(
    spark: SparkSession, data_dir: str, *, collection: str | None = None
) -> DataFrame:
    """Count nulls and blanks in the required columns of the load files and target collection.

    A load rejects nulls but accepts blanks (empty or space-only strings). Returns one row per
    column; for a field inside an array, ``checked`` counts every element.
    """
    customers, products, orders = read_tables(
        spark, data_dir, "new_customers", "new_products", "new_orders"
    )
    documents = read_documents(spark, data_dir, collection)
    order_keys = order_elements(prune_element_fields(documents))
    embedded_products = product_elements(
        order_elements(prune_element_fields(documents, "products"))
    )
    return union_all(
        [
            _count_missing_values("new_customers", customers.select("name", "email")),
            _count_missing_values("new_products", products.select("name", "price")),
            _count_missing_values(
                "new_orders", _explode_baskets(orders).select("product_id")
            ),
            _count_missing_values(
                "customer_docs",
                select_document_headers(documents).select("name", "email"),
            ),
            _count_missing_values(
                "customer_docs", order_keys.selectExpr("order_id AS order_key")
            ),
            _count_missing_values(
                "customer_docs", embedded_products.select("product.product_id")
            ),
        ]
    )


def audit_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values in the load files that exceed length limits or do not fit the price type.

    Run it before a load so the file can be corrected. Returns one row per value with its
    ``problem``; a ``rounded`` price would load, but lose a fraction of a cent.
    """

    def check_length(column: str, max_length: int) -> Column:
        return first_matching_label(too_long=too_long(col(column), max_length))

    price = col("price")
    checks = {
        "new_customers": {
            "name": check_length("name", schemas.CUSTOMER_NAME_LENGTH),
            "email": check_length("email", schemas.EMAIL_LENGTH),
        },
        "new_products": {
            "name": check_length("name", schemas.PRODUCT_NAME_LENGTH),
            "price": first_matching_label(
                bad_price=~is_decimal_number(price),
                overflow=price.isNotNull() & parse_price(price).isNull(),
                rounded=has_fraction_of_cent(price),
            ),
        },
        "new_orders": {"status": check_length("status", schemas.STATUS_LENGTH)},
    }
    return union_all(
        _find_violations(name, read_table(spark, data_dir, name), column_checks)
        for name, column_checks in checks.items()
    )


def audit_change_stamps(
    spark: SparkSession, data_dir: str, *, clock: datetime = RUN_TIME
) -> DataFrame:
    """Find source rows whose timestamps are null, inconsistent or later than ``clock``.

    A watermark-based sync may miss such rows or resend them repeatedly. Returns one row per source
    row and ``problem``.
    """
    violations = all_matching_labels(
        null_created=expr("created_at IS NULL"),
        null_updated=expr("updated_at IS NULL"),
        updated_before_created=expr("updated_at < created_at"),
        deleted_before_created=expr("deleted_at < created_at"),
        deleted_after_updated=expr("deleted_at > updated_at"),
        future=any_after(clock, *TIME_COLUMNS),
    )
    source_rows = union_all(
        read_table(spark, data_dir, f"shop_{name}").withColumn("table_name", lit(name))
        for name in ("customers", "orders", "products")
    )
    return source_rows.select(
        "table_name", "id", explode(violations).alias("problem"), *TIME_COLUMNS
    )


def _explode_baskets(new_orders: DataFrame) -> DataFrame:
    return new_orders.selectExpr("line_no", "explode(basket.product_id) AS product_id")


def _count_duplicates(
    rule: str, df: DataFrame, key_col: str, scope: str = "bigint(NULL)"
) -> DataFrame:
    keys = df.selectExpr(f"{scope} AS scope", f"{key_col} AS value").filter(
        "value IS NOT NULL"
    )
    duplicates = keys.groupBy("scope", "value").count().filter("count > 1")
    return duplicates.selectExpr(
        f"'{rule}' AS rule", "scope", "string(value) AS value", "count AS occurrences"
    )


def _find_orphans(
    table_name: str,
    children: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    left_behind: str = "true",
) -> DataFrame:
    """Count orphan rows per parent id, aggregating before the join to avoid skew from hot keys."""
    by_parent = children.filter(col(foreign_key).isNotNull()).groupBy(
        col(foreign_key).alias("parent_id")
    )
    child_counts = by_parent.agg(
        count("*").alias("children"), count_if(expr(left_behind)).alias("left_behind")
    )
    parents = parents.selectExpr("id AS parent_id", "deleted_at IS NOT NULL AS deleted")
    return (
        child_counts.join(parents, "parent_id", "left")
        .filter("deleted IS NULL OR (deleted AND left_behind > 0)")
        .selectExpr(
            f"'{table_name}.{foreign_key}' AS reference",
            "parent_id",
            "if(deleted, 'deleted', 'missing') AS problem",
            "if(deleted, left_behind, children) AS child_rows",
        )
    )


def _count_missing_values(table_name: str, df: DataFrame) -> DataFrame:
    def count_missing(column: str, dtype: str) -> Column:
        is_blank = trim(column) == "" if dtype == "string" else lit(False)
        return struct(
            lit(f"{table_name}.{column}").alias("column_name"),
            count("*").alias("checked"),
            count_if(isnull(column)).alias("nulls"),
            count_if(is_blank).alias("blanks"),
        )

    checks = array(*(count_missing(column, dtype) for column, dtype in df.dtypes))
    return df.agg(checks.alias("checks")).select(inline("checks"))


def _find_violations(
    table_name: str, df: DataFrame, column_checks: dict[str, Column]
) -> DataFrame:
    check_structs = (
        struct(
            lit(column).alias("column_name"),
            check.alias("problem"),
            char_length(column).cast("bigint").alias("value_length"),
        )
        for column, check in column_checks.items()
    )
    results = df.select(
        lit(table_name).alias("table_name"), "line_no", inline(array(*check_structs))
    )
    return results.filter("problem IS NOT NULL")
