"""Apply queued statements to the shop tables with sequential semantics.

Statements are deduplicated and take effect in order of ``executed_at``, then id. Every update
sets ``updated_at``, and deletes are soft deletes that set ``deleted_at``. Instead of replaying
row by row, statements are validated first and each column takes its last accepted value.
The target tracks processed statement ids, so a rerun only picks up new statements.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    map_contains_key,
    max_by,
    struct,
    when,
)

from docmirror import schemas
from docmirror.functions.json_text import parse_object
from docmirror.functions.values import (
    first_matching_label,
    holds,
    or_zero,
    parse_price,
    parse_quantity,
    too_long,
)
from docmirror.operators.keyed import flag_matches, union_all
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage
from docmirror.operators.timeline import Timeline, total
from docmirror.plans.shop.email_claims import find_rejected_claims
from docmirror.sources.shop_copy import open_shop_copy
from docmirror.sources.store import Transaction, Version
from docmirror.sources.tables import read_table

STATEMENT_ORDER_COLUMNS = ("executed_at", "statement_id")
COUNT_COLUMNS = ("applied", "rejected")


def parse_queued_statements(
    statements: DataFrame, table: str, verbs: list[str], *key_exprs: str
) -> DataFrame:
    """Filter statements by table and verb, deduplicate, and parse their JSON into ``members``."""
    filtered = statements.filter((col("table_name") == table) & col("verb").isin(verbs))
    deduplicated = filtered.selectExpr(
        *STATEMENT_ORDER_COLUMNS, "verb", "fields", *key_exprs
    ).distinct()
    return deduplicated.withColumn("members", parse_object(col("fields")))


def fold(
    base_df: DataFrame, validated: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply accepted statements (null ``reason``) and return every row that a statement targets.

    ``assignments`` maps each column to its new value in a statement that sets it. The
    ``applied`` and ``rejected`` columns hold the statement counts for each row.
    """
    is_accepted = col("reason").isNull()
    is_delete = col("verb") == "delete"

    def last_value(column: str) -> Column:
        sort_key = when(
            is_accepted & ~is_delete & _sets_column(column),
            struct(*STATEMENT_ORDER_COLUMNS),
        )
        return max_by(struct(assignments[column].alias("value")), sort_key)

    net_changes = validated.groupBy("id").agg(
        *(last_value(column).alias(f"new_{column}") for column in assignments),
        F.max(when(is_accepted, col("executed_at"))).alias("last_write"),
        F.max(when(is_accepted & is_delete, col("executed_at"))).alias("last_delete"),
        count_if(is_accepted).alias("applied"),
        count("reason").alias("rejected"),
    )
    update_exprs = {
        column: expr(f"if(new_{column} IS NULL, {column}, new_{column}.value)")
        for column in assignments
    }
    update_exprs["updated_at"] = coalesce("last_write", "updated_at")
    update_exprs["deleted_at"] = coalesce("last_delete", "deleted_at")
    return (
        base_df.join(net_changes, "id")
        .withColumns(update_exprs)
        .select(*base_df.columns, *COUNT_COLUMNS)
    )


def validate_product_statements(statements: DataFrame) -> DataFrame:
    """Parse product statements, adding ``name``, ``price`` and any rejection ``reason``."""
    price = parse_price(_value("price"))
    reason = _rejection_reason(
        missing_value=_sets_null("name") | _sets_null("price"),
        too_long=too_long(_value("name"), schemas.PRODUCT_NAME_LENGTH),
        bad_price=_sets_column("price") & price.isNull(),
    )
    parsed = parse_queued_statements(
        statements, "products", ["update", "delete"], "product_id AS id"
    )
    return parsed.withColumns(
        {"name": _value("name"), "price": price, "reason": reason}
    )


def parse_line_statements(statements: DataFrame) -> DataFrame:
    """Parse order line statements, adding ``quantity`` (null if missing or invalid)."""
    parsed = parse_queued_statements(
        statements, "order_products", ["update", "delete"], "order_id", "product_id"
    )
    return parsed.withColumn("quantity", parse_quantity(_value("quantity")))


def replay_products(
    statements: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the targeted products after replay, and statements with any rejection ``reason``."""
    validated = stage(validate_product_statements(statements))
    return (
        fold(products, validated, {name: col(name) for name in ("name", "price")}),
        validated,
    )


def replay_customers(
    statements: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the targeted customers after replay, and statements with any rejection ``reason``.

    An update is also rejected if its email belongs to another customer at execution time.
    """
    reason = _rejection_reason(
        missing_value=_sets_null("name") | _sets_null("email"),
        too_long=too_long(_value("name"), schemas.CUSTOMER_NAME_LENGTH)
        | too_long(_value("email"), schemas.EMAIL_LENGTH),
    )
    parsed = parse_queued_statements(
        statements, "customers", ["update", "delete"], "customer_id AS id"
    )
    matched = skew_join(
        parsed, customers.select("id"), "id", "left_semi", spread="statement_id"
    )
    prevalidated = stage(matched.withColumn("reason", reason))
    email_claims = prevalidated.filter(
        expr("verb = 'update' AND reason IS NULL") & _sets_column("email")
    )
    rejected_claims = find_rejected_claims(
        customers, email_claims.withColumn("email", _value("email"))
    )
    validated = flag_matches(prevalidated, rejected_claims, "refused").withColumn(
        "reason", expr("if(refused, 'duplicate_email', reason)")
    )
    return (
        fold(customers, validated, {"name": _value("name"), "email": _value("email")}),
        validated,
    )


def replay_orders(
    statements: DataFrame, orders: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the targeted orders after replay, and statements with any rejection ``reason``.

    A new order is created by its first valid insert; earlier updates and deletes are ignored.
    """
    verbs = ["insert", "update", "delete"]
    parsed = parse_queued_statements(
        statements, "orders", verbs, "order_id AS id", "customer_id"
    )
    customer_ids = customers.selectExpr("id AS customer_id")
    parsed = flag_matches(parsed, customer_ids, "customer_known", spread="statement_id")
    parsed = flag_matches(parsed, orders.select("id"), "stored", spread="statement_id")
    is_insert = col("verb") == "insert"
    reason = _rejection_reason(
        too_long=too_long(_value("status"), schemas.STATUS_LENGTH),
        missing_id=is_insert & col("id").isNull(),
        unknown_customer=is_insert
        & expr("customer_id IS NOT NULL AND NOT customer_known"),
    )
    prevalidated = stage(parsed.withColumn("reason", reason))

    valid_insert_flag = (is_insert & col("reason").isNull()).cast("int")
    history = (
        Timeline.of(prevalidated, "id", STATEMENT_ORDER_COLUMNS)
        .scan(earlier_inserts=total(valid_insert_flag))
        .rows
    )
    order_exists = expr("stored OR earlier_inserts > 0")
    validated = history.filter(is_insert | order_exists).withColumn(
        "reason",
        coalesce("reason", first_matching_label(duplicate_id=is_insert & order_exists)),
    )
    inserted = validated.filter(is_insert & col("reason").isNull()).select(
        "id",
        "customer_id",
        lit(schemas.DEFAULT_STATUS).alias("status"),
        col("executed_at").alias("created_at"),
    )
    return (
        fold(union_all([orders, inserted]), validated, {"status": _value("status")}),
        validated,
    )


def replay_lines(tx: Transaction, statements: DataFrame) -> DataFrame:
    """Apply line statements and return changed lines with ``new_quantity`` (null if deleted)."""
    key_columns = ["order_id", "product_id"]
    parsed = parse_line_statements(statements)
    sort_key = when(col("quantity").isNotNull(), struct(*STATEMENT_ORDER_COLUMNS))
    net_changes = parsed.groupBy(*key_columns).agg(
        expr("bool_or(verb = 'delete') AS removed"),
        max_by("quantity", sort_key).alias("new_quantity"),
    )
    lines = tx.read("order_products")
    changed_lines = lines.join(net_changes, key_columns).filter(
        "removed OR new_quantity != quantity"
    )
    changed_lines = stage(
        changed_lines.selectExpr(
            *lines.columns, "if(removed, NULL, new_quantity) AS new_quantity"
        )
    )
    updated_lines = changed_lines.filter("new_quantity IS NOT NULL").drop("quantity")
    updated_lines = updated_lines.withColumnRenamed("new_quantity", "quantity")
    tx.replace("order_products", changed_lines.select(key_columns), updated_lines)
    return changed_lines


def apply_product_statements(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply queued renames, price changes and deletes to a copy of the products table.

    The entire update is rejected if its name is null or too long, or its price is invalid.
    Returns every product with its ``applied`` and ``rejected`` statement counts.
    """
    version = open_shop_copy(spark, data_dir, target, "products")
    result = _apply_queued_statements(version, data_dir, replay_products, "products")
    return result.select(
        "id", "name", "price", "updated_at", "deleted_at", *COUNT_COLUMNS
    )


def apply_customer_statements(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply queued updates and deletes to a copy of the customers table, keeping emails unique.

    The entire update is rejected if a value is null or too long, or if its email belongs to
    another customer at execution time. Returns every customer with its ``applied`` and
    ``rejected`` statement counts.
    """
    version = open_shop_copy(spark, data_dir, target, "customers")
    result = _apply_queued_statements(version, data_dir, replay_customers, "customers")
    return result.select(
        "id", "name", "email", "updated_at", "deleted_at", *COUNT_COLUMNS
    )


def apply_order_statements(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply queued inserts, updates and deletes to a copy of the orders table.

    An insert requires an unused id and an existing or null customer; status defaults to
    ``pending``. Returns every order with its ``applied`` statement count.
    """
    version = open_shop_copy(spark, data_dir, target, "orders", "customers")
    return _apply_queued_statements(
        version, data_dir, replay_orders, "orders", "customers"
    ).drop("rejected")


def apply_line_statements(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply quantity changes and hard deletes to a copy of the order lines.

    These changes cannot be detected by timestamp, so each changed line is returned with the
    customer whose document needs a resync.
    """
    with open_shop_copy(
        spark, data_dir, target, "order_products", "orders"
    ).transaction() as tx:
        changed_lines = replay_lines(tx, read_table(spark, data_dir, "shop_statements"))
    order_customers = tx.read("orders").selectExpr("id AS order_id", "customer_id")
    return changed_lines.join(order_customers, "order_id", "left").selectExpr(
        "order_id",
        "product_id",
        "quantity AS old_quantity",
        "new_quantity",
        "price_at_time",
        "customer_id",
    )


def _apply_queued_statements(
    version: Version,
    data_dir: str,
    replay_fn: Callable,
    table: str,
    *lookup_tables: str,
) -> DataFrame:
    """Apply new statements, quarantine rejected ones, and return the table with their counts."""
    queue = read_table(version.store.spark, data_dir, "shop_statements")
    pending = queue.filter(col("table_name") == table)
    processed_table = f"done_{table}_statements"
    if version.has(processed_table):
        pending = pending.join(
            version.read(processed_table), "statement_id", "left_anti"
        )
    targeted_rows, validated = replay_fn(
        pending, *map(version.read, [table, *lookup_tables])
    )
    rejected = validated.filter("reason IS NOT NULL")
    with version.transaction() as tx:
        tx.append(processed_table, pending.select("statement_id"))
        quarantine_table = f"rejected_{table}_statements"
        tx.append(
            quarantine_table,
            rejected.select(*STATEMENT_ORDER_COLUMNS, "verb", "id", "fields", "reason"),
        )
        targeted_rows = stage(targeted_rows)
        changed_rows = targeted_rows.filter("applied > 0").drop(*COUNT_COLUMNS)
        tx.replace(table, changed_rows.select("id"), changed_rows)
    with_counts = tx.read(table).join(
        targeted_rows.select("id", *COUNT_COLUMNS), "id", "left"
    )
    return with_counts.withColumns({name: or_zero(name) for name in COUNT_COLUMNS})


def _value(column: str) -> Column:
    return col("members")[column]


def _sets_column(column: str) -> Column:
    return holds(map_contains_key("members", column))


def _sets_null(column: str) -> Column:
    return _sets_column(column) & _value(column).isNull()


def _rejection_reason(**violations: Column) -> Column:
    """Return the first validation error, or null for deletes, which have no values to validate."""
    first_violation = first_matching_label(
        unreadable_fields=col("members").isNull(), **violations
    )
    return when(col("verb") != "delete", first_violation)
