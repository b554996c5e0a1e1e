"""Input table schemas, and length limits and defaults for the shop columns."""

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

TIME_COLUMNS = ("created_at", "updated_at", "deleted_at")

# Maximum string lengths in the shop tables, in code points.
CUSTOMER_NAME_LENGTH = 100
EMAIL_LENGTH = 150
STATUS_LENGTH = 50
PRODUCT_NAME_LENGTH = 200

# Default values for omitted columns in the shop tables.
DEFAULT_STATUS = "pending"
DEFAULT_QUANTITY = 1

# Order statuses used in reports.
OPEN_STATUSES = ("pending", "processing")
COMPLETED = "completed"
CANCELLED = "cancelled"

_TIMESTAMP_FIELDS_DDL = (
    "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
)
_TIMESTAMP_STRING_FIELDS_DDL = "created_at string, updated_at string, deleted_at string"

PRODUCT_ELEMENT_TYPE = f"struct<product_id bigint, name string, price {MONEY_TYPE}, quantity int, price_at_time {MONEY_TYPE}>"
ORDER_ELEMENT_TYPE = (
    "struct<order_id bigint, id bigint, customer_id bigint, status string, "
    f"{_TIMESTAMP_STRING_FIELDS_DDL}, products array<{PRODUCT_ELEMENT_TYPE}>>"
)

TABLE_SCHEMAS = {
    "shop_customers": f"id bigint, name string, email string, {_TIMESTAMP_FIELDS_DDL}",
    "shop_orders": f"id bigint, customer_id bigint, status string, {_TIMESTAMP_FIELDS_DDL}",
    "shop_products": f"id bigint, name string, price {MONEY_TYPE}, description string, {_TIMESTAMP_FIELDS_DDL}",
    "shop_order_products": (
        f"order_id bigint, product_id bigint, quantity int, price_at_time {MONEY_TYPE}"
    ),
    "customer_docs": (
        f"_id bigint, id bigint, name string, email string, {_TIMESTAMP_STRING_FIELDS_DDL}, _hash string, "
        f"synced_at string, orders array<{ORDER_ELEMENT_TYPE}>, support_note string"
    ),
    "customer_changes": (
        "change_id bigint, committed_at timestamp_ntz, customer_id bigint, name string, "
        f"email string, {_TIMESTAMP_FIELDS_DDL}"
    ),
    "order_changes": (
        "change_id bigint, committed_at timestamp_ntz, order_id bigint, customer_id bigint, "
        f"status string, {_TIMESTAMP_FIELDS_DDL}"
    ),
    "shop_statements": (
        "statement_id bigint, executed_at timestamp_ntz, table_name string, verb string, "
        "customer_id bigint, order_id bigint, product_id bigint, fields string"
    ),
    "new_customers": "line_no bigint, name string, email string, created_at timestamp_ntz",
    "new_products": "line_no bigint, name string, price string, description string",
    "new_orders": (
        "line_no bigint, customer_id bigint, status string, created_at timestamp_ntz, "
        "basket array<struct<product_id bigint, quantity int>>"
    ),
    "sync_runs": "run_id bigint, started_at timestamp_ntz, outcome string, state_text string",
}
