"""Expressions over the order and product elements nested in documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_compact, array_size, coalesce, lit

from docmirror.schemas import MONEY_TOTAL_TYPE


def order_key(element: Column) -> Column:
    """Return an order element's ``order_id``, falling back to ``id`` for the legacy schema."""
    return coalesce(element["order_id"], element["id"])


def length(array: Column) -> Column:
    """Return the array length including null elements, or 0 for a null array."""
    return coalesce(array_size(array), lit(0)).cast("bigint")


def count_present(array: Column) -> Column:
    """Count the non-null elements of an array."""
    return length(array_compact(array))


def sum_array(
    array: Column, value_fn: Callable[[Column], Column], dtype: str = "bigint"
) -> Column:
    """Sum ``value_fn`` exactly over an array, skipping nulls; return 0 if there are no values."""
    zero = lit(0).cast(dtype)
    total = aggregate(
        array,
        zero,
        lambda acc, item: (acc + coalesce(value_fn(item), zero)).cast(dtype),
    )
    return coalesce(total, zero)


def count_order_lines(orders: Column) -> Column:
    """Count the non-null product elements in an array of orders."""
    return sum_array(orders["products"], count_present)


def order_value(products: Column, price_field: str = "price_at_time") -> Column:
    """Sum quantity times ``price_field`` over an array of products."""
    return sum_array(
        products,
        lambda product: product["quantity"] * product[price_field],
        MONEY_TOTAL_TYPE,
    )
