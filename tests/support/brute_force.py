"""Simple row-by-row reference implementations of jobs that cannot be expressed in SQL."""

import hashlib
import json
from collections import defaultdict
from itertools import count

from docmirror.defaults import RUN_TIME, WATERMARK, SYNC_INTERVAL
from docmirror.schemas import TIME_COLUMNS
from tests.support.tables import Rows

Tables = dict[str, Rows]


def document_hashes(tables: Tables) -> Rows:
    products = {row["id"]: row for row in tables["shop_products"]}
    items_by_order = defaultdict(list)
    orders_by_customer = defaultdict(list)
    for item in sorted(
        tables["shop_order_products"], key=lambda row: row["product_id"]
    ):
        if product := products.get(item["product_id"]):
            items_by_order[item["order_id"]].append(
                {
                    "product_id": product["id"],
                    "name": product["name"],
                    "price": float(product["price"]),
                    "quantity": item["quantity"],
                    "price_at_time": float(item["price_at_time"]),
                }
            )
    for order in sorted(tables["shop_orders"], key=lambda row: row["id"]):
        if order["deleted_at"] is None:
            fields = {name: order[name] for name in ("status", *TIME_COLUMNS)}
            order_doc = {
                "order_id": order["id"],
                "products": items_by_order[order["id"]],
                **fields,
            }
            orders_by_customer[order["customer_id"]].append(order_doc)

    def hash_document(customer: dict) -> dict:
        document = {**customer, "orders": orders_by_customer[customer["id"]]}
        text = json.dumps(
            document, sort_keys=True, default=lambda timestamp: timestamp.isoformat()
        )
        md5 = hashlib.md5(text.encode()).hexdigest()
        return {
            "customer_id": customer["id"],
            "content_hash": md5,
            "json_length": len(text),
        }

    return [hash_document(customer) for customer in tables["shop_customers"]]


def apply_customer_statements(tables: Tables) -> Rows:
    customers = {
        row["id"]: dict(row, applied=0, rejected=0) for row in tables["shop_customers"]
    }
    statements = {
        (row["executed_at"], row["statement_id"]): row
        for row in tables["shop_statements"]
    }
    for (executed_at, _), statement in sorted(statements.items()):
        customer = customers.get(statement["customer_id"])
        if statement["table_name"] != "customers" or customer is None:
            continue
        if statement["verb"] == "delete":
            customer.update(
                deleted_at=executed_at,
                updated_at=executed_at,
                applied=customer["applied"] + 1,
            )
        elif statement["verb"] == "update":
            updates = _parse_profile_update(statement["fields"])
            used_emails = {
                other["email"] for other in customers.values() if other is not customer
            }
            if updates is None or updates.get("email") in used_emails:
                customer["rejected"] += 1
            else:
                customer.update(
                    updates, updated_at=executed_at, applied=customer["applied"] + 1
                )
    return [
        {name: value for name, value in customer.items() if name != "created_at"}
        for customer in customers.values()
    ]


def retry_email_conflicts(tables: Tables) -> Rows:
    stored_emails = {row["_id"]: row["email"] for row in tables["customer_docs"]}
    updates = {row["id"]: row["email"] for row in tables["shop_customers"]}
    updates = {
        customer_id: email
        for customer_id, email in updates.items()
        if stored_emails.get(customer_id) != email
    }
    write_rounds = {}
    for round_number in count(1):
        used_emails = set(stored_emails.values())
        unblocked = {
            customer_id: email
            for customer_id, email in updates.items()
            if email not in used_emails
        }
        if not unblocked:
            break
        stored_emails.update(unblocked)
        write_rounds.update(dict.fromkeys(unblocked, round_number))

    def find_email_owner(email: str) -> int:
        return min(
            owner_id for owner_id, address in stored_emails.items() if address == email
        )

    return [
        {
            "customer_id": customer_id,
            "email": email,
            "round": write_rounds.get(customer_id),
            "blocked_by": (
                None if customer_id in write_rounds else find_email_owner(email)
            ),
        }
        for customer_id, email in updates.items()
    ]


def sync_after_refused_writes(tables: Tables) -> Rows:
    stored = {
        row["_id"]: (row["email"], _length(row["orders"]))
        for row in tables["customer_docs"]
    }
    rebuilt = _rebuild_documents(tables)
    report = []
    watermark = WATERMARK
    rejected_ids = set()
    for run in (1, 2, 3):
        email_owners = defaultdict(set)
        retry_ids = rejected_ids
        rejected_ids = set()
        for customer_id, (email, _) in stored.items():
            email_owners[email].add(customer_id)
        for customer_id in _affected(tables, watermark) | retry_ids:
            outcome = "matched" if customer_id in stored else "upserted"
            if email_owners[rebuilt[customer_id]["email"]] - {customer_id}:
                outcome = "refused"
                rejected_ids.add(customer_id)
            else:
                stored[customer_id] = rebuilt[customer_id]["email"], len(
                    rebuilt[customer_id]["orders"]
                )
            email, n_orders = stored.get(customer_id, (None, None))
            attempt = {
                "run": run,
                "customer_id": customer_id,
                "mark_used": watermark,
                "retried": customer_id in retry_ids,
            }
            report.append(
                dict(
                    attempt,
                    outcome=outcome,
                    stored_email=email,
                    order_elements=n_orders,
                )
            )
        watermark = RUN_TIME + (run - 1) * SYNC_INTERVAL
    return report


def sync_audit_trail(tables: Tables) -> Rows:
    audit_rows = []

    def record_change(path: tuple, change: str, *values) -> None:
        entry = dict(
            zip(("customer_id", "order_id", "product_id"), (*path, None, None))
        )
        old, new = (None if value is None else str(value) for value in values)
        audit_rows.append(
            dict(entry, change=change, old_value=old, new_value=new, synced_at=RUN_TIME)
        )

    def diff_fields(
        path: tuple, prefix: str, old: dict, new: dict, *fields: str
    ) -> None:
        for field in fields:
            if old.get(field) != new[field]:
                record_change(path, prefix + field, old.get(field), new[field])

    def match_elements(
        path: tuple, entity: str, label_field: str, *arrays: Rows | None
    ):
        old, new = (
            {_key(item, entity): item for item in reversed(array or []) if item}
            for array in arrays
        )
        for key in (old.keys() | new.keys()) - {None}:
            if key not in old:
                record_change(
                    (*path, key), f"{entity}_added", None, new[key][label_field]
                )
            elif key not in new:
                record_change(
                    (*path, key), f"{entity}_removed", old[key][label_field], None
                )
            else:
                yield (*path, key), old[key], new[key]

    stored = {row["_id"]: row for row in tables["customer_docs"]}
    rebuilt = _rebuild_documents(tables)
    for customer_id in _affected(tables, WATERMARK):
        docs = (stored.get(customer_id, {"orders": None}), rebuilt[customer_id])
        docs = [dict(doc, order_elements=_length(doc["orders"])) for doc in docs]
        diff_fields(
            (customer_id,), "", *docs, "name", "email", *TIME_COLUMNS, "order_elements"
        )
        for order_path, *orders in match_elements(
            (customer_id,), "order", "status", *(doc["orders"] for doc in docs)
        ):
            orders = [dict(order, lines=_length(order["products"])) for order in orders]
            diff_fields(order_path, "order_", *orders, "status", *TIME_COLUMNS, "lines")
            for item_path, *items in match_elements(
                order_path, "product", "name", *(order["products"] for order in orders)
            ):
                diff_fields(
                    item_path,
                    "product_",
                    *items,
                    "name",
                    "price",
                    "quantity",
                    "price_at_time",
                )
    return audit_rows


def find_mismatched_ranges(tables: Tables) -> Rows:
    ranges = defaultdict(lambda: (set(), set()))
    for side, (table, key_column) in enumerate(
        [("shop_customers", "id"), ("customer_docs", "_id")]
    ):
        for row in tables[table]:
            entry = (
                row[key_column],
                row["name"],
                row["email"],
                row["deleted_at"] is None,
            )
            for width in (1_000_000, 10_000, 100, 1):
                ranges[width, row[key_column] // width * width][side].add(entry)
    return [
        {
            "width": width,
            "range_start": start,
            "source_rows": len(source),
            "stored_rows": len(stored),
        }
        for (width, start), (source, stored) in ranges.items()
        if source != stored
    ]


def _affected(tables: Tables, mark) -> set[int]:
    def is_after_watermark(row: dict, *columns: str) -> bool:
        return any(row[name] is not None and row[name] > mark for name in columns)

    changed_orders = [
        row
        for row in tables["shop_orders"]
        if is_after_watermark(row, "updated_at", "deleted_at")
    ]
    order_customer_ids = {row["customer_id"] for row in changed_orders}
    return {
        row["id"]
        for row in tables["shop_customers"]
        if is_after_watermark(row, "created_at", "updated_at")
        or row["deleted_at"]
        or row["id"] in order_customer_ids
    }


def _rebuild_documents(tables: Tables) -> dict[int, dict]:
    def format_timestamps(row: dict) -> dict:
        return row | {
            name: row[name] and row[name].isoformat() for name in TIME_COLUMNS
        }

    products = {row["id"]: row for row in tables["shop_products"]}
    items_by_order = defaultdict(list)
    for item in tables["shop_order_products"]:
        if item["product_id"] in products:
            items_by_order[item["order_id"]].append(products[item["product_id"]] | item)
    documents = {
        row["id"]: dict(format_timestamps(row), orders=[])
        for row in tables["shop_customers"]
    }
    for order in tables["shop_orders"]:
        if order["deleted_at"] is None and order["customer_id"] in documents:
            order_doc = dict(
                format_timestamps(order),
                order_id=order["id"],
                products=items_by_order[order["id"]],
            )
            documents[order["customer_id"]]["orders"].append(order_doc)
    return documents


def _key(element: dict, entity: str) -> int | None:
    entity_id = element[f"{entity}_id"]
    return element.get("id") if entity_id is None else entity_id


def _length(array: list | None) -> int | None:
    return None if array is None else len(array)


def _parse_profile_update(fields: str | None) -> dict | None:
    """Return the name and email set by a JSON update, or ``None`` if it fails validation."""
    try:
        payload = json.loads(fields or "")
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    max_lengths = {"name": 100, "email": 150}
    updates = {name: payload[name] for name in max_lengths if name in payload}
    is_valid = all(
        value is not None and len(value) <= max_lengths[name]
        for name, value in updates.items()
    )
    return updates if is_valid else None
