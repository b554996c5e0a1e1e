"""Unordered bulk writes to a document server that supports MongoDB's ``update`` command.

Spark serialises the statements to JSON and batches them into requests, and each task sends its
own partition. All statements set or remove by key, so they are idempotent and failed tasks
are safe to retry.

Functions that run on executors are nested so that they are pickled by value, which means
executors do not need this library installed.
"""

import json
import logging
import os
from collections.abc import Callable
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from docmirror.defaults import BATCH_SIZE
from docmirror.operators.skew import get_shuffle_partitions

log = logging.getLogger(__name__)

ConnectionFactory = Callable[[], AbstractContextManager[Callable[[str], str]]]
"""Opens a connection, yielding a function that runs a JSON command and returns the JSON reply."""

# The URI contains a password, and Spark redacts settings with "secret" in their name from logs.
SERVER_URI_CONFIG_KEY = "spark.docmirror.server.secretUri"
SERVER_URI_ENV_VAR = "DOCMIRROR_SERVER_URI"

COLLECTION = "customers"

# The indexed fields of the collection, and whether their values must be unique.
INDEXES = {"email": True, "synced_at": False, "deleted_at": False, "_hash": False}

# The server's size limit for a document or command, and the error code for exceeding it.
MAX_COMMAND_BYTES = 16 * 1024 * 1024
TOO_LARGE = 10334
# Target half of that limit per request, as BSON can be larger than JSON.
MAX_REQUEST_BYTES = MAX_COMMAND_BYTES // 2

_REPLY_SCHEMA = """n bigint, nModified bigint, upserted array<struct<index int>>,
            writeErrors array<struct<index int, code int, errmsg string>>,
            writeConcernError struct<code int, errmsg string>"""


def get_server_uri(spark: SparkSession) -> str | None:
    """Return the server URI from the Spark config, then the environment, or ``None`` if unset."""
    return spark.conf.get(SERVER_URI_CONFIG_KEY, None) or os.environ.get(
        SERVER_URI_ENV_VAR
    )


def mongodb(uri: str) -> ConnectionFactory:
    """Return a connection factory for the database at ``uri``; executors need ``pymongo``."""

    def open_connection():
        from bson import json_util
        from pymongo import MongoClient

        with MongoClient(uri) as client:
            database = client.get_default_database()
            yield lambda command: json_util.dumps(
                database.command(json_util.loads(command))
            )

    return lambda: contextmanager(open_connection)()


def ensure_indexes(connect: ConnectionFactory) -> None:
    """Create missing indexes, logging any creation failures.

    Documents that violate an index must not block the sync that would repair them.
    """
    with connect() as execute:
        for name, unique in INDEXES.items():
            index = {"key": {name: 1}, "name": f"{name}_1", "unique": unique}
            try:
                execute(json.dumps({"createIndexes": COLLECTION, "indexes": [index]}))
            except Exception:
                log.warning("The index on %s could not be created", name, exc_info=True)


def build_upsert_statements(documents: DataFrame) -> DataFrame:
    """Build one upsert statement per document that sets all its fields."""
    fields = struct(*(column for column in documents.columns if column != "_id"))
    statement = _build_update_statement(
        col("_id"), struct(fields.alias("$set")), upsert=True
    )
    return _to_statement_rows(documents, "upsert", "_id", statement)


def build_soft_delete_statements(customers: DataFrame, clock: datetime) -> DataFrame:
    """Build statements that set ``deleted_at`` to ``clock`` in the documents of ``customers``."""
    change = struct(struct(lit(clock.isoformat()).alias("deleted_at")).alias("$set"))
    statement = _build_update_statement(col("id"), change)
    return _to_statement_rows(customers, "mark_deleted", "id", statement)


def build_pull_statements(orders: DataFrame) -> DataFrame:
    """Build ``$pull`` statements that remove ``orders``, whether keyed by ``order_id`` or ``id``."""
    matches_order = expr(
        "array(map('order_id', id), map('order_id', NULL, 'id', id)) AS `$or`"
    )
    change = struct(struct(struct(matches_order).alias("orders")).alias("$pull"))
    statement = _build_update_statement(col("customer_id"), change)
    orders_with_customer = orders.filter("customer_id IS NOT NULL")
    return _to_statement_rows(
        orders_with_customer, "pull_order", "customer_id", statement
    )


def build_bulk_requests(
    statements: DataFrame,
    batch_size: int = BATCH_SIZE,
    max_bytes: int = MAX_REQUEST_BYTES,
) -> DataFrame:
    """Batch ``statements`` into commands by operation type, within ``batch_size`` and ``max_bytes``.

    Statements are hashed into buckets, and each bucket is split wherever its row number or
    cumulative size passes a multiple of the corresponding limit. A statement that spans a size
    boundary, as any oversized one does, gets its own request.
    """
    bucket = pmod(
        xxhash64("statement"), lit(get_shuffle_partitions(statements.sparkSession))
    )
    bucketed = statements.withColumns(
        {"lane": bucket, "bytes": octet_length("statement")}
    )
    window = Window.partitionBy("lane").orderBy("op", "customer_id", "statement")
    end_offset = F.sum("bytes").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = bucketed.withColumns(
        {"number": row_number().over(window), "end": end_offset}
    )
    batch_keys = [
        f"(number - 1) div {batch_size}",
        f"(end - bytes) div {max_bytes}",
        f"(end - 1) div {max_bytes}",
    ]
    requests = numbered.groupBy("lane", "op", *map(expr, batch_keys)).agg(
        collect_list(struct("customer_id", "statement")).alias("updates")
    )
    command_template = (
        f'{{"update": "{COLLECTION}", "ordered": false, "updates": [%s]}}'
    )
    return requests.select(
        "op",
        col("updates.customer_id").alias("customer_ids"),
        format_string(command_template, concat_ws(",", "updates.statement")).alias(
            "command"
        ),
    )


def send(
    requests: DataFrame, connect: ConnectionFactory, max_bytes: int = MAX_COMMAND_BYTES
) -> DataFrame:
    """Send ``requests`` to the server and return one receipt per request.

    Every evaluation resends the requests, so write the result only once. A document that exceeds
    the server's size limit is not sent and is reported with its own write error.
    """
    error = {"index": 0, "code": TOO_LARGE, "errmsg": f"larger than {max_bytes} bytes"}
    too_large_reply = json.dumps({"n": 0, "nModified": 0, "writeErrors": [error]})

    def send_partition(batches):
        with connect() as execute:
            for batch in batches:
                replies = [
                    (
                        too_large_reply
                        if command.as_buffer().size > max_bytes
                        else execute(command.as_py())
                    )
                    for command in batch["command"]
                ]
                yield batch.drop_columns("command").append_column(
                    "reply", pyarrow.array(replies, pyarrow.string())
                )

    raw_replies = requests.mapInArrow(
        send_partition, "op string, customer_ids array<bigint>, reply string"
    )
    upserted_count = "bigint(coalesce(array_size(reply.upserted), 0))"
    # A write concern error applies to every operation in the request.
    write_concern_errors = (
        "transform(customer_ids, (id, index) -> (index, doubt.code, doubt.errmsg))"
    )
    errors = f"if(doubt IS NULL, coalesce(reply.writeErrors, array()), {write_concern_errors})"
    parsed_replies = raw_replies.withColumn("reply", from_json("reply", _REPLY_SCHEMA))
    return parsed_replies.withColumn(
        "doubt", col("reply.writeConcernError")
    ).selectExpr(
        "op",
        "bigint(size(customer_ids)) AS operations",
        f"reply.n - {upserted_count} AS matched",
        "reply.nModified AS modified",
        f"{upserted_count} AS upserted",
        f"""transform({errors}, error -> struct(
                customer_ids[error.index] AS customer_id,
                error.code AS code,
                error.errmsg AS message)) AS errors""",
    )


def _build_update_statement(
    key: Column, change: Column, upsert: bool = False
) -> Column:
    statement = struct(
        struct(key.alias("_id")).alias("q"),
        change.alias("u"),
        lit(upsert).alias("upsert"),
    )
    return to_json(statement, {"ignoreNullFields": "false"})


def _to_statement_rows(
    rows: DataFrame, op: str, customer: str, statement: Column
) -> DataFrame:
    return rows.select(
        lit(op).alias("op"),
        col(customer).alias("customer_id"),
        statement.alias("statement"),
    )
