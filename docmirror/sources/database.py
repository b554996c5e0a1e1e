"""Parallel reads and batched writes of the shop tables in a relational database, over JDBC.

JDBC converts timestamps through the JVM time zone, which shifts them relative to the database's
own literals and within daylight-saving gaps. Timestamps are therefore transferred as strings in
both directions, and only the database converts and compares them.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from docmirror.defaults import BATCH_SIZE
from docmirror.schemas import TABLE_SCHEMAS
from docmirror.sources.tables import Shop

CONFIG_PREFIX = "spark.docmirror.database."
ENV_VAR_PREFIX = "DOCMIRROR_DATABASE_"
# Databases limit the number of values in an IN list.
MAX_IN_LIST_IDS = 1000

_PARTITION_COLUMNS = {
    "customers": "id",
    "orders": "id",
    "order_products": "order_id",
    "products": "id",
}


@dataclass(frozen=True)
class Database:
    """Source database connection settings; ``options`` are passed as is to Spark's JDBC source."""

    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = BATCH_SIZE
    connections: int = 8

    @classmethod
    def from_settings(cls, settings: dict[str, str]) -> "Database":
        """Read ``url``, ``batchSize``, ``connections`` and JDBC options from Spark settings.

        The URL and credentials fall back to environment variables.
        """
        env_vars = {
            name: ENV_VAR_PREFIX + name.upper() for name in ("url", "user", "password")
        }
        options = {
            name: os.environ[env_var]
            for name, env_var in env_vars.items()
            if env_var in os.environ
        }
        for name, value in settings.items():
            if name.startswith(CONFIG_PREFIX):
                options[name.removeprefix(CONFIG_PREFIX)] = value
        if "url" not in options:
            raise ValueError(
                f"set {env_vars['url']} or {CONFIG_PREFIX}url to use a database"
            )
        return cls(
            url=options.pop("url"),
            batch_size=int(options.pop("batchSize", cls.batch_size)),
            connections=int(options.pop("connections", cls.connections)),
            options=options,
        )

    def read_table(
        self, spark: SparkSession, table: str, predicate: str | None = None
    ) -> DataFrame:
        """Read one shop table in parallel, partitioned by key range and cast to the declared types.

        The SQL ``predicate`` is pushed down to the database. Columns outside the declared schema
        are kept.
        """
        key = _PARTITION_COLUMNS[table]
        bounds_query = (
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        source_schema = self._reader(spark).load(dbtable=table).schema
        columns = ", ".join(map(_cast_to_string_sql, source_schema))
        df = self._reader(spark).load(
            dbtable=f"(SELECT {columns} FROM {table} WHERE {predicate or '1 = 1'}) wanted",
            partitionColumn=key,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
        )
        target_fields = [
            *source_schema,
            *StructType.fromDDL(TABLE_SCHEMAS[f"shop_{table}"]),
        ]
        return df.toDF(*map(str.lower, df.columns)).withColumns(
            {
                column.name.lower(): col(column.name).cast(column.dataType)
                for column in target_fields
            }
        )

    def read_shop(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        also: Sequence[int] = (),
    ) -> Shop:
        """Read the four source tables, or at least the rows a default sync from ``since`` needs.

        Customers whose ids are in ``also`` are read whether or not they changed.
        """
        predicates = (
            {}
            if since is None or len(also) > MAX_IN_LIST_IDS
            else _build_pushdown_predicates(since, also)
        )
        return Shop(
            *(
                self.read_table(spark, table, predicates.get(table))
                for table in _PARTITION_COLUMNS
            )
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` atomically, creating the table if it does not exist.

        Tasks write batches in parallel to a staging table unique to this call, which the database
        then copies into the target table.
        """
        spark = df.sparkSession
        staging_table = f"incoming_{uuid4().hex}"
        columns = ", ".join(f'"{name}"' for name in df.columns)
        select_list = ", ".join(map(self._from_text, df.schema))
        string_casts = {
            column.name: df[column.name].cast("string")
            for column in filter(_is_timestamp, df.schema)
        }
        self._write(table, df.limit(0))
        self._write(staging_table, df.limit(0).withColumns(string_casts))
        try:
            self._write(staging_table, df.withColumns(string_casts))
            self._execute(
                spark,
                f"INSERT INTO {table} ({columns}) SELECT {select_list} FROM {staging_table}",
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def _from_text(self, column: StructField) -> str:
        """Return SQL that parses a timestamp column from a string; other columns pass through.

        Derby's ``CAST`` uses the JVM time zone, but its ``TIMESTAMP`` function does not.
        """
        parse_template = (
            "TIMESTAMP({})"
            if self.url.startswith("jdbc:derby")
            else "CAST({} AS TIMESTAMP)"
        )
        name = f'"{column.name}"'
        return (
            parse_template.format(f"CAST({name} AS VARCHAR(32))")
            if _is_timestamp(column)
            else name
        )

    def _write(self, table: str, df: DataFrame) -> None:
        writer = df.write.format("jdbc").options(**self.options).mode("append")
        writer.save(
            url=self.url,
            dbtable=table,
            batchsize=self.batch_size,
            numPartitions=self.connections,
        )

    def _execute(self, spark: SparkSession, statement: str) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self.options)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(**self.options)
        return reader.options(
            url=self.url, fetchsize=self.batch_size, preferTimestampNTZ=True
        )


def changed_customers_sql(since: datetime) -> str:
    """Return a predicate for customers created or updated after ``since``, or deleted at any time."""
    return (
        f"{_any_after_sql(since, 'created_at', 'updated_at')} OR deleted_at IS NOT NULL"
    )


def attached_orders_sql(since: datetime) -> str:
    """Return a predicate for orders updated after ``since``, or deleted at any time."""
    return f"{_any_after_sql(since, 'updated_at')} OR deleted_at IS NOT NULL"


def _any_after_sql(since: datetime, *columns: str) -> str:
    return " OR ".join(
        f"{name} > CAST('{since.isoformat(' ')}' AS TIMESTAMP)" for name in columns
    )


def _is_timestamp(column: StructField) -> bool:
    return column.dataType == TimestampNTZType()


def _cast_to_string_sql(column: StructField) -> str:
    """Return SQL that casts a timestamp column to a string; other columns pass through.

    The date, time and fractional seconds are cast separately, because some databases apply a
    time zone conversion when casting the whole timestamp.
    """
    name = f'"{column.name}"'
    date_sql, time_sql = (
        f"CAST(CAST({name} AS {part}) AS VARCHAR(32))" for part in ("DATE", "TIME")
    )
    fraction_sql = f"SUBSTR(CAST({name} AS VARCHAR(32)), 20)"
    timestamp_sql = (
        f"{date_sql} || ' ' || SUBSTR({time_sql}, 1, 8) || {fraction_sql} AS {name}"
    )
    return timestamp_sql if _is_timestamp(column) else name


def _build_pushdown_predicates(since: datetime, also: Sequence[int]) -> dict[str, str]:
    """Build a subquery predicate per table, since Spark cannot push down the equivalent joins."""
    extra_ids_clause = f" OR id IN ({', '.join(map(str, also))})" if also else ""
    order_changed = _any_after_sql(since, "updated_at", "deleted_at")
    customer_ids_query = f"""SELECT id FROM customers WHERE {changed_customers_sql(since)}{extra_ids_clause}
                    UNION SELECT customer_id FROM orders WHERE {order_changed}"""
    orders_predicate = f"customer_id IN ({customer_ids_query})"
    lines_predicate = f"order_id IN (SELECT id FROM orders WHERE {orders_predicate})"
    return {
        "customers": f"id IN ({customer_ids_query})",
        "orders": orders_predicate,
        "order_products": lines_predicate,
        "products": f"id IN (SELECT product_id FROM order_products WHERE {lines_predicate})",
    }
