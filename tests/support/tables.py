"""Helpers for converting small tables between lists of dicts, Parquet files, Spark and DuckDB."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docmirror.schemas import TABLE_SCHEMAS
from docmirror.sources.tables import Shop

Rows = list[dict]


def to_arrow_table(rows: Iterable[dict], ddl: str) -> pyarrow.Table:
    """Convert ``rows`` to an Arrow table with schema ``ddl``; missing fields become null."""
    return pyarrow.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(ddl))
    )


def frame(spark: SparkSession, table: str, rows: Iterable[dict] = ()) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given input table."""
    return spark.createDataFrame(
        to_arrow_table(rows, TABLE_SCHEMAS[table]), TABLE_SCHEMAS[table]
    )


def make_shop(
    spark: SparkSession, customers=(), orders=(), lines=(), products=()
) -> Shop:
    """Build a ``Shop`` containing only the given rows."""
    return Shop(
        frame(spark, "shop_customers", customers),
        frame(spark, "shop_orders", orders),
        frame(spark, "shop_order_products", lines),
        frame(spark, "shop_products", products),
    )


def add_file(data_dir: Path, table: str, rows: Rows) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pyarrow.parquet.write_table(
        to_arrow_table(rows, TABLE_SCHEMAS[table]), table_dir / f"{file_index}.parquet"
    )


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables (empty if absent from ``tables``) and return the directory path."""
    for table in TABLE_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def load_tables(data_dir: str) -> dict[str, Rows]:
    """Read all input tables from ``data_dir``."""
    return {
        table: pyarrow.parquet.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in TABLE_SCHEMAS
    }


def rows_of(result: DataFrame) -> Rows:
    """Collect a DataFrame as plain Python values, including nested fields."""
    return result.toArrow().to_pylist()


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan of ``rows``."""
    return rows._sc._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Record every DataFrame written to Parquet inside the ``with`` block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        written_dfs.append(writer._df)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the total size of the shuffle files created while ``job`` runs in local mode."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    file_sizes = {}
    original_write = DataFrameWriter.parquet

    def scan_shuffle_files() -> int:
        for path in (
            path for root in local_dirs for path in Path(root).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return sum(file_sizes.values())

    def write_and_scan(writer, path, **options):
        original_write(writer, path, **options)
        scan_shuffle_files()

    bytes_before = scan_shuffle_files()
    with patch.object(DataFrameWriter, "parquet", write_and_scan):
        job()
    return scan_shuffle_files() - bytes_before


def run_sql(sql: str, data_dir: str) -> Rows:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both lists contain the same rows, counting duplicates and ignoring order."""
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        actual_counts == expected_counts
    ), f"unexpected rows: {unexpected[:3]}\nmissing rows: {missing[:3]}"


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(value[name])) for name in sorted(value))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
