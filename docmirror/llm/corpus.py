"""Corpus table readers, word tokenization and row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from docmirror.operators.skew import get_shuffle_partitions

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PAGES_SCHEMA = "page_id bigint, url string, html string"

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return _read_table(spark, f"{data_dir}/documents.parquet", DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table from ``data_dir``."""
    return _read_table(spark, f"{data_dir}/pages.parquet", PAGES_SCHEMA)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 and convert null to an empty string so any library can read it."""
    return coalesce(make_valid_utf8(text), lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column | str = "text") -> Column:
    """Count the words in ``text``; return 0 for null."""
    return size(words(sanitize_text(text))).cast("bigint")


def row_key(*columns: str) -> Column:
    """Build a join key for results derived from ``columns``.

    The key is never null. Its content hash distinguishes rows with a duplicate or null ``doc_id``.
    """
    content_hash = xxhash64(*columns, *map(isnull, columns))
    return struct("doc_id", content_hash.alias("content")).alias("key")


def wrap_rows(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"), *extra_columns)


def unwrap_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing any with the same name."""
    field_names = rows.schema["row"].dataType.names
    names = (
        name.lower() if name.lower() in new_columns else name for name in field_names
    )
    columns = {name: col("row")[name] for name in names} | new_columns
    return rows.select(*(value.alias(name) for name, value in columns.items()))


def unwrap_rows_with_text(
    rows: DataFrame, text: Column, **new_columns: Column
) -> DataFrame:
    """Flatten ``row``, replace ``text``, recompute ``n_chars`` and add ``new_columns``."""
    updated_df = rows.withColumn("text", text)
    n_chars = char_length("text").cast("bigint")
    return unwrap_rows(updated_df, text=col("text"), n_chars=n_chars, **new_columns)


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, repartitioning it unless it has multiple files.

    A single file often has just one row group, which only one task can read.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) > 1:
        return df
    return df.repartition(get_shuffle_partitions(spark), df.columns[0])
