"""Lossless export and import in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON object per row, with explicit nulls, to a new directory."""
    writer = df.write.options(ignoreNullFields=False, timestampNTZFormat=_TIME_FORMAT)
    writer.json(path, encoding="UTF-8")


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a JSON Lines export, failing on any record that does not match ``schema``."""
    reader = spark.read.schema(schema).options(
        mode="FAILFAST", timestampNTZFormat=_TIME_FORMAT
    )
    return reader.json(path)
