"""Table partitioning by ID range or by date."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import IntegralType

IDS_PER_PARTITION_CONFIG_KEY = "spark.docmirror.idsPerPartition"
_IDS_PER_PARTITION = 4_000_000
_FILES_PER_PARTITION = 32


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec.

    ``rule`` is a SQL expression that derives the partition value from the ``key`` column.
    ``spread`` is the column hashed to distribute rows across a partition's files.
    """

    key: str
    rule: str
    spread: str

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Partitioning":
        """Choose range partitioning for an integral ``key`` and date partitioning otherwise."""
        if isinstance(df.schema[key].dataType, IntegralType):
            range_size = int(
                df.sparkSession.conf.get(
                    IDS_PER_PARTITION_CONFIG_KEY, str(_IDS_PER_PARTITION)
                )
            )
            return cls(key, f"`{key}` div {range_size}", key)
        return cls(key, f"date(`{key}`)", df.columns[0])

    @property
    def name(self) -> Column:
        """The name of a row's partition."""
        return expr(f"coalesce(string({self.rule}), 'none')")

    @property
    def file(self) -> Column:
        """A shuffle key that distributes each partition across a bounded number of write tasks."""
        bucket = pmod(xxhash64(self.spread), lit(_FILES_PER_PARTITION))
        return xxhash64(expr(self.rule), bucket)

    def names_in(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition names for the rows in ``df``."""
        return {name for (name,) in df.select(self.name).distinct().collect()}
