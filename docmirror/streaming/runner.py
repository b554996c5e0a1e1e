"""Exactly-once processing of a feed, in batches.

A Structured Streaming query appends newly arrived rows to a journal, tagged with the batch
number. The job then merges that batch into its tables and marks it complete in the same
commit. After a crash at any point the batch number is reused, so the next batch also
includes the unmerged rows.

No watermark is set, because late rows must never be dropped. Job state is persisted in
its tables and the journal rather than in executor memory.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from docmirror.sources.store import Store, Transaction, Version


@dataclass(frozen=True)
class Batch:
    """A batch's new ``rows`` and the ``journal`` of all rows so far. Both may contain duplicates."""

    number: int
    rows: DataFrame
    journal: DataFrame

    def journal_during(
        self, time_ranges: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        """Prune the journal to the day partitions that overlap any of the ``time_ranges``."""
        days = time_ranges.select(
            explode(sequence(start.cast("date"), end.cast("date")))
        ).distinct()
        return self.journal.filter(
            col("commit_day").isin([day for (day,) in days.collect()])
        )


def with_commit_day(feed: DataFrame) -> DataFrame:
    """Add ``commit_day``, which enables partition pruning by time range."""
    return feed.withColumn("commit_day", col("committed_at").cast("date"))


def append_available_rows(
    stream: DataFrame, output_dir: str, checkpoint_dir: str, partition_by: Sequence[str]
) -> DataFrame:
    """Append the rows available in ``stream`` to ``output_dir`` and return all rows committed there."""
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint_dir
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(output_dir)
        .select(stream.columns)
    )


def ingest_and_merge(
    store: Store, feed: DataFrame, merge: Callable[[Batch, Transaction], None]
) -> Version:
    """Ingest new rows from ``feed``, ``merge`` them into the store, and return the resulting version.

    If the feed has a ``commit_day`` column, the journal is also partitioned by it.
    """
    version = store.version()
    batch_number = version.batches + 1
    tagged_feed = feed.withColumn("batch", lit(batch_number))
    partition_by = [
        name for name in ("batch", "commit_day") if name in tagged_feed.columns
    ]
    journal = append_available_rows(
        tagged_feed, f"{store.path}/journal", f"{store.path}/checkpoint", partition_by
    )
    batch_rows = journal.filter(col("batch") == batch_number).select(feed.columns)
    if version.batches and batch_rows.isEmpty():
        return version
    with version.transaction() as tx:
        merge(Batch(batch_number, batch_rows, journal), tx)
        tx.batches = batch_number
    return tx
