"""Compressed storage for token ids, at about 1.5 bytes per token.

Ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one byte.
Byte lengths are stored separately from the data, at two bits per id, as in Lemire, Kurz and
Rupp, "Stream VByte". This allows branchless decoding of four ids per table lookup.

The output directory contains three Parquet tables, so every write uses Spark's output committer:

``tokens``
    One row per document, sorted by ascending ``doc_id`` with nulls first: its ``shard``, its
    token ``offset`` within that shard, ``n_tokens``, and the ``control`` and ``data`` bytes.
``ranks``
    The ``id`` and ``count`` for each ``rank``. Frequency ties are broken by ascending id.
``shards``
    The global ``start`` offset of each ``shard``. This table is written last.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, length, xxhash64

from docmirror.functions.values import bigint_array_literal
from docmirror.llm.arrays import (
    to_binary_column,
    rebatch_by_bytes,
    flatten,
    lengths_to_offsets,
    concat_ranges,
)
from docmirror.llm.tokenizing import Vocabulary, tokenize
from docmirror.operators.staging import stage, staging_scope

# Small batches keep the codec's arrays in the CPU cache.
_BATCH_BYTES = 1 << 17
# Lookup tables by control byte: the lengths, total length, offsets and masks of its four values.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_TOTALS = _LENGTHS.sum(axis=1)
_OFFSETS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8) > 0


def encode_values(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode 32-bit values as control and data bytes, padding rows to a multiple of four values."""
    counts = np.diff(offsets)
    quads = np.insert(
        values.astype("<u4"), np.repeat(offsets[1:], -counts % 4), 0
    ).reshape(-1, 4)
    codes = sum((quads >> bits > 0).view(np.uint8) for bits in (8, 16, 24))
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = (
        quads.view(np.uint8).ravel().compress(_USED_BYTES.take(control, axis=0).ravel())
    )
    row_offsets = lengths_to_offsets((counts + 3) // 4)
    return to_binary_column(control, row_offsets), to_binary_column(
        data, lengths_to_offsets(_TOTALS[control])[row_offsets]
    )


def decode_values(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode rows produced by ``encode_values`` into a single flat array."""
    control, row_offsets = flatten(control)
    padded = np.append(flatten(data)[0], np.zeros(4, np.uint8))
    unaligned_view = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    starts = _OFFSETS.take(control, axis=0)
    starts += lengths_to_offsets(_TOTALS[control])[:-1, None]
    values = unaligned_view.take(starts) & _MASKS.take(control, axis=0)
    return np.delete(
        values.ravel(), concat_ranges(4 * row_offsets[:-1] + counts, -counts % 4)
    )


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, end_id: int
) -> None:
    """Tokenize the ``text`` of ``docs`` and write the ids to ``path``, which must not exist yet.

    Each document ends with ``end_id``, so a null or empty text produces only that token.
    Duplicate rows are all written, and rows sharing a ``doc_id`` are ordered by a hash of their
    token ids. Other columns are ignored, and empty input produces empty files.
    """
    spark = docs.sparkSession
    vocab_size = max(end_id, *vocabulary.tokenizer().get_vocab().values()) + 1
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    with staging_scope(spark):
        tokenized = stage(tokenize(docs, vocabulary, end_id, dtype), compression="zstd")
        ranks = _rank_ids(tokenized, vocab_size, dtype)
        id_to_rank = np.zeros(vocab_size, np.uint32)
        id_to_rank[ranks["id"].to_numpy()] = ranks["rank"].to_numpy()
        keyed = tokenized.select("doc_id", "ids", xxhash64("ids").alias("tie"))
        sorted_docs = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        tokens = stage(
            _compress(sorted_docs, id_to_rank, dtype), f"{path}/tokens", "zstd"
        )

    shard_totals = sorted(tokens.groupBy("shard").sum("n_tokens").collect())
    starts = accumulate((total for _, total in shard_totals), initial=0)
    shards = [
        {"shard": shard, "start": start}
        for (shard, _), start in zip(shard_totals, starts)
    ]
    shard_index = pa.Table.from_pylist(
        shards, pa.schema({"shard": pa.int32(), "start": pa.int64()})
    )
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{path}/ranks")
    spark.createDataFrame(shard_index).coalesce(1).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    The ids are unsigned little-endian 32-bit integers; ``n_bytes`` is their encoded size.
    """
    ranks = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks["id"].to_numpy().astype("<u4")
    starts = dict(spark.read.parquet(f"{path}/shards").collect())
    shard_starts = bigint_array_literal(
        starts.get(shard, 0) for shard in range(max(starts, default=0) + 1)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "data", _BATCH_BYTES):
            counts = batch["n_tokens"].to_numpy()
            ids = rank_to_id.take(
                decode_values(batch["control"], batch["data"], counts)
            )
            metadata = batch.drop_columns(["control", "data"])
            yield metadata.append_column(
                "ids", to_binary_column(ids, lengths_to_offsets(counts))
            )

    tokens = spark.read.parquet(f"{path}/tokens").select(
        "doc_id",
        (get(shard_starts, "shard") + col("offset")).alias("start"),
        "n_tokens",
        (length("control") + length("data")).cast("bigint").alias("n_bytes"),
        "control",
        "data",
    )
    return tokens.mapInArrow(
        decode_batches,
        "doc_id bigint, start bigint, n_tokens bigint, n_bytes bigint, ids binary",
    )


def _rank_ids(tokenized: DataFrame, vocab_size: int, dtype: str) -> pa.Table:
    """Build the ``ranks`` table, whose row count is bounded by the vocabulary size."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_bytes(batches, "ids"):
            counts += np.bincount(flatten(batch["ids"], dtype)[0], minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_ids, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ranked = totals.sort_by([("count", "descending"), ("id", "ascending")])
    return ranked.append_column("rank", pa.array(np.arange(len(ranked))))


def _compress(sorted_docs: DataFrame, id_to_rank: np.ndarray, dtype: str) -> DataFrame:
    """Build the ``tokens`` table, with one shard per partition."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in rebatch_by_bytes(batches, "ids", _BATCH_BYTES):
            ids, offsets = flatten(batch["ids"], dtype)
            control, data = encode_values(id_to_rank.take(ids), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": batch_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "control": control,
                    "data": data,
                }
            )
            batch_offset += len(ids)

    return sorted_docs.mapInArrow(
        compress_batches,
        "doc_id bigint, shard int, offset bigint, n_tokens bigint, control binary, data binary",
    )
