"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents, in seeded order, form a circular word sequence split into equal-sized
blocks. Output blocks are apportioned to sources by the highest quotients of their targets.
Allocation proceeds shard by shard, so every shard has an integer quota per source and is itself
a proportional mix. A source fills its quotas with consecutive blocks from a seeded start block,
wrapping around for additional epochs. No word is repeated until all have been used once, and
documents are split only at quota boundaries.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    col,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from docmirror.functions.values import count_below, let
from docmirror.llm.apportionment import allocate_capped_shares, sainte_lague
from docmirror.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    wrap_rows,
    unwrap_rows,
    unwrap_rows_with_text,
    word_count,
)
from docmirror.operators.skew import get_shuffle_partitions
from docmirror.operators.staging import stage

# Quotas are computed on the driver and broadcast to all tasks, so their number is capped.
MAX_QUOTAS = 1_000_000
# Reduce the block size until the smallest target spans this many blocks, to limit rounding error.
_BLOCKS_PER_TARGET = 200
_SLICES_PER_TASK = 8
_PLAN_SCHEMA = pa.schema(
    {
        "origin": pa.struct({"source": pa.string()}),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "first_word": pa.int64(),
        "borders": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    ``weights`` maps sources to weights, with unlisted sources defaulting to 0. A sequence is
    assigned round-robin to the sources in code point order, nulls last. The total budget is
    ``scale`` times the corpus size, and no source is used more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    shards: int = 8
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale) < 0:
            raise ValueError(
                "a mix needs weights, and neither they nor the scale may be negative"
            )
        if min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError("max_epochs, shards and block_words must be at least 1")


@dataclass(frozen=True)
class SourceAllocation:
    """One source's allocation: ``quotas[shard]`` blocks of ``block_words`` words per shard."""

    source: str | None
    size: int
    target: Fraction
    block_words: int
    first_block: int
    quotas: tuple[int, ...]


def allocate_quotas(
    sizes: Mapping[str | None, int], config: MixConfig
) -> list[SourceAllocation]:
    """Compute each source's target size and per-shard quotas from the source sizes."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = config.weights
    if not isinstance(weights, Mapping):
        weights = dict(zip(sources, cycle(weights)))
    caps = [config.max_epochs * sizes[source] for source in sources]
    budget = Fraction(config.scale) * sum(sizes.values())
    targets = allocate_capped_shares(
        budget, [Fraction(weights.get(source, 0)) for source in sources], caps
    )

    min_target = min(filter(None, targets), default=0)
    block_size = max(1, min(config.block_words, min_target // _BLOCKS_PER_TARGET))
    total_blocks = round(sum(targets) / block_size)
    block_caps = [cap // block_size for cap in caps]
    running_totals = (
        total_blocks * shard // config.shards for shard in range(config.shards + 1)
    )
    cumulative_quotas = zip(
        *(sainte_lague(total, targets, block_caps) for total in running_totals)
    )

    def pick_start_block(source: str | None) -> int:
        digest = hashlib.sha256(repr((config.seed, source)).encode()).digest()
        return int.from_bytes(digest) % max(1, sizes[source] // block_size)

    return [
        SourceAllocation(
            source,
            sizes[source],
            target,
            block_size,
            pick_start_block(source),
            _consecutive_differences(cumulative),
        )
        for source, target, cumulative in zip(sources, targets, cumulative_quotas)
    ]


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Annotate ``docs`` with ``size``, their source's ``source_size`` and ``target``, and usage.

    ``taken`` is the number of words sampled from a document, including repeats, and ``spans``
    lists the sampled ranges as ``shard``, ``lap`` (pass over the source), ``start`` and
    ``length``. Existing columns with these names are overwritten and all others are preserved.

    ``size`` defaults to the word count of ``text``; null counts as 0, and empty documents are
    never sampled. A null ``source`` is treated as its own source. Duplicate rows are separate
    documents. The result depends only on ``config`` and the ``identity`` columns, not on
    partitioning. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    size = greatest(word_count() if size is None else size.cast("bigint"), lit(0))
    sort_hash = xxhash64(lit(config.seed), *identity).alias("draw")
    # Slice by hash range so a large source is summed across many tasks in one global order.
    slice_bits = (get_shuffle_partitions(spark) * _SLICES_PER_TASK).bit_length()
    rows = wrap_rows(
        docs, struct("source").alias("origin"), size.alias("size"), sort_hash
    )
    rows = rows.withColumn("slice", shiftright("draw", 64 - slice_bits))

    slices = stage(rows.groupBy("origin", "slice").agg(F.sum("size").alias("size")))
    sizes = (
        slices.groupBy("origin.source")
        .sum("size")
        .take(MAX_QUOTAS // config.shards + 1)
    )
    if len(sizes) * config.shards > MAX_QUOTAS:
        raise ValueError(f"sources times shards must not exceed {MAX_QUOTAS}")
    plan = spark.createDataFrame(
        _build_plan_table(allocate_quotas(dict(sizes), config))
    )

    offsets = slices.select(
        "origin", "slice", _words_before(["origin"], "slice").alias("before")
    )
    with_positions = rows.join(offsets, ["origin", "slice"]).withColumn(
        "position", col("before") + _words_before(["origin", "slice"], "draw")
    )
    with_spans = with_positions.join(broadcast(plan), "origin").withColumn(
        "spans", _spans(config)
    )
    sampled_words = aggregate(
        "spans.length", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    size_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unwrap_rows(with_spans, **size_cols, taken=sampled_words, spans=col("spans"))


def build_mixed_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row of ``docs`` per sampled span, with its ``shard``, in seeded shuffle order.

    Repeated documents yield multiple rows; split documents contain only the span's ``text``.
    """
    spans = wrap_rows(docs, "doc_id", "source", "text").withColumn(
        "row", _nullify_text(col("row"))
    )
    spans = mix_sources(spans, config).select(
        "row", "doc_id", "text", "size", inline("spans")
    )
    spaced_words = regexp_extract_all(
        "text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    span_text = array_join(F.slice(spaced_words, col("start") + 1, col("length")), "")
    text = when(col("length") == col("size"), col("text")).otherwise(span_text)

    hashed = spans.withColumn(
        "draw", xxhash64(lit(config.seed), "lap", "doc_id", "size")
    )
    shuffled = hashed.repartition("draw").sortWithinPartitions("shard", "draw")
    return unwrap_rows_with_text(shuffled, text, shard=col("shard"))


def _nullify_text(row: Column) -> Column:
    return row.withField("text", lit(None).cast("string"))


def _consecutive_differences(running_totals: Sequence[int]) -> tuple[int, ...]:
    return tuple(current - previous for previous, current in pairwise(running_totals))


def _build_plan_table(allocations: Sequence[SourceAllocation]) -> pa.Table:
    """Build one row per source; ``borders`` holds cumulative word counts at shard boundaries."""
    rows = [
        {
            "origin": {"source": alloc.source},
            "source_size": alloc.size,
            "target": float(alloc.target),
            "first_word": alloc.first_block * alloc.block_words,
            "borders": [
                blocks * alloc.block_words
                for blocks in accumulate(alloc.quotas, initial=0)
            ],
        }
        for alloc in allocations
    ]
    return pa.Table.from_pylist(rows, _PLAN_SCHEMA)


def _words_before(partition_cols: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _spans(config: MixConfig) -> Column:
    """Intersect a document's word range with the shard quotas on each pass over its source."""
    boundaries, size = col("borders"), col("size")

    def find_shard(word_offset: Column) -> Column:
        shard = count_below(boundaries, word_offset + 1, config.shards + 1) - 1
        return least(greatest(shard, lit(0)), lit(config.shards - 1))

    def build_span(epoch: Column, doc_start: Column, shard: Column) -> Column:
        span_start = greatest(doc_start, boundaries[shard])
        length = least(doc_start + size, boundaries[shard + 1]) - span_start
        fields = {
            "shard": shard,
            "lap": epoch,
            "start": span_start - doc_start,
            "length": length,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def split_across_shards(epoch: Column, doc_start: Column) -> Column:
        shards = sequence(find_shard(doc_start), find_shard(doc_start + size))
        return transform(shards, lambda shard: build_span(epoch, doc_start, shard))

    def build_epoch_spans(epoch: Column) -> Column:
        doc_start = col("position") - col("first_word") + epoch * col("source_size")
        return let(doc_start, lambda start: split_across_shards(epoch, start))

    epochs = sequence(lit(0), lit(config.max_epochs))
    return F.filter(
        flatten(transform(epochs, build_epoch_spans)), lambda span: span["length"] > 0
    )
