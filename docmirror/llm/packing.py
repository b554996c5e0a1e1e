"""Pack documents into training sequences by concatenating and chunking their tokens.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
over the partition totals convert these to offsets in a global token stream, which the second
pass splits into fixed-size windows. No tokens are shuffled, and only the last window can be
partially filled.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from docmirror.functions.values import let, bigint_array_literal
from docmirror.llm.tokenizing import Vocabulary, tokenize
from docmirror.operators.staging import stage

SEQUENCE_TOKENS = 2048
_ID_BYTES = 4


def pack_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, window: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``docs`` and split them into pieces that fill sequences of ``window`` tokens.

    Each piece has a ``doc_id``, a ``start`` offset within that document's ``doc_tokens``, a
    ``length``, a ``sequence_id``, an ``offset`` within that sequence, and its token ``ids`` as
    unsigned little-endian 32-bit integers.

    Partition and row order are preserved. Each document ends with ``end_id``, so a null or empty
    text produces only that token. Long texts span multiple sequences. Every row is treated as a
    document, including duplicate rows and those with a duplicate or null ``doc_id``. Other
    columns are ignored, and empty input produces no pieces.
    """
    if window < 1:
        raise ValueError("a sequence must hold at least one id")
    tokenized = stage(tokenize(docs, vocabulary, end_id), compression="zstd")
    partition_totals = dict(tokenized.groupBy("part").sum("n_tokens").collect())
    preceding_totals = (
        partition_totals.get(part, 0)
        for part in range(max(partition_totals, default=0))
    )
    partition_start = get(
        bigint_array_literal(accumulate(preceding_totals, initial=0)), "part"
    )
    with_offsets = tokenized.withColumn("begin", partition_start + col("part_offset"))
    doc_start = col("begin")
    doc_end = col("begin") + col("n_tokens")

    def build_piece(ids: Column, seq_id: Column) -> Column:
        piece_start = greatest(doc_start, seq_id * window)
        length = least(doc_end, (seq_id + 1) * window) - piece_start
        return struct(
            (piece_start - doc_start).alias("start"),
            length.alias("length"),
            seq_id.alias("sequence_id"),
            (piece_start % window).alias("offset"),
            substr(
                ids, (piece_start - doc_start) * _ID_BYTES + 1, length * _ID_BYTES
            ).alias("ids"),
        )

    seq_ids = expr(f"sequence(begin div {window}, (begin + n_tokens - 1) div {window})")
    pieces = let(
        col("ids"),
        lambda ids: transform(seq_ids, lambda seq_id: build_piece(ids, seq_id)),
    )
    return with_offsets.select(
        "doc_id", col("n_tokens").alias("doc_tokens"), inline(pieces)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids`` and ``boundaries``.

    Each boundary holds a piece's ``offset``, ``length``, ``doc_id`` and ``start``, which are
    needed to build attention masks and position ids. A short sequence is padded to ``window``
    with ``pad_id``, unless its length is a power of two.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, window * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "length",
        when(bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )
