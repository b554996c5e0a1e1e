"""Count tokens without storing the token ids.

An Arrow UDF passes batches of roughly equal byte size to the tokenizer and returns only the
counts. Long texts are first split at safe boundaries, so the tokenizer's memory usage scales
with the batch size rather than with the longest document.
"""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from docmirror.llm.arrays import slice_by_size, flatten
from docmirror.llm.corpus import sanitize_text
from docmirror.llm.tokenizing import PROBE_TEXT, Encoder, Vocabulary, space_boundaries

_BATCH_BYTES = 1 << 18


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = 2048
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns to ``docs``, both 0 for a null or empty ``text``.

    No special tokens are added. Texts are encoded in chunks of about ``chunk_bytes``, which gives
    the same count as encoding them whole; a span with no safe boundary is never split. Each row
    is counted independently. Existing columns with these two names are overwritten, and all
    others are preserved.
    """

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return map(TokenCounter(vocabulary, chunk_bytes).count, batches)

    n_bytes = octet_length(sanitize_text()).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens_udf(sanitize_text())}
    )


class TokenCounter:
    """Token counter backed by SentencePiece or ``tokenizers``, depending on the vocabulary type."""

    def __init__(self, vocabulary: Vocabulary, chunk_bytes: int):
        self._chunk_bytes = chunk_bytes
        if vocabulary.is_sentencepiece:
            model = vocabulary.sentencepiece()
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            # SentencePiece prepends a space to each chunk, so skip the space at the split point.
            self._skipped = 1
            probe = np.frombuffer(PROBE_TEXT.encode(), np.uint8)
            chunks = self._chunks(probe, space_boundaries(probe[:-1], b" "))
            encoded_chunks = self._encode([str(chunk, "utf-8") for chunk in chunks])
            self._cuts_safely = sum(encoded_chunks, []) == model.encode(PROBE_TEXT)
        else:
            encoder = Encoder(vocabulary)
            self._encode = encoder.encode_whole
            self._skipped = 0
            self._cuts_safely = encoder.cuts_safely

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        data, offsets = flatten(texts)
        chunks, row_indices = [], []
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            row_chunks = self._chunks(data[start:end], self._cuts(data[start:end]))
            chunks += row_chunks
            row_indices += [row] * len(row_chunks)

        counts = np.zeros(len(texts), np.int64)
        for batch in slice_by_size(list(map(len, chunks)), _BATCH_BYTES):
            encoded = self._encode([str(chunk, "utf-8") for chunk in chunks[batch]])
            np.add.at(counts, row_indices[batch], list(map(len, encoded)))
        return pa.array(counts)

    def _cuts(self, text: np.ndarray) -> np.ndarray:
        """Return split points: the first safe boundary after each multiple of the chunk size."""
        if len(text) <= self._chunk_bytes or not self._cuts_safely:
            return np.empty(0, np.int64)
        boundaries = space_boundaries(text[:-1], b" ")
        return boundaries[np.diff(boundaries // self._chunk_bytes, prepend=0) > 0]

    def _chunks(self, text: np.ndarray, splits: np.ndarray) -> list[np.ndarray]:
        starts = [0, *(splits + self._skipped).tolist()]
        ends = [*splits.tolist(), len(text)]
        return [text[start:end] for start, end in zip(starts, ends)]
