"""Run public tokenizers inside Spark tasks.

Most tokenizers never let a token span the start of a whitespace run, or the transition from a
letter to punctuation. A text can be split at such *safe boundaries* and encoded in pieces with
the same result. Since words repeat, a task tokenizes each distinct word once, caches its token
ids, and assembles whole texts by array lookups.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docmirror.llm.arrays import (
    BATCH_BYTES,
    to_binary_column,
    rebatch_by_bytes,
    slice_by_size,
    flatten,
    lengths_to_offsets,
    concat_ranges,
)
from docmirror.llm.corpus import sanitize_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Texts are split only if the tokenizer gives the same ids for this one whole and in pieces.
PROBE_TEXT = "It's one of the  best,\n\nworst... (e.g. 12.5%) naïve  \tcafé! Of\n the\n文字 ▁ end.\nSo "

_REMEMBERED_BYTES = 1 << 24
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# The last two UTF-8 bytes of each non-ASCII space, and of SentencePiece's space marker.
_SPACE_ENDINGS = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == "▁"
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: ``.model`` for SentencePiece, otherwise JSON for the tokenizers library.

    The content is serialized with the tasks, so executors do not need access to the file.
    """

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Read the file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
        if directory is None:
            raise ValueError(
                f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        return cls(name, Path(directory, name).read_bytes())

    @property
    def is_sentencepiece(self) -> bool:
        return self.name.endswith(".model")

    def sentencepiece(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def space_boundaries(data: np.ndarray, spaces: bytes = b" \n") -> np.ndarray:
    """Return the positions in UTF-8 ``data`` where one of ``spaces`` starts a whitespace run."""
    is_space = np.logical_or.reduce([data[1:] == space for space in spaces])
    starts = np.flatnonzero(is_space & (data[:-1] > 0x20)) + 1
    after_multibyte = np.flatnonzero(data[starts - 1] >= 0x80)
    endings = (
        data[starts[after_multibyte] - 2].astype(np.int32) << 8
        | data[starts[after_multibyte] - 1]
    )
    return np.delete(starts, after_multibyte[np.isin(endings, _SPACE_ENDINGS)])


def _word_boundaries(data: np.ndarray) -> list[np.ndarray]:
    """Return positions before a space, after a single newline, and between a letter and punctuation.

    Punctuation is ``!`` to ``/`` except the apostrophe; a letter is ASCII or ``ß`` to ``ö``.
    """
    spaces = space_boundaries(data)
    line_starts = spaces[(data[spaces] == ord("\n")) & (spaces + 1 < len(data))] + 1
    punctuation = (
        np.flatnonzero(data[1:] - np.uint8(ord("!")) <= ord("/") - ord("!")) + 1
    )
    punctuation = punctuation[data[punctuation] != ord("'")]
    prev_bytes = data[punctuation - 1]
    is_accented = (
        (data[punctuation - 2] == 0xC3) & (prev_bytes >= 0x9F) & (prev_bytes <= 0xB6)
    )
    return [
        spaces,
        line_starts[_IS_ASCII_LETTER[data[line_starts]] | (data[line_starts] == 0xC3)],
        punctuation[_IS_ASCII_LETTER[prev_bytes] | is_accented],
    ]


class Encoder:
    """A caching encoder that gives the same ids as the tokenizers library, adding no special tokens."""

    def __init__(self, vocabulary: Vocabulary, dtype: str = "<u4"):
        self._tokenizer = vocabulary.tokenizer()
        self._dtype = dtype
        self._spelling = self._learn_spelling()
        self._plain_word = f"^ ?[a{''.join(map(chr, self._spelling)).strip()}]+$"
        self._forget()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " a ".join([PROBE_TEXT, *(token.content for token in added_tokens), ""])
        self.cuts_safely = True
        split_ids, _ = self.encode(pa.array([probe]))
        self.cuts_safely = [split_ids.tolist()] == self.encode_whole([probe])
        self._forget()

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """Encode each text directly with the library, without splitting or caching."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of the texts in them."""
        data, offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        for boundaries in _word_boundaries(data) if self.cuts_safely else []:
            is_boundary[boundaries] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_column(data, word_offsets)

        ids = [self._ids[:0]]
        counts = np.empty(len(words), np.int64)
        for chunk in slice_by_size(np.diff(word_offsets), 8 * BATCH_BYTES):
            cache_indices = self._look_up(words[chunk])
            starts, counts[chunk] = self._spans.take(cache_indices, axis=0).T
            ids.append(self._ids.take(concat_ranges(starts, counts[chunk])))
        return (
            np.concatenate(ids),
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, offsets)],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding new words to the cache."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cached_count = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._remember(dict_encoded.dictionary[cached_count:].cast(pa.string()))
        self._words = dict_encoded.dictionary
        return dict_encoded.indices.to_numpy()[cached_count:]

    def _remember(self, words: pa.Array) -> None:
        """Cache the token ids of new words, with each word's start offset and token count."""
        is_plain = pc.and_(
            pc.match_substring_regex(words, self._plain_word), self.cuts_safely
        )
        plain, others = (
            words.filter(mask).to_pandas() for mask in (is_plain, pc.invert(is_plain))
        )
        normalized = "\n".join([*plain, ""]).translate(self._spelling)
        ids, offsets, get_id = [], [0], attrgetter("id")
        for tokens in map(self._tokenizer.model.tokenize, normalized.split("\n")[:-1]):
            ids += map(get_id, tokens)
            offsets.append(len(ids))
        for word in others:
            ids += self.encode_whole([word])[0]
            offsets.append(len(ids))

        spans = np.empty((len(words), 2), np.int32)
        plain_first = pc.array_sort_indices(is_plain, order="descending").to_numpy()
        spans[plain_first] = np.column_stack(
            [np.add(offsets[:-1], len(self._ids)), np.diff(offsets)]
        )
        self._spans = np.concatenate([self._spans, spans])
        self._ids = np.append(self._ids, np.array(ids, self._dtype))

    def _learn_spelling(self) -> dict[int, str]:
        """Map a leading space and each Latin letter to its normalized, pre-tokenized form.

        A *plain* word contains only these characters and is passed directly to the model,
        which takes a third of the time.
        """
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [part for part, _ in splitter.pre_tokenize_str(text)]
                if splitter
                else [text]
            )

        mid_word = {
            code: pre_tokenize(f"a{chr(code)}a")
            for code in range(0x250)
            if chr(code).isalpha()
        }
        letters = {
            code: parts[0][1:-1] for code, parts in mid_word.items() if len(parts) == 1
        }
        return {ord(" "): pre_tokenize(" a")[0][:-1], **letters}

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._spans = np.empty(0, self._dtype), np.empty((0, 2), np.int32)


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, dtype: str = "<u4"
) -> DataFrame:
    """Tokenize each row of ``docs`` into ``doc_id``, ``n_tokens`` and ``ids`` (raw ``dtype`` bytes).

    The ids end with ``end_id``, which is the only id for a null or empty text. ``part`` is the
    row's partition id and ``part_offset`` is the number of preceding ids in that partition.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(vocabulary, dtype)
        partition_id = TaskContext.get().partitionId()
        token_count = 0
        for batch in rebatch_by_bytes(batches, "text", 4 * BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_column(ids, offsets),
                    "part": np.full(len(batch), partition_id, np.int32),
                    "part_offset": token_count + offsets[:-1],
                }
            )
            token_count += len(ids)

    texts = docs.select(docs["doc_id"].cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        encode_partition,
        "doc_id bigint, n_tokens bigint, ids binary, part int, part_offset bigint",
    )
