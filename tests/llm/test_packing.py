"""Tests that packed sequences contain every token exactly once, without gaps."""

import zlib
from collections import Counter

import numpy as np
import pytest

from docmirror.llm.packing import assemble_sequences, pack_pieces
from docmirror.llm.queries import packed_pieces
from docmirror.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    WORD_BPE,
    documents,
    unpack_token_ids,
    library_ids,
    numbered,
    make_edge_case_rows,
    run_corpus_sql,
)
from tests.support.tables import rows_of


def test_packs_edge_case_rows_contiguously_and_splits_at_window_boundaries(spark):
    pieces_df = pack_pieces(
        documents(spark, make_edge_case_rows()),
        Vocabulary.read(WORD_BPE),
        1,
        window=100,
    )
    position, rebuilt_docs = 0, []
    for piece in rows_of(pieces_df.sort("sequence_id", "offset")):
        if piece["start"] == 0:
            rebuilt_docs.append([piece["doc_id"], piece["doc_tokens"]])
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 100)
        assert piece["start"] == len(rebuilt_docs[-1]) - 2
        assert 0 < piece["length"] <= 100 - piece["offset"]
        rebuilt_docs[-1] += unpack_token_ids(piece["ids"])
        position += piece["length"]
    encoded_docs = (
        (row["doc_id"], library_ids(WORD_BPE, row["text"]))
        for row in make_edge_case_rows()
    )
    expected = Counter((doc_id, len(ids) + 1, *ids, 1) for doc_id, ids in encoded_docs)
    assert Counter(map(tuple, rebuilt_docs)) == expected


@pytest.mark.parametrize(("last_text", "padding"), [("f g h i j", 0), ("f g h i", 5)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, last_text, padding):
    texts = ["a b c d e", last_text]
    docs_df = documents(spark, numbered(texts), partitions=1).sortWithinPartitions(
        "doc_id"
    )
    pieces_df = pack_pieces(docs_df, Vocabulary.read(WORD_BPE), end_id=1, window=8)
    first, last = (
        assemble_sequences(pieces_df, pad_id=9, window=8).sort("sequence_id").collect()
    )
    stream = [
        token_id for text in texts for token_id in [*library_ids(WORD_BPE, text), 1]
    ]
    assert (unpack_token_ids(first.ids), unpack_token_ids(last.ids)) == (
        stream[:8],
        stream[8:] + [9] * padding,
    )
    assert first.boundaries == [(0, 6, 0, 0), (6, 2, 1, 0)]
    assert last.boundaries == [(0, len(stream) - 8, 1, 2)]


def test_empty_input_returns_no_pieces(spark):
    pieces_df = pack_pieces(documents(spark), Vocabulary.read(WORD_BPE), end_id=1)
    assert (
        pieces_df.collect() == assemble_sequences(pieces_df, pad_id=0).collect() == []
    )


def test_sample_piece_checksums_match_reference_token_ids(spark, samples):
    docs = run_corpus_sql("FROM documents", f"{samples}/sf0.001")
    ids_by_doc = {
        doc["doc_id"]: np.array([*library_ids(WORD_BPE, doc["text"]), 1], "<u4")
        for doc in docs
    }
    pieces = packed_pieces(spark, f"{samples}/sf0.001").collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert max(piece.sequence_id for piece in pieces) == (total_tokens - 1) // 2048
