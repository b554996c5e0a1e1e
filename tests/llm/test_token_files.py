"""Tests for token file round trips, ordering and encoded size."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet
import pytest
from hypothesis import given, settings, strategies

from docmirror.llm.arrays import lengths_to_offsets
from docmirror.llm.queries import token_file_contents
from docmirror.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from docmirror.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    BYTE_BPE,
    documents,
    unpack_token_ids,
    library_ids,
    make_edge_case_rows,
    run_corpus_sql,
)
from tests.support.tables import rows_of

BOUNDARY_VALUES = [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1]
VALUES = strategies.sampled_from(BOUNDARY_VALUES) | strategies.integers(0, 2**32 - 1)


@pytest.fixture(scope="module")
def folder(strained, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "odd")
    write_token_files(
        documents(strained, make_edge_case_rows()),
        path,
        Vocabulary.read(BYTE_BPE),
        end_id=0,
    )
    return path


def test_encodes_lengths_in_control_bytes_and_values_in_data_bytes():
    control, data = encode_values(
        np.array([1, 0x0302, 0x060504, 7, 0x0B0A0908]), lengths_to_offsets([5])
    )
    assert control.to_pylist() == [bytes([0b00_10_01_00, 0b00_00_00_11])]
    assert data.to_pylist() == [bytes([*range(1, 12), 0, 0, 0])]


@settings(deadline=None, database=None, derandomize=True)
@given(rows=strategies.lists(strategies.lists(VALUES, max_size=9), max_size=5))
def test_encode_decode_round_trip(rows):
    values = np.array(sum(rows, []), np.uint32)
    counts = np.array(list(map(len, rows)), np.int64)
    control, data = encode_values(values, lengths_to_offsets(counts))
    assert decode_values(control, data, counts).tolist() == sum(rows, [])
    assert decode_values(control[1:], data[1:], counts[1:]).tolist() == sum(
        rows[1:], []
    )


def test_edge_case_rows_round_trip_in_doc_id_order_without_gaps(spark, folder):
    actual = rows_of(read_token_files(spark, folder).sort("start"))
    assert Counter(
        (row["doc_id"], *unpack_token_ids(row["ids"])) for row in actual
    ) == Counter(
        (row["doc_id"], *library_ids(BYTE_BPE, row["text"]), 0)
        for row in make_edge_case_rows()
    )
    first_id, *other_ids = (row["doc_id"] for row in actual)
    assert (first_id, other_ids) == (None, sorted(other_ids))
    starts = accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    assert [row["start"] for row in actual] == list(starts)
    assert pyarrow.parquet.read_table(f"{folder}/tokens")["doc_id"].to_pylist() == [
        None,
        *other_ids,
    ]


def test_ranks_tokens_by_corpus_frequency(folder):
    counts = Counter(
        token_id
        for row in make_edge_case_rows()
        for token_id in [*library_ids(BYTE_BPE, row["text"]), 0]
    )
    ranks = pyarrow.parquet.read_table(f"{folder}/ranks").sort_by("rank").to_pylist()
    expected = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    assert [(row["id"], row["count"]) for row in ranks] == expected


def test_empty_input_writes_empty_files(spark, tmp_path):
    write_token_files(
        documents(spark), f"{tmp_path}/none", Vocabulary.read(BYTE_BPE), end_id=0
    )
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []


def test_sample_documents_use_under_two_bytes_per_token(spark, samples):
    actual = token_file_contents(spark, f"{samples}/sf0.001").sort("doc_id").collect()
    start = 0
    docs = run_corpus_sql("FROM documents ORDER BY doc_id", f"{samples}/sf0.001")
    for row, document in zip(actual, docs, strict=True):
        ids = np.array([*library_ids(BYTE_BPE, document["text"]), 0], "<u4")
        assert row[:4] == (document["doc_id"], start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert sum(row.n_bytes for row in actual) < 1.6 * start
