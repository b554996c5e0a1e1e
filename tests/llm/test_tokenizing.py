"""Tests that per-word encoding and chunked counting match library tokenization of whole texts."""

import json
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from docmirror.llm import tokenizing
from docmirror.llm.queries import document_token_counts
from docmirror.llm.token_counts import TokenCounter, count_tokens
from docmirror.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpora import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    PIECE_BPE,
    WORD_BPE,
    documents,
    library_ids,
    make_edge_case_rows,
    run_corpus_sql,
)
from tests.support.tables import assert_same_rows, rows_of

FRAGMENTS = [*" \n\t\r.,!'#<|>1aZéßİǅΣ文▁ ́ 　\x85\x1c", " the", "'s", "  "]
EDGE_CASE_FRAGMENTS = strategies.lists(
    strategies.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=30
)
TEXTS = strategies.lists(
    EDGE_CASE_FRAGMENTS.map("".join) | strategies.text(max_size=20), max_size=4
)
FAST_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@cache
def encoder(name):
    return Encoder(Vocabulary.read(name))


@cache
def counter(name):
    return TokenCounter(Vocabulary.read(name), chunk_bytes=1)


def encode_to_id_lists(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@FAST_SETTINGS
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert encoder(name).cuts_safely
    assert encode_to_id_lists(encoder(name), texts) == [
        library_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
@FAST_SETTINGS
@given(texts=TEXTS)
def test_splitting_at_every_safe_boundary_preserves_token_counts(name, texts):
    counts = counter(name).count(pa.array(texts, pa.string())).to_pylist()
    assert counts == [len(library_ids(name, text)) for text in texts]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 1000)
    monkeypatch.setattr(tokenizing, "BATCH_BYTES", 10_000)
    assert encode_to_id_lists(encoder(BYTE_BPE), EDGE_CASE_TEXTS) == [
        library_ids(BYTE_BPE, text) for text in EDGE_CASE_TEXTS
    ]


def test_encodes_whole_texts_when_splitting_is_unsafe():
    tokenizer_config = json.loads(Vocabulary.read(BYTE_BPE).content)
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary("prefixing.json", json.dumps(tokenizer_config).encode())
    prefix_encoder = Encoder(vocabulary)
    text = "Well, then.\nGo"
    assert not prefix_encoder.cuts_safely
    assert encode_to_id_lists(prefix_encoder, [text]) == [
        vocabulary.tokenizer().encode(text).ids
    ]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Vocabulary.read(BYTE_BPE)


@pytest.mark.parametrize("name", [PIECE_BPE, BYTE_BPE])
def test_counts_tokens_in_edge_case_rows_and_preserves_other_columns(spark, name):
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()), Vocabulary.read(name)
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len((row["text"] or "").encode()),
            "n_tokens": len(library_ids(name, row["text"])),
            "key": "extra",
        }
        for row in make_edge_case_rows()
    ]
    assert_same_rows(rows_of(counts_df.select(*expected[0])), expected)
    assert count_tokens(documents(spark), Vocabulary.read(name)).collect() == []


def test_invalid_utf8_is_counted_as_replacement_characters(spark):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    counts_df = count_tokens(invalid_df, Vocabulary.read(PIECE_BPE)).select("n_tokens")
    assert counts_df.first().n_tokens == len(library_ids(PIECE_BPE, "a�b"))


def test_sample_token_counts_match_reference_tokenizer(spark, samples):
    expected = run_corpus_sql(
        "SELECT doc_id, text FROM documents", f"{samples}/sf0.001"
    )
    for row in expected:
        text = row.pop("text")
        count = len(library_ids(PIECE_BPE, text))
        row.update(n_bytes=len(text.encode()), n_tokens=count, over_limit=count > 4096)
    assert_same_rows(
        rows_of(document_token_counts(spark, f"{samples}/sf0.001")), expected
    )
