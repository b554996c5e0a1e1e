"""Test segmentation sums against brute-force enumeration, and predictions on held-out documents."""

import math
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from docmirror.llm.language_id import fit_languages, identify_languages
from docmirror.llm.lattice import (
    MIN_PROBABILITY,
    Pieces,
    expected_counts,
    log_likelihoods,
)
from docmirror.llm.queries import language_predictions
from docmirror.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    PIECE_BPE,
    documents,
    numbered,
    make_edge_case_rows,
    random_text,
    run_corpus_sql,
)

PIECES = Pieces.of([b" a", b"ab", b"ba", b"aba", b" abab", "é".encode()])
WORDS = ["a", "abab", "babaab", "aéb", "z"]
ENGLISH = (
    "the quick brown fox jumps over the lazy dog and then it runs away with the others"
)


def enumerate_segmentations(remaining):
    if not remaining:
        yield []
    for piece_id, piece_bytes in enumerate(PIECES.spellings):
        if remaining.startswith(piece_bytes):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(remaining[len(piece_bytes) :])
            )


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(0).dirichlet(np.ones(len(PIECES.spellings)), size=2).T


@pytest.fixture(scope="module")
def model(spark):
    rows = [dict(text=ENGLISH, lang="en"), dict(text=random_text(0, 500), lang="xx")]
    invalid_rows = [
        dict(text="sans langue"),
        dict(text="123", lang="digits"),
        dict(lang="none"),
    ]
    return fit_languages(
        documents(spark, rows + invalid_rows), Vocabulary.read(PIECE_BPE)
    )


def test_forward_algorithm_sums_over_all_segmentations(probabilities):
    likelihoods = [
        sum(
            probabilities[path].prod(axis=0)
            for path in enumerate_segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    assert log_likelihoods(pa.array(WORDS), PIECES, probabilities) == pytest.approx(
        np.log(likelihoods)
    )


def test_expected_counts_weight_segmentations_by_probability(probabilities):
    piece_probs = probabilities[:, 0]
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(piece_probs))
    for word, count in zip(WORDS, counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        for path in paths:
            np.add.at(
                expected,
                path,
                count
                * piece_probs[path].prod()
                / sum(piece_probs[p].prod() for p in paths),
            )
    assert expected_counts(
        pa.array(WORDS), counts, PIECES, piece_probs
    ) == pytest.approx(expected)


@pytest.mark.parametrize("probability", [MIN_PROBABILITY, 0.5])
def test_long_word_does_not_underflow_or_overflow(probability):
    uniform_probs = np.full((len(PIECES.spellings), 1), probability)
    ((actual,),) = log_likelihoods(pa.array(["z" * 299_999]), PIECES, uniform_probs)
    assert actual == pytest.approx(300_000 * math.log(probability))


def test_edge_case_rows_get_a_known_language_unless_they_have_no_letters(spark, model):
    rows = identify_languages(
        documents(spark, make_edge_case_rows() + numbered(["1 + 2"])), model
    ).collect()
    assert (
        model.languages == ("en", "xx") and len(rows) == len(make_edge_case_rows()) + 1
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.key) == ("und", 0, "extra")


def test_prediction_uses_full_text_and_ignores_label(spark, model):
    texts = ["THEN THEY RUN", f"{ENGLISH} " * 50 + random_text(1, 5000)]
    predictions = identify_languages(
        documents(spark, numbered(texts, lang="de")), model
    ).sort("doc_id")
    assert [row.lang_pred for row in predictions.collect()] == ["en", "xx"]


def test_tie_resolves_to_first_language_with_capped_training_sample(spark):
    rows = [
        dict(text=random_text(seed, 50), lang=lang)
        for seed in range(9)
        for lang in ("b", "a")
    ]
    vocabulary = Vocabulary.read(PIECE_BPE)
    tied_model = fit_languages(
        documents(spark, rows), vocabulary, texts_per_language=2, passes=1
    )
    assert tied_model.predict(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_languages(documents(spark), Vocabulary.read(PIECE_BPE))
    assert empty_model.predict(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
    assert identify_languages(documents(spark), empty_model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in run_corpus_sql("FROM documents", sample_dir)
    }
    held_out = [
        row for row in language_predictions(spark, sample_dir).collect() if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert mean(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.98
