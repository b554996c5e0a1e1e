"""Test that fingerprints give unbiased estimates of shingle set similarity, even for short texts."""

from statistics import mean

import pytest

from docmirror.llm.fingerprints import FingerprintScheme, add_fingerprints
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_rows,
    random_text,
    split_into_words,
)


def compute_similarities(spark, pairs, scheme=FingerprintScheme()):
    texts = spark.createDataFrame(pairs, "one string, other string")
    fingerprints = texts.select(
        *(scheme.fingerprint(column).alias(column) for column in texts.columns)
    )
    return [
        similarity
        for (similarity,) in fingerprints.select(
            scheme.likeness("one", "other")
        ).collect()
    ]


def make_overlapping_texts(seed, shingles):
    """Build two texts that share half of their ``shingles``, giving a Jaccard similarity of 1/3."""
    words = random_text(seed, shingles * 3 // 2 + 4).split()
    return " ".join(words[: shingles + 4]), " ".join(words[shingles // 2 :])


@pytest.mark.parametrize(
    ("shingles", "bits"), [(2, 4), (40, 1), (40, 4), (1000, 4), (1000, 16)]
)
def test_similarity_estimates_are_unbiased(spark, shingles, bits):
    pairs = [make_overlapping_texts(seed, shingles) for seed in range(60)]
    estimates = compute_similarities(spark, pairs, FingerprintScheme(bits=bits))
    assert mean(estimates) == pytest.approx(1 / 3, abs=0.025)
    assert mean(abs(estimate - 1 / 3) for estimate in estimates) < 0.06


def test_unrelated_texts_have_low_similarity_even_with_a_single_shingle(spark):
    pairs = [
        (random_text(seed, size), random_text(seed + 99, size))
        for seed in range(30)
        for size in (3, 300)
    ]
    assert all(
        0 <= similarity < 0.1 for similarity in compute_similarities(spark, pairs)
    )


def test_long_text_is_not_truncated(spark):
    (similarity,) = compute_similarities(
        spark, [(LONG_TEXT, LONG_TEXT[: len(LONG_TEXT) // 2])]
    )
    assert similarity == pytest.approx(0.5, abs=0.1)


def test_edge_case_fingerprints_match_iff_words_match(spark):
    rows = add_fingerprints(documents(spark, make_edge_case_rows())).collect()
    pairs = {
        (*split_into_words((row.text or "").lower()), row.fingerprint) for row in rows
    }
    assert (
        len(pairs)
        == len({pair[:-1] for pair in pairs})
        == len({pair[-1] for pair in pairs})
    )
    assert {(len(bytes.fromhex(row.fingerprint)), row.key) for row in rows} == {
        (128, "extra")
    }
    assert len(rows) == len(make_edge_case_rows())
    assert compute_similarities(spark, [(None, " "), ("a B", "A\tb")]) == [1, 1]
    assert add_fingerprints(documents(spark)).collect() == []


@pytest.mark.parametrize(
    "wrong", [{"bins": 100}, {"bins": 16}, {"bits": 3}, {"shingle_words": 0}]
)
def test_rejects_invalid_scheme_parameters(wrong):
    with pytest.raises(ValueError):
        FingerprintScheme(**wrong)
