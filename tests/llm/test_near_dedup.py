"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from docmirror.catalog import read_result_sql
from docmirror.llm import near_dedup
from docmirror.llm.minmax_hash import build_shingle_sets, compute_signatures
from docmirror.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from docmirror.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    numbered,
    make_edge_case_rows,
    random_text,
    run_corpus_sql,
    split_into_words,
)
from tests.support.tables import assert_same_rows, rows_of


def build_shingle_set(text, width):
    words = [word.encode().lower() for word in split_into_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows, width):
    shingle_sets = [build_shingle_set(row["text"], width) for row in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for row, shingles, group in zip(rows, shingle_sets, groups):
        member_ids = {
            other["doc_id"]
            for other, other_group in zip(rows, groups)
            if other_group == group
        } - {None}
        min_id = min(member_ids, default=None)
        doc_id = row["doc_id"]
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of distinct candidate pairs compared in each pass."""
    counts = []
    original_confirm = near_dedup._confirmed_components

    def count_and_confirm(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_components", count_and_confirm)
    return counts


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    words = random_text(0, 400).split()
    texts = pa.array([" ".join(words[:300]), "", " ".join(words[100:])])
    signatures = compute_signatures(*build_shingle_sets(texts, 1), permutations=2000)
    for half in np.split(signatures, 2):
        assert np.mean(half[:, 0] == half[:, 2]) == pytest.approx(0.5, abs=0.04)


def test_edge_cases_chains_and_threshold_pairs_match_brute_force(spark):
    words = random_text(7, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    boundary_texts = [
        random_text(8, 44),
        random_text(8, 54),
        random_text(9, 44),
        random_text(9, 55),
    ]
    case_variants = [
        random_text(10, 30),
        random_text(10, 30).upper().replace(" ", "\t\n"),
        "É a",
        "é a",
    ]
    rows = make_edge_case_rows() + numbered(
        [*chain, *boundary_texts, *case_variants, f"{LONG_TEXT} and more", None]
    )
    result_df = find_near_duplicates(documents(spark, rows))
    assert_same_rows(rows_of(result_df), list(brute_force_dedup(rows, 5)))


def test_finds_duplicates_that_do_not_match_first_node_in_bucket(strained, comparisons):
    # The variants fall just below the similarity threshold; every tenth gets a near duplicate.
    variants = [apply_random_edits(random_text(0, 150), 4, seed) for seed in range(60)]
    rows = numbered(
        variants + [apply_random_edits(text, 1, 0) for text in variants[::10]]
    )
    coarse_config = SimilarityConfig(bands=8, band_values=1)
    result_df = find_near_duplicates(documents(strained, rows), coarse_config)
    assert_same_rows(rows_of(result_df), list(brute_force_dedup(rows, 5)))
    assert len(comparisons) > 1


def test_large_group_and_shared_passage_need_few_comparisons(spark, comparisons):
    duplicates = [
        apply_random_edits(random_text(0, 200), 1, seed) for seed in range(1000)
    ]
    overlapping = [
        f"{random_text(1, 90)} {random_text(seed, 25)}" for seed in range(2, 1002)
    ]
    result_df = find_near_duplicates(
        documents(spark, numbered(duplicates + overlapping + duplicates[:1] * 1000))
    )
    expected = {
        doc_id: doc_id if 1000 <= doc_id < 2000 else 0 for doc_id in range(3000)
    }
    assert dict(result_df["doc_id", "component_id"].collect()) == expected
    assert sum(comparisons) < 20 * 2000


def test_keeps_one_complete_row_per_group(spark):
    text = random_text(0, 100)
    unique_rows = [
        dict(doc_id=5, text=text),
        dict(doc_id=6),
        dict(doc_id=None, text=random_text(1, 9)),
    ]
    duplicates = [
        dict(doc_id=doc_id, text=f"{text} {doc_id}") for doc_id in (None, 7)
    ] + unique_rows[:1]
    deduplicated_df = drop_near_duplicates(documents(spark, unique_rows + duplicates))
    assert_same_rows(rows_of(deduplicated_df), rows_of(documents(spark, unique_rows)))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark)).collect() == []


def test_sample_duplicate_groups_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(read_result_sql(near_duplicate_groups), sample_dir)
    assert_same_rows(rows_of(near_duplicate_groups(spark, sample_dir)), expected)
    assert not all(row["kept"] for row in expected)
