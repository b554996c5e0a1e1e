"""Tests for source mixing: per-source targets, shard quotas and word sampling."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies

from docmirror.llm.apportionment import allocate_capped_shares, sainte_lague
from docmirror.llm.mixing import (
    MixConfig,
    allocate_quotas,
    mix_sources,
    build_mixed_documents,
)
from docmirror.llm.queries import DEFAULT_MIX_CONFIG, source_mix
from tests.llm.corpora import documents, numbered, make_edge_case_rows, split_into_words
from tests.support.tables import assert_same_rows, rows_of

VOTES = strategies.integers(0, 50)
CAPS = strategies.integers(0, 40)
PARTIES = strategies.lists(strategies.tuples(VOTES, CAPS))


def make_traceable_corpus():
    """Build a corpus of unique words, each encoding its source, document ID and position."""
    sources = {doc_id: "abaca"[doc_id % 5] for doc_id in range(60)}
    texts = {
        doc_id: " ".join(f"{source}-{doc_id}-{i}" for i in range(doc_id))
        for doc_id, source in sources.items()
    }
    return [
        dict(doc_id=doc_id, source=sources[doc_id], text=texts[doc_id])
        for doc_id in sources
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(parties=PARTIES, seats=strategies.integers(0, 120))
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    votes = [pair[0] for pair in parties]
    caps = [pair[1] for pair in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        eligible = [
            party
            for party, vote in enumerate(votes)
            if vote and allocated[party] < caps[party]
        ]
        if eligible:
            allocated[
                max(
                    eligible,
                    key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
                )
            ] += 1
    assert sainte_lague(seats, votes, caps) == allocated


def test_redistributes_excess_until_no_cap_is_exceeded():
    weights = [Fraction(weight) for weight in (5, 2, 1, 1, 0)]
    assert allocate_capped_shares(Fraction(90), weights, [10, 30, 99, 99, 99]) == [
        10,
        30,
        25,
        25,
        0,
    ]


def test_assigns_weights_in_code_point_order_and_balances_shards():
    sizes = dict.fromkeys([None, "é", "a", "Z"], 13_000_000)
    allocations = allocate_quotas(
        sizes, MixConfig((5, 2, 1), max_epochs=2, shards=4, block_words=1000)
    )
    assert [(allocation.source, allocation.target) for allocation in allocations] == [
        ("Z", 20_000_000),
        ("a", 8_000_000),
        ("é", 4_000_000),
        (None, 20_000_000),
    ]
    assert [allocation.quotas for allocation in allocations] == [
        (n,) * 4 for n in (5000, 2000, 1000, 5000)
    ]


@pytest.mark.parametrize(
    "wrong", [{"weights": ()}, {"weights": {"a": -1}}, {"shards": 0}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        replace(DEFAULT_MIX_CONFIG, **wrong)


def test_computes_sizes_and_approximates_targets_for_edge_case_rows(spark):
    mixed_rows = rows_of(
        mix_sources(documents(spark, make_edge_case_rows()), DEFAULT_MIX_CONFIG)
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in mixed_rows:
        assert (
            row["size"] == len(split_into_words(row["text"]))
            and row["draw"] == row["a.b"] == "extra"
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert len(mixed_rows) == len(make_edge_case_rows())
    assert {row["source"]: row["source_size"] for row in mixed_rows} == source_sizes
    assert {row["source"]: row["target"] for row in mixed_rows} == pytest.approx(
        sampled_sizes, rel=0.005
    )
    assert sampled_sizes.total() == pytest.approx(1.5 * source_sizes.total(), rel=0.005)


def test_fills_quotas_and_repeats_words_only_after_full_epoch(spark):
    rows = make_traceable_corpus()
    config = MixConfig({"a": 2, "b": 2}, scale=0.6, max_epochs=2, shards=3)
    word_counts, shard_sizes = Counter(), Counter()
    for row in rows_of(build_mixed_documents(documents(spark, rows), config)):
        assert (row["n_chars"], row["row"]) == (len(row["text"]), "extra")
        word_counts.update(split_into_words(row["text"]))
        shard_sizes[row["source"], row["shard"]] += len(split_into_words(row["text"]))

    words = [word for row in rows for word in split_into_words(row["text"])]
    assert {(word[0], word_counts[word]) for word in words} == {
        *zip("aabbc", (0, 1, 1, 2, 0))
    }
    for allocation in allocate_quotas(Counter(word[0] for word in words), config):
        quotas = [blocks * allocation.block_words for blocks in allocation.quotas]
        assert [shard_sizes[allocation.source, shard] for shard in range(3)] == quotas


def test_sampling_depends_on_seed_not_partitioning(spark, strained):
    def sample_sizes(session, partitions, seed):
        docs_df = documents(session, make_traceable_corpus(), partitions)
        return dict(
            mix_sources(docs_df, replace(DEFAULT_MIX_CONFIG, seed=seed))[
                "doc_id", "taken"
            ].collect()
        )

    assert (
        sample_sizes(strained, 5, seed=0)
        == sample_sizes(spark, 1, seed=0)
        != sample_sizes(spark, 1, seed=1)
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_yields_empty_mix(spark, texts):
    docs_df = documents(spark, numbered(texts))
    assert mix_sources(docs_df, DEFAULT_MIX_CONFIG)["target", "taken"].collect() == [
        (0, 0)
    ] * len(texts)
    assert build_mixed_documents(docs_df, DEFAULT_MIX_CONFIG).collect() == []


def test_sample_mix_approximates_targets_and_is_deterministic(spark, sample_dir):
    mixed_rows = rows_of(source_mix(spark, sample_dir))
    sampled_sizes = Counter()
    for row in mixed_rows:
        sampled_sizes[row["source"]] += row["taken"]
    assert {row["source"]: row["target"] for row in mixed_rows} == pytest.approx(
        sampled_sizes, rel=0.005
    )
    assert_same_rows(rows_of(source_mix(spark, sample_dir)), mixed_rows)
