"""Tests for exact quality metrics and adaptive thresholds per language and source."""

import random
from collections import Counter
from statistics import mean

from docmirror.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    evaluate_quality,
    keep_good_documents,
)
from docmirror.llm.queries import quality_verdicts
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    random_text,
    run_corpus_sql,
    split_into_words,
)
from tests.support.tables import assert_same_rows, rows_of


def counted(row):
    text = row["text"] or ""
    words = split_into_words(row["text"])
    lines = [line for line in text.split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("ab#  \n", k=length)) for length in range(120)]
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    boundary_texts = [
        random_text(0, 49),
        random_text(0, 50),
        half_repeated,
        half_repeated.replace(random_text(2, 1), ""),
    ]
    rows = make_edge_case_rows() + numbered(random_texts + boundary_texts)
    quality_df = evaluate_quality(documents(spark, rows))
    actual = rows_of(quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"))
    assert_same_rows(actual, list(map(counted, rows)))
    assert [counted(row)["base_failed"] for row in rows[-4:]] == [
        True,
        False,
        False,
        True,
    ]
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_uses_group_thresholds_with_fallback_for_small_groups(any_session):
    def make_symbol_text(seed):
        return random_text(seed, 60).replace(" ", "* ")

    rows = [
        *(
            dict(text=random_text(seed, 60), lang="en", source="news")
            for seed in range(100)
        ),
        *(
            dict(text=make_symbol_text(seed), lang=None, source="forum")
            for seed in range(20)
        ),
        dict(doc_id=1, text=make_symbol_text(1), lang="en", source="news"),
        dict(doc_id=2, text=make_symbol_text(1), lang=None, source="forum"),
        dict(doc_id=3, text=make_symbol_text(1), lang=None, source=None),
        dict(doc_id=4, text=make_symbol_text(1), lang="de", source="forum"),
        dict(doc_id=5, text=random_text(1, 60).upper(), lang="en", source="news"),
    ]
    quality_df = evaluate_quality(
        documents(any_session, rows), QualityRules(min_group=10)
    )
    rejected = quality_df.filter("NOT kept")["doc_id", "outliers"].collect()
    assert sorted(rejected) == [(1, ["symbols"]), (4, ["symbols"]), (5, ["capitals"])]


def test_filter_preserves_all_columns_and_duplicate_rows(spark):
    rows = make_edge_case_rows() + [dict(doc_id=-3, text="too short")]
    valid_rows = [row for row in rows if not counted(row)["base_failed"]]
    filtered_df = keep_good_documents(documents(spark, rows))
    assert_same_rows(rows_of(filtered_df), rows_of(documents(spark, valid_rows)))


def test_handles_input_without_valid_documents(spark):
    assert keep_good_documents(documents(spark)).collect() == []
    (result,) = evaluate_quality(documents(spark, numbered([None]))).collect()
    assert (result.base_failed, result.kept, result.outliers) == (True, False, [])


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in run_corpus_sql("FROM labels", sample_dir)
    }
    results = quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    assert mean(row.kept for row in results if labels.get(row.doc_id) == 1) > 0.98
    assert mean(row.kept for row in results if labels.get(row.doc_id) == 0) < 0.1
