"""Tests for boilerplate removal by distinct site count, with exact counts near the threshold."""

import pytest
from pyspark.sql.functions import char_length, explode, lit, xxhash64

from docmirror.catalog import read_result_sql
from docmirror.llm.line_dedup import (
    find_cross_site_lines,
    hash_lines,
    remove_boilerplate,
)
from docmirror.llm.queries import texts_without_boilerplate
from tests.llm.corpora import documents, make_edge_case_rows, run_corpus_sql
from tests.support.tables import assert_same_rows, plan_of, rows_of


def test_removes_lines_by_distinct_site_count_not_frequency(any_session):
    rows = [
        dict(doc_id=1, source="a", text="Share this\nfirst\n\nOn two\nShare this"),
        dict(doc_id=2, source="b", text="On two\n\n  Share this\r\nsecond"),
        dict(doc_id=None, source=None, text="Share this"),
        dict(doc_id=3, source="c", text="\nshare this\n"),
        *[dict(doc_id=4, source="a", text="Our motto")] * 20,
    ]
    cleaned_df = remove_boilerplate(documents(any_session, rows), min_sites=3)
    assert cleaned_df.sort("doc_id")[
        "text", "n_chars", "n_lines_removed"
    ].collect() == [
        ("", 0, 1),
        ("first\n\nOn two", 13, 2),
        ("On two\n\nsecond", 14, 1),
        ("\nshare this\n", 12, 0),
        *[("Our motto", 9, 0)] * 20,
    ]


def test_spare_originals_keeps_first_copy_of_syndicated_article(any_session):
    article = "Headline\n\nThe story"
    rows = [
        *(
            dict(doc_id=doc_id, source=f"s{doc_id}", text=article)
            for doc_id in (None, 3, 2, 4)
        ),
        *(
            dict(doc_id=doc_id, source=f"s{doc_id}", text="Menu\nOwn words")
            for doc_id in (5, 6)
        ),
        *(dict(doc_id=doc_id, source="s7", text="Menu") for doc_id in (7, 8)),
        dict(doc_id=9, source=None, text=None),
    ]
    cleaned_df = remove_boilerplate(
        documents(any_session, rows), min_sites=3, spare_originals=True
    )
    empty_texts = dict.fromkeys((None, 3, 4, 7, 8), "")
    expected = empty_texts | {2: article, 5: "Own words", 6: "Own words", 9: None}
    assert dict(cleaned_df["doc_id", "text"].collect()) == expected


def test_removes_only_shared_line_from_edge_case_rows(spark):
    rows = [
        dict(row, text=row["text"] and f"Menu\n{row['text']}")
        for row in make_edge_case_rows()
    ]
    cleaned_df = remove_boilerplate(documents(spark, rows), min_sites=4).drop(
        "n_lines_removed"
    )
    expected_df = documents(spark, make_edge_case_rows()).withColumn(
        "n_chars", char_length("text")
    )
    assert cleaned_df.columns == expected_df.columns
    assert_same_rows(rows_of(cleaned_df), rows_of(expected_df))


@pytest.mark.parametrize("spare_originals", [False, True])
def test_empty_input_returns_no_rows(spark, spare_originals):
    assert (
        remove_boilerplate(documents(spark), spare_originals=spare_originals).collect()
        == []
    )


def test_each_text_is_split_into_lines_once(spark):
    assert (
        plan_of(hash_lines(documents(spark, make_edge_case_rows()))).count("split(")
        == 1
    )


def test_finds_cross_site_lines_with_exact_counts_only_near_threshold(spark):
    site_counts = [5, 500, *range(980, 1020), 3000]
    lines_df = spark.range(1).select(explode(lit(site_counts)).alias("line"))
    occurrences_df = lines_df.selectExpr("line", "explode(sequence(1, line)) AS key")
    result_df = find_cross_site_lines(
        occurrences_df.withColumn("site", xxhash64("line", "key")), 1000
    )
    *exact_rows, approx_row = sorted(result_df.collect())
    assert exact_rows == [(n_sites, n_sites, True) for n_sites in range(1000, 1020)]
    assert (approx_row.line, approx_row.exact) == (3000, False)


def test_sample_boilerplate_removal_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(read_result_sql(texts_without_boilerplate), sample_dir)
    assert_same_rows(rows_of(texts_without_boilerplate(spark, sample_dir)), expected)
    assert any(row["n_lines_removed"] for row in expected)
