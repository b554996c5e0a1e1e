"""Tests that each pipeline stage feeds the next and that native operators stay in the JVM."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from docmirror.llm.corpus import DOCUMENT_COLUMNS, DOCUMENTS_SCHEMA
from docmirror.llm.fingerprints import add_fingerprints
from docmirror.llm.line_dedup import remove_boilerplate
from docmirror.llm.quality import keep_good_documents
from docmirror.operators import staging
from tests.llm.corpora import (
    WORD_BPE,
    documents,
    library_ids,
    make_edge_case_rows,
    random_text,
    split_into_words,
)
from tests.support.tables import (
    plan_of,
    recorded_writes,
    rows_of,
    measure_shuffle_bytes,
)


def run_pipeline(spark, rows, data_dir):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return rows_of(corpus_pipeline.run(spark, str(data_dir)))


def test_drops_bad_documents_at_expected_stages_and_packs_the_rest(
    spark, tmp_path, monkeypatch
):
    def record_inputs(stage_fn):
        def wrapper(session, docs_df, data_dir):
            assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
            stage_inputs.append(
                [(row["doc_id"], row["text"]) for row in rows_of(docs_df)]
            )
            return stage_fn(session, docs_df, data_dir)

        return wrapper

    stage_inputs, footer = [], random_text(99, 55)
    stages = [
        (name, record_inputs(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    clean_texts = {doc_id: random_text(100 + doc_id, 120) for doc_id in range(48)}
    bad_texts = {
        50: clean_texts[0].replace(" ", "$$$ "),
        51: footer,
        52: clean_texts[1],
        53: f"{clean_texts[2]} again",
    }
    texts = {
        doc_id: f"{text}\n{footer}" for doc_id, text in clean_texts.items()
    } | bad_texts
    rows = [
        dict(doc_id=doc_id, text=text, source=f"s{doc_id % 12}")
        for doc_id, text in texts.items()
    ]
    pieces = run_pipeline(spark, rows + make_edge_case_rows(), tmp_path)

    _, quality_filtered, line_deduped, near_deduped, mixed = stage_inputs
    assert texts.keys() - dict(quality_filtered).keys() == {50}
    assert texts.keys() - dict(line_deduped).keys() == {50, 51}
    assert {
        doc_id: text for doc_id, text in near_deduped if doc_id in texts
    } == clean_texts
    assert len(near_deduped) == len(set(near_deduped)) == len(clean_texts) + 4

    words_before, words_after = (
        sum(len(split_into_words(text)) for _, text in docs)
        for docs in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.005)
    remaining_tokens = Counter()
    for doc_id, text in mixed:
        remaining_tokens[doc_id] += len(library_ids(WORD_BPE, text)) + 1
    for piece in pieces:
        remaining_tokens[piece["doc_id"]] -= piece["length"]
    assert not any(remaining_tokens.values())


def test_dedup_stages_keep_one_copy_of_syndicated_article(spark):
    article = f"{random_text(1, 60)}\n{random_text(2, 60)}"
    docs_df = documents(
        spark,
        [
            dict(doc_id=doc_id, text=article, source=f"s{doc_id}")
            for doc_id in range(12)
        ],
    )
    for stage_fn in (corpus_pipeline.dedup_lines, corpus_pipeline.dedup_documents):
        docs_df = stage_fn(spark, docs_df, "")
    assert docs_df["doc_id", "text"].collect() == [(0, article)]


@pytest.fixture(scope="module")
def untidy(spark):
    """Return documents with nulls, empty text, duplicates and columns named like internal ones."""
    rows = [
        (1, None, "en", "a", None),
        (2, "", "en", "a", 0),
        *[(3, random_text(1, 120), "en", "a", None)] * 2,
        (4, random_text(1, 120), "en", "a", None),
        (None, random_text(2, 120), None, None, None),
    ]
    colliding_columns = (
        "row key line site size draw node component shard start length ids kept".split()
    )
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(colliding_columns, lit("x"))
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, None]),
    ],
)
def test_filter_stage_handles_dirty_input_in_isolation(spark, untidy, name, kept):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, untidy, "")
    texts = dict(untidy["doc_id", "text"].collect())
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert Counter(result_df["doc_id", "text"].collect()) == Counter(
        (doc_id, texts[doc_id]) for doc_id in kept
    )


def test_mix_stage_includes_all_nonempty_documents_from_dirty_input(spark, untidy):
    mixed_rows = rows_of(corpus_pipeline.mix(spark, untidy, ""))
    assert tuple(mixed_rows[0]) == DOCUMENT_COLUMNS
    assert {row["doc_id"] for row in mixed_rows} == {3, 4, None}
    assert (
        sum(len(split_into_words(row["text"])) for row in mixed_rows) == 1.5 * 4 * 120
    )


def test_pack_stage_appends_end_token_to_every_row_of_dirty_input(spark, untidy):
    packed_counts = Counter()
    expected_counts = Counter()
    for piece in rows_of(corpus_pipeline.pack(spark, untidy, "")):
        packed_counts[piece["doc_id"]] += piece["length"]
    for doc_id, text in untidy["doc_id", "text"].collect():
        expected_counts[doc_id] += len(library_ids(WORD_BPE, text or "")) + 1
    assert packed_counts == expected_counts


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    assert run_pipeline(spark, [], tmp_path) == []


@pytest.mark.parametrize(
    "operator", [keep_good_documents, remove_boilerplate, add_fingerprints]
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, operator):
    with recorded_writes() as written_dfs:
        result_df = operator(documents(spark, make_edge_case_rows()[:5]))
    plans = "".join(map(plan_of, [*written_dfs, result_df]))
    assert not re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize(
    "name, left", [("quality_rules", 120), ("line_dedup", 121), ("near_dedup", 120)]
)
def test_filter_stage_does_not_shuffle_unmodified_texts(strained, name, left):
    # Incompressible words, plus a footer on ten sources, one duplicate and one short document.
    def make_text(doc_id):
        return " ".join(
            sha256(f"{doc_id} {i}".encode()).hexdigest() for i in range(300)
        )

    texts = [
        make_text(doc_id) + "\nAll rights reserved" * (doc_id < 10)
        for doc_id in range(119)
    ]
    texts += [texts[-1], "too short"]
    rows = [
        dict(doc_id=doc_id, text=text, source=f"s{doc_id % 10}")
        for doc_id, text in enumerate(texts)
    ]
    docs_df = staging.stage(documents(strained, rows))

    def run_stage():
        result_df = dict(corpus_pipeline.STAGES)[name](strained, docs_df, "")
        assert staging.stage(result_df).count() == left

    assert measure_shuffle_bytes(strained, run_stage) < sum(map(len, texts)) / 3
