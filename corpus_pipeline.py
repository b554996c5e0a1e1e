"""Turn raw documents into packed training sequences using five ``docmirror.llm`` stages.

Each stage takes the session, the previous stage's output and the input directory. All but the
last return the ``documents`` schema. Every stage processes texts in full regardless of length,
ignores extra columns regardless of name, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docmirror.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN, read_documents
from docmirror.llm.line_dedup import remove_boilerplate
from docmirror.llm.mixing import build_mixed_documents
from docmirror.llm.near_dedup import drop_near_duplicates
from docmirror.llm.quality import keep_good_documents
from docmirror.llm.queries import DEFAULT_MIX_CONFIG, pack_documents
from docmirror.operators.staging import stage, new_staging_path, staging_scope
from docmirror.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short or repetitive documents, and outliers for their language and source.

    A null ``lang`` or ``source`` is treated as a distinct value; a null ``doc_id`` or ``n_chars``
    has no effect. Values equal to a threshold pass. Duplicate rows are kept or dropped together.
    """
    return keep_good_documents(docs.select(*DOCUMENT_COLUMNS))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents left blank as a result.

    If an entire article is duplicated across that many sources, the first copy is kept. Null and
    empty texts pass through, and a null ``source`` counts as one source. Duplicate rows are kept
    but do not increase a line's source count. ``n_chars`` is recomputed.
    """
    cleaned = remove_boilerplate(docs.select(*DOCUMENT_COLUMNS), spare_originals=True)
    should_keep = (col("n_lines_removed") == 0) | col("text").rlike(WORD_PATTERN)
    return cleaned.filter(should_keep).select(*DOCUMENT_COLUMNS)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group.

    Null and blank texts never match other documents, so they are kept. Duplicate rows collapse to
    one, and a null ``doc_id`` is kept only if its group has no other id. Only ``doc_id`` and
    ``text`` are considered.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, dropping empty documents.

    Null text counts as empty, a null ``source`` sorts last, and rows with a duplicate or null
    ``doc_id`` are separate documents. A document that overruns a quota is cut at a word boundary.
    """
    return build_mixed_documents(
        docs.select(*DOCUMENT_COLUMNS), DEFAULT_MIX_CONFIG
    ).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the token ids of every row, including duplicates, into segments of full sequences.

    A null or empty text yields only the end token, a long text spans several sequences, and a null
    ``doc_id`` propagates to its segments.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; empty input yields no segments.

    Each result is materialized in the shared staging directory, so losing an executor recomputes
    at most part of one stage. A stage's temporary files are deleted once its result is written.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        output_path = new_staging_path(spark)
        with staging_scope(spark):
            docs = stage(stage_fn(spark, docs, sf_dir), output_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up all staging files."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the pieces, as Parquet")
    args, spark = parser.parse_args(), build_session()
    with staging_scope(spark):
        run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
