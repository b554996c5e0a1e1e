"""Queries that run each operator on a full table in ``data_dir`` and return a compact report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from docmirror.functions.values import holds
from docmirror.llm.corpus import read_documents, read_pages, word_count
from docmirror.llm.html_text import extract_main_text
from docmirror.llm.language_id import fit_languages, identify_languages
from docmirror.llm.line_dedup import remove_boilerplate
from docmirror.llm.mixing import MixConfig, mix_sources
from docmirror.llm.near_dedup import SimilarityConfig, find_near_duplicates
from docmirror.llm.packing import pack_pieces
from docmirror.llm.quality import COUNT_COLUMNS, evaluate_quality
from docmirror.llm.token_counts import count_tokens
from docmirror.llm.token_files import read_token_files, write_token_files
from docmirror.llm.tokenizing import Vocabulary
from docmirror.operators.staging import new_scratch_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)


def token_file_contents(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    target = target or new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.read("byte_bpe_50k.json")
    write_token_files(read_documents(spark, data_dir), target, vocabulary, end_id=0)
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "n_bytes"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a 150% mix with source weights 5, 2, 1."""
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    mixed = mix_sources(
        doc_sizes, DEFAULT_MIX_CONFIG, col("size"), identity=("doc_id", "size")
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_chars", "n_lines_removed")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, ``kept`` flag and outlier signals."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = holds(crc32(col("doc_id").cast("string")) % 4 == 2)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_languages(
        docs.filter("NOT held_out"), Vocabulary.read("piece_bpe_32k.model")
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, limit: int = 4096
) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the context length ``limit``."""
    with_counts = count_tokens(
        read_documents(spark, data_dir), Vocabulary.read("piece_bpe_32k.model")
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    return extract_main_text(read_pages(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the metadata for each piece."""
    return pack_documents(read_documents(spark, data_dir)).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each piece with its token ids and their checksum."""
    return pack_pieces(docs, Vocabulary.read("word_bpe_49k.json"), end_id=1).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
