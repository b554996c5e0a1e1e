"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re
from collections.abc import Iterable
from functools import cache

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docmirror.llm.corpus import DOCUMENTS_SCHEMA
from docmirror.llm.tokenizing import Vocabulary
from tests.support.tables import Rows, to_arrow_table

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Names the operators use for intermediate and output columns.
COLLIDING_COLUMNS = """row key size draw slice origin before position borders spans taken target shard lap
    start length offset part ids n_tokens n_bytes line place places site group kept node component
    first fingerprint lang_pred score words lines carried n_words a.b""".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words with very few duplicates."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


LONG_TEXT = "\n".join(random_text(-line, 100) for line in range(1, 601))
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "two  words\n",
    "it's <|endoftext|> <s>x</s> <|startoftext|>done.",
    "Zoë Zoë İß ΟΔΟΣ. Юлия 😀 文字  　 x\x00y \x1c\x85 ▁ ▁z",
    "12,345.60 ### $$ <b>|</b> ...!",
    "spam " * 300,
    "same line\nsame line\n\n\nsame line \nother\r\nother\r",
    "x" * 20_000,
    LONG_TEXT,
)


def make_edge_case_rows() -> Rows:
    """Build rows with edge-case texts and ids, nulls in every column, and duplicate ids and rows."""
    rows = [
        dict(
            doc_id=2**40 - 7 * index,
            text=text,
            lang=[None, "en"][index % 2],
            source=f"s{index % 3}",
        )
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = dict(doc_id=-3, text=random_text(1, 70), lang="en", source=None)
    same_id = dict(duplicate, text=random_text(2, 60))
    null_id = dict(duplicate, doc_id=None, text=random_text(3, 80))
    return [*rows, duplicate, duplicate, same_id, null_id]


def documents(
    spark: SparkSession, rows: Iterable[dict] = (), partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``rows``, with extra columns to expose name collisions."""
    df = spark.createDataFrame(
        to_arrow_table(rows, DOCUMENTS_SCHEMA), DOCUMENTS_SCHEMA
    ).repartition(partitions)
    return df.select("*", *(lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def numbered(texts: Iterable[str | None], **fields) -> Rows:
    """Build one row per text, with sequential ids starting at 0."""
    return [
        dict(doc_id=doc_id, text=text, **fields) for doc_id, text in enumerate(texts)
    ]


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


@cache
def library(name: str):
    """Load the reference tokenizer using its native library."""
    vocabulary = Vocabulary.read(name)
    return (
        vocabulary.sentencepiece()
        if vocabulary.is_sentencepiece
        else vocabulary.tokenizer()
    )


@cache
def library_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text with the reference tokenizer and return its token ids."""
    if name == PIECE_BPE:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def run_corpus_sql(sql: str, data_dir: str) -> Rows:
    """Run ``sql`` in DuckDB against the corpus tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()
