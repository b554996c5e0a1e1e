"""Language identification using unigram models marginalized over all segmentations.

All languages share one public vocabulary, with per-language piece probabilities fitted by
expectation maximisation (EM). Texts are scored under each language with the forward algorithm.
Pieces never span whitespace, so a text's score is a sum over its words and each distinct word
is scored only once per batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    explode,
    lit,
    lower,
    row_number,
    xxhash64,
)

from docmirror.llm.arrays import BATCH_BYTES, slice_by_size, split_words
from docmirror.llm.corpus import sanitize_text, words
from docmirror.llm.lattice import (
    MIN_PROBABILITY,
    Pieces,
    expected_counts,
    log_likelihoods,
)
from docmirror.llm.tokenizing import Vocabulary
from docmirror.operators.staging import stage, staging_scope

UNDETERMINED = "und"
# Limits model size: it stores a probability per piece and language and is sent to every task.
MAX_LANGUAGES = 256

_SMOOTHING = 0.01
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models where ``probabilities`` has one row per piece and one column per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    pieces: Pieces
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its posterior probability for each lowercase text."""
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        valid_rows = np.flatnonzero(has_letter & bool(self.languages))
        batch_bytes = 16 * BATCH_BYTES // max(4, len(self.languages))
        for batch in slice_by_size(
            pc.binary_length(texts).to_numpy()[valid_rows], batch_bytes
        ):
            unique_words, word_ids, offsets = split_words(texts.take(valid_rows[batch]))
            word_scores = log_likelihoods(
                unique_words, self.pieces, self.probabilities
            ).T.copy()
            text_scores = [
                np.add.reduceat(row[word_ids], offsets[:-1]) for row in word_scores
            ]
            log_joint = np.array(text_scores) + self.log_priors[:, None]
            predictions[valid_rows[batch]] = log_joint.argmax(axis=0)
            scores[valid_rows[batch]] = 1 / np.exp(
                log_joint - log_joint.max(axis=0)
            ).sum(axis=0)
        labels = pa.array([UNDETERMINED, *self.languages]).take(predictions + 1)
        return pa.StructArray.from_arrays(
            [labels, scores.round(6)], ["lang_pred", "score"]
        )


def fit_languages(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    texts_per_language: int = 2000,
    passes: int = 3,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Priors are computed from all such rows. Piece probabilities are fitted on at most
    ``texts_per_language`` distinct, untruncated texts per language, sampled by hash.
    """
    valid_docs = labelled_docs.select("lang", sanitize_text().alias("text"))
    valid_docs = valid_docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    valid_docs = valid_docs.withColumn("draw", xxhash64("text"))
    lang_stats = valid_docs.groupBy("lang").agg(
        F.count("*"), approx_count_distinct("draw")
    )
    lang_stats = sorted(lang_stats.take(MAX_LANGUAGES + 1))
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    pieces = Pieces.read(vocabulary)
    probabilities = np.full(
        (len(pieces.spellings), len(lang_stats)), 1 / len(pieces.spellings)
    )
    if not lang_stats:
        return LanguageModel((), np.zeros(0), pieces, probabilities)

    languages, row_counts, distinct_counts = zip(*lang_stats)
    lang_index = array_position(lit(list(languages)), col("lang")) - 1
    fractions = [2 * (texts_per_language + 10) / count for count in distinct_counts]
    with staging_scope(labelled_docs.sparkSession):
        sample = _sample_per_language(
            valid_docs.withColumn("language", lang_index), fractions, texts_per_language
        )
        sample_words = sample.select(
            "language", explode(words(lower("text"))).alias("word")
        )
        word_counts = stage(sample_words.groupBy("language", "word").count())
        for _ in range(passes):
            probabilities = _run_em_step(word_counts, pieces, probabilities)
    return LanguageModel(
        languages, np.log(np.array(row_counts) / sum(row_counts)), pieces, probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` and its probability to ``docs``.

    ``lang_pred`` is ``und`` and ``score`` is 0 if the text is null or has no letters, or if the
    model is empty. Ties resolve to the language that sorts first. Each row is scored
    independently, using only its text. Existing ``lang_pred`` and ``score`` columns are
    overwritten and all other columns are preserved.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.predict, batches)

    prediction = predict(lower(sanitize_text()))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _sample_per_language(
    texts: DataFrame, fractions: list[float], sample_size: int
) -> DataFrame:
    """Prefilter each language by its fraction, then keep the ``sample_size`` lowest-hash texts."""
    join_keys = ["language", "draw"]
    candidates = texts.filter(
        col("draw") / 2.0**64 + 0.5 < lit(fractions)[col("language")]
    )
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    ranked_keys = candidates.select(*join_keys).distinct().withColumn("place", rank)
    sampled_keys = stage(ranked_keys.filter(col("place") <= sample_size))
    return candidates.join(sampled_keys, join_keys, "left_semi").dropDuplicates(
        join_keys
    )


def _run_em_step(
    word_counts: DataFrame, pieces: Pieces, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration over all words and return the updated piece probabilities."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros_like(probabilities)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                group = batch.filter(pc.equal(batch["language"], language))
                expected[:, language] += expected_counts(
                    group["word"],
                    group["count"].to_numpy(),
                    pieces,
                    probabilities[:, language],
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(expected), "uses": expected[expected > 0]}
        )

    partial_counts = word_counts.mapInArrow(run_e_step, "cell bigint, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.full_like(probabilities, _SMOOTHING)
    piece_counts.flat[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
    return np.maximum(piece_counts / piece_counts.sum(axis=0), MIN_PROBABILITY)
