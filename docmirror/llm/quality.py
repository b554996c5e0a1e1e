"""Document quality filters with thresholds fitted to the corpus.

Typical values vary by language and source: German has many capital letters, and programming
forums have many symbols. Each signal's quartiles are therefore estimated per language and source
using mergeable sketches, and a document is rejected if any signal falls outside its group's
interquartile range (IQR) fences. Unlike a percentile cutoff, this rejects nothing in a clean group.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    char_length,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    grouping_id,
    lit,
    percentile_approx,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from docmirror.functions.values import all_matching_labels, let
from docmirror.llm.corpus import (
    WORD_PATTERN,
    wrap_rows,
    row_key,
    unwrap_rows,
    sanitize_text,
    words,
)
from docmirror.operators.sieve import split_by_keys
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, checked for high outliers and, if ``two_sided``, low outliers.

    ``least_spread`` is a floor on the IQR, which would otherwise be zero when most documents
    have the same value (for example, no symbols).
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.025),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.125),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two global base rules and for fitting outlier thresholds.

    Each threshold is ``reach`` IQRs beyond its quartile. A group with fewer than ``min_group``
    documents falls back to the thresholds for its language, then to those for the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: tuple[QualitySignal, ...] = QUALITY_SIGNALS
    reach: float = 4.0
    min_group: int = 100
    sketch_accuracy: int = 1000


def compute_text_stats(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and the counts used by the rules (all 0 for a null text).

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``#*$%&|<>``,
    ``n_lines`` lines containing a word, ``n_dup_lines`` such lines that duplicate an earlier
    one, and ``n_repeat_words`` words covered by a trigram that occurs more than once.
    """
    text = col("text")

    def compute_word_stats(word_array: Column) -> Column:
        return struct(
            size(word_array).alias("n_words"),
            char_length(concat_ws("", word_array)).alias("word_chars"),
            _count_repeated_words(word_array).alias("n_repeat_words"),
        )

    def compute_line_stats(lines: Column) -> Column:
        n_duplicates = size(lines) - size(array_distinct(lines))
        return struct(size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines"))

    texts = docs.select(
        struct(*passthrough_cols).alias("carried"), sanitize_text().alias("text")
    )
    stats = texts.select(
        "carried",
        let(words(text), compute_word_stats).alias("words"),
        let(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            compute_line_stats,
        ).alias("lines"),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    ).select("carried", "words.*", "lines.*", "n_symbols", "n_capitals")
    counts = (col(name).cast("bigint") for name in stats.columns[1:])
    return stats.select("carried.*", *counts)


def fit_outlier_thresholds(
    stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit each signal's ``low`` and ``high`` thresholds per ``group`` of ``lang`` and ``source``.

    Uses all documents that pass the base rules. Each task builds quantile sketches locally and
    only the sketches are shuffled, so a large group costs no more than a small one.
    """

    def compute_bounds(signal: QualitySignal) -> Column:
        quartiles = percentile_approx(signal.value, [0.25, 0.75], rules.sketch_accuracy)
        margin = rules.reach * greatest(
            quartiles[1] - quartiles[0], lit(signal.least_spread)
        )
        low = quartiles[0] - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (quartiles[1] + margin).alias("high")).alias(
            signal.name
        )

    valid_stats = stats.filter(~_fails_base_rules(rules))
    levels = stage(
        valid_stats.rollup("lang", "source").agg(
            grouping_id().alias("level"),
            (F.count("*") >= rules.min_group).alias("large"),
            struct(*map(compute_bounds, rules.signals)).alias("fences"),
        )
    )
    language_key = struct("lang").alias("language")
    bounds_if_large = when(col("large"), col("fences"))
    group_bounds = levels.filter("level = 0").select(
        _group(), language_key, bounds_if_large.alias("own")
    )
    language_bounds = levels.filter("level = 1").select(
        language_key, bounds_if_large.alias("of_language")
    )
    corpus_bounds = levels.filter("level = 3").select("fences").scalar()
    return group_bounds.join(language_bounds, "language").select(
        "group", coalesce("own", "of_language", corpus_bounds).alias("fences")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, text statistics and ``kept`` flag for each row of ``docs``.

    ``base_failed`` flags texts with too few words (including null or empty texts) or too many
    repeated words. ``outliers`` lists the signals outside their thresholds; a value equal to a
    threshold passes. A null ``lang`` or ``source`` is grouped as a distinct value. Duplicate rows
    are each counted and get the same result. Other columns are ignored, and empty input produces
    an empty result.
    """
    stats = stage(compute_text_stats(docs, _key(), "lang", "source"))
    thresholds = stage(fit_outlier_thresholds(stats, rules))
    with_thresholds = skew_join(
        stats.select("*", _group()), thresholds, "group", "left", spread="key"
    )

    def is_outlier(signal: QualitySignal) -> Column:
        bounds = col("fences")[signal.name]
        return ~signal.value.between(bounds["low"], bounds["high"])

    outliers = all_matching_labels(
        **{signal.name: is_outlier(signal) for signal in rules.signals}
    )
    return with_thresholds.select(
        "key.doc_id",
        *COUNT_COLUMNS,
        _fails_base_rules(rules).alias("base_failed"),
        (~_fails_base_rules(rules) & (size(outliers) == 0)).alias("kept"),
        outliers.alias("outliers"),
        "key",
    )


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    rejected_keys = evaluate_quality(docs, rules).filter("NOT kept").select("key")
    _, valid_rows = split_by_keys(wrap_rows(docs, _key()), stage(rejected_keys))
    return unwrap_rows(valid_rows)


def _key() -> Column:
    return row_key("text", "lang", "source")


def _group() -> Column:
    return struct("lang", "source").alias("group")


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting by hash makes duplicate trigrams adjacent, so this is O(n log n) for any text.
    """
    starts = sequence(lit(0), size(word_array) - 3)

    def hash_trigram(start: Column) -> Column:
        trigram_hash = xxhash64(
            concat_ws(
                " ", word_array[start], word_array[start + 1], word_array[start + 2]
            )
        )
        return struct(trigram_hash.alias("code"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            previous = get(trigrams, index - 1)
            following = get(trigrams, index + 1)
            return (trigram["code"] == previous["code"]) | (
                trigram["code"] == following["code"]
            )

        duplicate_starts = F.filter(trigrams, is_duplicate)["start"]
        spans = transform(
            duplicate_starts, lambda start: array(start, start + 1, start + 2)
        )
        return size(array_distinct(flatten(spans)))

    sorted_trigrams = sort_array(transform(starts, hash_trigram))
    return when(
        size(word_array) > 3, let(sorted_trigrams, count_covered_words)
    ).otherwise(0)
