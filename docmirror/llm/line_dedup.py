"""Remove boilerplate lines that occur on many distinct sites.

Raw line frequency is a weak signal because a single site can repeat its own text, so lines are
filtered by distinct site count instead. Each line hash gets a HyperLogLog sketch of its sites,
built per task and merged by aggregation, so even a line on every page costs only a few hundred
bytes per task. Exact counts are computed only for lines whose estimate is near the threshold.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from docmirror.functions.values import let
from docmirror.llm.corpus import wrap_rows, row_key, unwrap_rows_with_text
from docmirror.operators.keyed import union_all
from docmirror.operators.sieve import split_by_keys
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage

MIN_SITES = 10

_SKETCH_BITS = 10
# Trust an estimate only if it is more than six standard errors plus one site from the threshold.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / sqrt(2**_SKETCH_BITS)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    *,
    spare_originals: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from ``docs``.

    Lines are split on ``\\n`` and trimmed for comparison; blank lines are always kept. Matching
    lines are removed from every document, so a text duplicated on that many sites becomes empty.
    With ``spare_originals``, a text that would become empty but appears in full on several sites
    is treated as a syndicated article, and the copy with the smallest ``doc_id`` is left intact.

    All rows are returned with updated ``text`` and ``n_chars``. ``n_lines_removed`` is added or
    overwritten and other columns are preserved. Null text stays null, a null site counts as one
    site, duplicate rows do not increase the site count, and empty input gives an empty result.
    """
    lines = stage(hash_lines(docs, site))
    boilerplate_hashes = find_cross_site_lines(lines, min_sites).select("line")
    matched_lines = skew_join(
        lines, boilerplate_hashes, "line", "left_semi", spread="key"
    )
    removals = matched_lines.groupBy("key", "n_lines").agg(
        collect_set("place").alias("places"),
        F.min("site").alias("first_site"),
        F.max("site").alias("last_site"),
    )
    removals = stage(removals)
    if spare_originals:
        removals = removals.join(_find_first_copies(removals), "key", "left_anti")

    candidates, unaffected = split_by_keys(
        wrap_rows(docs, row_key("text")), removals.select("key")
    )
    annotated = union_all(
        [candidates.join(removals.select("key", "places"), "key", "left"), unaffected]
    )
    drop_indices = col("places")
    text = col("row.text")

    def rebuild_text(text_lines: Column) -> Column:
        keep_indices = array_except(
            sequence(lit(0), size(text_lines) - 1), drop_indices
        )
        return array_join(transform(keep_indices, lambda idx: text_lines[idx]), "\n")

    cleaned = when(drop_indices.isNull(), text).otherwise(
        let(split(text, "\n"), rebuild_text)
    )
    removed_count = coalesce(array_size(drop_indices), lit(0)).cast("bigint")
    return unwrap_rows_with_text(annotated, cleaned, n_lines_removed=removed_count)


def hash_lines(docs: DataFrame, site: Column | str = "source") -> DataFrame:
    """Return one row per non-blank line with its index (``place``) and ``line``/``site`` hashes.

    ``key`` identifies the document and ``n_lines`` is its number of non-blank lines.
    """
    keyed = docs.select(row_key("text"), xxhash64(site).alias("site"), "text")
    # Hash before exploding so that the exploded rows carry no text.
    hashes = transform(
        split("text", "\n"), lambda line: let(_trim_line(line), _line_hash)
    )
    hashed = keyed.select("key", "site", hashes.alias("hashes"))
    with_counts = hashed.withColumn("n_lines", size(array_compact("hashes")))
    lines = with_counts.select("key", "site", "n_lines", posexplode_outer("hashes"))
    return lines.withColumnsRenamed({"pos": "place", "col": "line"}).filter(
        "line IS NOT NULL"
    )


def find_cross_site_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return lines on at least ``min_sites`` sites, with ``n_sites`` and an ``exact`` flag."""
    sketch = hll_sketch_agg("site", _SKETCH_BITS)
    estimates = lines.groupBy("line").agg(hll_sketch_estimate(sketch).alias("n_sites"))
    margin = min_sites * _SKETCH_ERROR_MARGIN + 1
    n_sites = col("n_sites")
    candidates = stage(estimates.filter(n_sites >= min_sites - margin))

    borderline = candidates.filter(n_sites <= min_sites + margin).select("line")
    occurrences = skew_join(lines, borderline, "line", "left_semi", spread="key")
    exact_counts = occurrences.groupBy("line").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(n_sites >= min_sites).withColumn("exact", lit(True))
    above_margin = candidates.filter(n_sites > min_sites + margin).withColumn(
        "exact", lit(False)
    )
    return stage(confirmed.unionByName(above_margin))


def _find_first_copies(removals: DataFrame) -> DataFrame:
    """Return the ``key`` of the first copy of each multi-site text that would lose all lines."""
    emptied_docs = removals.filter(size("places") == col("n_lines"))
    texts = emptied_docs.groupBy("key.content").agg(
        F.min("key.doc_id").alias("doc_id"),
        (F.min("first_site") < F.max("last_site")).alias("syndicated"),
    )
    return texts.filter("syndicated").select(struct("doc_id", "content").alias("key"))


def _trim_line(line: Column) -> Column:
    return trim(line, lit(" \t\v\f\r"))


def _line_hash(line: Column) -> Column:
    return when(line != "", xxhash64(line))
