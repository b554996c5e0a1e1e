"""Near-duplicate detection using min-max hashing, with exact verification on full shingle sets.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add
   no further cost.
2. Nodes whose signatures match on an LSH band share a *bucket*. Each is compared only with the
   first node in its bucket, and the verified edges are merged into connected components.
3. A bucket whose remaining nodes span multiple components may contain more edges. Its nodes go
   into an inverted index on their rarest shingles, where similar sets must overlap (prefix
   filtering; Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection").
   In each iteration, a few *hubs* per posting list are compared with the nodes of other
   components and then removed from the list, until no list spans multiple components.

This avoids both capping bucket sizes and expanding buckets into all pairs: large duplicate
clusters merge through their hubs, and documents that only share a passage have no rare shingle
in common.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
)

from docmirror.llm.arrays import rebatch_by_bytes
from docmirror.llm.corpus import wrap_rows, row_key, unwrap_rows, sanitize_text
from docmirror.llm.minmax_hash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from docmirror.operators.components import connected_components
from docmirror.operators.sieve import split_by_keys
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage, new_staging_path, staging_scope

_BATCH_BYTES = 1 << 20
# Up to this limit, Spark applies the window's top-k filter in each task before the shuffle.
_MAX_HUBS = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for candidate generation.

    Sets with Jaccard similarity ``s`` share no band with probability
    ``(1 - s ** band_values) ** bands``. With the defaults, this false negative rate is 5 in a
    million at the threshold and 1 in 10**13 at 90% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_values: int = 6

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_values) < 1 or self.bands % 2:
            raise ValueError(
                "sizes must be positive, and bands even: half take the maxima"
            )
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents share an edge if the Jaccard similarity of their word shingles meets the
    threshold. ``component_id`` is the smallest ``doc_id`` in the connected component, and that
    document is marked as ``kept``.

    Matching is case-insensitive for ASCII letters, and a text shorter than the shingle size
    forms a single shingle. Null or blank texts have no shingles and no edges. Rows are identified
    by content rather than by id: duplicate rows get the same result, and ``component_id`` is null
    only if the component has no non-null ``doc_id``. Other columns are ignored, and empty input
    produces an empty result.
    """
    return _assign_components(docs, similarity).select(
        "key.doc_id",
        "n_shingles",
        col("first.key.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("first.key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one ``kept`` row per component, even if that row has duplicates."""
    flagged = _assign_components(docs, similarity).selectExpr(
        "key", "key = first.key AS wins"
    )
    duplicate_keys = stage(
        flagged.groupBy("key", "wins").count().filter("NOT wins OR count > 1")
    )
    duplicates, unique_rows = split_by_keys(
        wrap_rows(docs, row_key("text")), duplicate_keys.select("key")
    )
    canonical_copies = duplicates.join(
        stage(duplicate_keys.filter("wins").select("key")), "key", "left_semi"
    )
    return unwrap_rows(
        unique_rows.unionByName(canonical_copies.dropDuplicates(["key"]))
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and its component's canonical row (``first``)."""
    spark = docs.sparkSession
    texts = docs.select(row_key("text"), sanitize_text().alias("text"))
    sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
    result_path = new_staging_path(spark)
    with staging_scope(spark):
        sketches = stage(_compute_sketches(texts, similarity))
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        nodes = by_digest.agg(
            F.min(sort_key).alias("first"), F.first("buckets").alias("buckets")
        )
        nodes = stage(nodes.withColumn("node", monotonically_increasing_id()))

        mappings = list(_iter_component_merges(nodes, texts, similarity))
        labelled = nodes.select(
            "digest", "first", "node", col("node").alias("component")
        )
        for mapping in mappings:
            labelled = _relabel_components(labelled, mapping)
        labelled = stage(labelled)
        canonical = when(F.count("*") > 1, F.min("first")).alias("leader")
        canonical_rows = stage(labelled.groupBy("component").agg(canonical).dropna())
        with_canonical = skew_join(
            labelled, canonical_rows, "component", "left", spread="node"
        )
        rows = skew_join(
            sketches.drop("buckets"), with_canonical, "digest", "left", spread="key"
        )
        first = coalesce("leader", "first", sort_key).alias("first")
        return stage(rows.select("key", "n_shingles", first), result_path)


def _iter_component_merges(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield a mapping from old to merged component ids for each round of edge verification."""
    bucket_postings = nodes.select("node", explode("buckets").alias("bucket"))
    bounds = bucket_postings.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = stage(bounds.filter("hub < last").drop("last"))
    members = stage(skew_join(bucket_postings, hubs, "bucket", spread="node"))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "first.key", "node"
    )
    candidates = stage(candidates)
    candidate_texts, _ = split_by_keys(texts, candidates.select("key"))
    sets = stage(
        _compute_shingle_sets(
            candidate_texts.join(candidates, "key").dropDuplicates(["key"]), similarity
        )
    )

    non_hubs = members.filter("node != hub")
    pairs = non_hubs.selectExpr("hub", "node", "hub AS a", "node AS b")
    yield (mapping := _confirmed_components(pairs, sets, similarity))

    non_hubs = stage(
        _relabel_components(non_hubs.withColumn("component", col("node")), mapping)
    )
    unresolved = (
        _filter_multi_component_groups(non_hubs, "bucket")
        .select("node", "component")
        .distinct()
    )
    sets = stage(sets.join(unresolved, "node"))
    postings = _filter_active_postings(_rare_shingles(sets, similarity))
    hub_count = 4
    while not postings.isEmpty():
        hubs = stage(_select_hubs(postings, hub_count))
        yield (
            mapping := _confirmed_components(
                _build_hub_pairs(postings, hubs), sets, similarity
            )
        )
        remaining = postings.join(hubs, ["shingle", "node"], "left_anti")
        postings = _filter_active_postings(_relabel_components(remaining, mapping))
        hub_count = min(8 * hub_count, _MAX_HUBS)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit ``digest`` and LSH ``buckets`` of each text's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            shingles, offsets = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            n_permutations = similarity.bands * similarity.band_values // 2
            band_keys = compute_band_keys(
                compute_signatures(shingles, offsets, n_permutations), similarity.bands
            )
            digests = (
                xxhash.xxh3_128_digest(shingles[slice(*bounds)])
                for bounds in pairwise(offsets)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": _to_int64_lists(
                        band_keys.ravel(), np.arange(len(offsets)) * band_keys.shape[1]
                    ),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"key {key_type}, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the ``shingles`` of each ``node``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            shingles = _to_int64_lists(
                *build_shingle_sets(batch["text"], similarity.shingle_words)
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )


def _to_int64_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))


def _confirmed_components(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge components ``a`` and ``b`` where ``hub`` and ``node`` meet the Jaccard threshold."""
    pairs = stage(pairs.distinct())
    hub_sets = sets.selectExpr("node AS hub", "shingles AS hub_shingles")
    with_hub_sets = skew_join(pairs, hub_sets, "hub", spread="node")
    with_both_sets = with_hub_sets.join(sets.select("node", "shingles"), "node")
    overlap = size(array_intersect("hub_shingles", "shingles")).cast("bigint")
    total_size = size("hub_shingles").cast("bigint") + size("shingles")
    min_percent = similarity.min_percent
    edges = with_both_sets.filter(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select("a", "b")
    return stage(connected_components(edges).toDF("component", "merged"))


def _relabel_components(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = skew_join(rows, mapping, "component", "left", spread="node")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _spans_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("divided")


def _filter_multi_component_groups(rows: DataFrame, group_col: str) -> DataFrame:
    """Keep the rows whose ``group_col`` group spans multiple components."""
    multi_component = stage(
        rows.groupBy(group_col).agg(_spans_multiple_components()).filter("divided")
    )
    return skew_join(rows, multi_component, group_col, "left_semi", spread="node")


def _rare_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the prefix-filter postings for each node.

    A shingle is indexed if it could be the rarest one the node shares with a similar node in
    another component. In that case their overlap is limited to that shingle and the node's more
    frequent ones, which gives ``reach``, an upper bound on the other node's set size.
    """
    with_size = sets.withColumn("size", size("shingles").cast("bigint"))
    shingles = with_size.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("count"), _spans_multiple_components()
    )
    shared = skew_join(
        shingles, stage(counts.filter("divided")), "shingle", spread="node"
    )

    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    min_percent = similarity.min_percent
    return (
        shared.withColumn("most", row_number().over(frequency_window).cast("bigint"))
        .withColumn(
            "reach", expr(f"most * {100 + min_percent} div {min_percent} - size")
        )
        .filter(f"100 * reach >= {min_percent} * size")
        .select("shingle", "node", "component", "size", "reach")
    )


def _filter_active_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that could still match a node from another component in the same list."""
    postings = stage(postings)
    bounds = postings.groupBy("shingle").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        _spans_multiple_components(),
    )
    with_bounds = skew_join(
        postings, stage(bounds.filter("divided")), "shingle", spread="node"
    )
    candidates = with_bounds.filter("reach >= smallest AND size <= farthest").select(
        *postings.columns
    )
    return _filter_multi_component_groups(stage(candidates), "shingle")


def _select_hubs(postings: DataFrame, count: int) -> DataFrame:
    """Select each list's top ``count`` postings by ``reach - size``, at most half per component."""
    for partition_cols, limit in (
        (["shingle", "component"], count // 2),
        (["shingle"], count),
    ):
        window = Window.partitionBy(*partition_cols).orderBy(
            col("size") - col("reach"), "node"
        )
        ranked = postings.withColumn("place", row_number().over(window))
        postings = ranked.filter(col("place") <= limit).drop("place")
    return postings


def _build_hub_pairs(postings: DataFrame, hubs: DataFrame) -> DataFrame:
    hubs_by_shingle = hubs.select(
        "shingle", struct("node", "component", "size", "reach").alias("hub")
    )
    return (
        skew_join(postings, hubs_by_shingle, "shingle", spread="node")
        .filter(
            "component != hub.component AND size <= hub.reach AND hub.size <= reach"
        )
        .selectExpr("hub.node AS hub", "node", "hub.component AS a", "component AS b")
    )
