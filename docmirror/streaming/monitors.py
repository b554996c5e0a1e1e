"""Streaming jobs whose results depend on event order, so late-arriving rows can change them.

Each batch identifies the results its rows may affect, recomputes only those, and replaces
them. Duplicate rows therefore have no effect. Earlier rows are partitioned by day or by id
range, so a batch reads only the partitions it affects.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from docmirror.defaults import SYNC_INTERVAL
from docmirror.functions.times import (
    epoch_micros,
    floor_time,
    interval_literal,
    duration_micros,
)
from docmirror.functions.values import holds
from docmirror.operators.keyed import union_all
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage
from docmirror.operators.timeline import Timeline, greatest, nearest, total
from docmirror.sources.feeds import (
    IS_CUSTOMER_FEED,
    IS_ORDER_FEED,
    COMMIT_ORDER_COLUMNS,
    commit_lag,
    stream_feeds,
)
from docmirror.sources.store import Store, Transaction
from docmirror.sources.tables import read_table, stream_table
from docmirror.streaming.runner import Batch, ingest_and_merge, with_commit_day

WINDOW_COUNTS = "window_counts"
TRANSITIONS = "order_transitions"
STATES = "order_states"
BURSTS = "bursts"
BURST_ORDERS = "burst_orders"
OVERLAPS = "overlaps"

_WINDOW_KEY = ["window_start", "feed"]
_BUCKET_KEY = ["customer_id", "cell"]


def window_counts(changes: DataFrame) -> DataFrame:
    """Aggregate changes, deletions, changed rows and maximum lag per ``feed`` and ``window_start``."""
    grouped = changes.distinct().groupBy("feed", "window_start")
    return grouped.agg(
        count("*").alias("changes"),
        count("deleted_at").alias("deletions"),
        count_distinct("row_id").alias("changed_rows"),
        F.max("lag_micros").alias("max_lag_micros"),
    )


def merge_window_counts(window: timedelta, batch: Batch, tx: Transaction) -> None:
    """Recompute the counts for the windows affected by the batch."""
    if not tx.has(WINDOW_COUNTS):
        tx.overwrite(WINDOW_COUNTS, window_counts(batch.rows), key="window_start")
        return

    affected_windows = stage(batch.rows.select(*_WINDOW_KEY).distinct())
    start = col("window_start")
    journal = batch.journal_during(
        affected_windows, start, start + interval_literal(window)
    )
    changes = journal.join(affected_windows, _WINDOW_KEY, "left_semi").select(
        batch.rows.columns
    )
    tx.replace(WINDOW_COUNTS, affected_windows, window_counts(changes))


def count_status_transitions(states: DataFrame) -> DataFrame:
    """Return the transition count and latest transition time for each order and status pair."""
    history = Timeline.of(states, "order_id", COMMIT_ORDER_COLUMNS, distinct=True)
    with_previous = history.scan(previous=nearest(struct("status"))).rows
    transitions = with_previous.filter(
        "previous IS NOT NULL AND NOT (previous.status <=> status)"
    )
    status_pair = col("previous.status").alias("from_status"), col("status").alias(
        "to_status"
    )
    return transitions.groupBy("order_id", *status_pair).agg(
        count("*").alias("transitions"), F.max("committed_at").alias("last_at")
    )


def merge_transitions(orders: DataFrame, batch: Batch, tx: Transaction) -> None:
    """Recompute transitions for the orders in the batch, using their stored states.

    An order's row in ``orders`` has no commit time, so it sorts before all of its CDC images.
    """
    if not tx.has(STATES):
        states = union_all([batch.rows, orders.selectExpr("id AS order_id", "status")])
        tx.overwrite(STATES, states, key="order_id")
        tx.overwrite(TRANSITIONS, count_status_transitions(states), key="order_id")
        return

    order_ids = stage(batch.rows.select("order_id").distinct())
    stored_states = tx.read(STATES, near=order_ids)
    previous_states = skew_join(
        stored_states, order_ids, "order_id", "left_semi", spread="change_id"
    )
    states = stage(previous_states.unionByName(batch.rows).distinct())
    tx.replace(STATES, order_ids, states)
    tx.replace(TRANSITIONS, order_ids, count_status_transitions(states))


def assign_bursts(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each customer's intervals that are at most ``gap`` apart, adding the start as ``burst``.

    An interval spans ``first_at`` to ``last_at`` and represents a single change or a whole burst.
    """
    start = col("first_at")
    is_burst_start = isnull("previous") | (
        start - col("previous") > interval_literal(gap)
    )
    timeline = (
        Timeline.of(
            intervals, "customer_id", ["first_at", "feed", "change_id"], distinct=True
        )
        .scan(previous=greatest(col("last_at")))
        .with_columns(opened_at=when(is_burst_start, start))
        .scan(last_opened_at=nearest(col("opened_at")))
    )
    burst = coalesce("opened_at", "last_opened_at").alias("burst")
    return timeline.rows.select(*intervals.columns, burst)


def merge_bursts(gap: timedelta, batch: Batch, tx: Transaction) -> None:
    """Reopen the bursts within ``gap`` of each customer's new rows and re-sessionize that time range.

    The largest reopened burst (the *prefix*, in column ``stem``) is merged from its stored
    aggregates, so a long-running burst is never rescanned. ``burst_orders`` stores a commit time
    for each order in each burst, which shows whether the prefix has already counted that order.
    """
    if not tx.has(BURSTS):
        by_order = stage(
            _aggregate_by_order(
                _to_intervals(batch.rows.withColumn("counted", lit(False))), gap
            )
        )
        tx.overwrite(BURSTS, _aggregate_bursts(by_order), key="customer_id")
        tx.overwrite(BURST_ORDERS, _get_last_order_commits(by_order), key="order_id")
        return

    time_bounds = F.min("committed_at").alias("since"), F.max("committed_at").alias(
        "until"
    )
    batch_ranges = stage(batch.rows.groupBy("customer_id").agg(*time_bounds))
    stored = tx.read(BURSTS, near=batch_ranges)
    within_gap = expr(
        "greatest(first_at - until, since - last_at)"
    ) <= interval_literal(gap)
    reopened = stage(
        stored.join(batch_ranges, "customer_id")
        .filter(within_gap)
        .select(stored.columns)
    )
    changes, prefixes = _get_reopened_changes_and_prefixes(
        batch, batch_ranges, reopened
    )

    order_commits = tx.read(BURST_ORDERS, near=changes).withColumnRenamed(
        "committed_at", "seen_at"
    )
    join_key = struct("customer_id", "order_id").alias("pair")
    seen_orders = order_commits.select(join_key, "seen_at").join(
        changes.select(join_key, "stem").distinct(), "pair"
    )
    in_prefix = expr(
        "bool_or(seen_at BETWEEN stem.first_at AND stem.last_at) AS counted"
    )
    counted_flags = seen_orders.groupBy("pair").agg(in_prefix)
    changes = skew_join(
        changes.select("*", join_key), counted_flags, "pair", "left", spread="change_id"
    )

    by_order = stage(
        _aggregate_by_order(union_all([_to_intervals(changes), prefixes]), gap)
    )
    tx.replace(
        BURSTS, reopened.select("customer_id", "first_at"), _aggregate_bursts(by_order)
    )
    tx.replace(
        BURST_ORDERS,
        _get_last_order_commits(by_order),
        _get_last_order_commits(by_order),
    )


def overlaps(changes: DataFrame, reach: timedelta) -> DataFrame:
    """Return the order changes committed within ``reach`` of a change to their customer.

    This avoids a pairwise range join. Each order change with a customer change in the same or
    an adjacent time bucket inserts three probe rows into its customer's timeline. The lower and
    upper probes read the running count of customer changes, and their difference is the number
    of matches. The middle probe reads the previous and next customer changes.
    """
    reach_micros = duration_micros(reach)
    changes = _with_time_bucket(changes, reach).withColumn(
        "micros", epoch_micros(col("committed_at"))
    )
    customer_changes = changes.filter(IS_CUSTOMER_FEED)
    candidate_buckets = _get_neighboring_buckets(customer_changes, reach, 1)
    candidates = changes.filter(IS_ORDER_FEED).join(
        candidate_buckets, _BUCKET_KEY, "left_semi"
    )

    # On timestamp ties, the lower probe sorts before customer changes and the other probes after.
    lower_kind, customer_kind, upper_kind, middle_kind = range(4)
    customer_events = customer_changes.groupBy("customer_id", "micros").agg(
        lit(customer_kind).alias("kind"),
        count_distinct("change_id").alias("weight"),
        F.min("change_id").alias("first_id"),
    )
    stack_args = f"micros - {reach_micros}, {lower_kind}, micros, {middle_kind}, micros + {reach_micros}, {upper_kind}"
    probes = candidates.selectExpr(
        "customer_id",
        "change_id",
        "order_id",
        f"stack(3, {stack_args}) AS (micros, kind)",
    )
    events = stage(union_all([customer_events, probes]))
    sort_columns = ["micros", "kind", "change_id"]
    customer_event = expr(f"if(kind = {customer_kind}, (micros, first_id), NULL)")
    timeline = Timeline.of(events, "customer_id", sort_columns, distinct=True).scan(
        seen=total(col("weight")),
        earlier=nearest(customer_event),
        later=nearest(customer_event, after=True),
    )

    def distance_sort_key(neighbor: str) -> Column:
        gap = f"{neighbor}.micros - micros"
        fields = f"abs({gap}) AS distance, {neighbor}.first_id AS id, {gap} AS gap"
        return expr(
            f"if(kind = {middle_kind} AND {neighbor} IS NOT NULL, ({fields}), NULL)"
        )

    matched = (
        timeline.rows.filter(f"kind != {customer_kind}")
        .withColumn(
            "closest", least(distance_sort_key("earlier"), distance_sort_key("later"))
        )
        .groupBy("change_id", "order_id", "customer_id")
        .agg(
            expr(
                f"sum(CASE kind WHEN {upper_kind} THEN seen WHEN {lower_kind} THEN -seen END) AS matches"
            ),
            F.max("closest.id").alias("nearest_change_id"),
            F.max("closest.gap").alias("gap_micros"),
        )
    )
    return matched.filter("matches > 0")


def merge_overlaps(reach: timedelta, batch: Batch, tx: Transaction) -> None:
    """Recompute overlaps for the order changes close in time to the batch's rows.

    A new row can affect order changes one time bucket away, and those depend on customer changes
    one bucket further.
    """
    if not tx.has(OVERLAPS):
        tx.overwrite(OVERLAPS, overlaps(batch.rows, reach), key="change_id")
        return

    buckets = stage(
        _get_neighboring_buckets(_with_time_bucket(batch.rows, reach), reach, 2)
    )
    journal = batch.journal_during(
        buckets, col("cell"), col("cell") + interval_literal(reach)
    )
    changes = (
        _with_time_bucket(journal, reach)
        .join(buckets, _BUCKET_KEY)
        .filter(f"away <= 1 OR {IS_CUSTOMER_FEED}")
    )
    matched = stage(overlaps(changes.select(batch.rows.columns), reach))
    tx.replace(OVERLAPS, matched.select("change_id"), matched)


def stream_change_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    window: timedelta = SYNC_INTERVAL,
) -> DataFrame:
    """Aggregate changes, deletions, changed rows and maximum commit lag per feed and window.

    This tracks the current load on the sync. Each change is counted once, in the window of its
    commit time, no matter how late it arrives.
    """
    feed = stream_feeds(spark, data_dir).select(
        "feed",
        *COMMIT_ORDER_COLUMNS,
        "row_id",
        "deleted_at",
        commit_lag(),
        floor_time(col("committed_at"), window).alias("window_start"),
    )
    merge = partial(merge_window_counts, window)
    return ingest_and_merge(Store(spark, target), with_commit_day(feed), merge).read(
        WINDOW_COUNTS
    )


def stream_status_transitions(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Count order status transitions, including those that occur between two polls.

    An order's initial status comes from the order table, and late CDC images are applied in commit
    order. Returns one row per status pair, treating null as a distinct status.
    """
    feed = stream_table(spark, data_dir, "order_changes").select(
        "order_id", *COMMIT_ORDER_COLUMNS, "status"
    )
    merge = partial(merge_transitions, read_table(spark, data_dir, "shop_orders"))
    per_order = ingest_and_merge(Store(spark, target), feed, merge).read(TRANSITIONS)
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("transitions").alias("transitions"),
        count("*").alias("orders"),
        F.max("last_at").alias("last_at"),
    )


def stream_coalesce_writes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    gap: timedelta = SYNC_INTERVAL,
) -> DataFrame:
    """Coalesce each burst of changes to a customer's document into a single write request.

    Inactivity longer than ``gap`` ends a burst, and a late change may merge two bursts. Returns
    each burst with its time range, change counts and order count.
    """
    feed = _stream_document_changes(spark, data_dir)
    return ingest_and_merge(
        Store(spark, target), feed, partial(merge_bursts, gap)
    ).read(BURSTS)


def stream_overlapping_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    reach: timedelta = SYNC_INTERVAL,
) -> DataFrame:
    """Find order changes that race with a change to their customer within ``reach``.

    Concurrent writers could overwrite each other's version of such a document. Returns each of
    these order changes with its number of ``matches`` and the time gap to the nearest one.
    """
    feed = _stream_document_changes(spark, data_dir)
    return ingest_and_merge(
        Store(spark, target), feed, partial(merge_overlaps, reach)
    ).read(OVERLAPS)


def _stream_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = stream_feeds(spark, data_dir).filter("customer_id IS NOT NULL")
    return with_commit_day(
        changes.select("feed", *COMMIT_ORDER_COLUMNS, "customer_id", "order_id")
    )


def _get_reopened_changes_and_prefixes(
    batch: Batch, batch_ranges: DataFrame, reopened: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the changes in the reopened time ranges not yet counted in a prefix, and the prefixes."""
    burst_size = struct(expr("customer_images + order_images"), "first_at")
    reopened_ranges = reopened.selectExpr(
        "*", "first_at AS since", "last_at AS until", "struct(*) AS burst"
    )
    customer_ranges = stage(
        union_all([batch_ranges, reopened_ranges])
        .groupBy("customer_id")
        .agg(F.min("since"), F.max("until"), max_by("burst", burst_size))
        .toDF("customer_id", "since", "until", "stem")
    )
    before_prefix = customer_ranges.selectExpr(
        "since", "coalesce(stem.first_at, until) AS until"
    )
    after_prefix = customer_ranges.selectExpr("stem.last_at AS since", "until")
    batch_commits = batch.rows.selectExpr(
        "committed_at AS since", "committed_at AS until"
    )
    scan_ranges = (
        before_prefix.union(after_prefix).filter("since < until").union(batch_commits)
    )
    journal = batch.journal_during(scan_ranges, col("since"), col("until"))
    changes = (
        skew_join(journal, customer_ranges, "customer_id", spread="change_id")
        .filter("committed_at BETWEEN since AND until")
        .groupBy(*batch.rows.columns, "stem")
        .agg((F.min("batch") < batch.number).alias("is_old"))
    )
    in_prefix = holds(
        expr("is_old AND committed_at BETWEEN stem.first_at AND stem.last_at")
    )
    return stage(changes.filter(~in_prefix)), customer_ranges.filter(
        "stem IS NOT NULL"
    ).select("stem.*")


def _to_intervals(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "customer_id",
        "committed_at AS first_at",
        "committed_at AS last_at",
        f"bigint({IS_CUSTOMER_FEED}) AS customer_images",
        f"bigint({IS_ORDER_FEED}) AS order_images",
        "bigint(NULL) AS orders",
        "feed",
        "change_id",
        "order_id",
        "counted",
    )


def _aggregate_by_order(intervals: DataFrame, gap: timedelta) -> DataFrame:
    grouped = assign_bursts(intervals, gap).groupBy(
        "customer_id", "burst", "order_id", "counted"
    )
    return grouped.agg(*_burst_aggregates(), F.sum("orders").alias("of_stem"))


def _aggregate_bursts(by_order: DataFrame) -> DataFrame:
    count_with_prefix = F.sum("of_stem") + count(
        when(~holds(col("counted")), col("order_id"))
    )
    grouped = by_order.groupBy("customer_id", col("burst").alias("first_at"))
    return grouped.agg(
        *_burst_aggregates(),
        coalesce(count_with_prefix, count("order_id")).alias("orders"),
    )


def _burst_aggregates() -> list[Column]:
    image_counts = (
        F.sum(name).alias(name) for name in ("customer_images", "order_images")
    )
    return [F.max("last_at").alias("last_at"), *image_counts]


def _get_last_order_commits(by_order: DataFrame) -> DataFrame:
    with_order = by_order.filter("order_id IS NOT NULL")
    return with_order.selectExpr("order_id", "customer_id", "last_at AS committed_at")


def _with_time_bucket(changes: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Add ``cell``, the start of the time bucket of width ``bucket_size`` that contains the commit."""
    return changes.withColumn("cell", floor_time(col("committed_at"), bucket_size))


def _get_neighboring_buckets(
    changes: DataFrame, bucket_size: timedelta, radius: int
) -> DataFrame:
    """Return the buckets within ``radius`` of each customer's changes, with the distance as ``away``."""
    with_offsets = changes.withColumn(
        "step", expr(f"explode(sequence(-{radius}, {radius}))")
    )
    bucket = col("cell") + interval_literal(bucket_size) * col("step")
    return with_offsets.groupBy("customer_id", bucket.alias("cell")).agg(
        expr("min(abs(step)) AS away")
    )
