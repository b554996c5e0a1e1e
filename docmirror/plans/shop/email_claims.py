"""Resolve a sequence of email changes under the unique constraint on customer emails.

A *claim* succeeds if no other customer holds the email at that time, which depends recursively
on other customers' earlier claims. Most claims are resolved without a replay: a claim is
rejected if an earlier holder is certain to still have the email, and granted if none can still
have it. This covers most claims on hot keys, whether emails or customers. The remaining claims
are split into connected components, which are replayed in parallel. Within a component each
outcome may depend on the previous one, so a single task processes its claims in order.

An *event* is a stored email or a claim. ``place`` is its position in the sequence, and
``until`` is an upper bound on the position at which its customer switches to another email.
"""

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit

from docmirror.functions.times import epoch_micros
from docmirror.functions.values import first_matching_label
from docmirror.operators.components import link_by_shared_value
from docmirror.operators.keyed import union_all
from docmirror.operators.skew import skew_join, get_shuffle_partitions
from docmirror.operators.staging import stage
from docmirror.operators.timeline import Timeline, greatest, least, nearest, total

# Another pass justifies its shuffles only if the last one resolved this fraction of open claims.
_MIN_RESOLVED_FRACTION = 0.1
_MIN_POSITION = f"array({-(2**62)}L, 0L)"
_MAX_POSITION = f"array({2**62}L, 0L)"


def find_rejected_claims(customers: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the ``statement_id`` of each rejected claim.

    ``claims`` has ``statement_id``, ``executed_at``, the customer's ``id`` and the ``email``.
    """
    position = array(epoch_micros(col("executed_at")), "statement_id")
    stored = customers.join(claims.select("email").distinct(), "email", "left_semi")
    events = union_all(
        [
            stored.selectExpr(
                "id", "email", f"{_MIN_POSITION} AS place", "'granted' AS state"
            ),
            claims.select(
                "id", "email", position.alias("place"), lit("open").alias("state")
            ),
        ]
    )
    events = stage(events.withColumn("until", expr(_MAX_POSITION)))

    rejected = []
    while True:
        evaluated = stage(_resolve_independent_claims(_get_contested_events(events)))
        rejected.append(
            evaluated.filter("state = 'refused'").selectExpr("place[1] AS statement_id")
        )
        events = evaluated.filter("state != 'refused'")
        progress = evaluated.selectExpr(
            "count_if(was_open)", "count_if(state = 'open')"
        )
        open_before, open_after = progress.first()
        if (
            not open_after
            or open_before - open_after < _MIN_RESOLVED_FRACTION * open_before
        ):
            break
    if open_after:
        rejected.append(
            stage(_replay(_with_connected_components(_get_contested_events(events))))
        )
    return union_all(rejected)


def _get_contested_events(events: DataFrame) -> DataFrame:
    """Return events for emails with an open claim, with bounds on when each email is released."""
    by_customer = Timeline.of(events, "id", ["place"]).scan(
        next_event=nearest(col("place"), after=True),
        next_grant=nearest(expr("if(state = 'granted', place, NULL)"), after=True),
    )
    bounded = by_customer.rows.selectExpr(
        "id",
        "email",
        "place",
        "state",
        "least(until, next_grant) AS until",
        "least(until, next_event) AS at_least_until",
    )
    contested_emails = events.filter("state = 'open'").select("email").distinct()
    return stage(
        skew_join(
            bounded,
            contested_emails,
            "email",
            "left_semi",
            spread="place",
            drawn_from=events,
        )
    )


def _resolve_independent_claims(events: DataFrame) -> DataFrame:
    """Resolve the open claims whose outcome does not depend on other open claims."""
    by_email = Timeline.of(events, "email", ["place", "id"]).scan(
        surely_held=greatest(expr("if(state = 'granted', at_least_until, NULL)")),
        maybe_held=greatest(col("until")),
        highest_holder=greatest(col("id")),
        lowest_holder=least(col("id")),
        stored_holders=total(expr(f"int(place = {_MIN_POSITION})")),
    )
    is_open = col("state") == "open"
    is_available = expr("maybe_held IS NULL OR maybe_held < place")
    is_uncontested = expr("highest_holder = id AND lowest_holder = id")
    is_sole_holder = expr("surely_held = place AND stored_holders <= 1")
    state = first_matching_label(
        refused=is_open & expr("surely_held > place"),
        granted=~is_open | is_available | is_uncontested | is_sole_holder,
        open=lit(True),
    )
    return by_email.rows.select(
        "id", "email", "place", "until", is_open.alias("was_open"), state.alias("state")
    )


def _with_connected_components(events: DataFrame) -> DataFrame:
    """Add a ``group`` column so that no two groups share a customer or an email."""
    components = link_by_shared_value(
        events.select("id", "email").distinct(), "id", "email"
    )
    joined = skew_join(events, stage(components), "id", "left", spread="place")
    return joined.withColumn("group", coalesce("component", "id"))


def _replay(events: DataFrame) -> DataFrame:
    """Replay each group's events in order, keeping only its current email holders in memory."""

    def replay_partition(batches):
        current_group = None
        holders_by_email = {}
        email_by_customer = {}
        for batch in batches:
            rejected = []
            for group, customer_id, email, position, until, state in zip(
                *batch.to_pydict().values()
            ):
                if group != current_group:
                    current_group = group
                    holders_by_email = {}
                    email_by_customer = {}
                holders = holders_by_email.setdefault(email, {})
                if state == "open":
                    if any(
                        end > position
                        for holder_id, end in holders.items()
                        if holder_id != customer_id
                    ):
                        rejected.append(position[1])
                        continue
                    holders.clear()
                holders_by_email.get(email_by_customer.get(customer_id), {}).pop(
                    customer_id, None
                )
                holders[customer_id], email_by_customer[customer_id] = until, email
            yield pyarrow.record_batch(
                {"statement_id": pyarrow.array(rejected, pyarrow.int64())}
            )

    projected = events.select("group", "id", "email", "place", "until", "state")
    partitioned = projected.repartition(
        get_shuffle_partitions(events.sparkSession), "group"
    )
    sorted_events = partitioned.sortWithinPartitions("group", "place")
    return sorted_events.mapInArrow(replay_partition, "statement_id bigint")
