"""Resolve a wait-for graph in which each holder releases its value once the one it wants is free.

A direct simulation needs one iteration per edge of the longest chain. Pointer jumping halves
the chains instead: in each iteration, a holder skips past a value whose own holders all wait
for the same value. A holder's release round is ``earliest``, or ``steps`` rounds after the
value in ``wants`` is released, whichever is later. A holder is resolved once ``wants`` is null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from docmirror.operators.keyed import union_all
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import stage

_NEVER_RELEASED = f"{2**61}L"


def compute_release_rounds(holders: DataFrame) -> DataFrame:
    """Compute ``turn``, the 1-based round in which each holder releases its value; null if never.

    ``holders`` has ``id``, ``holds`` (the current value) and ``wants`` (the requested value, or
    null if no change is needed). In each round, a holder switches to its requested value if
    that value was free at the start of the round.
    """
    state = stage(
        holders.selectExpr(
            "id",
            "holds",
            "wants",
            "1L AS steps",
            f"if(wants IS NULL, {_NEVER_RELEASED}, 1) AS earliest",
        )
    )
    resolved, previous_count = [], None
    while True:
        resolved.append(state.filter("wants IS NULL"))
        pending = state.filter("wants IS NOT NULL")
        pending_count = pending.count()
        # If an iteration resolves nothing, all remaining holders are blocked by a cycle,
        # directly or transitively.
        if pending_count in (0, previous_count):
            break
        state = stage(_jump_pointers(pending, union_all([*resolved, pending])))
        previous_count = pending_count
    return union_all([*resolved, pending]).selectExpr(
        "id",
        "holds",
        f"if(wants IS NULL AND earliest < {_NEVER_RELEASED}, earliest, NULL) AS turn",
    )


def _jump_pointers(pending: DataFrame, all_holders: DataFrame) -> DataFrame:
    value_states = all_holders.groupBy("holds").agg(
        F.max("earliest").alias("held_until"),
        F.min("wants").alias("next"),
        expr("min(wants) = max(wants) AS unanimous"),
        expr("max(if(wants IS NULL, NULL, steps)) AS next_steps"),
    )
    value_states = value_states.withColumnRenamed("holds", "wants")
    joined = skew_join(pending, value_states, "wants", "left", spread="id").withColumn(
        "earliest",
        expr(
            f"least(greatest(earliest, steps + coalesce(held_until, 0)), {_NEVER_RELEASED})"
        ),
    )
    return joined.selectExpr(
        "id",
        "holds",
        f"""CASE WHEN next IS NULL OR earliest = {_NEVER_RELEASED} THEN NULL
                 WHEN unanimous THEN next ELSE wants END AS wants""",
        f"if(unanimous, least(steps + next_steps, {_NEVER_RELEASED}), steps) AS steps",
        "earliest",
    )
