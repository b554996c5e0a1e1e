"""The general building blocks, against brute force and with hot keys."""

import random
from bisect import bisect_left
from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array, spark_partition_id

from docmirror.operators.bloom import KeyFilter
from docmirror.operators.components import connected_components
from docmirror.operators.numbering import numbered
from docmirror.operators.skew import (
    HOT_KEY_SETTING,
    HotKeys,
    skew_join,
    left_join_children,
)
from docmirror.operators.ticks import TimestampIndex
from docmirror.operators.timeline import Timeline, greatest, least, nearest, total
from docmirror.operators.waiting import compute_release_rounds
from docmirror.sources.store import Store
from tests.support.tables import to_arrow_table, assert_same_rows, rows_of

TASKS = 16


def table(spark, rows, ddl):
    names = [column.split()[0] for column in ddl.split(",")]
    return spark.createDataFrame(
        to_arrow_table((dict(zip(names, row)) for row in rows), ddl), ddl
    )


def largest_partition_fraction(rows):
    sizes = [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def unaided(spark):
    """A session in which Spark neither broadcasts nor splits anything by itself."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set(HOT_KEY_SETTING, 1000)
    return session


@pytest.fixture(scope="module")
def skewed(unaided):
    """Rows of which a third have the key 1, and another third none."""
    key = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return unaided.range(9000).selectExpr("id", key)


def test_hot_keys_are_the_heavy_ones_and_may_be_null(skewed):
    hot = skewed.filter(HotKeys.find(skewed, "key").is_hot).select("key").distinct()
    assert {key for (key,) in hot.collect()} == {1, None}
    assert HotKeys.find(skewed, "id") is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_equals_a_join_and_spreads_hot_keys(unaided, skewed, how):
    labels = unaided.range(400).selectExpr("id AS key", "-id AS label")
    plain = skewed.join(labels, "key", how)
    salted = skew_join(skewed, labels, "key", how, spread="id")
    assert salted.columns == plain.columns
    assert_same_rows(rows_of(salted), rows_of(plain))
    assert largest_partition_fraction(salted) < 0.25 < largest_partition_fraction(plain)


def test_with_children_equals_a_left_join(unaided, skewed):
    parents = unaided.range(-5, 400).selectExpr("id AS key", "-id AS label")
    families = left_join_children(parents, skewed, "key", spread="id")
    assert_same_rows(rows_of(families), rows_of(parents.join(skewed, "key", "left")))
    assert largest_partition_fraction(families) < 0.25


def test_timeline_spreads_a_hot_key(skewed):
    scanned = Timeline.of(skewed, "key", ["id"]).scan(place=total(lit(1))).rows
    assert largest_partition_fraction(scanned.filter("place >= 0")) < 1.5 / TASKS


def test_timeline_equals_brute_force(any_session):
    pick = random.Random(0).choice
    keys = [1] * 9 + [None] * 5 + [*range(2, 30)]
    amounts = [None] * 9 + [-3, 0, 5, 8]
    rows = [(pick(keys), step, pick(amounts)) for step in range(200)]
    repeated = table(
        any_session, rows + rows[::3], "key bigint, step bigint, amount bigint"
    )

    folds = {
        total: sum,
        greatest: lambda seen: max(seen, default=None),
        least: lambda seen: min(seen, default=None),
        nearest: lambda seen: seen[-1] if seen else None,
    }
    cases = {
        f"{kind.__name__}_{after}": (kind, after)
        for kind in folds
        for after in (False, True)
    }

    def expected(key, step, amount):
        known = [
            (at, value)
            for owner, at, value in rows
            if owner == key and value is not None
        ]
        seen = {
            False: [value for at, value in known if at < step],
            True: [value for at, value in reversed(known) if at > step],
        }
        results = {
            name: folds[kind](seen[after]) for name, (kind, after) in cases.items()
        }
        return {"key": key, "step": step, "amount": amount, **results}

    aggregates = {
        name: kind(col("amount"), after) for name, (kind, after) in cases.items()
    }
    scanned = Timeline.of(repeated, "key", ["step"], distinct=True).scan(**aggregates)
    assert_same_rows(rows_of(scanned.rows), [expected(*row) for row in rows])


def test_numbered_counts_across_tasks_without_gaps(unaided):
    rows = unaided.range(3000).selectExpr("xxhash64(id) AS key")
    result = sorted(numbered(rows, "number", ["key"], start=2**40).collect())
    assert [number for _, number in result] == list(range(2**40, 2**40 + 3000))


@pytest.mark.parametrize("step", [1, 30])
@pytest.mark.parametrize(
    "minutes", [[], [4], [0, 2, 2, 6, 8], range(0, 21, 3), range(17)]
)
def test_ticks_count_the_strictly_earlier_ones(strained, minutes, step):
    def times(offsets):
        moments = [
            datetime(2025, 7, 1) + timedelta(minutes=offset * step)
            for offset in offsets
        ]
        rows = [*zip(offsets, moments), (None, None)]
        return table(strained, rows, "minute bigint, time timestamp_ntz")

    ranked = TimestampIndex(times(minutes), "time").rank(
        times(range(-1, 22)), "time", "rank"
    )
    expected = {
        minute: bisect_left(sorted(set(minutes)), minute) for minute in range(-1, 22)
    }
    assert dict(ranked.select("minute", "rank").collect()) == {**expected, None: 0}


def test_components_of_a_long_chain_a_star_and_a_cycle(any_session):
    chain = random.Random(0).sample(range(1000), 120)
    star = list(range(2000, 2060))
    cycle = [-3, -2, -1]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        (-3, -2),
        (-2, -1),
    ]
    found = connected_components(
        table(any_session, [*edges, (-1, -3)], "a bigint, b bigint")
    )
    members = found.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in members.collect()) == [
        cycle,
        sorted(chain),
        star,
    ]


def test_release_turns_follow_long_chains_and_stop_at_cycles(spark):
    chain = [(link, f"value {link}", f"value {link - 1}") for link in range(1, 201)]
    swap = [(301, "a", "b"), (302, "b", "a"), (303, "c", "a")]
    dead_end = [(401, "d", None), (402, "e", "d")]
    shared = [(501, "f", "value 3"), (502, "f", "value 9"), (503, "g", "f")]
    holders = table(
        spark, chain + swap + dead_end + shared, "id long, holds string, wants string"
    )
    assert dict(compute_release_rounds(holders).select("id", "turn").collect()) == {
        **{link: link for link in range(1, 201)},
        **dict.fromkeys([301, 302, 303, 401, 402]),
        **{501: 4, 502: 10, 503: 11},
    }


def test_release_turns_equal_playing_it_out(spark):
    chance = random.Random(0)
    holds = {key: chance.randrange(1500) for key in range(3000)}
    wants = {
        key: value - chance.choice([1, 1, 2, 3, 5, 8, -1])
        for key, value in holds.items()
    }
    turns, waiting = dict.fromkeys(holds), set(holds)
    for turn in count(1):
        taken = {holds[key] for key in waiting}
        if not (movers := {key for key in waiting if wants[key] not in taken}):
            break
        turns.update(dict.fromkeys(movers, turn))
        waiting -= movers

    rows = zip(holds, holds.values(), wants.values())
    holders = table(spark, rows, "id long, holds long, wants long")
    assert dict(compute_release_rounds(holders).select("id", "turn").collect()) == turns


def test_a_saved_key_filter_admits_all_members_and_few_strangers(spark, tmp_path):
    members = spark.range(-50_000, 50_000, 5)
    strangers = spark.range(-49_999, 50_000, 5)
    KeyFilter.build(members, "id").save(Store(spark, str(tmp_path)))
    saved = KeyFilter.load(Store(spark, str(tmp_path)))
    assert saved.admit(members, "id").count() == 20_000
    assert saved.admit(strangers, "id").count() < 0.01 * 20_000
    assert saved.size_bytes < 2 * 20_000
