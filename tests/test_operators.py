"""Tests for the generic operators against brute-force implementations on random, skewed data."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from daybook.operators import day_sets, graphs, ranks, skew, spans
from daybook.operators.changes import (
    added_rows,
    get_updated_or_deleted_keys,
    compute_net_changes,
)
from daybook.operators.frames import null_safe_anti_join
from daybook.operators.running import (
    after,
    as_of_join,
    before,
    add_running_aggregates,
    inclusive_scan,
)
from tests.support import at, create_df, sort_rows, collect_sorted

KEYS = ["hot"] * 6 + ["a", "b", ""]
EPOCH = date(1970, 1, 1)


@pytest.fixture
def rng():
    return random.Random(11)


def day(number):
    return EPOCH + timedelta(number)


def aggregate_non_null(agg_func, values):
    non_null_values = [value for value in values if value is not None]
    return agg_func(non_null_values) if non_null_values else None


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, rng, block_size):
    rows = [
        (rng.choice(KEYS), i, rng.choice([None, *range(-9, 9)])) for i in range(200)
    ]
    value_col = F.col("value")
    result_df = add_running_aggregates(
        create_df(spark, "key string, position int, value int", rows),
        ["key"],
        ["position"],
        F.floor(F.col("position") / block_size),
        total=inclusive_scan(F.sum, value_col),
        high=before(F.max, value_col),
        low=after(F.min, value_col),
    )
    assert collect_sorted(result_df) == sort_rows(
        (
            key,
            position,
            value,
            aggregate_non_null(
                sum, (v for k, p, v in rows if k == key and p <= position)
            ),
            aggregate_non_null(
                max, (v for k, p, v in rows if k == key and p < position)
            ),
            aggregate_non_null(
                min, (v for k, p, v in rows if k == key and p > position)
            ),
        )
        for key, position, value in rows
    )


def test_as_of_join_includes_events_with_equal_timestamp(spark, rng):
    def random_key_and_timestamp():
        timestamp = at("1969-12-31 20:00") + timedelta(minutes=20 * rng.randrange(25))
        return rng.choice([*KEYS, None]), rng.choice([timestamp] * 9 + [None])

    events = [(*random_key_and_timestamp(), rng.randrange(100)) for _ in range(80)]
    probes = [(*random_key_and_timestamp(), probe_id) for probe_id in range(150)]
    result_df = as_of_join(
        create_df(spark, "key string, at timestamp, probe int", probes),
        create_df(spark, "key string, at timestamp, amount int", events),
        ["key"],
        "at",
        "probe",
        amount=F.sum,
    )

    def get_amounts_as_of(key, as_of):
        return (
            n
            for k, t, n in events
            if None not in (k, t, as_of) and k == key and t <= as_of
        )

    assert collect_sorted(result_df) == sort_rows(
        (*row, aggregate_non_null(sum, get_amounts_as_of(*row[:2]))) for row in probes
    )


def test_salted_join_and_aggregation_match_unsalted_results(spark, rng):
    rows = [(rng.choice([*KEYS, None]), row_id) for row_id in range(300)]
    skewed_df = create_df(spark, "key string, id int", rows)
    labels = {"hot": "H", "": "E", "unused": "U"}
    lookup_df = create_df(
        spark, "key string, label string", [*labels.items(), (None, "never")]
    )
    group_sizes = Counter(key for key, _ in rows if key is not None)

    joined_df = skew.salted_left_join(skewed_df, lookup_df, ["key"], "id")
    aggregated_df = skew.with_group_aggregates(
        skewed_df, ["key"], "id", size=(F.sum, F.lit(1))
    )

    assert collect_sorted(joined_df) == sort_rows(
        (*row, labels.get(row[0])) for row in rows
    )
    assert collect_sorted(aggregated_df) == sort_rows(
        (*row, group_sizes.get(row[0])) for row in rows
    )


def test_skewed_semi_join_matches_hot_and_non_hot_keys(spark, rng, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    rows = [
        (rng.randrange(3), rng.choice([*KEYS, *["warm"] * 6, None])) for _ in range(300)
    ]
    keys_df = create_df(spark, "key string", [("hot",), ("a",), (None,)])
    result_df = skew.skewed_semi_join(
        create_df(spark, "value int, key string", rows), keys_df, "key"
    )
    assert collect_sorted(result_df) == sort_rows(
        row for row in rows if row[1] in ("hot", "a")
    )


def test_flag_first_marks_one_row_per_key_despite_duplicates(spark, rng):
    rows = [(rng.choice(KEYS), rng.randrange(3)) for _ in range(300)]
    duplicates_df = create_df(spark, "key string, value int", rows)
    flagged_rows = collect_sorted(
        skew.flag_first(duplicates_df, ["key"], [F.asc("value")], "first")
    )
    assert [row[:2] for row in flagged_rows] == sort_rows(rows)
    assert [row[:2] for row in flagged_rows if row[2]] == sort_rows(
        (key, min(value for k, value in rows if k == key)) for key in set(KEYS)
    )


def test_sum_spans_matches_daily_aggregation(spark, rng):
    start_offsets = [rng.randrange(-40, 40) for _ in range(60)]
    rows = [
        (
            rng.choice(KEYS),
            day(start),
            day(start + rng.randint(1, 9)),
            rng.randrange(-2, 3),
            5,
        )
        for start in start_offsets
    ]
    spans_df = create_df(
        spark, "key string, valid_from date, valid_to date, level int, fee int", rows
    )
    summed_df = spans.sum_spans(
        spans_df, ["key"], {"level": F.col("level")}, {"fee": F.col("fee")}
    )

    expected = []
    for key in set(KEYS):
        for current_day in map(day, range(-40, 50)):
            if active_spans := [
                row for row in rows if row[0] == key and row[1] <= current_day < row[2]
            ]:
                fees = sum(row[4] for row in active_spans if row[1] == current_day)
                expected.append(
                    (
                        current_day,
                        key,
                        len(active_spans),
                        sum(row[3] for row in active_spans),
                        fees,
                    )
                )
    daily_df = spans.expand_days(summed_df.where("members > 0"), ["fee"], other_days=0)
    assert collect_sorted(daily_df) == sort_rows(expected)


def test_day_sets_round_trip_and_count_rolling_distinct_keys(spark, rng):
    rows = [(rng.choice(KEYS), day(rng.randrange(-100, 100))) for _ in range(40)]
    packed_df = day_sets.pack_days(
        create_df(spark, "key string, day date", rows * 2), ["key"]
    )
    assert collect_sorted(day_sets.unpack_days(packed_df)) == sort_rows(set(rows))

    window_days = {"today": 1, "week": 7, "block_long": 32}
    counts_df = day_sets.count_by_day(
        day_sets.extend_days(packed_df, ["key"], window_days), list(window_days)
    )
    expected = [
        (
            current_day,
            *(
                len({k for k, d in rows if 0 <= (current_day - d).days < n})
                for n in window_days.values()
            ),
        )
        for current_day in map(day, range(-100, 140))
    ]
    assert collect_sorted(counts_df) == [row for row in expected if row[-1]]


@pytest.mark.parametrize(
    ("extra", "repeated"),
    [
        ([], False),
        ([("a", day(-1))], True),
        ([("a", None)], True),
        ([(None, day(31))], True),
    ],
)
def test_detects_duplicate_days_per_key(spark, extra, repeated):
    rows = [
        (key, current_day)
        for key in ("a", None)
        for current_day in [None, *map(day, range(-40, 40))]
    ]
    daily_df = create_df(spark, "key string, day date", rows + extra)
    assert day_sets.has_repeated_days(daily_df, ["key"], "day") is repeated


def test_exact_median(spark, rng):
    rows = [
        (n % 23, rng.choice([0, 1, 1, -5, rng.randrange(10**12)])) for n in range(150)
    ]
    medians_df = ranks.exact_median(
        create_df(spark, "key int, value long", rows), ["key"], "value"
    )
    assert dict(collect_sorted(medians_df)) == {
        key: statistics.median(value for k, value in rows if k == key)
        for key in range(23)
    }


def test_connected_components_of_path_star_and_cycle_graphs(spark, rng):
    path_nodes = rng.sample(range(1000, 2000), 200)
    star_edges = [(2999, leaf) for leaf in range(2000, 2100)]
    cycle_edges = [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    edges_df = create_df(
        spark,
        "node int, neighbour int",
        [*pairwise(path_nodes), *star_edges, *cycle_edges],
    )
    components = (path_nodes, [*range(2000, 2100), 2999], [1, 2, 3])
    assert collect_sorted(graphs.connected_components(edges_df)) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_find_roots_handles_deep_tree(spark):
    edges = [(node, node - 1) for node in range(1, 70)] + [
        (leaf, 35) for leaf in range(100, 150)
    ]
    assert collect_sorted(
        graphs.find_roots(create_df(spark, "node int, parent int", edges))
    ) == [(node, 0, parent + 1) for node, parent in edges]


def test_find_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        graphs.find_roots(
            create_df(spark, "node int, parent int", [(1, 2), (2, 3), (3, 1)])
        )


def test_net_changes_are_null_safe_and_reproduce_new_snapshot(spark):
    schema = "a int, b string, value int"
    old_df = create_df(
        spark, schema, [(None, "x", 1), (1, "x", None), (2, "x", None), (None, "y", 4)]
    )
    new_df = create_df(
        spark, schema, [(None, "x", 2), (1, "x", None), (2, "x", 0), (3, "y", 4)]
    )
    changes_df = compute_net_changes(old_df, new_df, ["a", "b"])
    assert collect_sorted(changes_df) == [
        ("delete", None, "y", 4),
        ("insert", 3, "y", 4),
        ("update", None, "x", 2),
        ("update", 2, "x", 0),
    ]
    unchanged_df = null_safe_anti_join(
        old_df, get_updated_or_deleted_keys(changes_df, ["a", "b"]), ["a", "b"]
    )
    assert collect_sorted(unchanged_df.union(added_rows(changes_df))) == collect_sorted(
        new_df
    )
