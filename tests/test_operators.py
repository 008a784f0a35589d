"""Test the generic operators against window and brute-force references on skewed data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    length,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from tests import brute_force
from tests.support import assert_same_rows, at, to_sorted_tuples
from tillhouse.functions.dates import is_within_duration
from tillhouse.operators import graph, joins, markov
from tillhouse.operators.graph import connected_components, page_rank
from tillhouse.operators.joins import lookup, find_orphans, tiled_join
from tillhouse.operators.ordered import (
    as_of_join,
    with_lag_and_lead,
    with_lead_within,
    with_running_totals,
)
from tillhouse.operators.overlap import (
    SMALL_GROUP_SIZE,
    find_frequent_itemsets,
    find_overlapping_pairs,
)
from tillhouse.operators.rows import latest_per_key, drop_rows_with_nulls
from tillhouse.operators.spelling import find_pairs_one_edit_apart
from tillhouse.runtime import checkpoint, create_local_dataframe

# Spark settings that make a few thousand rows get the same query plan as billions would.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


def max_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(0)
    timestamps = [
        at("2026-01-01") + timedelta(minutes=10 * step) for step in range(201)
    ]
    rows = [(rng.choice("aaaabcdefghi"), rng.choice(timestamps), n) for n in range(600)]
    return create_local_dataframe(
        spark, rows, "key string, time timestamp, number long"
    )


def test_find_orphans_includes_null_keys_and_case_mismatches(spark):
    child_df = create_local_dataframe(
        spark, [("a",), ("A",), ("A",), (None,)], "parent string"
    )
    parent_df = create_local_dataframe(spark, [("a",), ("a",), (None,)], "name string")
    assert_same_rows(
        find_orphans(child_df, parent_df, "parent", "name"), [("A",), ("A",), (None,)]
    )
    assert_same_rows(find_orphans(child_df, child_df, "parent"), [(None,)])


def test_find_orphans_matches_keys_across_numeric_types(spark):
    child_df = create_local_dataframe(spark, [(1,), (7,)], "parent int")
    assert_same_rows(find_orphans(child_df, spark.range(3), "parent", "id"), [(7,)])


def test_drop_rows_with_nulls_keeps_nan_and_empty_strings(spark):
    df = create_local_dataframe(
        spark, [("", float("nan")), ("a", None)], "text string, number double"
    )
    assert drop_rows_with_nulls(df, "text", "number").count() == 1
    assert drop_rows_with_nulls(df).count() == 2


def test_latest_per_key_keeps_entire_row_and_breaks_ties(spark):
    rows = [
        ("k", None, "z", "z"),
        ("k", 1, "z", "z"),
        ("k", 2, None, "z"),
        ("k", 2, "a", None),
    ]
    versions_df = create_local_dataframe(
        spark, rows, "key string, version int, first string, second string"
    )
    assert_same_rows(
        latest_per_key(versions_df, ["key"], ["version"]), [("k", 2, "a", None)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_splits_skewed_key_unlike_plain_join(spark, settings, how):
    df = spark.range(0, 30_000, 1, 16).selectExpr("id", "if(id < 10000, 0, id) AS key")
    counts_df = df.groupBy("key").count()
    with settings(LARGE_DATA_CONF):
        assert max_partition_share(df.join(counts_df, "key", how)) > 0.33
        assert max_partition_share(lookup(df, counts_df, "key", how)) < 0.1


def test_tiled_join_distributes_key_skewed_on_both_sides(spark, settings, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id) AS key", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    with settings(LARGE_DATA_CONF):
        joined_df = tiled_join(left_df, right_df, "key")
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert max_partition_share(joined_df) < 0.2


def test_lag_and_lead_match_plain_window(events):
    order_by = ["time", "number"]
    window = Window.partitionBy("key").orderBy(*order_by)
    lag_col = lag("number").over(window)
    lead_col = lead("number").over(window)
    assert_same_rows(
        with_lag_and_lead(events, "key", order_by, "number"),
        events.select("*", lag_col, lead_col),
    )

    horizon = timedelta(minutes=30)
    bounded_lead_col = when(
        is_within_duration("time", lead("time").over(window), horizon), lead_col
    )
    result_df = with_lead_within(events, "key", order_by, "number", horizon)
    assert_same_rows(result_df, events.select("*", bounded_lead_col))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_plain_window(events, settings, keys):
    order_by = [desc("time"), "number"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = events.select(
        "*", row_number().over(window), F.sum("number").over(window)
    )
    with settings(LARGE_DATA_CONF):
        totals_df = with_running_totals(
            events, keys, order_by, place=lit(1), total=col("number")
        )
        assert_same_rows(totals_df, expected_df)
        assert max_partition_share(totals_df) < 0.25


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_record(events, forward):
    left_df = events.filter("number < 400")
    right_df = events.filter("number >= 400").toDF("key", "since", "value")
    right_rows = to_sorted_tuples(right_df)

    def find_nearest_record(row_key, time):
        candidates = [
            (abs(since - time), value, since)
            for key, since, value in right_rows
            if key == row_key and (since >= time if forward else since <= time)
        ]
        _, value, since = min(candidates, default=(None, None, None))
        return since, value

    expected = [
        (*row, *find_nearest_record(*row[:2])) for row in to_sorted_tuples(left_df)
    ]
    assert_same_rows(
        as_of_join(left_df, right_df, "key", "time", "since", forward), expected
    )


@pytest.fixture
def burst(spark):
    """Return numbered rows that share one timestamp, half of them with key 0."""
    key = when(col("id") < 3000, 0).otherwise(col("id") % 100 + 1)
    return spark.range(0, 6000, 1, 8).select(
        key.alias("key"), lit(at("2026-01-01")).alias("time"), col("id").alias("number")
    )


def test_lag_and_lead_avoid_skew_on_identical_timestamps(burst, settings):
    order_by = ["time", "number"]
    window = Window.partitionBy("key").orderBy(*order_by)
    lag_col = lag("number").over(window)
    lead_col = lead("number").over(window)
    with settings(LARGE_DATA_CONF):
        lag_lead_df = with_lag_and_lead(burst, "key", order_by, "number")
        bounded_lead_df = with_lead_within(
            burst, "key", order_by, "number", timedelta(minutes=30)
        )
        assert_same_rows(lag_lead_df, burst.select("*", lag_col, lead_col))
        assert_same_rows(bounded_lead_df, burst.select("*", lead_col))
        assert (
            max(max_partition_share(lag_lead_df), max_partition_share(bounded_lead_df))
            < 0.2
        )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_avoids_skew_on_identical_timestamps(burst, settings, forward):
    right_df = burst.toDF("key", "since", "value")
    expected_df = burst.select(
        "*", "time", F.min("number").over(Window.partitionBy("key"))
    )
    with settings(LARGE_DATA_CONF):
        joined_df = as_of_join(burst, right_df, "key", "time", "since", forward)
        assert_same_rows(joined_df, expected_df)
        assert max_partition_share(joined_df) < 0.2


def test_lag_and_lead_cross_single_row_range_partitions(spark, settings):
    rows = [(None, 1), (None, 2), ("a", 3), ("a", 4), ("a", 5), ("b", 6)]
    lag_lead_pairs = [(None, 2), (1, None), (None, 4), (3, 5), (4, None), (None, None)]
    with settings(LARGE_DATA_CONF):
        result_df = with_lag_and_lead(
            create_local_dataframe(spark, rows, "key string, n long"), "key", ["n"], "n"
        )
        assert_same_rows(
            result_df,
            [row + pair for row, pair in zip(rows, lag_lead_pairs, strict=True)],
        )


def create_memberships_df(spark, groups):
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    return checkpoint(create_local_dataframe(spark, rows, "group long, item long"))


@pytest.mark.parametrize(
    "needed",
    [lambda a, b: a * 0 + 3, lambda a, b: (a + b) / 4],
    ids=["fixed", "relative"],
)
def test_overlapping_pairs_are_exact_with_large_groups(spark, needed):
    rng = random.Random(0)
    group_sizes = [
        200,
        150,
        60,
        60,
        45,
        SMALL_GROUP_SIZE + 1,
        SMALL_GROUP_SIZE,
        *[1, 2, 5] * 60,
    ]
    groups = [sorted(rng.sample(range(200), size)) for size in group_sizes]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    expected = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if min(item_counts[a], item_counts[b]) >= 3
        and n >= needed(item_counts[a], item_counts[b])
    ]
    assert_same_rows(
        find_overlapping_pairs(create_memberships_df(spark, groups), needed, 3),
        expected,
    )


def test_frequent_itemsets_have_no_size_limit(spark):
    groups = [range(7), range(7), range(3, 9), range(3, 9), range(3000)]
    itemsets = {
        itemset
        for group in groups[:4]
        for n in range(2, 8)
        for itemset in combinations(group, n)
    }
    expected = [
        (list(itemset), sum(set(itemset) <= set(group) for group in groups))
        for itemset in itemsets
    ]
    result_df = find_frequent_itemsets(create_memberships_df(spark, groups), 3)
    assert_same_rows(result_df.select(sort_array("items"), "shared"), expected)


def test_pairs_one_edit_apart_match_brute_force(spark):
    rng = random.Random(0)
    texts = {"".join(rng.choices("ab😀", k=rng.randint(1, 5))) for _ in range(150)}
    texts |= {"x" * 400 + suffix for suffix in ("", "a", "b", "ab")}
    texts |= {"y" + "x" * 400, "xy" + "x" * 398}
    rows = [(rng.choice("AAAB"), text) for text in sorted(texts)]
    expected = [
        (scope, a, b)
        for scope, a in rows
        for other_scope, b in rows
        if scope == other_scope and a != b and brute_force.at_most_one_edit(a, b)
    ]
    duplicated_df = create_local_dataframe(spark, rows * 2, "scope string, text string")
    assert_same_rows(
        find_pairs_one_edit_apart(duplicated_df, "scope", "text"), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(999, leaf) for leaf in range(400, 700)]
    random_edges = [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(60)]
    edges = chain_edges + star_edges + random_edges * 2
    expected = [
        (node, min(component))
        for node, component in brute_force.components(edges).items()
    ]
    assert_same_rows(
        connected_components(create_local_dataframe(spark, edges, "a long, b long")),
        expected,
    )


@pytest.mark.parametrize(
    "limit", [graph.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_page_rank_meets_tolerance_on_slowly_mixing_graph(spark, monkeypatch, limit):
    monkeypatch.setattr(graph, "BROADCAST_BYTES", limit)
    weights = {
        **dict.fromkeys(pairwise(range(30)), 1),
        (29, 28): 1,
        (0, 40): 9,
        (41, 40): 2,
    }
    nodes = list(range(45))
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = page_rank(
        create_local_dataframe(spark, [(node,) for node in nodes], "node long"),
        create_local_dataframe(spark, edges, "source long, target long, weight long"),
    )
    assert_same_rows(
        scores_df, brute_force.page_rank(nodes, weights).items(), tolerance=1e-3
    )


def test_page_rank_splits_high_degree_node_across_tasks(spark, settings, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(graph, "_LINKS_PER_TASK", 8)
    weights = {**{(0, leaf): leaf for leaf in range(1, 60)}, (59, 0): 1}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores_df = page_rank(
            spark.range(60).toDF("node"),
            create_local_dataframe(
                spark, edges, "source long, target long, weight long"
            ),
        )
    expected = brute_force.page_rank(list(range(60)), weights)
    assert_same_rows(scores_df, expected.items(), tolerance=1e-3)


def test_page_rank_broadcasts_no_rows_for_large_graph(spark, settings):
    num_pairs = 15_000
    edges_df = spark.range(num_pairs).selectExpr(
        "2 * id as source", "2 * id + 1 as target", "1 as weight"
    )
    # This limit makes any non-empty broadcast fail.
    with settings({"spark.sql.maxBroadcastTableSize": "1"}):
        scores = to_sorted_tuples(
            page_rank(spark.range(2 * num_pairs).toDF("node"), edges_df)
        )
    expected = [
        (node, (1.85 if node % 2 else 1) / (2.85 * num_pairs))
        for node in range(2 * num_pairs)
    ]
    assert_same_rows(scores, expected, tolerance=1e-3)


@pytest.mark.parametrize("tile_states", [markov.TILE_STATES, 4])
def test_removal_effects_match_brute_force(spark, tile_states):
    paths = ["SaG"] * 60 + ["SbL"] * 60 + ["SaabG", "SbaL", "ScL", "SbG"]
    counts = Counter(transition for path in paths for transition in pairwise(path))
    rows = [(*transition, count) for transition, count in counts.items()]
    transitions_df = create_local_dataframe(
        spark, rows, "source string, target string, count long"
    )
    effects = dict(
        to_sorted_tuples(
            markov.compute_removal_effects(transitions_df, "S", "G", tile_states)
        )
    )
    baseline = brute_force.absorption_probability(counts, "S", "G")
    for state in "abc":
        expected = (
            1
            - brute_force.absorption_probability(counts, "S", "G", without=state)
            / baseline
        )
        assert effects.get(state, 0) == pytest.approx(expected, abs=1e-10)


def test_removal_effects_with_many_states_and_high_weight_cycles(spark):
    start, goal, lost = 600, 601, 602
    rng = np.random.default_rng(1)
    paths = [[start, *rng.integers(600, size=4), goal + i % 2] for i in range(3000)]
    counts = np.zeros((603, 603))
    np.add.at(
        counts,
        tuple(
            np.array([transition for path in paths for transition in pairwise(path)]).T
        ),
        1,
    )
    counts[0, 0] = counts[1, 599] = counts[599, 1] = 10**6
    rows = [(str(a), str(b), int(counts[a, b])) for a, b in np.argwhere(counts)]
    transitions_df = create_local_dataframe(
        spark, rows, "source string, target string, count long"
    )
    effects = dict(
        to_sorted_tuples(
            markov.compute_removal_effects(transitions_df, str(start), str(goal))
        )
    )

    def conversion_probability(removed_state):
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transition_matrix[removed_state] = 0
        return np.linalg.solve(np.eye(603) - transition_matrix, np.arange(603) == goal)[
            start
        ]

    for state in (0, 1, 300, 599):
        assert effects[str(state)] == pytest.approx(
            1 - conversion_probability(state) / conversion_probability(lost)
        )


def test_pairs_one_edit_apart_with_very_long_strings(spark):
    texts = ["x" * 100_000, "x" * 99_999, "x" * 50_000 + "y" + "x" * 50_000]
    df = create_local_dataframe(
        spark, [(1, text) for text in texts], "scope int, text string"
    )
    pairs_df = find_pairs_one_edit_apart(df, "scope", "text").select(
        length("text"), length("other_text")
    )
    lengths = [(99_999, 100_000), (100_000, 100_001)]
    assert_same_rows(pairs_df, [*lengths, *map(reversed, lengths)])
