import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from reelstar.operators import profiling
from reelstar.operators.joins import find_orphans
from reelstar.operators.keys import assign_keys, smallest_per_key
from reelstar.operators.lists import explode_ordered, explode_roles
from reelstar.operators.pairs import find_recurring_pairs
from reelstar.operators.ranking import top_k
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    make_df,
    collect_sorted,
    settings,
)


@pytest.mark.parametrize("partitions", [1, 5])
def test_keys_are_dense_and_follow_code_point_order(spark, partitions):
    ids = [f"tt{number * 7919 % 1000}" for number in range(3000)] + [
        "🎬",
        "￿",
        "",
        "TT1",
    ]
    df = make_df(spark, [(value,) for value in [*ids, None]], "id string").repartition(
        partitions
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        keyed_df = assign_keys(df, ["id"], "key", after=10)
    assert keyed_df.rdd.getNumPartitions() > 1
    assert collect_sorted(keyed_df) == list(enumerate([None, *sorted(ids)], start=11))


def test_assign_keys_spreads_skewed_duplicates_across_partitions(spark):
    skewed_id = when(col("id") % 3 > 0, -1).otherwise(col("id")).alias("id")
    df = spark.range(30_000, numPartitions=16).select(skewed_id)
    keyed_df = assign_keys(df, ["id"], "key", ranges=8)
    partition_sizes = dict(keyed_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < 6000
    assert [key for key, _ in collect_sorted(keyed_df)] == list(range(1, 30_001))


def test_assign_keys_handles_empty_input(spark):
    assert assign_keys(spark.range(9).filter("id < 0"), ["id"], "key").collect() == []


def test_deduplication_keeps_entire_smallest_row_per_key(spark):
    rows = [
        ("a", 2, "x"),
        ("a", 1, "z"),
        ("a", 1, "y"),
        (None, 5, None),
        (None, None, "w"),
    ]
    deduplicated_df = smallest_per_key(
        make_df(spark, rows, "key string, n int, text string"), ["key"]
    )
    assert_rows(deduplicated_df, [("a", 1, "y"), (None, None, "w")])


def test_find_orphans_includes_null_keys(spark):
    child_df = make_df(spark, [(1,), (2,), (2,), (None,)], "key int")
    parent_df = make_df(spark, [(1,), (1,), (None,)], "other int")
    assert collect_sorted(find_orphans(child_df, "key", parent_df)) == [
        (2,),
        (2,),
        (None,),
    ]


def test_explode_ordered_preserves_positions(spark):
    lists_df = make_df(
        spark, [(1, "Drama,, Comedy"), (2, "Unknown")], "key int, list string"
    )
    items_df = explode_ordered(lists_df, "key", "list", "position", "item")
    assert collect_sorted(items_df) == [(1, 0, "Drama"), (1, 2, "Comedy")]


def test_explode_roles_preserves_duplicates(spark):
    lists_df = make_df(
        spark, [(1, "p, p,", "p"), (2, "Unknown", "")], "key int, a string, b string"
    )
    items_df = explode_roles(
        lists_df, "key", {"first": "a", "second": "b"}, "role", "item"
    )
    assert collect_sorted(items_df) == [
        (1, "first", "p"),
        (1, "first", "p"),
        (1, "second", "p"),
    ]


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(spark, k):
    df = spark.range(4000, numPartitions=4).withColumn("half", col("id") % 2)
    expected = [
        (4000 - 2 * rank + half, half, rank)
        for half in (0, 1)
        for rank in range(1, k + 1)
    ]
    assert_rows(top_k(df, [desc("id")], k, by=["half"]), expected)


@pytest.mark.parametrize("min_shared", [1, 3])
def test_recurring_pairs_are_complete_with_skewed_groups(spark, min_shared):
    randrange = random.Random(1).randrange
    skewed_rows = [(group, member) for group in (100, 101) for member in range(40)]
    left, right = (
        [(randrange(25), randrange(40)) for _ in range(60)] + skewed_rows
        for _ in range(2)
    )
    cooccurrences = {
        (group, a, b)
        for group, a in left
        for right_group, b in right
        if group == right_group
    }
    pair_counts = Counter(row[1:] for row in cooccurrences)

    input_dfs = (
        make_df(spark, rows, "group int, member int") for rows in (left, right)
    )
    actual = collect_sorted(
        find_recurring_pairs(*input_dfs, min_shared, crowded_pairs=10)
    )

    assert len(actual) == len(set(actual))
    assert (
        {row for row in cooccurrences if pair_counts[row[1:]] >= min_shared}
        <= set(actual)
        <= cooccurrences
    )
    assert min_shared == 1 or len(actual) < len(cooccurrences) / 4


def test_skewed_groups_pair_only_frequent_members_and_split_across_partitions(spark):
    left = [
        (group, member) for group in range(3) for member in [*range(40), 100 + group]
    ]
    right = [
        (group, member) for group in range(3) for member in range(60 + 20 * (group < 2))
    ]
    input_dfs = (
        make_df(spark, rows, "group int, member int") for rows in (left, right)
    )
    pairs = find_recurring_pairs(*input_dfs, 3, crowded_pairs=100).withColumn(
        "task", spark_partition_id()
    )
    pairs = collect_sorted(pairs)

    assert [row[:3] for row in pairs] == list(product(range(3), range(40), range(60)))
    pairs_per_task = Counter(task for group, _, _, task in pairs if group == 2)
    assert max(pairs_per_task.values()) < 40 * 60 / 3


def test_profiles_list_columns_of_empty_table(spark):
    empty_df = make_df(spark, [], "a string")
    assert collect_sorted(profiling.profile_columns(empty_df)) == [
        ("a", 0, 0, None, 0, None, 0, 0, 0, False)
    ]
    assert collect_sorted(profiling.profile_lists(empty_df, ["a"])) == [
        ("a", 0, None, None, None, 0)
    ]
    assert collect_sorted(profiling.profile_key(empty_df, ["a"])) == [
        ("a", 0, 0, 0, 0, True)
    ]
    assert collect_sorted(profiling.estimate_cardinalities(empty_df)) == [("a", 0, 0)]
    assert collect_sorted(profiling.find_numeric_columns(empty_df)) == [
        ("a", 0, 0, False)
    ]


def test_column_is_not_numeric_at_exactly_80_percent_threshold(spark):
    df = make_df(
        spark, [(value,) for value in ["1", "2.5", " -3 ", "4", "x", "\\N"]], "a string"
    )
    assert collect_sorted(profiling.find_numeric_columns(df)) == [("a", 5, 4, False)]
