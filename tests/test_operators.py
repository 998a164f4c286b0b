from itertools import combinations
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stampbook.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from stampbook.operators.copies import add_deterministic_key, replicate_rows
from stampbook.operators.item_sets import find_frequent_itemsets
from stampbook.operators.joins import CachedPartitionedRows, SkewedRows, salted_join
from stampbook.operators.load_dates import build_load_calendar
from stampbook.operators.near_texts import (
    BUCKET_SIZE_THRESHOLD,
    find_similar_text_pairs,
)
from stampbook.operators.running import compute_exact_medians, add_running_totals
from stampbook.operators.versions import get_max_row_per_key
from stampbook.session import scoped_conf
from tests import brute_force
from tests.support import (
    collect_multiset,
    november_date,
    create_df,
    collect_rows,
    get_physical_plan,
    count_shuffled_rows,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def largest_partition_fraction(df) -> float:
    partition_sizes = collect_multiset(df, F.spark_partition_id())
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id") % 997)
    return spark.range(40_000, numPartitions=8).withColumn("key", key.cast("int"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(skewed, how):
    lookup_df = create_df(
        "key int, name string", [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (-1, "e")]
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how, spread_by="id")
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert collect_multiset(salted_df) == collect_multiset(unsalted_df)
    assert (
        largest_partition_fraction(salted_df)
        < 0.3
        < largest_partition_fraction(unsalted_df)
    )


@pytest.mark.parametrize(("size", "broadcast"), [(100, True), (100_000, False)])
def test_salted_join_broadcasts_only_within_threshold(spark, skewed, size, broadcast):
    lookup_df = spark.range(size).select(F.col("id").cast("int").alias("key"))
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = get_physical_plan(
            salted_join(skewed, lookup_df, ["key"], "left", spread_by="id")
        )
    assert ("Broadcast" in plan, "_salt" in plan) == (broadcast, not broadcast)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_many_handles_skew_on_both_sides(spark, skewed, how):
    key = F.when(F.col("id") % 2 == 0, 5).when(F.col("id") % 4 == 1, F.col("id") - 1)
    right_df = spark.range(4000, numPartitions=8).select(
        key.cast("int").alias("key"), F.lit("copy")
    )
    joined_df = SkewedRows(skewed, ["key"]).join_many(right_df, how)
    assert "_other_salt" in get_physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(right_df, "key", how)
    )


@pytest.mark.parametrize("key", ["key", "id"])
def test_partitioned_rows_shuffle_only_lookup_side_while_cached(skewed, key):
    def make_lookup(*values):
        return create_df(skewed.select(key).schema, [(value,) for value in values])

    with CachedPartitionedRows(skewed, [key], "id") as cached:
        assert bool(cached.hot_keys) == (key == "key")
        assert collect_multiset(cached.join(make_lookup(0, 9))) == collect_multiset(
            skewed.join(make_lookup(0, 9), key)
        )
        assert count_shuffled_rows(cached.join(make_lookup(5, 13))) == 2
        deferred_join_df = cached.join(make_lookup(5, 13))
    assert count_shuffled_rows(deferred_join_df) > 10_000


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="one of"):
        salted_join(skewed, skewed, ["key"], "full", spread_by="id")
    with pytest.raises(ValueError, match="same types"):
        salted_join(
            skewed, create_df("key bigint", []), ["key"], "inner", spread_by="id"
        )


def test_max_row_per_key_orders_nulls_lowest_and_strings_by_code_point():
    rows = [(1, None, "z"), (1, 0, None), (2, 1, "～"), (2, 1, "😀")]
    rows += [(3, None, None), (None, 1, "a")]
    max_rows_df = get_max_row_per_key(
        create_df("key int, a int, b string", rows), ["key"], ["a", "b"]
    )
    assert collect_multiset(max_rows_df) == collect_multiset(
        [(1, 0, None), (2, 1, "😀"), (3, None, None), (None, 1, "a")]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_sum_across_partitions(skewed, keys):
    amount = F.col("id") % 7 - 3
    expected_df = skewed.withColumn(
        "total", F.sum(amount).over(Window.partitionBy(*keys).orderBy("id"))
    )
    assert collect_multiset(
        add_running_totals(skewed, keys, ["id"], {"total": amount})
    ) == collect_multiset(expected_df)


def test_medians_are_exact():
    rng = Random(0)
    groups = {
        size: [rng.randrange(50) for _ in range(size)]
        for size in (1, 2, 3, 4, 500, 501)
    }
    df = create_df(
        "key int, value int",
        [(key, v) for key, values in groups.items() for v in values],
    )
    medians = dict(collect_rows(compute_exact_medians(df, ["key"], "value")))
    assert medians == {key: median(values) for key, values in groups.items()}


def test_replicate_rows_distributes_large_counts_across_partitions():
    counts = {"none": 0, "one": 1, "full run": 10, "just over": 11, "large": 2005}
    replicated_df = replicate_rows(
        create_df("name string, n int", counts.items()), "n", "copy", run_length=10
    )
    expected = [
        (name, n, copy) for name, n in counts.items() for copy in range(1, n + 1)
    ]
    assert collect_multiset(replicated_df) == collect_multiset(expected)
    assert largest_partition_fraction(replicated_df) < 0.35


def test_deterministic_keys_are_unique_and_stable_across_reordering_and_inserts():
    def collect_keyed_rows(rows, num_partitions):
        repartitioned_df = create_df("a string, b string", rows).repartition(
            num_partitions
        )
        return set(collect_rows(add_deterministic_key(repartitioned_df, "k")))

    rows = [
        ("x", None),
        ("x", ""),
        ("x", ""),
        (None, "x"),
        ("X", None),
        (None, None),
        (None, None),
    ]
    initial_rows = collect_keyed_rows(rows, 1)
    assert len({key for key, *_ in initial_rows}) == len(rows)
    assert collect_keyed_rows(rows[::-1], 5) == initial_rows
    extended_rows = collect_keyed_rows([*rows, ("x", ""), ("new", "row")], 2)
    assert initial_rows < extended_rows and len(extended_rows) == len(rows) + 2


def test_load_calendar_skips_dates_without_a_load():
    calendar_df = build_load_calendar(
        create_df("ins_dt date", [(november_date(n),) for n in (14, 10, 14, 11)])
    )
    assert collect_multiset(calendar_df) == collect_multiset(
        [
            (november_date(10), None, november_date(11)),
            (november_date(11), november_date(10), november_date(14)),
            (november_date(14), november_date(11), None),
        ]
    )


def test_connected_components_on_chain_star_and_random_graphs():
    rng = Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(1300, n) for n in range(1000, 1300)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(200)]
    components_df = connected_components(
        create_df("node int, other int", [*edges, *edges[:9], (5, 5)])
    )
    expected = brute_force.components(edges)
    assert collect_multiset(components_df) == collect_multiset(
        (node, min(nodes), len(nodes)) for node, nodes in expected.items()
    )


def test_shared_key_produces_one_edge_per_node(skewed):
    node_keys_df = skewed.withColumnRenamed("id", "node").filter(F.col("key") == 0)
    assert collect_multiset(build_edges_by_shared_key(node_keys_df), "other") == {
        (0,): node_keys_df.count()
    }


@pytest.mark.parametrize("crowd", [1, BUCKET_SIZE_THRESHOLD])
def test_similar_text_pairs_match_brute_force(crowd):
    rng = Random(0)

    def generate_texts(count, alphabet, lengths):
        return {
            "".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)
        }

    long_text = "".join(rng.choices("abc😀", k=150))
    blocks = {
        "crowded": generate_texts(330, "ab😀", range(6, 13)),
        "short": generate_texts(90, "abc", range(5)),
        "long": {
            long_text,
            long_text[1:-1],
            long_text[:40] + "x" + long_text[40:90] + long_text[91:],
            "xyz" + long_text,
        },
        "alone": {"a"},
    }
    expected = [
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(sorted(texts), 2)
        if (distance := brute_force.edit_distance(a, b)) <= 2
    ]
    rows = [(block, text) for block, texts in blocks.items() for text in texts]
    assert collect_multiset(
        find_similar_text_pairs(create_df("block string, text string", rows), crowd)
    ) == collect_multiset(expected)


def test_similar_text_pairs_avoid_all_pairs_comparison_with_long_common_prefix():
    rng = Random(0)
    # Each sampled character is repeated three times, so every pair has an edit distance above two.
    alphabet = [chr(0x4E00 + n) for n in range(400)]
    char_pairs = {
        (rng.choice(alphabet[:200]), rng.choice(alphabet[200:])) for _ in range(40_000)
    }
    prefix = "the long and winding avenue of the republic by the old mill at "
    texts = [prefix + first * 3 + second * 3 for first, second in sorted(char_pairs)]
    rows = [("town", text) for text in [*texts, texts[0] + "x"]]
    pairs_df = find_similar_text_pairs(create_df("block string, text string", rows))
    assert collect_rows(pairs_df) == [("town", texts[0], texts[0] + "x", 1)]


def test_frequent_itemsets_match_brute_force():
    rng = Random(0)
    baskets = [
        rng.choices(range(14), range(1, 15), k=rng.randrange(11)) for _ in range(400)
    ]
    support_counts = collect_multiset(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(set(basket)), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets = collect_rows(
        find_frequent_itemsets(create_df("basket int, item int", rows), needed=8)
    )
    assert max(len(items) for items, _ in itemsets) >= 5
    assert collect_multiset(
        (tuple(items), count) for items, count in itemsets
    ) == collect_multiset(entry for entry in support_counts.items() if entry[1] >= 8)
