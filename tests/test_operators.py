import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, spark_partition_id, when

from pricetrail.operators import bitmaps, sampling
from pricetrail.operators.aggregates import lower_median
from pricetrail.operators.components import with_connected_component
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.keys import with_row_number, with_new_keys
from pricetrail.operators.sizing import (
    BROADCAST_BYTES_SETTING,
    find_hot_keys,
    is_broadcastable,
)
from pricetrail.operators.spelling import find_one_edit_edges
from pricetrail.schemas import INT, KEY, TEXT, columns
from pricetrail.session import settings
from tests.support import make_df, collect_sorted_rows


def create_pairs_df(spark, pairs):
    return make_df(spark, columns(a=KEY, b=KEY), ({"a": a, "b": b} for a, b in pairs))


def compute_expected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(nodes[:120]),
        *((nodes[120], leaf) for leaf in nodes[120:180]),
    ]
    result_df = with_connected_component(
        spark.range(200), "id", create_pairs_df(spark, edges + edges[:5]), "component"
    )
    assert dict(result_df.collect()) == compute_expected_components(nodes, edges)


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    def is_within_one_edit(a, b):
        while a and b and a[0] == b[0]:
            a, b = a[1:], b[1:]
        return a[1:] == b[1:] or a[1:] == b or a == b[1:]

    rng = random.Random(0)
    short_texts = {
        "".join(rng.choices("abя🚗", k=rng.randint(4, 6))) for _ in range(200)
    }
    texts = [(rng.choice("pq"), text) for text in sorted(short_texts)]
    texts += [("p", "x" * 3000 + suffix) for suffix in ("a", "b", "cc")]
    rows = [
        {"id": n, "scope": scope, "text": text} for n, (scope, text) in enumerate(texts)
    ]
    names_df = make_df(spark, columns(id=KEY, scope=TEXT, text=TEXT), rows)

    edges = find_one_edit_edges(names_df, "id", "text", ["scope"]).distinct().collect()
    brute_force_edges = [
        (left["id"], right["id"])
        for left, right in itertools.combinations(rows, 2)
        if left["scope"] == right["scope"]
        and is_within_one_edit(left["text"], right["text"])
    ]
    assert len(brute_force_edges) > 30
    ids = range(len(rows))
    assert compute_expected_components(ids, edges) == compute_expected_components(
        ids, brute_force_edges
    )


def test_lower_median_is_exact_when_values_cluster_in_one_bin(spark, large_data_plans):
    rng = random.Random(0)
    groups = {
        1: [10**12 + rng.randrange(500) for _ in range(300)],
        2: [rng.randint(-(10**9), 10**9) for _ in range(51)],
        3: [7, 7, 7, 9],
        4: [0, -5],
    }
    df = create_pairs_df(
        spark, [(key, value) for key, values in groups.items() for value in values]
    )
    medians = dict(lower_median(df, ["a"], "b", "median").collect())
    assert medians == {
        key: statistics.median_low(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_hot_keys_matches_plain_join(spark, large_data_plans, how):
    df = create_pairs_df(
        spark, [(key, n) for n, key in enumerate([1, 2, None] * 20 + [3, 4])]
    )
    lookup_df = create_pairs_df(spark, [(1, 10), (3, 30), (5, 50)]).toDF("a", "c")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["a"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "a", how))


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000"])
def test_bitmaps_handle_negative_extreme_and_null_ids(spark, broadcast_bytes):
    ids = [
        -(2**63),
        -65,
        -64,
        -1,
        -1,
        0,
        5,
        63,
        63,
        64,
        70,
        70,
        70,
        200,
        2**63 - 1,
        2**63 - 1,
    ]
    pairs = [(1, n) for n in ids] + [(2, 5), (3, None), (3, None)]
    df = create_pairs_df(spark, pairs)

    counts_df = bitmaps.count_distinct_ids(
        df, ["a"], "b", "ids", {"rows": (F.sum, lit(1))}
    )
    assert collect_sorted_rows(counts_df) == [
        (1, len(set(ids)), len(ids)),
        (2, 1, 1),
        (3, 0, 2),
    ]

    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        unique_rows, candidate_rows = (
            collect_sorted_rows(split_df)
            for split_df in bitmaps.split_duplicate_candidates(df, ["a"], "b")
        )
    assert Counter(unique_rows + candidate_rows) == Counter(pairs)
    assert all(pairs.count(row) == 1 for row in unique_rows)
    assert {(1, 5), (1, 200), (2, 5)} <= set(unique_rows)


def test_overlapping_ranges_are_detected_across_bitmap_word_boundaries(spark):
    boundaries = [-65, -64, -1, 0, 63, 64, 200]
    ranges = list(itertools.combinations_with_replacement(boundaries, 2))
    cases = list(itertools.product(ranges, repeat=2))
    rows = [
        {"key": n, "low": a, "high": b} for n, case in enumerate(cases) for a, b in case
    ]
    ranges_df = make_df(spark, columns(key=INT, low=INT, high=INT), rows)
    result_df = bitmaps.find_keys_with_overlaps(
        ranges_df, "key", col("low"), col("high")
    )
    assert collect_sorted_rows(result_df) == [
        (n,) for n, ((a, b), (c, d)) in enumerate(cases) if a <= d and c <= b
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(500).select((col("id") * 7 % 500).alias("value"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_row_number(df, [desc("value")], "place")
    assert result_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_sorted_rows(result_df) == [
        (value, 500 - value) for value in range(500)
    ]


@pytest.mark.parametrize(
    "ids", [[7, 3, 12], [2**62, -(2**62), 0]], ids=["dense", "scattered"]
)
def test_new_surrogate_keys_are_consecutive(spark, ids):
    df = create_pairs_df(spark, [(0, 0), *itertools.product([2, 1], ids)])
    df = df.withColumn("key", when(col("a") == 0, 100).cast(KEY))
    keyed_df, last_key = with_new_keys(df, "key", 100, ["a", "b"])
    keys = [row.key for row in keyed_df.orderBy("a", "b").collect()]
    assert (keys, last_key) == (list(range(100, 107)), 106)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    cars_df = spark.range(1000)
    sampled_rows = collect_sorted_rows(sampling.sample_n(cars_df, "id", 10, seed=1))
    assert len(set(sampled_rows)) == 10
    assert sampled_rows == collect_sorted_rows(
        sampling.sample_n(cars_df.repartition(7), "id", 10, seed=1)
    )
    assert sampled_rows != collect_sorted_rows(
        sampling.sample_n(cars_df, "id", 10, seed=2)
    )
    assert sampling.sample_n(spark.range(3), "id", 10, seed=1).count() == 3


def test_sampling_hash_selects_keys_uniformly(spark):
    hashes_df = spark.range(400).select(
        array(*(sampling.sampling_hash("id", seed) for seed in range(200)))
    )
    hashes_by_seed = zip(*(row[0] for row in hashes_df.collect()), strict=True)
    sampled_keys = [
        key
        for hashes in hashes_by_seed
        for key in sorted(range(400), key=hashes.__getitem__)[:10]
    ]
    assert statistics.mean(key < 200 for key in sampled_keys) == pytest.approx(
        0.5, abs=0.05
    )


def test_hot_key_must_exceed_absolute_and_relative_thresholds(spark):
    def count_hot_keys(num_rows, skew_fraction):
        key = when(col("id") < num_rows * skew_fraction, -1).otherwise(col("id"))
        hot_keys = find_hot_keys(
            spark.range(num_rows).select(key.alias("key")), ["key"]
        )
        return hot_keys.number if hot_keys else 0

    assert count_hot_keys(900_000, 1 / 3) == 1
    assert count_hot_keys(900_000, 1 / 9) == 0
    assert count_hot_keys(9_000, 1 / 3) == 0


def test_string_length_counts_toward_broadcast_threshold(spark):
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert is_broadcastable(spark.range(10).withColumn("text", lit("x")))
        assert not is_broadcastable(spark.range(10).withColumn("text", lit("x" * 200)))
