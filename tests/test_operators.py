"""Test that skew-safe operators match plain joins and windows and distribute hot keys across partitions."""

import math
import random
import re
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linegauge.operators.components import connected_components
from linegauge.operators.lookup import (
    fan_out_join,
    fits_broadcast,
    lookup,
    materialize_for_broadcast,
)
from linegauge.operators.ordered import (
    with_neighbour,
    with_running_aggregates,
    with_sliding_sums,
)
from linegauge.operators.quantiles import compute_exact_quantiles
from linegauge.operators.skew import hot_keys, with_range_bucket
from linegauge.plans.merge import compute_id_ranges
from linegauge.warehouse.masters import deduplicate_vehicles
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(3)
    keys = ["hot", "hot", "hot", None, "a", "b", "c"]
    rows = [
        (rng.choice(keys), step, rng.choice([None, *range(-5, 6)]))
        for step in rng.sample(range(-200, 200), 250)
    ]
    return create_df(
        spark, [*rows, ("alone", 0, 1)], "key string, step long, value long"
    ).repartition(5)


BUCKET_EXPRESSIONS = {
    "all keys split": lambda: F.floor(F.col("step") / 7),
    "one row per piece": lambda: F.col("step"),
    "one key split": lambda: F.when(F.col("key") == "hot", F.floor(F.col("step") / 20)),
    "no key split": lambda: F.lit(None).cast("long"),
}


@pytest.mark.parametrize("piece", BUCKET_EXPRESSIONS)
def test_with_neighbour_matches_lead(series, piece):
    expected = series.withColumn(
        "next", F.lead("value").over(Window.partitionBy("key").orderBy("step"))
    )
    assert_same_rows(
        with_neighbour(
            series,
            ["key"],
            BUCKET_EXPRESSIONS[piece](),
            ["step"],
            F.col("value"),
            "next",
        ),
        expected,
    )


@pytest.mark.parametrize("piece", BUCKET_EXPRESSIONS)
def test_running_aggregates_match_plain_window(series, piece):
    aggregations = {
        agg_func.__name__: (agg_func, F.col("value"))
        for agg_func in (F.sum, F.min, F.max)
    }
    running_window = Window.partitionBy("key").orderBy("step")
    expected = series.withColumns(
        {
            name: agg_func(column).over(running_window)
            for name, (agg_func, column) in aggregations.items()
        }
    )
    assert_same_rows(
        with_running_aggregates(
            series, ["key"], BUCKET_EXPRESSIONS[piece](), ["step"], aggregations
        ),
        expected,
    )


@pytest.mark.parametrize("span", [(-7200, 0), (1, 3600), (-200_000, 100_000)])
def test_sliding_sums_span_day_boundaries(spark, span):
    rng = random.Random(4)
    key_offsets = {
        (rng.choice("ab"), rng.randrange(100) * 3600 + rng.choice([-1, 0, 1]))
        for _ in range(300)
    }
    events = [(key, offset, rng.randrange(3)) for key, offset in sorted(key_offsets)]
    expected = [
        (
            key,
            timestamp_at(offset),
            value,
            sum(
                v for k, s, v in events if k == key and span[0] <= s - offset <= span[1]
            ),
        )
        for key, offset, value in events
    ]
    df = create_df(
        spark,
        [row[:3] for row in expected],
        "key string, time timestamp_ntz, value long",
    )
    assert_same_rows(
        with_sliding_sums(df, ["key"], "time", span, {"total": F.col("value")}),
        expected,
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_plain_join(
    spark, series, cluster_plans, how, nulls_match
):
    master_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("alone", 4), ("unused", 5)],
        "key string, label int",
    )
    join_condition = (
        series.key.eqNullSafe(master_df.key)
        if nulls_match
        else series.key == master_df.key
    )
    result = lookup(series, master_df, "key", how, nulls_match)
    assert len(
        re.findall(r"hashpartitioning\(.*_salt", get_physical_plan(result))
    ) == 2 and "SortMergeJoin" in get_physical_plan(result)
    assert_same_rows(
        result, series.join(master_df, join_condition, how).drop(master_df.key)
    )


def get_partition_sizes(df) -> list[int]:
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return [
            size
            for _, size in df.groupBy(F.spark_partition_id())
            .agg(F.count("id"))
            .collect()
        ]
    finally:
        conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_salting_distributes_identical_rows_across_partitions(spark, cluster_plans):
    duplicates_df = spark.range(4000, numPartitions=16).select(
        (F.col("id") * 0).alias("key")
    )
    sizes = get_partition_sizes(
        lookup(
            duplicates_df, spark.range(10).select(F.col("id").alias("key"), "id"), "key"
        )
    )
    assert sum(sizes) == 4000 and max(sizes) <= 2000


def test_fan_out_join_distributes_hot_master_key_across_partitions(
    spark, cluster_plans
):
    master_df = spark.range(4002, numPartitions=16).select(
        F.floor(F.col("id") / 4000).alias("key"), "id"
    )
    df = create_df(spark, [(0,), (1,), (2,), (None,)], "key long")
    joined_df = fan_out_join(df, master_df, "key")
    assert_same_rows(joined_df, df.join(master_df, "key", "left"))
    assert max(get_partition_sizes(joined_df)) <= 2000


def test_lookup_broadcasts_only_tables_known_to_fit(spark):
    df = spark.range(100)
    small_df = spark.range(100)
    large_df = spark.range(10**7)
    assert "BroadcastHashJoin" in get_physical_plan(lookup(df, small_df, "id"))
    assert "Broadcast" not in get_physical_plan(lookup(df, large_df, "id"))
    filtered_df = large_df.filter(F.col("id") < 5)
    assert not fits_broadcast(filtered_df) and fits_broadcast(
        materialize_for_broadcast(filtered_df)
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup(spark.range(3), spark.range(3).select(F.col("id").cast("int")), "id")


def test_hot_keys_detects_frequent_values_including_null(spark):
    remainder = F.col("id") % 3
    df = spark.range(60_000).select(
        F.when(remainder == 0, -1).when(remainder == 1, F.col("id")).alias("key")
    )
    assert_same_rows(df.filter(hot_keys(df, ["key"])).distinct(), [(-1,), (None,)])


@pytest.mark.parametrize(
    ("hot", "is_pushed"),
    [("gauge", True), ("long" * 500, False)],
    ids=["short", "long"],
)
def test_hot_key_filter_is_pushed_down_only_for_short_values(
    spark, tmp_path, hot, is_pushed
):
    remainder = F.col("id") % 3
    path = str(tmp_path / "rows")
    key = F.when(remainder == 0, hot).when(remainder == 1, F.col("id").cast("string"))
    spark.range(30_000).select(key.alias("key")).write.parquet(path)
    df = spark.read.parquet(path)
    is_hot = hot_keys(df, ["key"])
    assert_same_rows(df.filter(is_hot).distinct(), [(hot,), (None,)])
    assert df.filter(~is_hot).count() == 10_000
    assert (
        bool(
            re.search(
                r"PushedFilters: .*EqualNullSafe\(key",
                get_physical_plan(df.filter(is_hot)),
            )
        )
        == is_pushed
    )


@pytest.mark.parametrize("attributes", [["model"], ["trim"], ["color", "model"]])
def test_vehicle_deduplication_keeps_same_row_for_any_attribute_subset(
    spark, attributes
):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, *"abcdefghijklmnop"]), *rng.choices([None, "x", "y"], k=3))
        for _ in range(50)
    ]
    vehicles_df = create_df(
        spark, rows, "vin string, model string, trim string, color string"
    )
    assert_same_rows(
        deduplicate_vehicles(vehicles_df, attributes),
        deduplicate_vehicles(vehicles_df)[["vin", *attributes]],
    )


def test_range_buckets_stay_balanced_with_outliers(spark):
    rows = [(value,) for value in [*range(4000), 2**63 - 1, -(2**63)]]
    buckets = [
        bucket
        for _, bucket in sorted(
            collect_rows(
                with_range_bucket(create_df(spark, rows, "id long"), "id", "piece")
            )
        )
    ]
    assert buckets == sorted(buckets)
    assert max(map(buckets.count, set(buckets))) < len(rows) / 8


def test_planning_stays_fast_with_many_shuffle_partitions(spark, cluster_plans):
    df = spark.range(400_000).select((F.col("id") % 100_000).alias("key"))
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(conf_key)
    start_time = time.process_time()
    spark.conf.set(conf_key, "20000")
    try:
        queries = lookup(df, df.distinct(), "key"), df.filter(hot_keys(df, ["key"]))
        assert all(
            len(get_physical_plan(query)) < 20_000
            for query in (*queries, with_range_bucket(df, "key", "piece"))
        )
    finally:
        spark.conf.set(conf_key, original_partitions)
    assert time.process_time() - start_time < 5


def test_sparse_old_ids_do_not_widen_recent_id_range(spark):
    ids = [3, 400_000, *range(1_000_000, 1_001_000, 10)]
    ranges = compute_id_ranges(
        create_df(spark, [(value,) for value in [*ids, None]], "inspection_id long")
    )
    assert all(any(low <= value <= high for low, high in ranges) for value in ids)
    assert sum(high - low for low, high in ranges) < 1000


def test_exact_quantiles_of_widely_spread_values(spark):
    rng = random.Random(5)
    groups = {
        key: sorted(rng.randrange(-(10**6), 10**6) for _ in range(size))
        for key, size in [("a", 200), (None, 1)]
    }
    df = create_df(
        spark,
        [(key, v) for key, values in groups.items() for v in [*values, None]],
        "key string, v long",
    )
    expected = [
        (
            key,
            len(values),
            *[
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in (1, 50, 100)
            ],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "v", {"low": 1, "middle": 50, "top": 100}),
        expected,
    )


@pytest.mark.parametrize("small_rows", [0, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, small_rows):
    chain = random.Random(6).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(599, leaf) for leaf in range(500, 599)],
        (700, 701),
        (701, 702),
        (702, 700),
    ]
    expected = [
        (node, start)
        for start, end in [(0, 300), (500, 600), (700, 703)]
        for node in range(start, end)
    ]
    edges_df = create_df(spark, [*edges, (701, 700), (900, 900)], "a int, b int")
    assert_same_rows(connected_components(edges_df, small_rows), expected)
