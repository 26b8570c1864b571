"""Check the generic operators against brute-force results on skewed inputs, where one key has a third of the rows."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelens.operators.day_sets import find_consecutive_day_runs, get_distinct_days
from lodgelens.operators.distributions import BoxPlot, Distribution
from lodgelens.operators.joins import (
    lookup_join,
    prepare_many_to_many_join,
    salted_join,
)
from lodgelens.operators.nearest import find_nearest_neighbours
from lodgelens.operators.polygons import locate_points
from lodgelens.operators.quantiles import (
    SortedCounts,
    column_medians,
    with_descending_rank,
)
from lodgelens.operators.sampling import sample_per_group, top_n_per_group
from lodgelens.operators.sequences import as_of_join, with_lag
from lodgelens.sources.tables import create_small_df
from tests.support import assert_rows, max_shuffle_rows, physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")


def values(spark, *numbers):
    return create_small_df(
        spark, [("g", number) for number in numbers], "grp string, x double"
    )


def largest_partition_share(df):
    sizes = Counter(df.select(F.spark_partition_id()).collect()).values()
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    return spark.range(0, 24_000, numPartitions=24).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "lookup_keys",
    [[0, 0, 1, 2, 2, None, 900], [1, 2]],
    ids=["hot key known", "hot key unknown"],
)
def test_salted_join_matches_unsalted_join(spark, skewed, how, lookup_keys):
    lookup_df = create_small_df(spark, enumerate(lookup_keys), "label int, key bigint")
    salted_df = lookup_join(
        skewed, lookup_df, ["key"], how, broadcast_rows=0, rows_per_task=1000
    )
    assert_rows(salted_df, skewed.join(lookup_df, "key", how).collect())


def test_null_safe_salted_join_matches_hot_null_key(spark, skewed):
    df = skewed.withColumn("key", F.expr("nullif(key, 0)"))
    lookup_df = create_small_df(spark, [(None,), (1,)], "key bigint")
    unmatched_df = lookup_join(
        df,
        lookup_df,
        ["key"],
        "left_anti",
        match_nulls=True,
        broadcast_rows=0,
        rows_per_task=1000,
    )
    assert_rows(unmatched_df, df.filter("key != 1").collect())


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(500).toDF("key")
    assert largest_partition_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert (
        largest_partition_share(
            lookup_join(skewed, lookup_df, ["key"], broadcast_rows=0, rows_per_task=300)
        )
        < 0.22
    )


def test_salted_join_distributes_hot_key_from_single_input_partition(spark, skewed):
    df = skewed.coalesce(1).withColumn("tags", F.create_map("id", "id"))
    assert (
        largest_partition_share(
            salted_join(df, spark.range(500).toDF("key"), ["key"], rows_per_task=300)
        )
        < 0.22
    )


def test_many_to_many_join_avoids_skew_from_duplicate_lookup_keys(spark):
    df = spark.range(0, 2000, numPartitions=8).selectExpr(
        "id div 10 AS key", "id AS night"
    )
    lookup_df = spark.range(0, 330, numPartitions=1).selectExpr(
        "IF(id < 220, id, 0) AS key", "id % 2 AS price"
    )
    assert largest_partition_share(lookup_join(df, lookup_df, ["key"])) > 1 / 3
    joined_df = prepare_many_to_many_join(lookup_df, "key")(df)
    assert largest_partition_share(joined_df) < 0.15
    assert_rows(joined_df, df.join(lookup_df, "key").collect())


def test_lookup_is_broadcast_only_within_row_threshold(spark, skewed):
    lookup_df = spark.range(500).toDF("key")
    assert "SortMergeJoin" not in physical_plan(
        lookup_join(skewed, lookup_df, ["key"], broadcast_rows=500)
    )
    assert "SortMergeJoin" in physical_plan(
        lookup_join(skewed, lookup_df, ["key"], broadcast_rows=499)
    )


def test_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 12) for _ in range(900)]
        + [0.0, -0.0],
        "tied": [float(rng.choice([1, 1, 1, 2, 50])) for _ in range(500)],
        None: [100 + rng.random() / 1e6 for _ in range(301)],
        "single": [7.0],
    }
    df = create_small_df(
        spark,
        [(name, x) for name, xs in groups.items() for x in [*xs, None]],
        "grp string, x double",
    )
    probabilities = {"lowest": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1}
    expected = [
        (name, len(xs), *np.quantile(xs, list(probabilities.values())))
        for name, xs in groups.items()
    ]
    assert_rows(
        SortedCounts.of(df, "x", ["grp"]).quantiles(probabilities),
        expected,
        tolerance=1e-13,
    )


def test_hot_group_of_nearly_equal_values_spans_many_range_partitions(skewed):
    counts_df = SortedCounts.of(
        skewed.withColumn("x", F.expr("100 + id / 1e9")), "x", ["key"]
    ).counts
    assert largest_partition_share(counts_df) < 0.2


@pytest.mark.parametrize("max_collected", [100, 1], ids=["collected", "distributed"])
def test_collected_and_distributed_column_medians_match(spark, max_collected):
    rows = [(1, 5, None), (2, None, None), (4, 5, None), (9, 1, None)]
    df = create_small_df(spark, rows, "a double, b double, c double")
    assert column_medians(df, ["a", "b", "c"], max_collected) == {"a": 3.0, "b": 5.0}


def test_descending_rank_matches_brute_force(spark):
    rng = random.Random(3)
    amounts = [
        rng.choice([0.0, round(rng.expovariate(0.01)), rng.uniform(-5, 5)])
        for _ in range(600)
    ]
    expected = [("g", x, 1 + sum(other > x for other in amounts)) for x in amounts]
    assert_rows(with_descending_rank(values(spark, *amounts), "x", "rank"), expected)


@pytest.mark.parametrize("by", [["key"], []], ids=["grouped", "whole table"])
def test_lag_crosses_range_partition_boundaries(skewed, by):
    df = skewed.withColumn("value", F.expr("nullif(id % 11, 0)"))
    previous_by_group, expected = {}, []
    for row in sorted(df.collect()):
        group = row.key if by else None
        expected.append((*row, previous_by_group.get(group)))
        previous_by_group[group] = row.value
    assert_rows(with_lag(df, "value", "previous", order=["id"], by=by), expected)


def test_day_bitmaps_handle_word_boundaries_and_pre_epoch_dates(spark):
    rng = random.Random(4)
    start_date = date(1969, 3, 1)
    days = {
        key: [day for day in range(700) if rng.random() < density]
        for key, density in enumerate([0.1, 0.6, 0.98, 1])
    }
    days |= {100 + start: list(range(start, start + 63)) for start in range(64)}
    rows = [
        (key, start_date + timedelta(day))
        for key, offsets in days.items()
        for day in offsets * 2
    ]
    rows += [(0, None), (9, None)]
    expected = []
    for key, offsets in days.items():
        for _, run in groupby(enumerate(offsets), key=lambda pair: pair[1] - pair[0]):
            dates = [start_date + timedelta(day) for _, day in run]
            expected.append((key, dates[0], dates[-1], len(dates)))
    df = create_small_df(spark, rows, "key int, day date")
    assert_rows(find_consecutive_day_runs(df, "day", ["key"]), expected)
    assert_rows(
        get_distinct_days(df, "day", ["key"]), {(key, day) for key, day in rows if day}
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert_rows(top_df.filter("key = 0"), [(23_997, 0, 1), (23_994, 0, 2)])
    assert "2, Partial" in physical_plan(top_df)


def test_sample_is_order_independent_and_weights_sum_to_group_size(skewed):
    sample = sample_per_group(skewed, ["key"], 40, seed=1).collect()
    assert_rows(
        sample_per_group(
            skewed.repartition(5).sortWithinPartitions(F.desc("id")),
            ["key"],
            40,
            seed=1,
        ),
        sample,
    )
    assert set(sample_per_group(skewed, ["key"], 40, seed=2).collect()) != set(sample)
    assert len({row.id for row in sample}) == len(sample)

    weights = defaultdict(list)
    for row in sample:
        weights[row.key].append(row.weight)
    for key, size in Counter(row.key for row in skewed.collect()).items():
        assert (len(weights[key]), sum(weights[key])) == (
            min(size, 40),
            pytest.approx(size),
        )


def test_duplicate_rows_are_sampled_without_bias(spark):
    df = spark.range(200 * 300).selectExpr(
        "id div 300 AS grp", "IF(id % 3 = 0, -1, id) AS x"
    )
    sample = sample_per_group(df, ["grp"], 30, seed=1).collect()
    duplicate_counts = np.bincount(
        [row.grp for row in sample if row.x < 0], minlength=200
    )
    # Sampling 30 of 300 rows, 100 of them duplicates, is hypergeometric: mean 10, standard deviation 2.45.
    assert np.mean(duplicate_counts) == pytest.approx(10, abs=0.6)
    assert np.std(duplicate_counts) == pytest.approx(2.45, abs=0.5)


@pytest.mark.parametrize(
    "numbers, bins, expected",
    [
        ([1, 2, 3, 4, 100], 3, [(1, 1, 34, 4), (2, 34, 67, 0), (3, 67, 100, 1)]),
        ([0.1, 0.3, 0.4], 3, [(1, 0.1, 0.2, 1), (2, 0.2, 0.3, 0), (3, 0.3, 0.4, 2)]),
        ([5, 5], 2, [(1, 4.5, 5, 0), (2, 5, 5.5, 2)]),
        ([None], 2, []),
    ],
    ids=["empty bin", "value on an edge", "no spread", "no values"],
)
def test_histogram(spark, numbers, bins, expected):
    assert (
        Distribution.of(values(spark, *numbers), "x").histogram(bins).collect()
        == expected
    )


def test_density_requires_two_distinct_values(spark):
    assert Distribution.of(values(spark, 5, 5), "x").density().isEmpty()


@pytest.mark.parametrize(
    "numbers, box, outliers",
    [
        ([1, 2, 3, 4, 100], (1, 2, 3, 4, 4), [(100, "high", 7)]),
        ([1, 2, 3, 4, 7], (1, 2, 3, 4, 7), []),
        ([0, 100, 100, 100], (75, 75, 100, 100, 100), [(0, "low", 37.5)]),
        ([6], (6, 6, 6, 6, 6), []),
    ],
    ids=["outlier", "value on a fence", "whisker never inside the box", "one value"],
)
def test_box_plot(spark, numbers, box, outliers):
    plot = BoxPlot.of(values(spark, *numbers), "x", ["grp"])
    assert_rows(plot.boxes(), [("g", len(numbers), *box, len(outliers))])
    assert_rows(plot.outliers().drop("grp"), outliers)


def test_locates_points_in_simple_polygon_spanning_equator(spark):
    diamond = [[0, -0.05], [0.05, 0], [0, 0.05], [-0.05, 0], [0, -0.05]]
    geojson = json.dumps({"type": "Polygon", "coordinates": [diamond]})
    polygons_df = create_small_df(
        spark, [("Diamond", geojson)], "name string, geojson string"
    )
    expected = [
        (0, -0.04, "Diamond"),
        (-0.02, 0.02, "Diamond"),
        (0, -0.0501, None),
        (0.03, 0.03, None),
        (9, 9, None),
    ]
    points_df = create_small_df(
        spark, [row[:2] for row in expected], "latitude double, longitude double"
    )
    assert_rows(locate_points(points_df, polygons_df, "name", "located"), expected)


def test_as_of_join_forward_fills_across_range_partitions_without_state(spark):
    states = [
        ("hot", None, 1),
        ("hot", 40, None),
        ("hot", 45, 3),
        ("late", 20, 4),
        ("unasked", 0, 5),
    ]
    rows = [(("hot", "hot", "late", "unknown")[i % 4], i // 12, i) for i in range(600)]

    def get_state_as_of(group, time):
        return [
            None,
            *(
                state
                for key, valid_from, state in states
                if key == group and (valid_from or 0) <= time
            ),
        ][-1]

    joined_df = as_of_join(
        create_small_df(spark, rows, "grp string, time int, number int"),
        create_small_df(spark, states, "grp string, time int, state int"),
        "time",
        ["grp"],
        ["number"],
    )
    assert_rows(joined_df, [(*row, get_state_as_of(*row[:2])) for row in rows])


def test_nearest_neighbours_match_brute_force_with_skew_and_distant_points(spark):
    rng = random.Random(4)
    random_coords = [
        (rng.gauss(52.3, stddev), rng.gauss(4.9, stddev))
        for stddev in (1e-5, 1e-3, 1)
        for _ in range(90)
    ]
    distant_coords = [
        (90.0, 0.0),
        (89.9, 170.0),
        (0.0, 179.99),
        (0.0, -179.99),
        (-52.3, -175.1),
    ]
    coords = random_coords + [(52.3, 4.9)] * 140 + distant_coords
    points = [
        (7 if i % 3 == 0 else i, "common", *coord, i) for i, coord in enumerate(coords)
    ]
    points += [(1, "rare", 10.0, 10.0, 0)] * 2 + [
        (2, "rare", -40.0, 100.0, 0),
        (3, "alone", 0.0, 0.0, 0),
    ]

    def haversine_metres(coord1, coord2):
        (lat1, lon1), (lat2, lon2) = np.radians(coord1), np.radians(coord2)
        lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon1 - lon2) / 2) ** 2
        return round(
            2
            * 6_371_000
            * np.arcsin(min(1, np.sqrt(np.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
        )

    expected = []
    for owner, kind, *coord in {point[:4] for point in points}:
        candidates = [
            point for point in points if point[1] == kind and point[0] != owner
        ]
        ranked = sorted(
            (haversine_metres(coord, target), owner_id, tie)
            for owner_id, _, *target, tie in candidates
        )
        expected += [
            (owner, kind, *coord, rank, *neighbour)
            for rank, neighbour in enumerate(ranked[:4], start=1)
        ]
    df = create_small_df(
        spark,
        points,
        "owner int, kind string, latitude double, longitude double, tie int",
    )
    nearest_df = find_nearest_neighbours(df, "owner", ["kind"], 4, then_by=["tie"])
    actual_df = nearest_df.select(
        *df.columns[:4], "place", "metres", "other.owner", "other.tie"
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_nearest_neighbour_shuffle_stays_below_twice_output_size(spark, monkeypatch):
    monkeypatch.setattr(
        "lodgelens.operators.nearest._join", partial(lookup_join, broadcast_rows=0)
    )
    rng = random.Random(6)
    points = [
        (i, "flat", rng.gauss(52.3, 0.02), rng.gauss(4.9, 0.03)) for i in range(2000)
    ]
    df = create_small_df(
        spark, points, "owner int, kind string, latitude double, longitude double"
    )
    nearest_df = find_nearest_neighbours(df, "owner", ["kind"], 10)
    assert max_shuffle_rows(nearest_df) < 20 * len(points)
    assert len(nearest_df.collect()) == 10 * len(points)
