"""Tests that approximate aggregates and samples stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from lodgelens.market import estimates, queries
from tests.support import run_reference_sql, fetch_reference_records


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def grouped(data_dir, table, key, *columns):
    groups = defaultdict(list)
    for row in fetch_reference_records(data_dir, table):
        groups[row[key]].append(
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
    return groups


def about(count):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def assert_near_rank(values, probability, estimate):
    sorted_values = sorted(values)
    tolerance = 0.01 * len(values) + 1
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


def test_distinct_hosts(spark, data_dir):
    hosts_by_neighbourhood = grouped(
        data_dir, "dim_listings", "neighbourhood", "host_id"
    )
    groups = {
        ("neighbourhood", name): hosts for name, hosts in hosts_by_neighbourhood.items()
    }
    groups["all", None] = [
        host for hosts in hosts_by_neighbourhood.values() for host in hosts
    ]
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_hosts(spark, data_dir).collect()
    }
    assert actual == {
        key: (len(hosts), about(len(set(hosts) - {None})))
        for key, hosts in groups.items()
    }


def test_distinct_hosts_when_cardinality_far_exceeds_sketch_size(spark):
    listings = spark.range(900_000).selectExpr(
        "string(id % 3) AS neighbourhood", "IF(id % 3 > 0, id div 3, NULL) AS host_id"
    )
    actual = {
        row.neighbourhood: row.approx_hosts
        for row in estimates.estimate_distinct_hosts(listings).collect()
    }
    assert actual == {
        "0": 0,
        "1": about(300_000),
        "2": about(300_000),
        None: about(300_000),
    }


def test_bookable_supply(spark, data_dir):
    exact_rows = run_reference_sql(data_dir, "exact_bookable_supply").fetchall()
    actual = {
        row.month_start: row[1:]
        for row in queries.approx_bookable_supply(spark, data_dir).collect()
    }
    assert actual == {
        month: (nights, about(listings), about(hosts))
        for month, nights, listings, hosts in exact_rows
    }


def test_price_quartiles(spark, data_dir):
    groups = grouped(data_dir, "capped_prices", "room_type", "price")
    for row in queries.approx_price_box_stats(spark, data_dir).collect():
        prices = groups.pop(row.room_type)
        assert (row.n, row.min_price, row.max_price) == (
            len(prices),
            min(prices),
            max(prices),
        )
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert_near_rank(prices, probability, estimate)
    assert not groups


def test_revenue_quantiles(spark, data_dir):
    groups = grouped(data_dir, "enrich_listings", "neighbourhood", "estimated_revenue")
    for row in queries.approx_revenue_quantiles(spark, data_dir).collect():
        revenues = [
            revenue for revenue in groups.pop(row.neighbourhood) if revenue is not None
        ]
        assert (row.n, row.max_revenue) == (len(revenues), pytest.approx(max(revenues)))
        for probability, estimate in (
            (0.1, row.p10),
            (0.5, row.p50),
            (0.9, row.p90),
            (0.99, row.p99),
        ):
            assert_near_rank(revenues, probability, estimate)
    assert all(set(revenues) == {None} for revenues in groups.values())


def test_map_sample_is_stratified_by_neighbourhood(spark, data_dir):
    sample = queries.map_point_sample(spark, data_dir).collect()
    columns = ("listing_id", "latitude", "longitude", "listing_price")
    for name, listings in grouped(
        data_dir, "dim_listings", "neighbourhood", *columns
    ).items():
        points = [point for point in listings if 50 <= point[-1] <= 400]
        sampled_rows = [row for row in sample if row.neighbourhood == name]
        assert len(sampled_rows) == min(len(points), 50)
        assert Counter(row[1:5] for row in sampled_rows) <= Counter(points)
        assert sum(row.weight for row in sampled_rows) == pytest.approx(len(points))
        if prices := [point[-1] for point in points]:
            tolerance = 5 * np.std(prices) / math.sqrt(len(sampled_rows)) + 1e-9
            assert np.mean([row.price for row in sampled_rows]) == pytest.approx(
                np.mean(prices), abs=tolerance
            )
