"""Tests that comparable listings are exact on edge cases and that pairs are shuffled once, with columns pruned."""

from __future__ import annotations

import math
import random
import re
from statistics import mean, median
from unittest.mock import Mock

import pytest

from lodgelens.market.competition import find_comparable_listings
from lodgelens.sources.scratch import checkpointed
from lodgelens.sources.tables import create_small_df
from tests.support import assert_rows, physical_plan

pytestmark = pytest.mark.usefixtures("spread_out")

SCHEMA = (
    "listing_id long, room_type string, accommodates int, latitude double, longitude double, "
    "listing_price double, occupancy_rate double"
)


def metres(point_a, point_b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def brute_force_competitor_stats(row, rows, k):
    candidates = [
        other
        for other in rows
        if other[0] != row[0] and other[1:3] == row[1:3] and None not in row[1:3]
    ]
    nearest = sorted(
        candidates, key=lambda other: (metres(row[3:5], other[3:5]), other[0], other[5])
    )[:k]
    if not nearest:
        return row[0], *row[5:], 0, None, None, None, None
    ids, *_, prices, rates = zip(*nearest, strict=True)
    non_null_rates = [rate for rate in rates if rate is not None]
    max_distance = metres(row[3:5], nearest[-1][3:5])
    return (
        row[0],
        *row[5:],
        len(ids),
        ",".join(map(str, ids)),
        max_distance,
        median(prices),
        mean(non_null_rates) if non_null_rates else None,
    )


def test_matches_brute_force_with_nulls_duplicates_and_ties_worldwide(spark):
    rng = random.Random(8)
    centres = [(52.3, 4.9), (0.0, 0.0), (0.0, 90.0), (-35.3, -135.0), (90.0, 0.0)]
    points = [
        (min(90.0, rng.gauss(lat, stddev)), rng.gauss(lon, stddev))
        for lat, lon in centres
        for stddev in (2e-5, 0.01, 8)
        for _ in range(25)
    ]
    rows = [
        (
            rng.randrange(300),
            "Home",
            2,
            *point,
            50.0 + index,
            rng.choice([None, 0.25, 0.5]),
        )
        for index, point in enumerate([*points, *centres, (-0.0, -0.0)])
    ]
    rows += rows[::9] + [
        (key, "Boat", 2, 52.3, 4.9 * key, 70.0, None) for key in (1, 30)
    ]
    rows += [
        (key, *group, 52.3, 4.9, 80.0, 0.5)
        for key in (1, 2)
        for group in ((None, 2), ("Home", None), ("Hut", key))
    ]
    listings = create_small_df(spark, rows, SCHEMA)
    assert_rows(
        find_comparable_listings(listings, size=4),
        [brute_force_competitor_stats(row, rows, 4) for row in rows],
    )
    assert find_comparable_listings(listings.limit(0)).isEmpty()


def test_pairs_are_shuffled_once_without_competitor_coordinates(spark, monkeypatch):
    checkpoint_spy = Mock(wraps=checkpointed)
    monkeypatch.setattr("lodgelens.market.competition.checkpointed", checkpoint_spy)
    rows = [(key, "Home", 2, 52.3 + key / 1000, 4.9, 100.0, 0.5) for key in range(50)]
    find_comparable_listings(create_small_df(spark, rows, SCHEMA))

    aggregation_plan, shuffle_plan = (
        physical_plan(checkpoint_spy.call_args.args[0])
        .split("SortMergeJoin")[0]
        .split("Exchange")
    )
    assert aggregation_plan.count("Sort [") == 1
    (columns,) = re.findall(r"Project \[(.*?)cast\(round", shuffle_plan)
    assert (columns.count("latitude"), columns.count("listing_price")) == (1, 1)
