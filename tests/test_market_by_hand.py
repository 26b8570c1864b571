"""Check reports against hand-calculated results for a market with five valid listings."""

from __future__ import annotations

import math
from datetime import date

import pytest

from lodgelens.cleaning import queries as cleaning
from lodgelens.inference import queries as inference
from lodgelens.market import queries as market
from lodgelens.star import queries as star
from tests.odd_tables import write_tables
from tests.support import VALID_LISTING, assert_rows

LISTING_COLUMNS = "id host_id host_is_superhost neighbourhood_cleansed room_type price latitude amenities".split()
LISTINGS = [
    (1, 10, "t", "Quay", "Home", "$100", 52.371, '["Wifi", "Wifi", "Oven"]'),
    (1, 10, "t", "Quay", "Room", "$50", 52.372, '["W\\u0069fi", null]'),
    (2, 20, "f", "Quay", "Home", "$400", 52.379, '["Oven", "Wi'),
    (3, 20, "T", "Dock", "Home", "$450", 52.375, '["wifi"]'),
    (4, None, "f", None, "Room", "$200", 52.385, None),
    (5, 30, "t", "Mill", "Home", "$0", 52.375, '["Pool"]'),
    (6, 30, "t", "Mill", "Home", "12d", 52.375, "[]"),
]
# ID 1 has two listing rows and four calendar rows, two of them booked: occupancy 0.5 and revenue 2 x 150.
# ID 2 has three of four calendar rows booked: 0.75 and 3 x 400. ID 3 has one available row; ID 4 has no rows.
NIGHTS = [
    (1, "2024-01-30", "f", "$80"),
    (1, "2024-1-30", "t", "80.00"),
    (1, "2024-02-02", None, "$90"),
    (1, "2024-02-30", "t", "$70"),
    (2, "2024-01-30", "f", "$100"),
    (2, "2024-01-30", "f", "$300"),
    (2, "2024-01-31", "T", "$0"),
    (2, "2024-02-02", "t", "$110"),
    (3, "2024-02-02", "t", None),
    (5, "2024-01-30", "f", "$999"),
    (9, None, "f", "$999"),
    (9, "soon", "f", "$999"),
]
REVIEWS = [
    (1, "2023-01-01"),
    (1, "2023-01-02"),
    (1, "2023-01-02"),
    (1, None),
    (3, "never"),
    (9, "2024-01-01"),
]
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

EXPECTED = {
    market.host_portfolios: [
        (10, 1, 75, 0.5, 300, 0.2, 2),
        (20, 2, 425, 0.6, 1200, 0.8, 1),
    ],
    market.market_kpis_by_area_and_room: [
        ("both", "Quay", "Home", 2, 2, 250, 0.625, 750),
        ("both", "Quay", "Room", 1, 1, 50, 0.5, 300),
        ("both", "Dock", "Home", 1, 1, 450, 0, 0),
        ("both", None, "Room", 1, 0, 200, None, None),
        ("neighbourhood", "Quay", None, 3, 2, 550 / 3, 1.75 / 3, 600),
        ("neighbourhood", "Dock", None, 1, 1, 450, 0, 0),
        ("neighbourhood", None, None, 1, 0, 200, None, None),
        ("room_type", None, "Home", 3, 2, 950 / 3, 1.25 / 3, 500),
        ("room_type", None, "Room", 2, 1, 125, 0.5, 300),
        ("all", None, None, 5, 2, 240, 1.75 / 4, 450),
    ],
    market.monthly_neighbourhood_occupancy: [
        ("Quay", JANUARY, 7, 5, 5 / 7, 1350, 1350 / 7),
        ("Quay", FEBRUARY, 3, 2, 2 / 3, 150, 50),
        ("Quay", None, 2, 0, 0, 0, 0),
        ("Dock", FEBRUARY, 1, 0, 0, 0, 0),
    ],
    market.asking_price_seasonality: [
        (date(2024, 1, 30), 3, 160, 100),
        (date(2024, 2, 2), 2, 100, 100),
    ],
    market.amenity_price_premium: [
        ("Wifi", 2, 0.4, 75, 350),
        ("Oven", 1, 0.2, 100, 275),
        ("wifi", 1, 0.2, 450, 187.5),
    ],
    market.listing_review_activity: [
        (1, 0.5, 4, date(2023, 1, 1), date(2023, 1, 2), 2),
        (2, 0.75, 0, None, None, 0),
        (3, 0, 1, None, None, 0),
        (4, None, 0, None, None, 0),
    ],
    market.geo_density_grid: [
        (5237, 489, 3, 550 / 3, 100, 52.374, 4.895),
        (5238, 489, 1, 200, 200, 52.385, 4.895),
    ],
    # A thousandth of a degree of latitude is 111.2 m.
    market.comparable_listings: [
        (1, 100, 0.5, 2, "3,2", 890, 425, 0.375),
        (1, 50, 0.5, 1, "4", 1446, 200, None),
        (2, 400, 0.75, 2, "3,1", 890, 275, 0.25),
        (3, 450, 0, 2, "1,2", 445, 250, 0.625),
        (4, 200, None, 1, "1", 1446, 50, 0.5),
    ],
    star.calendar_coverage_audit: [
        (1, 4, 1, 1, 2, date(2024, 1, 30), date(2024, 2, 2), 2, 1, 1),
        (2, 4, 0, 1, 3, date(2024, 1, 30), date(2024, 2, 2), 1, 1, 0),
        (3, 1, 0, 0, 1, date(2024, 2, 2), date(2024, 2, 2), 0, 0, 0),
        (5, 1, 0, 0, 1, date(2024, 1, 30), date(2024, 1, 30), 0, 0, 0),
        (9, 2, 2, 0, 0, None, None, 0, 0, 0),
    ],
    star.star_integrity_audit: [
        ("repeated_listing_id", 1),
        ("listing_without_host", 1),
        ("host_with_versions", 1),
        ("listing_without_calendar", 1),
        ("calendar_of_unknown_listing", 2),
        ("calendar_of_dropped_listing", 1),
        ("unknown_neighbourhood", 2),
        ("empty_neighbourhood", 1),
    ],
    cleaning.raw_field_quality: [
        ("listings", "price", 8, 1, 1, 6),
        ("listings", "host_since", 8, 7, 1, 0),
        ("listings", "host_response_rate", 8, 7, 0, 1),
        ("listings", "host_acceptance_rate", 8, 7, 1, 0),
        ("listings", "bedrooms", 8, 1, 0, 7),
        ("listings", "beds", 8, 0, 0, 8),
        ("calendar_days", "date", 12, 1, 2, 9),
        ("calendar_days", "available", 12, 1, 1, 10),
    ],
    # The sample variance is 1,250 for prices 100 and 50, and 20,000 for prices 400 and 200.
    inference.superhost_comparison: [
        ("price", 2, 2, 75, 300, -225 / math.sqrt(625 + 10_000)),
        ("occupancy_rate", 2, 1, 0.5, 0.75, None),
        ("estimated_revenue", 2, 1, 300, 1200, None),
    ],
}


@pytest.fixture(scope="module")
def tiny_market(tmp_path_factory):
    listings = [
        VALID_LISTING
        | {"longitude": 4.895}
        | dict(zip(LISTING_COLUMNS, row, strict=True))
        for row in LISTINGS
    ]
    invalid_row = {
        "id": 7,
        "beds": 0,
        "host_since": "2015-13-1",
        "host_response_rate": " 8 %",
        "host_acceptance_rate": "N/A",
    }
    tables = {
        "listings": [*listings, invalid_row],
        "calendar_days": [
            dict(zip(("listing_id", "date", "available", "price"), row, strict=True))
            for row in NIGHTS
        ],
        "reviews": [
            {"listing_id": listing_id, "date": review_date}
            for listing_id, review_date in REVIEWS
        ],
        "neighbourhoods": [{"neighbourhood": "Quay"}, {"neighbourhood": "Mill"}],
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), tables)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, tiny_market, query):
    assert_rows(query(spark, tiny_market), EXPECTED[query])
