"""Small synthetic input tables with frequent nulls, duplicates, ties and intentionally malformed text."""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lodgelens.sources.schemas import CALENDAR, LISTINGS, TABLES
from lodgelens.star.complete_rows import CAPACITY_COLUMNS

Rows = list[dict[str, object]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_IDS = [-5, 0, *range(1, 60), *range(2**63 - 40, 2**63)]
_DISTRICTS = [
    "Quay",
    "Quay",
    "Quay",
    'Mill, "old"',
    "quay ",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "NA",
    None,
]
_ROOM_TYPES = [
    "Entire home/apt",
    "Entire Home/Apt",
    "Private room",
    "PRIVATE ROOM",
    "Private room ",
    None,
]
_BAD_PRICES = [
    None,
    "",
    "$",
    "nan",
    "inf",
    "1e999",
    "12d",
    "0x1p3",
    "€90",
    "1 200",
    "$0.00",
    "-$5",
]
_BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "0000-00-00",
    "17/10/2023",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05T0",
    "2024",
]
_RATES = ["95%", "95", " 88 %", "150%", "92,5%", "N/A", "high", None]
_AMENITIES = [
    '["Wifi", "Wifi", "Oven"]',
    '["W\\u0069fi", null]',
    '["wifi"]',
    '["Oven", "Wi',
    '["Oven"] x',
    "[]",
    None,
]
_FLAGS = ["t", "t", "t", "t", "f", "f", "f", "T", " t", "1", None]
_START = datetime(2023, 12, 24)


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables to `output_dir` as Parquet. Any missing from `tables` are written empty."""
    for table_name in TABLES:
        write_rows(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows to a single Parquet file using the schema of the input table `table_name`."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[table_name].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def to_csv(rows: Rows, header: Sequence[str]) -> str:
    """Serialise rows to a CSV string with a header row, in the given column order."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", lineterminator="\n")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def generate_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "listings": _with_duplicates(rng, [_generate_listing(rng) for _ in range(260)]),
        "calendar_days": _with_duplicates(
            rng, [_generate_night(rng) for _ in range(2500)]
        ),
        "listing_updates": _as_updates(
            rng,
            [_generate_listing(rng) | {"id": rng.randint(45, 70)} for _ in range(120)],
        ),
        "calendar_updates": _as_updates(
            rng, [_generate_night(rng) for _ in range(900)]
        ),
        "feed_files": _generate_feed(rng),
        "price_requests": [
            _generate_request(rng, request_id) for request_id in range(200)
        ],
        "reviews": [
            {"listing_id": rng.choice(_IDS), "date": _generate_date(rng, 800)}
            for _ in range(150)
        ],
        "neighbourhoods": [
            {"neighbourhood": name}
            for name in ("Quay", "Café", "NA", "", ' Empty, "really"\n')
        ],
        "neighbourhood_shapes": _generate_shapes(),
    }


def _generate_listing(dice: random.Random) -> dict[str, object]:
    guests = dice.randint(0, 8)
    return {
        "id": dice.choice(_IDS[:-6]),
        "name": dice.choice(["Loft", ' "Big", light\nflat\\', "None", "🏠", None]),
        "host_id": dice.choice([1, 1, 1, 2**62, 2**62 + 1, *range(2, 30), None]),
        "host_since": _generate_date(dice, 2),
        "host_response_rate": dice.choice(_RATES),
        "host_acceptance_rate": dice.choice(_RATES[:2]),
        "host_is_superhost": dice.choice(["t", "f", "T", None]),
        "neighbourhood_cleansed": dice.choice(_DISTRICTS),
        "room_type": dice.choice(_ROOM_TYPES),
        "accommodates": _maybe_edge_case(dice, guests, [None]),
        "bedrooms": _maybe_edge_case(
            dice, float(dice.randint(1, 4)), [None, None, -0.0, 1.5]
        ),
        "beds": _maybe_edge_case(dice, float(dice.randint(1, 6)), [None, 2.5]),
        "price": _generate_price(dice, 40 + 25 * guests),
        "latitude": _maybe_edge_case(
            dice, dice.uniform(52.30, 52.36), [None, 0.0, 52.0, 53.0, 53.0001]
        ),
        "longitude": _maybe_edge_case(
            dice, dice.uniform(4.80, 4.86), [None, 4.5, 5.5, 4.4999]
        ),
        "amenities": dice.choice(_AMENITIES),
    }


def _generate_night(dice: random.Random) -> dict[str, object]:
    listing_id = 1 if dice.random() < 1 / 3 else dice.choice(_IDS[8:])
    price = _maybe_edge_case(
        dice, dice.choice(["$80.00", "80", "$95.50", "$1,200.00"]), _BAD_PRICES
    )
    return {
        "listing_id": listing_id,
        "date": _generate_date(dice, 40),
        "available": dice.choice(_FLAGS),
        "price": price,
    }


def _generate_request(dice: random.Random, request_id: int) -> dict[str, object]:
    return {
        "request_id": request_id,
        "requested_at": _START + timedelta(minutes=dice.randint(-90, 200)),
        "latitude": _maybe_edge_case(dice, 52.33, [None, 52.0, 53.0, 53.1]),
        "longitude": _maybe_edge_case(dice, 4.83, [None, 4.5, 0.0]),
        **{
            column: _maybe_edge_case(dice, 2.0, [None, 0.0, 2.5, 10.0, 16.0, 1e300])
            for column in CAPACITY_COLUMNS
        },
    }


def _generate_feed(dice: random.Random) -> Rows:
    deliveries = []
    feed_specs = [
        ("calendar", CALENDAR, _generate_night, 200),
        ("listings", LISTINGS, _generate_listing, 25),
    ]
    for delivery_id, (kind, columns, generate_row, num_rows) in enumerate(
        feed_specs * 12
    ):
        header = (
            dice.sample([*columns, "extra"], len(columns) + 1)
            if delivery_id % 3
            else list(columns)
        )
        content = dice.choice(
            [
                None,
                "",
                *[to_csv([generate_row(dice) for _ in range(num_rows)], header)] * 3,
            ]
        )
        file_name = f'{kind} {dice.randint(1, 4)}, "draft".csv'
        deliveries.append(
            {
                "delivery_id": delivery_id,
                "fetched_at": _START,
                "file_name": file_name,
                "kind": kind,
                "content": content,
            }
        )
    return deliveries


def _generate_shapes() -> Rows:
    exterior = [
        [4.80, 52.30],
        [4.84, 52.305],
        [4.845, 52.35],
        [4.82, 52.335],
        [4.80, 52.35],
        [4.80, 52.30],
    ]
    hole = [[4.81, 52.31], [4.83, 52.31], [4.82, 52.33], [4.81, 52.31]]
    island = [[4.85, 52.30], [4.86, 52.30], [4.86, 52.34], [4.85, 52.30]]
    overlap = [[4.815, 52.315], [4.86, 52.32], [4.83, 52.36], [4.815, 52.315]]
    shapes = [("Quay", [[exterior, hole], [island]])] * 2 + [("Café", [[overlap]])]
    return [
        {
            "neighbourhood": name,
            "geojson": json.dumps({"type": "MultiPolygon", "coordinates": polygons}),
        }
        for name, polygons in shapes
    ]


def _generate_price(dice: random.Random, median_price: float) -> str | None:
    amount = round(median_price * dice.lognormvariate(0, 0.8), dice.choice([0, 0, 2]))
    formatted_price = dice.choice(
        [f"${amount:,.2f}", f"\N{NO-BREAK SPACE}$ {amount}\t", f"{amount:e}"]
    )
    return _maybe_edge_case(dice, formatted_price, _BAD_PRICES)


def _generate_date(dice: random.Random, num_days: int) -> str | None:
    day: date = _START.date() + timedelta(days=dice.randrange(num_days))
    return _maybe_edge_case(
        dice,
        dice.choice([day.isoformat(), f"{day.year}-{day.month}-{day.day}"]),
        _BAD_DATES,
    )


def _maybe_edge_case(
    dice: random.Random, value: object, edge_cases: Sequence[object]
) -> object:
    return value if dice.random() < 0.88 else dice.choice(edge_cases)


def _with_duplicates(dice: random.Random, rows: Rows) -> Rows:
    rows = rows + dice.choices(rows, k=len(rows) // 5)
    return dice.sample(rows, len(rows))


def _as_updates(dice: random.Random, rows: Rows) -> Rows:
    timestamps = (_START + timedelta(hours=20 * dice.randint(0, 12)) for _ in rows)
    updates = [
        row | {"update_id": update_id, "scraped_at": next(timestamps)}
        for update_id, row in enumerate(rows)
    ]
    return _with_duplicates(dice, updates)
