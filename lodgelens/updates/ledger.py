"""Ledger of per-night booking and cancellation events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.cleaning.rules import clean_calendar_updates
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.sequences import as_of_join, with_lag
from lodgelens.sources.schemas import SCRAPE_ORDER
from lodgelens.sources.scratch import checkpointed

_NIGHT_KEY = ["listing_id", "date"]


def booking_ledger(
    calendar: DataFrame, raw_updates: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return one row per update that books or cancels a night, with its lead time in days and signed `amount`.

    A booking is valued at the listing's highest price among the `versions` valid at booking time.
    A cancellation reverses the booking's amount, or the initial price if the night was already booked in `calendar`.
    """
    prices = versions.groupBy("listing_id", "scraped_at").agg(
        F.max("version.listing_price").alias("price")
    )
    prices = checkpointed(prices)
    events = as_of_join(
        _state_changes(calendar, raw_updates),
        prices,
        "scraped_at",
        ["listing_id"],
        ["update_id"],
    )
    events = with_lag(
        events.withColumn("paid", F.struct("price")),
        "paid",
        "booking",
        SCRAPE_ORDER,
        _NIGHT_KEY,
    )
    start_prices = prices.filter("scraped_at IS NULL").selectExpr(
        "listing_id", "price AS start_price"
    )
    return lookup_join(events, start_prices, ["listing_id"], "left").selectExpr(
        "update_id",
        *_NIGHT_KEY,
        "IF(occupied, 'booked', 'cancelled') AS event",
        "datediff(date, date(scraped_at)) AS lead_days",
        "CASE WHEN occupied THEN price WHEN booking IS NULL THEN -start_price ELSE -booking.price END AS amount",
    )


def _state_changes(calendar: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Return the updates that change `occupied`. A night starts occupied if any of its calendar rows is unavailable."""
    updates = clean_calendar_updates(raw_updates).selectExpr(
        *_NIGHT_KEY, *SCRAPE_ORDER, "available = 0 AS occupied"
    )
    updates = checkpointed(
        with_lag(updates.distinct(), "occupied", "before", SCRAPE_ORDER, _NIGHT_KEY)
    )
    updated_nights = updates.filter("before IS NULL").select(*_NIGHT_KEY)
    booked = lookup_join(
        calendar.filter("available = 0").select(*_NIGHT_KEY),
        updated_nights,
        _NIGHT_KEY,
        "left_semi",
    )
    return (
        updates.join(
            booked.distinct().withColumn("at_start", F.lit(True)), _NIGHT_KEY, "left"
        )
        .filter("occupied != coalesce(before, at_start, false)")
        .drop("before", "at_start")
    )
