"""Incremental merges of scrapes, bookings and cancellations into stored tables."""
