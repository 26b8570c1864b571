"""Segment listings into commercial tiers by price, capacity, occupancy and revenue."""
