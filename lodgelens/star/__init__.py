"""The star schema: host and listing dimensions, the calendar fact and the measures derived from them."""
