"""Clean raw listings and calendars into typed tables, and audit the changed values and dropped rows."""
