"""Structured Streaming jobs that update tables incrementally and resume from their checkpoints.

The jobs use no watermarks, because late data must still be counted. State is keyed by listing, day or hour,
so it grows with market size and time rather than with the number of rows.
"""
