"""Sets of days encoded as 64-bit bitmaps.

Deduplicating each listing's days directly would shuffle nearly the whole calendar. Partial aggregation into
bitmaps reduces a listing's year to six or seven shuffled rows, regardless of how many duplicates it contains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WORD_BITS = 64


def build_day_bitmaps(
    df: DataFrame, date_col: str, by: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate each group's dates into bitmaps, along with the extra aggregates in `also`.

    Bit i of `bits` represents day `origin` + i. Null dates produce a row with null `origin` and `bits`.
    """
    return (
        df.withColumn("_day", F.unix_date(date_col))
        .groupBy(*by, F.expr(f"_day - pmod(_day, {_WORD_BITS}) AS origin"))
        .agg(F.expr(f"bit_or(shiftleft(1L, pmod(_day, {_WORD_BITS}))) AS bits"), *also)
    )


def get_distinct_days(df: DataFrame, date_col: str, by: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `by` and `date_col`, excluding null dates."""
    return _explode_set_bits(build_day_bitmaps(df, date_col, by), "bits").select(
        *by, F.date_from_unix_date("_day").alias(date_col)
    )


def find_consecutive_day_runs(
    df: DataFrame, date_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's runs of consecutive non-null dates as `first_date`, `last_date` and `days`."""
    segments = (
        _explode_set_bits(
            build_day_bitmaps(df, date_col, by), "bits & ~shiftleft(bits, 1)"
        ).withColumn("gaps", F.expr("~shiftrightunsigned(bits, _offset)"))
        # Segment length is the number of trailing zeros in `gaps`; the subtraction overflows only if there are 63.
        .withColumn(
            "length",
            F.expr(
                f"coalesce(bit_count(~gaps & try_subtract(gaps, 1)), {_WORD_BITS - 1})"
            ),
        )
    )
    # Gaps and islands: segments that are contiguous across bitmaps have the same number of missing days before them.
    cumulative_days = F.sum("length").over(Window.partitionBy(*by).orderBy("_day"))
    return (
        segments.withColumn("absent", F.expr("_day + length") - cumulative_days)
        .groupBy(*by, "absent")
        .agg(
            F.expr("date_from_unix_date(min(_day)) AS first_date"),
            F.expr("date_from_unix_date(max(_day + length - 1)) AS last_date"),
            F.expr("int(sum(length)) AS days"),
        )
        .drop("absent")
    )


def _explode_set_bits(bitmaps: DataFrame, bits_sql: str) -> DataFrame:
    """Return one row per set bit of `bits_sql`, with its bit position (`_offset`) and epoch day (`_day`)."""
    return (
        bitmaps.withColumn(
            "_offset", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
        )
        .filter(f"getbit({bits_sql}, _offset) = 1")
        .withColumn("_day", F.expr("origin + _offset"))
    )
