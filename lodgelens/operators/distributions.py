"""Statistics for histograms, density curves and box plots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import join_group_summary
from lodgelens.operators.quantiles import SortedCounts, value_counts
from lodgelens.sources.tables import create_small_df

BINS = 40
DENSITY_POINTS = 200
WHISKER_IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Distribution:
    """A column's value counts and the summary statistics that determine its bins and bandwidth."""

    counts: DataFrame
    n: int
    low: float | None
    high: float | None
    deviation: float | None

    @classmethod
    def of(cls, df: DataFrame, value_col: str) -> Distribution:
        """Compute summary statistics for a column's non-null values in one pass."""
        summary = df.agg(
            F.count(value_col),
            F.min(value_col),
            F.max(value_col),
            F.stddev_samp(value_col),
        ).first()
        return cls(
            value_counts(df, value_col).withColumnRenamed(value_col, "value"), *summary
        )

    def histogram(self, bins: int = BINS) -> DataFrame:
        """Count values in equal-width bins from min to max, keeping empty bins. The last bin is right-inclusive."""
        spark = self.counts.sparkSession
        if self.n == 0:
            return create_small_df(
                spark, [], "bin int, bin_low double, bin_high double, n bigint"
            )
        edges = self._edges(bins)
        bin_number = F.size(F.filter(edges, lambda edge: edge <= F.col("value")))
        binned_counts = self.counts.select(
            F.least(bin_number, F.lit(bins)).alias("bin"), "copies"
        )
        all_bins = spark.range(1, bins + 1, numPartitions=1).selectExpr(
            "int(id) AS bin", "0L AS copies"
        )
        return (
            binned_counts.unionByName(all_bins)
            .groupBy("bin")
            .agg(F.sum("copies").alias("n"))
            .withColumn("edges", edges)
            .selectExpr(
                "bin", "edges[bin - 1] AS bin_low", "edges[bin] AS bin_high", "n"
            )
            .orderBy("bin")
        )

    def density(self, num_points: int = DENSITY_POINTS, bins: int = BINS) -> DataFrame:
        """Estimate a Gaussian kernel density with Scott's bandwidth; `scaled` overlays a histogram of `bins` bins."""
        if self.low == self.high:
            return create_small_df(
                self.counts.sparkSession,
                [],
                "point int, x double, density double, scaled double",
            )
        span = self.high - self.low
        bandwidth = self.deviation * self.n ** (-1 / 5)
        point = F.col("point")
        x = F.when(point == num_points, self.high).otherwise(
            self.low + (point - 1) * (span / (num_points - 1))
        )
        z = (F.col("x") - F.col("value")) / bandwidth
        density = F.sum(F.col("copies") * F.exp(z * z / -2)) / (
            self.n * bandwidth * math.sqrt(math.tau)
        )
        return (
            self.counts.withColumn(
                "point", F.explode(F.sequence(F.lit(1), F.lit(num_points)))
            )
            .withColumn("x", x)
            .groupBy("point", "x")
            .agg(density.alias("density"))
            .withColumn("scaled", F.col("density") * (self.n * span / bins))
            .orderBy("point")
        )

    def _edges(self, bins: int) -> Column:
        # Use exact decimal arithmetic so rounding error never moves a price on a bin edge into the bin below.
        low, high = Fraction(repr(self.low)), Fraction(repr(self.high))
        if low == high:
            low, high = low - Fraction(1, 2), high + Fraction(1, 2)
        edges = (float(low + (high - low) * step / bins) for step in range(bins + 1))
        return F.expr(f"array({', '.join(f'{edge!r}D' for edge in edges)})")


@dataclass(frozen=True)
class BoxPlot:
    """Per-group box plot statistics for a column, with fences 1.5 interquartile ranges beyond the exact quartiles."""

    rows: DataFrame
    values: SortedCounts

    @classmethod
    def of(cls, df: DataFrame, value_col: str, by: Sequence[str]) -> BoxPlot:
        """Compute per-group counts of a column's non-null values in one pass."""
        return cls(df, SortedCounts.of(df, value_col, by))

    def boxes(self) -> DataFrame:
        """Return each group's quartiles, whiskers (the most extreme values within the fences) and outlier count."""
        value_col, by = self.values.value, self.values.by
        return (
            self._with_fences(self.values.counts)
            .groupBy(*by, "n", *QUARTILES)
            .agg(
                F.expr(
                    f"least(q1, min(IF(side IS NULL, `{value_col}`, NULL))) AS whisker_low"
                ),
                F.expr(
                    f"greatest(q3, max(IF(side IS NULL, `{value_col}`, NULL))) AS whisker_high"
                ),
                F.expr("sum(IF(side IS NULL, 0, copies)) AS outliers"),
            )
            .select(*by, "n", "whisker_low", *QUARTILES, "whisker_high", "outliers")
        )

    def outliers(self) -> DataFrame:
        """Return the rows strictly outside their group's fences, with the `side` and the `fence` they exceed."""
        fence = F.expr("IF(side = 'low', fence_low, fence_high) AS fence")
        return (
            self._with_fences(self.rows)
            .filter("side IS NOT NULL")
            .select(*self.rows.columns, "side", fence)
        )

    def _with_fences(self, df: DataFrame) -> DataFrame:
        value_col = self.values.value
        fence_offset = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
        fences = self.values.quantiles(QUARTILES).selectExpr(
            "*",
            f"q1 - {fence_offset} AS fence_low",
            f"q3 + {fence_offset} AS fence_high",
        )
        side = F.expr(
            f"CASE WHEN `{value_col}` < fence_low THEN 'low' WHEN `{value_col}` > fence_high THEN 'high' END"
        )
        return join_group_summary(df, fences, self.values.by).withColumn("side", side)
