"""Every task reports to the driver on each iteration, so training partition counts must grow sublinearly with rows."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from lodgelens.operators.clustering import WeightedPointSet
from lodgelens.operators.learning import MAX_ROWS_PER_TASK, get_training_partition_count
from lodgelens.pricing import queries, validation
from lodgelens.pricing.model import PriceModel, TrainingSet
from lodgelens.segments.reports import sweep_cluster_counts
from lodgelens.star.views import MarketViews


@pytest.fixture
def rows(spark, monkeypatch):
    """Return synthetic training data with 25 times the minimum number of rows per task."""
    monkeypatch.setattr("lodgelens.operators.learning.MIN_ROWS_PER_TASK", 10)
    numeric_columns = "price log_price latitude longitude accommodates bedrooms beds occupancy_rate estimated_revenue"
    return spark.range(250).selectExpr(
        "id AS listing_id",
        "'Centre' AS neighbourhood",
        "'Private room' AS room_type",
        *(f"1D + id AS {name}" for name in numeric_columns.split()),
    )


def test_training_partition_count_scales_with_sqrt_of_row_count(rows):
    points = TrainingSet.of(validation.with_fold(rows)).points
    assert (points.rdd.getNumPartitions(), points.count()) == (5, 250)


@pytest.mark.parametrize("size", [0, 10**5, 10**7, 10**9])
def test_partition_size_does_not_exceed_max_rows_per_task(size):
    assert size / get_training_partition_count(size) <= MAX_ROWS_PER_TASK


@pytest.fixture
def fits(rows, monkeypatch):
    """Record the partition and point counts of each price model fit on `rows`, without training any trees."""
    calls = []

    def fake_fit(training, settings):
        calls.append((training.points.rdd.getNumPartitions(), training.points.count()))
        return PriceModel(None, training.features)

    monkeypatch.setattr(MarketViews, "training_rows", Mock(return_value=rows))
    monkeypatch.setattr(PriceModel, "fit", fake_fit)
    return calls


@pytest.mark.parametrize(
    "query", ["price_model_error_by_group", "mispriced_listings", "price_model_cv"]
)
def test_cross_validation_trains_on_remaining_folds_in_few_partitions(
    spark, fits, query
):
    getattr(queries, query)(spark, "unused")
    partition_counts, point_counts = zip(*fits, strict=True)
    assert (partition_counts, sum(point_counts)) == ((5,) * 5, 4 * 250)


def test_cluster_count_sweep_uses_all_rows_in_few_partitions(rows, monkeypatch):
    calls = []

    def fake_best_centres(point_set, k, settings):
        calls.append(
            (k, point_set.points.rdd.getNumPartitions(), point_set.points.count())
        )
        return []

    monkeypatch.setattr(WeightedPointSet, "best_centres", fake_best_centres)
    sweep_cluster_counts(rows)
    assert calls == [(k, 5, 250) for k in range(2, 7)]


def test_tuning_fits_each_candidate_in_few_partitions(rows, fits):
    validation.tune(rows)
    assert fits == [(5, validation.with_fold(rows).filter("fold != 0").count())] * 4
