"""Tests that aggregating large training sets by the trees' feature bins reduces work without changing predictions."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.ml.regression import GBTRegressor

from lodgelens.operators.binning import split_thresholds, with_bins
from lodgelens.pricing import queries, validation
from lodgelens.pricing.model import BoostingSettings, PriceModel, TrainingSet
from lodgelens.sources.tables import create_small_df
from lodgelens.star.views import MarketViews
from tests.support import assert_rows

FEW_TREES = BoostingSettings(trees=2, max_depth=3)
LISTINGS, PLACES = 600, 3


@pytest.fixture
def always_binned(monkeypatch):
    monkeypatch.setattr("lodgelens.pricing.model.MIN_ROWS_TO_BIN", 1)


@pytest.fixture
def crowded_market(spark, monkeypatch, always_binned):
    """Patch in synthetic listings whose distinct latitudes fall into `PLACES` bins.

    Returns a list that records the partition count, row count and total weight of each subsequent fit.
    """
    training_df = spark.range(LISTINGS).selectExpr(
        "id AS listing_id",
        "52 + id / 1e3 AS latitude",
        "4.9D AS longitude",
        *(f"2 AS {name}" for name in ("accommodates", "bedrooms", "beds")),
        "100D + id AS price",
        "ln(100D + id) AS log_price",
        "'Centre' AS neighbourhood",
        "'Private room' AS room_type",
    )
    fit_stats = []
    original_fit = GBTRegressor.fit
    original_binned = TrainingSet.binned

    def record_and_fit(estimator, df):
        fit_stats.append(
            (
                df.rdd.getNumPartitions(),
                *df.selectExpr("count(*)", "sum(copies)").first(),
            )
        )
        return original_fit(estimator.setMaxIter(2), df)

    monkeypatch.setattr("lodgelens.operators.learning.MIN_ROWS_PER_TASK", 30)
    monkeypatch.setattr(MarketViews, "training_rows", Mock(return_value=training_df))
    monkeypatch.setattr(
        TrainingSet,
        "binned",
        lambda self, settings: original_binned(
            self, replace(settings, max_bins=PLACES)
        ),
    )
    monkeypatch.setattr(GBTRegressor, "fit", record_and_fit)
    return fit_stats


def assert_five_fits_of_merged_rows(fit_stats):
    partition_counts, row_counts, weights = zip(*fit_stats, strict=True)
    assert (partition_counts, row_counts, sum(weights)) == (
        (2,) * 5,
        (PLACES,) * 5,
        4 * LISTINGS,
    )


def test_finds_all_thresholds_and_assigns_boundary_values_to_lower_bin(spark):
    training_df = create_small_df(
        spark,
        [(value, 7, 1) for value in (-3, 0, 1, 2, 100_000)],
        "a int, b int, copies long",
    )
    thresholds = split_thresholds(training_df, ["a", "b"], max_bins=256, seed=42)
    assert thresholds == {"a": [-1.5, 0.5, 1.5, 50_001], "b": []}
    df = create_small_df(
        spark,
        [(value, 7) for value in (-1e300, 0.5, 0.5000001, 1e300)],
        "a double, b int",
    )
    assert_rows(
        with_bins(df, thresholds).drop("a", "b"), [(0, 0), (1, 0), (2, 0), (4, 0)]
    )


def test_binning_preserves_predictions_after_save_and_load(spark, request, workspace):
    df = spark.range(30_000).selectExpr(
        "int(id % 5) AS fold",
        "52.37 + sin(id) / 50 AS latitude",
        "int(id % 7) AS beds",
        "4 + cos(5 * sin(id)) + id % 7 % 4 / 3 + sin(id * id) / 5 AS log_price",
    )
    training_set = TrainingSet.of(df, ["latitude", "beds"]).without(0)
    settings = replace(FEW_TREES, max_bins=32)
    unbinned_model = PriceModel.fit(training_set, settings)
    expected = unbinned_model.predict(df).collect()

    request.getfixturevalue("always_binned")
    binned_set = training_set.binned(settings)
    assert tuple(binned_set.points.selectExpr("count(*)", "sum(copies)").first()) == (
        32 * 7,
        24_000,
    )
    for model in (PriceModel.fit(binned_set, settings), unbinned_model):
        model.save(spark, workspace.price_model)
        loaded_model = PriceModel.load(spark, workspace.price_model)
        assert_rows(loaded_model.predict(df), expected)
        assert_rows(
            loaded_model.importances(spark), unbinned_model.importances(spark).collect()
        )


def test_error_by_group_trains_on_one_row_per_bin(spark, crowded_market):
    group_errors = queries.price_model_error_by_group(spark, "unused")
    assert_rows(
        group_errors.select("grain", "n"),
        [("neighbourhood", LISTINGS), ("room_type", LISTINGS)],
    )
    assert_five_fits_of_merged_rows(crowded_market)


def test_mispriced_listings_scores_every_listing_with_binned_models(
    spark, crowded_market
):
    listings = queries.mispriced_listings(spark, "unused").toPandas()
    assert sorted(listings.listing_id) == list(range(LISTINGS))
    assert list(listings.groupby("fold").predicted_price.nunique()) == [PLACES] * 5
    assert_five_fits_of_merged_rows(crowded_market)


def test_cross_validation_holds_out_each_fold_before_binning(spark, crowded_market):
    folds = queries.price_model_cv(spark, "unused").toPandas()
    assert sorted(folds.train_rows) == sorted(weight for _, _, weight in crowded_market)
    assert (folds.mae < folds.baseline_mae).all()
    assert_five_fits_of_merged_rows(crowded_market)


def test_tuning_bins_once_for_all_candidates_and_once_for_refit(
    spark, crowded_market, monkeypatch
):
    thresholds_spy = Mock(wraps=split_thresholds)
    monkeypatch.setattr("lodgelens.pricing.model.split_thresholds", thresholds_spy)
    assert queries.price_model_tuning(spark, "unused").count() == 4
    train_count = (
        validation.with_fold(MarketViews(spark, "unused").training_rows())
        .where("fold != 0")
        .count()
    )
    assert crowded_market == [(2, PLACES, train_count)] * 4 + [(2, PLACES, LISTINGS)]
    assert thresholds_spy.call_count == 2
