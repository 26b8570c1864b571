"""Tests for the price model: behaviour is checked with a few trees, and accuracy with the full-size model."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelens import MissingInputError
from lodgelens.plans.learn import load_price_metrics, tune_price_model
from lodgelens.pricing import queries, reports, validation
from lodgelens.pricing.model import FEATURES, BoostingSettings, PriceModel, TrainingSet
from lodgelens.pricing.requests import recommend_prices
from lodgelens.session import map_concurrently
from lodgelens.sources.tables import read_table, create_small_df
from lodgelens.star.complete_rows import GROUPING_COLUMNS
from lodgelens.star.views import MarketViews
from tests.support import assert_rows, run_reference_sql, make_input_table

FEW_TREES = BoostingSettings(trees=3, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark, medium_data):
    return MarketViews(spark, medium_data).training_rows()


@pytest.fixture(scope="module")
def model(rows):
    return PriceModel.fit(rows, FEW_TREES)


@pytest.fixture(scope="module")
def held_out(rows):
    return validation.held_out_predictions(rows, FEW_TREES)


def compute_error_metrics(predictions):
    errors = predictions.predicted_price - predictions.price
    return errors.mean(), errors.abs().mean(), math.sqrt((errors**2).mean())


def test_folds_are_balanced_across_id_ranges_and_keep_duplicates_together(
    spark, medium_data
):
    folds = (
        queries.kfold_assign(spark, medium_data).toPandas().sort_values("listing_id")
    )
    row_counts = (
        run_reference_sql(medium_data, "complete_cases").df().listing_id.value_counts()
    )
    assert_rows(
        folds[["listing_id", "training_rows"]].itertuples(index=False),
        row_counts.items(),
    )
    for subset in (folds, folds[: len(folds) // 2], folds[len(folds) // 2 :]):
        assert np.bincount(subset.fold) == pytest.approx(
            [len(subset) / 5] * 5, abs=2 * math.sqrt(len(subset))
        )


def test_later_trees_fit_residuals_scaled_by_learning_rate(spark):
    points = [(a, b, 10.0 * a + b) for a in (0, 1) for b in (0, 0, 0, 1)] * 10
    train_df = create_small_df(spark, points, "a int, b int, log_price double")
    stump_settings = BoostingSettings(trees=2, max_depth=1, learning_rate=0.3)
    fitted_model = PriceModel.fit(TrainingSet.of(train_df, ["a", "b"]), stump_settings)
    # The first stump splits on a and predicts the mean, counting duplicate rows; the second splits on b.
    expected = [
        (a, b, 10 * a + 0.25 + 0.3 * (b - 0.25)) for a in (0, 1) for b in (0, 1)
    ]
    assert_rows(
        fitted_model.predict(train_df)
        .select("a", "b", F.ln("predicted_price"))
        .distinct(),
        expected,
    )


def test_model_is_independent_of_row_order_and_partitioning(rows, model):
    shuffled_model = PriceModel.fit(
        rows.repartition(7).sortWithinPartitions("price"), FEW_TREES
    )
    assert_rows(shuffled_model.predict(rows), model.predict(rows).collect())


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, rows, model, workspace
):
    with pytest.raises(MissingInputError, match="No saved price model"):
        PriceModel.load(spark, workspace.price_model)
    stump = PriceModel.fit(
        TrainingSet.of(rows, ["beds"]), BoostingSettings(trees=1, max_depth=1)
    )
    stump.save(spark, workspace.price_model)
    model.save(spark, workspace.price_model)
    loaded_model = PriceModel.load(spark, workspace.price_model)
    assert loaded_model.features == list(FEATURES)
    assert_rows(loaded_model.predict(rows), model.predict(rows).collect(), tolerance=0)


@pytest.mark.parametrize(
    ("copies", "predicted"), [(9, [200, 200]), (10, [100, 400]), (5_000, [100, 400])]
)
def test_nearby_listings_are_split_once_both_sides_reach_min_leaf_size(
    spark, copies, predicted
):
    points = [
        (latitude, 4.89, 2, 1, 1, math.log(price))
        for latitude, price in [(52.3696, 100), (52.3704, 400)]
    ]
    df = create_small_df(
        spark,
        points * copies,
        ", ".join(f"{name} double" for name in (*FEATURES, "log_price")),
    )
    actual_df = (
        PriceModel.fit(df, FEW_TREES)
        .predict(df)
        .select("latitude", "predicted_price")
        .distinct()
    )
    assert_rows(actual_df, zip((52.3696, 52.3704), predicted, strict=True))


def test_model_without_training_rows_cannot_be_saved(spark, rows, workspace):
    with pytest.raises(ValueError, match="no training rows"):
        PriceModel.fit(rows.where("price < 0"), FEW_TREES).save(
            spark, workspace.price_model
        )


def test_held_out_predictions_use_model_trained_on_other_folds_only(rows, held_out):
    folds_df = validation.with_fold(rows)
    expected = PriceModel.fit(folds_df.where("fold != 3"), FEW_TREES).predict(
        folds_df.where("fold = 3")
    )
    assert_rows(held_out.where("fold = 3").drop("baseline_price"), expected.collect())


def test_fold_errors(held_out):
    predictions = held_out.toPandas()
    mean_mae = np.mean(
        [compute_error_metrics(group)[1] for _, group in predictions.groupby("fold")]
    )
    expected = []
    for fold, group in predictions.groupby("fold"):
        train_prices = predictions.price[predictions.fold != fold]
        baseline_mae = (group.price - train_prices.mean()).abs().mean()
        expected.append(
            (
                fold,
                len(train_prices),
                len(group),
                *compute_error_metrics(group)[1:],
                baseline_mae,
                mean_mae,
            )
        )
    assert_rows(validation.fold_errors(held_out), expected)


def test_single_listing_yields_null_mae_for_every_fold(rows):
    folds = validation.fold_errors(
        validation.held_out_predictions(rows.limit(1), FEW_TREES)
    ).collect()
    assert [(row.fold, row.train_rows + row.test_rows, row.mae) for row in folds] == [
        (n, 1, None) for n in range(5)
    ]


def test_errors_by_group(held_out):
    predictions = held_out.toPandas()
    expected = [
        (
            grain,
            value if isinstance(value, str) else None,
            len(group),
            group.price.mean(),
            *compute_error_metrics(group),
        )
        for grain in GROUPING_COLUMNS
        for value, group in predictions.groupby(grain, dropna=False)
    ]
    assert_rows(validation.errors_by_group(held_out, GROUPING_COLUMNS), expected)


def test_tuning_selects_lowest_holdout_error(rows, held_out):
    best_settings, scores_df = validation.tune(rows, FEW_TREES)
    scores = {
        (score.max_depth, score.learning_rate): score for score in scores_df.collect()
    }
    expected_params = min(scores, key=lambda params: scores[params].holdout_mae)
    assert [params for params, score in scores.items() if score.chosen] == [
        expected_params
    ]
    assert (best_settings.max_depth, best_settings.learning_rate) == expected_params
    assert all(scores[6, rate].fit_mae < scores[3, rate].fit_mae for rate in (0.1, 0.3))
    assert scores[3, 0.3].holdout_mae == pytest.approx(
        compute_error_metrics(held_out.where("fold = 0").toPandas())[1]
    )


def test_tuned_model_is_refitted_on_all_rows_and_saved_to_workspace(
    spark, rows, held_out, workspace
):
    (chosen,) = tune_price_model(workspace, rows, FEW_TREES).where("chosen").collect()
    saved = PriceModel.load(spark, workspace.price_model)
    assert (saved.trees.getMaxDepth(), 2 * saved.trees.getStepSize()) == (
        chosen.max_depth,
        chosen.learning_rate,
    )
    assert saved.features == list(FEATURES)
    refitted = PriceModel.fit(
        rows, BoostingSettings(FEW_TREES.trees, chosen.max_depth, chosen.learning_rate)
    )
    assert_rows(saved.predict(rows), refitted.predict(rows).collect())
    assert load_price_metrics(workspace).first().train_mae == pytest.approx(
        compute_error_metrics(saved.predict(rows).toPandas())[1]
    )


def test_prices_all_valid_requests_and_no_invalid_ones(spark, odd_data, model):
    results = recommend_prices(
        model, read_table(spark, odd_data, "price_requests")
    ).collect()
    expected = run_reference_sql(odd_data, "validate_scoring_inputs").fetchall()
    assert_rows(
        [
            (row.request_id, row.recommended_price is not None, row.reasons)
            for row in results
        ],
        expected,
    )
    assert all(
        row.recommended_price == round(row.recommended_price, 2) > 0
        for row in results
        if row.valid
    )


def test_weekly_drift_counts_each_valid_scrape_once(spark, model):
    sunday = datetime(2024, 1, 7, 23, 59)
    monday = datetime(2024, 1, 8)
    scrapes = [
        *[{"update_id": 1, "scraped_at": sunday, "price": "80"}] * 2,
        {"update_id": 2, "scraped_at": monday, "bedrooms": 1.9},
        {"update_id": 3, "scraped_at": monday},
        {"update_id": 4, "scraped_at": monday, "beds": None},
        {"update_id": 5, "scraped_at": monday, "price": "$0"},
    ]
    prediction = (
        model.predict(make_input_table(spark, "listings", [{}])).first().predicted_price
    )
    expected = [
        (
            date(2024, 1, 1),
            1,
            80,
            prediction,
            abs(prediction - 80),
            abs(prediction - 80),
        ),
        (
            date(2024, 1, 8),
            2,
            100,
            prediction,
            abs(prediction - 100),
            abs(prediction - 100),
        ),
    ]
    assert_rows(
        reports.weekly_drift(
            model, make_input_table(spark, "listing_updates", scrapes)
        ),
        expected,
    )


@pytest.mark.slow
class TestAtFullSize:
    @pytest.fixture(scope="class")
    @staticmethod
    def fits(spark, rows):
        jobs = [PriceModel.fit, validation.held_out_predictions, validation.tune]
        return map_concurrently(spark, lambda job: job(rows), jobs)

    def test_best_hyperparameters_beat_mean_baseline_on_holdout(self, fits):
        holdout, (_, scores_df) = fits[1].where("fold = 0").toPandas(), fits[2]
        assert (
            scores_df.where("chosen").first().holdout_mae
            < (holdout.baseline_price - holdout.price).abs().mean()
        )
        fit_mae = scores_df.toPandas().set_index(["max_depth", "learning_rate"]).fit_mae
        assert (fit_mae[6] < fit_mae[3]).all()

    def test_model_beats_mean_baseline_on_later_scrapes(
        self, spark, medium_data, fits, rows
    ):
        scrapes_df = read_table(spark, medium_data, "listing_updates")
        mean_price = rows.agg(F.avg("price")).first()[0]
        baseline = PriceModel.fit(
            rows.withColumn("log_price", F.lit(math.log(mean_price))),
            BoostingSettings(trees=1),
        )
        drift, baseline_drift = (
            reports.weekly_drift(model, scrapes_df).toPandas()
            for model in (fits[0], baseline)
        )
        assert list(baseline_drift.mean_predicted) == pytest.approx(
            [mean_price] * len(drift)
        )
        assert np.average(drift.mae, weights=drift.n) < np.average(
            baseline_drift.mae, weights=baseline_drift.n
        )

    def test_model_beats_mean_baseline_on_held_out_listings(self, fits):
        predictions = fits[1].toPandas()
        assert (
            compute_error_metrics(predictions)[1]
            < 0.9 * (predictions.baseline_price - predictions.price).abs().mean()
        )
        assert (
            0.4 < np.log(predictions.predicted_price).corr(predictions.log_price) < 0.9
        )

    def test_model_explains_most_log_price_variance_in_training_set(self, fits, rows):
        fitted = fits[0].predict(rows).toPandas()
        assert (
            np.mean((np.log(fitted.predicted_price) - fitted.log_price) ** 2)
            < fitted.log_price.var() / 2
        )

    def test_feature_importances_reflect_location_and_guest_capacity(self, spark, fits):
        importance_rows = fits[0].importances(spark).orderBy("place").collect()
        importances = {row.feature: row.importance for row in importance_rows}
        assert list(importances.values()) == sorted(importances.values())
        assert sum(importances.values()) == pytest.approx(1)
        assert importances["accommodates"] > importances["beds"]
        assert min(importances["latitude"], importances["longitude"]) > 0

    def test_recommendations_are_plausible_and_increase_with_guest_capacity(
        self, spark, medium_data, fits, rows
    ):
        results = (
            recommend_prices(fits[0], read_table(spark, medium_data, "price_requests"))
            .where("valid")
            .toPandas()
        )
        prices = results.recommended_price
        assert (
            prices.between(*rows.agg(F.min("price"), F.max("price")).first()).mean()
            >= 0.95
        )
        assert (
            prices[results.accommodates >= 5].mean()
            > prices[results.accommodates <= 2].mean()
        )

    def test_price_surface_correlates_with_local_prices(self, fits, rows):
        cells = reports.price_surface(fits[0], rows).toPandas()
        weighted_cells = cells.loc[cells.index.repeat(cells.n)]
        assert len(weighted_cells) == rows.count()
        assert (
            np.log(weighted_cells.mean_price).corr(
                np.log(weighted_cells.recommended_price)
            )
            > 0.3
        )
