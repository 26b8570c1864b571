"""Check the built-in model queries on the edge-case tables against expectations derived from their inputs.

The price model is limited to a few trees here. `test_pricing` covers the accuracy of the full-size model.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from lodgelens.plans import queries as plans
from lodgelens.pricing import queries as pricing
from lodgelens.pricing.model import DEFAULT_BOOSTING, FEATURES, PriceModel
from lodgelens.segments import queries as segments
from lodgelens.segments.model import FEATURES as SEGMENT_FEATURES
from lodgelens.segments.model import SEGMENT_NAMES
from lodgelens.session import map_concurrently
from lodgelens.streaming import queries as streaming
from tests.support import assert_rows, run_reference_sql

QUERIES = [
    segments.segment_count_sweep,
    segments.kmeans_assign,
    segments.segment_profiles,
    segments.stored_segment_profiles,
    segments.segment_labels,
    segments.segment_points,
    segments.segment_mix_by_neighbourhood,
    plans.segment_listings,
    plans.train_price_model,
    plans.full_market_run,
    pricing.kfold_assign,
    pricing.price_model_fit,
    pricing.saved_model_predictions,
    pricing.feature_importance,
    pricing.price_model_cv,
    pricing.mispriced_listings,
    pricing.price_model_error_by_group,
    pricing.price_model_tuning,
    pricing.price_prediction,
    pricing.price_model_drift,
    pricing.price_surface,
    streaming.stream_price_scoring,
]


@pytest.fixture(scope="module")
def results(spark, odd_data):
    original_fit = PriceModel.fit

    def fit_small_model(rows, settings=DEFAULT_BOOSTING):
        return original_fit(rows, replace(settings, trees=3))

    def run_query(query):
        result_df = query(spark, odd_data)
        pandas_df = result_df.toPandas()
        pandas_df.attrs["spark_types"] = result_df.dtypes
        return pandas_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PriceModel, "fit", fit_small_model)
        pandas_dfs = map_concurrently(spark, run_query, QUERIES)
    return dict(zip(QUERIES, pandas_dfs, strict=True))


@pytest.fixture(scope="module")
def training(odd_data):
    return run_reference_sql(odd_data, "complete_cases").df()


def assert_frames_match(actual, expected, columns):
    assert_rows(
        actual[columns].itertuples(index=False),
        expected[columns].itertuples(index=False),
    )


def test_fitted_prices_cover_training_rows_and_match_saved_model(results, training):
    fitted = results[pricing.price_model_fit].rename(
        columns={"fitted_price": "predicted_price"}
    )
    assert_frames_match(fitted, training, ["listing_id", "price", *FEATURES])
    assert_frames_match(
        results[pricing.saved_model_predictions],
        fitted,
        ["listing_id", "price", "predicted_price"],
    )
    assert (fitted.groupby(list(FEATURES)).predicted_price.nunique() == 1).all()


def test_every_training_row_has_out_of_fold_prediction(results, training):
    holdout = results[pricing.mispriced_listings]
    assert_frames_match(
        holdout,
        training.merge(results[pricing.kfold_assign]),
        ["listing_id", "price", "fold"],
    )
    assert np.allclose(holdout.price_ratio * holdout.predicted_price, holdout.price)


def test_error_reports_use_same_holdout_predictions(results):
    holdout = results[pricing.mispriced_listings]
    abs_errors = (holdout.predicted_price - holdout.price).abs()
    mae_by_fold = abs_errors.groupby(holdout.fold).mean()
    assert list(results[pricing.price_model_cv].mae) == pytest.approx(list(mae_by_fold))
    assert results[plans.train_price_model].cv_mae[0] == pytest.approx(
        mae_by_fold.mean()
    )
    tuning = results[pricing.price_model_tuning].set_index(
        ["max_depth", "learning_rate"]
    )
    assert tuning.holdout_mae[6, 0.3] == pytest.approx(mae_by_fold[0])
    for _, groups in results[pricing.price_model_error_by_group].groupby("grain"):
        assert np.average(groups.mae, weights=groups.n) == pytest.approx(
            abs_errors.mean()
        )


def test_importances_cover_all_features_and_sum_to_one(results):
    importances = results[pricing.feature_importance]
    assert sorted(importances.feature) == sorted(FEATURES)
    assert importances.importance.sum() == pytest.approx(1)


def test_streaming_and_batch_recommendations_match(results, odd_data):
    scored = results[pricing.price_prediction]
    assert_frames_match(
        scored,
        run_reference_sql(odd_data, "validate_scoring_inputs").df(),
        ["request_id", "valid"],
    )
    assert_frames_match(
        results[streaming.stream_price_scoring],
        scored[scored.valid],
        ["request_id", "recommended_price"],
    )


def test_drift_is_aggregated_by_week_starting_monday(results):
    weekly_drift = results[pricing.price_model_drift]
    assert list(map(str, weekly_drift.week_start)) == [
        "2023-12-18",
        "2023-12-25",
        "2024-01-01",
    ]
    assert (
        (weekly_drift.mean_predicted - weekly_drift.mean_price).abs()
        <= weekly_drift.mae + 1e-9
    ).all()
    assert (weekly_drift.mae <= weekly_drift.rmse).all()


def test_price_surface_covers_training_grid_cells(results, training):
    binned = training.assign(
        cell_row=np.floor(training.latitude * 100),
        cell_col=np.floor(training.longitude * 100),
    )
    cells = (
        binned.groupby(["cell_row", "cell_col"])
        .price.agg(n="size", mean_price="mean")
        .reset_index()
    )
    assert_frames_match(results[pricing.price_surface], cells, list(cells))
    assert (results[pricing.price_surface].recommended_price > 0).all()


@pytest.mark.parametrize(
    "query",
    [
        segments.segment_profiles,
        segments.stored_segment_profiles,
        plans.segment_listings,
    ],
)
def test_segment_profiles_match_cluster_assignments(results, training, query):
    members = results[segments.kmeans_assign]
    assert_frames_match(members, training, ["listing_id", *SEGMENT_FEATURES])
    expected = [
        (
            name,
            len(group),
            *group[list(SEGMENT_FEATURES)].mean(),
            (group.distance**2).sum(),
        )
        for name, group in members.groupby("segment")
    ]
    assert_rows(results[query].itertuples(index=False), expected, tolerance=1e-5)


def test_segment_reports_use_same_cluster_assignments(results):
    members = results[segments.kmeans_assign]
    price_stats = members.groupby("segment").price.agg(["min", "mean", "max"])
    labels = [
        (tier, name, *price_stats.loc[name])
        for tier, name in enumerate(SEGMENT_NAMES, start=1)
    ]
    assert_rows(results[segments.segment_labels].itertuples(index=False), labels)
    assert_frames_match(
        results[segments.segment_points],
        members[members.price < 800],
        ["price", "occupancy_rate", "segment"],
    )
    segment_mix = results[segments.segment_mix_by_neighbourhood]
    assert dict(segment_mix.groupby("segment").listing_count.sum()) == dict(
        members.segment.value_counts()
    )

    costs = results[segments.segment_count_sweep].set_index("k").cost
    assert list(costs.index) == [2, 3, 4, 5, 6] and costs.is_monotonic_decreasing
    assert costs[3] == pytest.approx((members.distance**2).sum(), rel=1e-5)


def test_full_run_lists_outputs_for_every_stage(results, odd_data):
    outputs = results[plans.full_market_run].set_index("output_name")
    assert outputs.stage.value_counts().to_dict() == {
        1: 2,
        2: 3,
        3: 3,
        4: 1,
        5: 1,
        6: 3,
        7: 2,
    }
    reference_queries = {
        "raw_listings": "csv_scan",
        "raw_calendar": "csv_partitioned_scan",
    }
    reference_queries |= {"neighbourhood_ranking": "raw_files_to_ranking"}
    for output_name, query_name in reference_queries.items():
        assert outputs.row_count[output_name] == len(
            run_reference_sql(odd_data, query_name).fetchall()
        )
    assert (outputs.row_count > 0).all()


EXPECTED_WITHOUT_TRAINING_ROWS = {
    pricing.price_model_fit: [],
    pricing.saved_model_predictions: [],
    pricing.price_surface: [],
    pricing.feature_importance: [
        (feature, 0.0, rank) for rank, feature in enumerate(sorted(FEATURES), start=1)
    ],
    pricing.price_model_tuning: [
        (depth, rate, 0, None, None, (depth, rate) == (3, 0.1))
        for depth in (3, 6)
        for rate in (0.1, 0.3)
    ],
}


@pytest.mark.parametrize(
    "query", EXPECTED_WITHOUT_TRAINING_ROWS, ids=lambda query: query.__name__
)
def test_empty_training_set_returns_expected_rows_and_schema(
    spark, empty_data, results, query
):
    result_df = query(spark, empty_data)
    assert_rows(result_df, EXPECTED_WITHOUT_TRAINING_ROWS[query])
    assert result_df.dtypes == results[query].attrs["spark_types"]
