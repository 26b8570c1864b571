"""Tests for hypothesis testing and regression, checked against statistical tables and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelens.functions.statistics import (
    f_test_p_value,
    t_critical_value,
    t_test_p_value,
)
from lodgelens.inference import diagnostics, queries, regression
from lodgelens.inference.comparisons import run_room_type_test
from lodgelens.inference.regression import PriceRegression
from lodgelens.plans.infer import infer
from lodgelens.plans.queries import statistical_report
from lodgelens.sources.tables import create_small_df
from lodgelens.star.complete_rows import CAPACITY_COLUMNS
from lodgelens.star.views import MarketViews
from tests.support import assert_rows, run_reference_sql

DESIGN = [(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 2, 5), (5, 4, 3), (6, 3, 4), (2, 2, 1)]
PRICES = [60, 90, 85, 140, 220, 190, 75]


def make_room_prices(spark, entire, private):
    rows = [("Entire home/apt", price) for price in entire] + [
        ("PRIVATE ROOM", price) for price in private
    ]
    return create_small_df(
        spark, [*rows, ("Private room ", 1e6)], "room_type string, price double"
    ).repartition(3)


def fit_regression(spark, design, prices):
    rows = [
        (i, *features, price)
        for i, (features, price) in enumerate(zip(design, prices, strict=True))
    ]
    df = create_small_df(
        spark,
        rows,
        "listing_id bigint, accommodates int, bedrooms double, beds double, price double",
    )
    return PriceRegression.fit(df.withColumn("log_price", F.ln("price")).repartition(3))


def test_p_values_match_statistical_tables(spark):
    p_values = spark.range(1).select(
        t_test_p_value(F.lit(-2.228138852), F.lit(10)),
        t_test_p_value(F.lit(0.0), F.lit(10)),
        t_test_p_value(F.lit(1.959963985), F.lit(10**10)),
        f_test_p_value(F.lit(3.708264819), F.lit(3), F.lit(10)),
    )
    assert_rows(p_values, [(0.05, 1.0, 0.05, 0.05)], tolerance=1e-5)
    assert (
        spark.range(1).select(t_test_p_value(F.lit(37.5), F.lit(10**6))).first()[0] == 0
    )
    assert t_critical_value(spark, 0.95, 1) == pytest.approx(
        math.tan(0.475 * math.pi), rel=1e-12
    )


@pytest.mark.parametrize(
    "entire, private, expected",
    [
        (
            [200, 240, 280, 320],
            [80, 100, 120],
            [(4, 3, 260, 100, 5.6569, 4.0755, 0.004549, True, 3.8139)],
        ),
        ([200], [80, 100], [(1, 2, 200, 90, None, None, None, None, None)]),
        ([0.1] * 9, [0.7] * 11, [(9, 11, 0.1, 0.7, None, None, None, None, 0)]),
        ([200, 240], [], []),
    ],
    ids=["ordinary", "group of one", "no variance", "empty group"],
)
def test_room_type_test(spark, entire, private, expected):
    assert_rows(
        run_room_type_test(make_room_prices(spark, entire, private)),
        expected,
        tolerance=1e-4,
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_residual_diagnostics_match_numpy(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = run_reference_sql(data_dir, "analysis_rows").df()
    design = np.column_stack([np.ones(len(rows)), rows[list(CAPACITY_COLUMNS)]])
    residuals = (
        rows.log_price.to_numpy() - design @ np.linalg.lstsq(design, rows.log_price)[0]
    )
    skew, kurtosis = (
        np.mean((residuals / residuals.std()) ** power) for power in (3, 4)
    )
    jarque_bera = len(rows) / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    omnibus = diagnostics.omnibus_statistic(len(rows), skew, kurtosis)
    ordered_residuals = residuals[np.lexsort([residuals, rows.listing_id])]
    expected = (
        *(
            skew,
            kurtosis,
            jarque_bera,
            math.exp(-jarque_bera / 2),
            omnibus,
            math.exp(-omnibus / 2),
        ),
        np.sum(np.diff(ordered_residuals) ** 2) / np.sum(residuals**2),
        np.linalg.cond(design),
    )
    assert_rows(
        queries.ols_residual_diagnostics(spark, data_dir), [expected], tolerance=1e-8
    )


def test_omnibus_statistic_matches_published_example():
    # The 62 cholesterol readings from D'Agostino, Belanger and D'Agostino (1990).
    assert diagnostics.omnibus_statistic(62, 1.0235, 4.5774) == pytest.approx(
        14.75, abs=0.01
    )
    assert diagnostics.omnibus_statistic(7, 1.0235, 4.5774) is None


def test_omnibus_statistic_converges_to_jarque_bera_for_large_samples():
    n, skew, excess_kurtosis = 10**12, 3e-6, 5e-6
    jarque_bera = n / 6 * (skew**2 + excess_kurtosis**2 / 4)
    assert diagnostics.omnibus_statistic(n, skew, 3 + excess_kurtosis) == pytest.approx(
        jarque_bera, rel=1e-4
    )


@pytest.mark.parametrize(
    "design",
    [
        DESIGN[:4],
        [(a, b, 0.1) for a, b, _ in DESIGN],
        [(a, b, 0.3 * a - 0.7 * b + 2) for a, b, _ in DESIGN],
    ],
    ids=["too few rows", "constant feature", "dependent feature"],
)
def test_non_estimable_regression_returns_empty_reports(spark, design):
    fit = fit_regression(spark, design, PRICES[: len(design)])
    reports = (
        regression.coefficients,
        regression.fit_summary,
        regression.currency_error,
        diagnostics.residual_diagnostics,
    )
    assert all(report(fit).isEmpty() for report in reports)


def test_perfect_fit_returns_null_for_undefined_statistics(spark):
    fit = fit_regression(
        spark, DESIGN, [math.exp(4 + 0.1 * a + 0.2 * b - 0.3 * c) for a, b, c in DESIGN]
    )
    estimates = {"const": 4, "accommodates": 0.1, "bedrooms": 0.2, "beds": -0.3}
    assert_rows(
        regression.coefficients(fit),
        [(term, b, 0, None, None, b, b) for term, b in estimates.items()],
    )
    assert_rows(
        regression.fit_summary(fit), [(7, 3, 3, 1, 1, None, None, None, None, None)]
    )
    assert diagnostics.residual_diagnostics(fit).first()[:7] == (None,) * 7


def test_r_squared_is_null_for_constant_prices(spark):
    assert (
        regression.fit_summary(fit_regression(spark, DESIGN, [77.7] * 7))
        .first()
        .r_squared
        is None
    )


def test_vif_is_null_only_for_collinear_features(spark):
    accommodates, bedrooms = np.array(DESIGN, dtype=float).T[:2]
    cosine = (
        accommodates
        @ bedrooms
        / np.linalg.norm(accommodates)
        / np.linalg.norm(bedrooms)
    )
    fit = fit_regression(spark, [(a, b, b) for a, b, _ in DESIGN], PRICES)
    expected = [
        ("accommodates", 1 / (1 - cosine**2), False),
        ("bedrooms", None, False),
        ("beds", None, False),
    ]
    assert_rows(diagnostics.variance_inflation(fit), expected)


def test_results_are_undefined_when_squared_feature_overflows(spark):
    fit = fit_regression(spark, [*DESIGN[1:], (1, 1, 1e300)], PRICES)
    assert not fit.estimable
    assert_rows(
        diagnostics.variance_inflation(fit),
        [(name, None, False) for name in CAPACITY_COLUMNS],
    )


def test_centred_vif_matches_inverse_correlation_matrix_diagonal(spark):
    vif_df = diagnostics.variance_inflation(
        fit_regression(spark, DESIGN, PRICES), centred=True
    )
    expected = np.linalg.inv(np.corrcoef(np.array(DESIGN).T)).diagonal()
    assert_rows(
        vif_df.select("feature", "vif"), zip(CAPACITY_COLUMNS, expected, strict=True)
    )


def test_report_includes_all_statistics_from_each_section(spark, odd_data):
    sections = {
        "test": run_reference_sql(odd_data, "welch_t_test")
        .df()
        .assign(term="room_type"),
        "coefficient": run_reference_sql(odd_data, "ols_coefficients").df(),
        "fit": run_reference_sql(odd_data, "ols_fit_summary").df().assign(term="model"),
        "residuals": queries.ols_residual_diagnostics(spark, odd_data)
        .toPandas()
        .assign(term="model"),
        "vif": run_reference_sql(odd_data, "variance_inflation")
        .df()
        .rename(columns={"feature": "term"})[["term", "vif"]],
    }
    expected = [
        (section, term, statistic, float(value))
        for section, section_df in sections.items()
        for term, statistic, value in section_df.melt("term").itertuples(index=False)
    ]
    assert_rows(statistical_report(spark, odd_data), expected, tolerance=1e-8)


def test_report_omits_only_t_test_when_room_group_is_empty(
    spark, small_data, workspace
):
    listings = (
        MarketViews(spark, small_data)
        .listings(*CAPACITY_COLUMNS)
        .withColumn("room_type", F.lit("Private room"))
    )
    workspace.star.write("dim_listings", listings)
    assert {row.section for row in infer(workspace).collect()} == {
        "coefficient",
        "fit",
        "residuals",
        "vif",
    }
