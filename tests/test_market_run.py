"""End-to-end pipeline tests using the library API and the CLI."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

from lodgelens import MissingInputError, Workspace
from lodgelens.cli import main
from lodgelens.operators.clustering import KMeansSettings
from lodgelens.plans.market_run import STAGES, MarketRun, list_outputs
from lodgelens.plans.publish import STAR_TABLES
from lodgelens.pricing.model import BoostingSettings, PriceModel
from lodgelens.sources.schemas import TABLES
from lodgelens.sources.tables import read_table, stream_table
from lodgelens.star.complete_rows import CAPACITY_COLUMNS
from lodgelens.star.views import MarketViews
from tests.odd_tables import to_csv, generate_edge_case_tables, write_tables
from tests.support import assert_rows, run_reference_sql, fetch_reference_records


def make_quick_run(workspace, data_dir):
    spark = workspace.spark
    return MarketRun(
        workspace,
        stream_table(spark, data_dir, "feed_files"),
        read_table(spark, data_dir, "neighbourhoods"),
        boosting=BoostingSettings(trees=2, max_depth=2),
        kmeans=KMeansSettings(starts=2),
    )


@pytest.fixture(scope="module")
def finished(spark, odd_data, tmp_path_factory):
    """Return the workspace of a run stopped after the star stage, restarted, then resumed from the infer stage."""
    workspace = Workspace(
        spark, str(tmp_path_factory.mktemp("run")), database="finished_run"
    )
    make_quick_run(workspace, odd_data).run(last="star")
    make_quick_run(workspace, odd_data).run(last="explore")
    make_quick_run(workspace, odd_data).run(first="infer")
    return workspace


def test_resumed_run_matches_reference_row_counts(finished, odd_data, tmp_path):
    scans = {"listings": "csv_scan", "calendar_days": "csv_partitioned_scan"}
    records = {
        name: fetch_reference_records(odd_data, scan) for name, scan in scans.items()
    }
    raw_dir = write_tables(tmp_path, records)
    queries = {
        2: ["clean_listings", "clean_calendar"],
        3: ["dim_hosts", "enrich_listings", "fact_calendar"],
        4: ["exploration_report"],
        6: ["complete_cases"],
        7: ["market_kpis", "neighbourhood_ranking"],
    }
    expected = [
        *(
            (name, stage, len(run_reference_sql(raw_dir, name).fetchall()))
            for stage in queries
            for name in queries[stage]
        ),
        ("raw_listings", 1, len(records["listings"])),
        ("raw_calendar", 1, len(records["calendar_days"])),
        ("neighbourhoods", 2, len(generate_edge_case_tables()["neighbourhoods"])),
        ("statistical_report", 5, 9 + 4 * 6 + 10 + 8 + 3),
        ("train_price_model", 6, 1),
        ("segment_listings", 6, 3),
    ]
    assert_rows(list_outputs(finished), expected)


def test_only_star_tables_are_registered_in_catalog(spark, finished):
    tables = spark.catalog.listTables("finished_run")
    assert {table.name for table in tables if not table.isTemporary} == set(STAR_TABLES)
    assert_rows(
        spark.sql("SELECT * FROM finished_run.dim_listings"),
        finished.star.read("dim_listings").collect(),
    )


def test_saved_metrics_match_saved_model(spark, finished):
    metrics = json.loads(Path(finished.price_metrics).read_text())
    fitted = (
        PriceModel.load(spark, finished.price_model)
        .predict(finished.models.read("complete_cases"))
        .toPandas()
    )
    assert (metrics["training_rows"], metrics["folds"]) == (len(fitted), 5)
    assert metrics["features"] == "latitude,longitude,accommodates,bedrooms,beds"
    assert metrics["train_mae"] == pytest.approx(
        (fitted.predicted_price - fitted.price).abs().mean()
    )
    assert metrics["baseline_mae"] == pytest.approx(
        (fitted.price - fitted.price.mean()).abs().mean()
    )
    assert metrics["train_mae"] < metrics["cv_mae"] < metrics["cv_rmse"]
    assert finished.models.read("feature_importance").count() == 5


def test_empty_feed_produces_all_outputs(workspace, empty_data):
    make_quick_run(workspace, empty_data).run()
    counts = {
        row.output_name: row.row_count for row in list_outputs(workspace).collect()
    }
    assert len(counts) == 15
    nonzero_counts = {
        name: row_count for name, row_count in counts.items() if row_count
    }
    assert nonzero_counts == {
        "statistical_report": 3,
        "train_price_model": 1,
        "market_kpis": 1,
    }


@pytest.mark.parametrize("stage", STAGES)
def test_missing_stage_input_error_names_prerequisite(workspace, stage):
    message = {
        "ingest": "needs a feed",
        "clean": "ingest stage",
        "star": "clean stage",
    }.get(stage, "star stage")
    with pytest.raises(MissingInputError, match=message):
        MarketRun(workspace).run(stage, stage)


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_input_table_raises(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="feed_files.parquet"):
        read(spark, str(tmp_path), "feed_files")


def test_rejects_reversed_stage_range(workspace, capsys):
    with pytest.raises(ValueError, match="no stretch"):
        MarketRun(workspace).run("serve", "star")
    with pytest.raises(SystemExit):
        main(["run", workspace.root, "--from", "serve", "--to", "star"])
    assert "comes after" in capsys.readouterr().err


def test_cli_runs_on_downloaded_exports(spark, odd_data, tmp_path, capsys):
    tables = generate_edge_case_tables()
    (tmp_path / "raw").mkdir()
    for name, table in (("listings", "listings"), ("calendar", "calendar_days")):
        csv_text = to_csv(tables[table], [*TABLES[table], "neighbourhood"])
        (tmp_path / "raw" / f"{name}.csv.gz").write_bytes(
            gzip.compress(csv_text.encode())
        )

    assert main(["serve", str(tmp_path)]) == 1
    assert "run the star stage first" in capsys.readouterr().err
    assert main(["run", str(tmp_path), "--to", "star"]) == 0
    assert (
        main(
            [
                "sql",
                str(tmp_path),
                "SELECT concat(count(*), ' nights') FROM fact_calendar",
            ]
        )
        == 0
    )
    assert (
        f"|{len(run_reference_sql(odd_data, 'fact_calendar').fetchall())} nights"
        in capsys.readouterr().out
    )


def test_cli_predict_returns_price_or_reports_invalid_field(finished, capsys):
    assert main(["predict", finished.root, "--accommodates", "4"]) == 0
    assert "|true" in capsys.readouterr().out
    assert main(["predict", finished.root, "--bedrooms", "2.5"]) == 0
    assert "|bedrooms|false" in capsys.readouterr().out


def test_cli_lists_and_runs_builtin_queries(spark, odd_data, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "price_histogram: Count nightly prices" in capsys.readouterr().out
    output_path = str(tmp_path / "histogram")
    assert main(["query", "price_histogram", odd_data, "--output", output_path]) == 0
    assert_rows(
        spark.read.parquet(output_path),
        run_reference_sql(odd_data, "price_histogram").fetchall(),
    )


def test_cli_accepts_price_band_only_for_map_queries(spark, odd_data, tmp_path, capsys):
    output_path = str(tmp_path / "points")
    assert (
        main(
            [
                "query",
                "geo_price_band",
                odd_data,
                "--band",
                "100",
                "150",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    points = fetch_reference_records(odd_data, "geo_price_band")
    assert_rows(
        spark.read.parquet(output_path),
        [point.values() for point in points if 100 <= point["price"] <= 150],
    )
    with pytest.raises(SystemExit):
        main(["query", "market_kpis", odd_data, "--band", "100", "150"])
    assert "takes no price band" in capsys.readouterr().err


def test_cli_predict_uses_tuned_model(odd_data, workspace, capsys):
    workspace.star.write(
        "dim_listings",
        MarketViews(workspace.spark, odd_data).enriched(*CAPACITY_COLUMNS),
    )
    assert main(["tune", workspace.root, "--trees", "2"]) == 0
    assert "holdout_mae" in capsys.readouterr().out
    assert main(["predict", workspace.root]) == 0
