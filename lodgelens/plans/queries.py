"""Queries that run pipeline stages on a folder of input tables, each in its own scratch workspace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgelens.ingest.landing import build_landed_workspace
from lodgelens.ingest.raw_folder import store_neighbourhoods
from lodgelens.market.overview import neighbourhood_ranking
from lodgelens.plans import clean, explore, infer, learn, publish, serve
from lodgelens.plans.market_run import MarketRun, list_outputs
from lodgelens.session import run_concurrently
from lodgelens.sources.tables import read_table, stream_table
from lodgelens.sources.workspace import Workspace
from lodgelens.star.complete_rows import CAPACITY_COLUMNS
from lodgelens.star.views import MarketViews


def clean_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean stage on the feed files and neighbourhood lookup, and summarise its three output tables."""
    workspace = build_landed_workspace(read_table(spark, data_dir, "feed_files"))
    store_neighbourhoods(read_table(spark, data_dir, "neighbourhoods"), workspace.raw)
    return clean.clean_raw_files(spark, workspace.raw, workspace.processed.path)


def stored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned listings to Parquet and read them back, as a downstream stage in another process would."""
    processed = Workspace.scratch(spark).processed
    processed.write("listings", MarketViews(spark, data_dir).cleaned_listings())
    return processed.read("listings")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned tables, publish the star schema from them and return its row counts."""
    workspace = Workspace.scratch(spark, open_to_sql=True)
    run_concurrently(
        spark,
        lambda: clean.write_listings(
            read_table(spark, data_dir, "listings"), workspace.processed
        ),
        lambda: clean.write_calendar(
            read_table(spark, data_dir, "calendar_days"), workspace.processed
        ),
    )
    return publish.build_star(workspace)


def published_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the host dimension as a named table and read it back through the catalog."""
    return spark.table(
        _publish_to_workspace(
            spark, data_dir, ["dim_hosts"], open_to_sql=True
        ).star.sql_name("dim_hosts")
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the explore stage and return the price distribution, room type and seasonality chart data."""
    return explore.explore(
        _publish_to_workspace(spark, data_dir, ["dim_listings", "fact_calendar"])
    )


def statistical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the infer stage and return the room type test, price regression and diagnostics in one report."""
    workspace = Workspace.scratch(spark)
    workspace.star.write(
        "dim_listings", MarketViews(spark, data_dir).listings(*CAPACITY_COLUMNS)
    )
    return infer.infer(workspace)


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the price model, fit it on all rows, and save it with its features and metrics."""
    workspace = _publish_to_workspace(spark, data_dir, ["dim_listings"])
    return learn.train_price_model(workspace, learn.write_training_rows(workspace))


def segment_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into three commercial tiers, label them by price and publish their profiles."""
    workspace = _publish_to_workspace(spark, data_dir, ["dim_listings"])
    return learn.segment_listings(workspace, learn.write_training_rows(workspace))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serve stage to publish all datasets for the dashboard's overview and location pages."""
    return serve.refresh_dashboard(
        _publish_to_workspace(spark, data_dir, ["dim_listings", "fact_calendar"])
    )


def raw_files_to_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, clean and star stages on the feed's CSV files and return the neighbourhood ranking."""
    workspace = Workspace.scratch(spark)
    MarketRun(workspace, stream_table(spark, data_dir, "feed_files")).run(last="star")
    return neighbourhood_ranking(workspace.star.read("dim_listings"))


def full_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven stages on the feed files and list each stage's outputs."""
    workspace = Workspace.scratch(spark)
    deliveries = stream_table(spark, data_dir, "feed_files")
    neighbourhoods = read_table(spark, data_dir, "neighbourhoods")
    MarketRun(workspace, deliveries, neighbourhoods).run()
    return list_outputs(workspace)


def _publish_to_workspace(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    open_to_sql: bool = False,
) -> Workspace:
    market = MarketViews(spark, data_dir)
    workspace = Workspace.scratch(spark, open_to_sql)
    publish.publish_star(
        workspace.star, market.cleaned_listings(), market.calendar(), table_names
    )
    return workspace
