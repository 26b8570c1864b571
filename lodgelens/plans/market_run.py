"""Pipeline orchestration: run all seven stages or any contiguous range of them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lodgelens.errors import MissingInputError
from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.ingest.raw_folder import read_raw
from lodgelens.operators.clustering import KMeansSettings
from lodgelens.operators.combining import count_table_rows, union_all
from lodgelens.plans.clean import clean_raw_files
from lodgelens.plans.explore import explore
from lodgelens.plans.infer import infer
from lodgelens.plans.ingest import ingest_feed
from lodgelens.plans.learn import learn, load_price_metrics
from lodgelens.plans.publish import build_star
from lodgelens.plans.serve import refresh_dashboard
from lodgelens.pricing.model import DEFAULT_BOOSTING, BoostingSettings
from lodgelens.segments.model import DEFAULT_KMEANS
from lodgelens.segments.reports import load_profiles
from lodgelens.sources.workspace import Workspace

logger = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "star", "explore", "infer", "learn", "serve")


@dataclass(frozen=True)
class MarketRun:
    """A market's workspace, inputs and settings. Only the ingest stage needs `deliveries`, a stream of fetches."""

    workspace: Workspace
    deliveries: DataFrame | None = None
    neighbourhoods: DataFrame | None = None
    box: BoundingBox = MARKET_BOX
    boosting: BoostingSettings = DEFAULT_BOOSTING
    kmeans: KMeansSettings = DEFAULT_KMEANS

    def run(
        self, first: str = STAGES[0], last: str = STAGES[-1]
    ) -> dict[str, DataFrame]:
        """Run the stages from `first` through `last` and return their reports, keyed by stage name."""
        workspace = self.workspace
        jobs: dict[str, Callable[[], DataFrame]] = {
            "ingest": self._ingest,
            "clean": lambda: clean_raw_files(
                workspace.spark, workspace.raw, workspace.processed.path, self.box
            ),
            "star": lambda: build_star(workspace),
            "explore": lambda: explore(workspace),
            "infer": lambda: infer(workspace),
            "learn": lambda: learn(workspace, self.boosting, self.kmeans),
            "serve": lambda: refresh_dashboard(workspace),
        }
        reports = {}
        for stage in _stages_between(first, last):
            logger.info("Running the %s stage in %s", stage, workspace.root)
            reports[stage] = jobs[stage]()
        return reports

    def _ingest(self) -> DataFrame:
        if self.deliveries is None:
            raise MissingInputError(
                "The ingest stage needs a feed; for files put in the raw folder, start at clean."
            )
        return ingest_feed(self.workspace, self.deliveries, self.neighbourhoods)


def list_outputs(workspace: Workspace) -> DataFrame:
    """Return the name, stage number and row count of each output of a completed run."""
    spark = workspace.spark
    processed = workspace.processed
    star = workspace.star
    outputs = {
        "ingest": {
            f"raw_{kind}": read_raw(spark, workspace.raw, kind)
            for kind in ("listings", "calendar")
        },
        "clean": {
            "clean_listings": processed.read("listings"),
            "clean_calendar": processed.read("calendar"),
            "neighbourhoods": processed.read("neighbourhoods"),
        },
        "star": {
            "dim_hosts": star.read("dim_hosts"),
            "enrich_listings": star.read("dim_listings"),
            "fact_calendar": star.read("fact_calendar"),
        },
        "explore": {"exploration_report": workspace.charts.read("exploration_report")},
        "infer": {
            "statistical_report": workspace.statistics.read("statistical_report")
        },
        "learn": {
            "complete_cases": workspace.models.read("complete_cases"),
            "train_price_model": load_price_metrics(workspace),
            "segment_listings": load_profiles(spark, workspace.segment_profiles),
        },
        "serve": {
            "market_kpis": workspace.dashboard.read("kpis"),
            "neighbourhood_ranking": workspace.dashboard.read("ranking"),
        },
    }
    return union_all(
        [
            count_table_rows(outputs[stage]).selectExpr(
                "table_name AS output_name", f"{stage_number} AS stage", "row_count"
            )
            for stage_number, stage in enumerate(STAGES, start=1)
        ]
    )


def _stages_between(first: str, last: str) -> tuple[str, ...]:
    if (
        first not in STAGES
        or last not in STAGES
        or STAGES.index(first) > STAGES.index(last)
    ):
        raise ValueError(
            f"{first!r} to {last!r} is no stretch of the stages {', '.join(STAGES)}."
        )
    return STAGES[STAGES.index(first) : STAGES.index(last) + 1]
