"""Run a market's stages, query its star schema, ask for a price or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from lodgelens.catalogue import get_query_registry
from lodgelens.errors import MissingInputError
from lodgelens.functions.geo import MARKET_BOX, BoundingBox
from lodgelens.plans.learn import write_training_rows, tune_price_model
from lodgelens.plans.market_run import STAGES, MarketRun
from lodgelens.plans.publish import register_star_views
from lodgelens.pricing.model import DEFAULT_BOOSTING, BoostingSettings, PriceModel
from lodgelens.pricing.requests import FORM_DEFAULTS, recommend_prices
from lodgelens.session import build_session
from lodgelens.sources.schemas import to_ddl
from lodgelens.sources.tables import read_table, create_small_df, stream_table
from lodgelens.sources.workspace import (
    DEFAULT_DATABASE,
    Workspace,
    drop_scratch_databases,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lodgelens").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except MissingInputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _handle_run(arguments: argparse.Namespace) -> None:
    first_stage = arguments.first or ("ingest" if arguments.feed else "clean")
    if STAGES.index(first_stage) > STAGES.index(arguments.last):
        _build_parser().error(
            f"the {first_stage} stage comes after the {arguments.last} stage"
        )
    workspace = _build_workspace(arguments)
    feed_stream = neighbourhoods = None
    if arguments.feed:
        feed_stream = stream_table(workspace.spark, arguments.feed, "feed_files")
        neighbourhoods = read_table(workspace.spark, arguments.feed, "neighbourhoods")
    market_run = MarketRun(
        workspace,
        feed_stream,
        neighbourhoods,
        arguments.box,
        BoostingSettings(trees=arguments.trees),
    )
    for stage, report in market_run.run(first_stage, arguments.last).items():
        print(stage)
        report.show(arguments.rows, truncate=False)


def _handle_sql(arguments: argparse.Namespace) -> None:
    workspace = _build_workspace(arguments)
    register_star_views(workspace)
    workspace.spark.sql(arguments.statement).show(arguments.rows, truncate=False)


def _handle_predict(arguments: argparse.Namespace) -> None:
    workspace = _build_workspace(arguments)
    values = [getattr(arguments, name) for name in FORM_DEFAULTS]
    request_df = create_small_df(
        workspace.spark, [values], to_ddl(dict.fromkeys(FORM_DEFAULTS, "double"))
    )
    model = PriceModel.load(workspace.spark, workspace.price_model)
    recommend_prices(model, request_df, arguments.box).show(truncate=False)


def _handle_tune(arguments: argparse.Namespace) -> None:
    workspace = _build_workspace(arguments)
    scores = tune_price_model(
        workspace,
        write_training_rows(workspace),
        BoostingSettings(trees=arguments.trees),
    )
    scores.orderBy("holdout_mae").show(truncate=False)


def _handle_query(arguments: argparse.Namespace) -> None:
    query = get_query_registry()[arguments.name]
    options = {"band": tuple(arguments.band)} if arguments.band else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        _build_parser().error(f"{arguments.name} takes no price band")
    try:
        result = query(
            build_session(arguments.local_cores), arguments.tables, **options
        )
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(arguments.rows, truncate=40)
    finally:
        drop_scratch_databases()


def _handle_list_queries(_: argparse.Namespace) -> None:
    for name, query in get_query_registry().items():
        print(f"{name}: {query.__doc__}")


def _build_workspace(arguments: argparse.Namespace) -> Workspace:
    return Workspace(
        build_session(arguments.local_cores), arguments.workspace, arguments.database
    )


def _parse_bounding_box(text: str) -> BoundingBox:
    try:
        return BoundingBox(*map(float, text.split(",")))
    except (TypeError, ValueError):
        raise argparse.ArgumentTypeError(
            "expected four numbers: south,north,west,east"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the submitted master",
    )
    session_parser.add_argument(
        "--rows", type=int, default=60, help="most rows to print of a result"
    )

    market_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    market_parser.add_argument(
        "workspace", help="folder that holds the market's raw files and all outputs"
    )
    market_parser.add_argument(
        "--database",
        default=DEFAULT_DATABASE,
        help="catalog database of the star tables",
    )
    market_parser.add_argument(
        "--box",
        type=_parse_bounding_box,
        default=MARKET_BOX,
        help="market area: south,north,west,east",
    )

    pipeline_parser = argparse.ArgumentParser(add_help=False, parents=[market_parser])
    pipeline_parser.add_argument(
        "--feed", help="folder with the feed_files and neighbourhoods tables to ingest"
    )
    pipeline_parser.add_argument(
        "--trees",
        type=int,
        default=DEFAULT_BOOSTING.trees,
        help="trees in the price model",
    )
    pipeline_parser.set_defaults(command=_handle_run)

    parser = argparse.ArgumentParser(prog="lodgelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run", parents=[pipeline_parser], help="run several stages in order"
    )
    run_parser.add_argument(
        "--from",
        dest="first",
        choices=STAGES,
        help="default: ingest with a feed, clean without",
    )
    run_parser.add_argument("--to", dest="last", choices=STAGES, default=STAGES[-1])
    for stage in STAGES:
        stage_parser = subparsers.add_parser(
            stage, parents=[pipeline_parser], help=f"run the {stage} stage"
        )
        stage_parser.set_defaults(first=stage, last=stage)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[market_parser],
        help="query dim_hosts, dim_listings and fact_calendar",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_handle_sql)

    predict_parser = subparsers.add_parser(
        "predict",
        parents=[market_parser],
        help="recommend a nightly price for one listing",
    )
    for name, default in FORM_DEFAULTS.items():
        predict_parser.add_argument(f"--{name}", type=float, default=default)
    predict_parser.set_defaults(command=_handle_predict)

    tune_parser = subparsers.add_parser(
        "tune",
        parents=[market_parser],
        help="replace the price model by the best of four settings",
    )
    tune_parser.add_argument(
        "--trees", type=int, default=DEFAULT_BOOSTING.trees, help="trees in each model"
    )
    tune_parser.set_defaults(command=_handle_tune)

    query_parser = subparsers.add_parser(
        "query",
        parents=[session_parser],
        help="run a ready-made query on raw Parquet tables",
    )
    query_parser.add_argument(
        "name",
        choices=get_query_registry(),
        metavar="name",
        help="see the queries command",
    )
    query_parser.add_argument("tables", help="folder of input tables")
    query_parser.add_argument(
        "--output",
        help="new folder to store the result in as Parquet, instead of printing it",
    )
    query_parser.add_argument(
        "--band",
        type=float,
        nargs=2,
        metavar=("LOW", "HIGH"),
        help="prices that a map query shows",
    )
    query_parser.set_defaults(command=_handle_query)

    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        command=_handle_list_queries
    )
    return parser
