"""The command line: run the stages, score or follow new files, or run a single query."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from claimwing.config import LOW_COST_CARRIERS, RUN_YEAR
from claimwing.errors import ClaimwingError, MissingInputError
from claimwing.evaluation.thresholds import METRICS
from claimwing.functions.claims import (
    HOURLY_WAGE_EUR,
    HOURS_INVESTED,
    P_CLAIM_DENIED,
    TRANSPORT_EUR,
    CostAssumptions,
)
from claimwing.models.settings import ModelSettings
from claimwing.plans.explain import explain_best_model
from claimwing.plans.score import score_new_flights
from claimwing.plans.stages import STAGES, Run, run_all, run_stage, stage_status
from claimwing.plans.value import DEFAULT_OPTIONS, ReportOptions
from claimwing.queries.catalog import all_queries
from claimwing.records.corrections import CurrentFlights, RouteCounts
from claimwing.session import build_session
from claimwing.sources.tables import read_table_at, standardize_column_names
from claimwing.sources.workspace import WORKSPACE_CONFIG_KEY, Workspace
from claimwing.streaming import flights, scores
from claimwing.streaming.feeds import run_available_now, read_table_stream

# Streaming jobs whose only input is a stream: job name -> (source table, writer builder).
STREAMING_JOBS = {
    "clean_flights": ("flights", flights.keep_clean_table),
    "daily_airport_delays": ("flights", flights.keep_daily_airport_delays),
    "flight_states": ("flight_updates", flights.keep_flight_states),
    "scores": ("flight_updates", scores.score_arriving_filings),
    "model_monitor": ("flight_scores", scores.monitor_models),
}

# Streaming jobs that also need a static base table: the original records or the logged scores.
UPSERT_TABLES = {"current_flights": CurrentFlights, "route_counts": RouteCounts}
FARE_ALERTS = "fare_alerts"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimwing").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    try:
        options.action(spark, options)
    except ClaimwingError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace(spark, options.workspace)
    run = Run(
        raw_folder=options.raw,
        raw_pattern=options.pattern,
        carriers=(
            read_table_at(spark, options.carriers, "carriers")
            if options.carriers
            else None
        ),
        airport_list=options.airports,
        run_year=options.run_year,
        assumed=_build_assumptions(options),
        kept_carriers=tuple(options.keep),
        is_delivery=options.delivery,
        models=ModelSettings(n_tasks=options.train_tasks),
        threshold_metric=options.threshold_metric,
        report=ReportOptions(
            options.top_routes, options.base_p, options.base_km, options.draws
        ),
    )
    if options.stage:
        run_stage(workspace, options.stage, run)
    else:
        run_all(workspace, run, resume=not options.from_start)
    stage_status(workspace).show(truncate=False)


def _score_flights(spark: SparkSession, options: argparse.Namespace) -> None:
    filings = standardize_column_names(
        read_table_at(spark, options.filings, "flight_updates")
    )
    score_new_flights(Workspace(spark, options.workspace), filings).show(truncate=False)


def _explain_model(spark: SparkSession, options: argparse.Namespace) -> None:
    explain_best_model(Workspace(spark, options.workspace)).show(truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    writer = _build_streaming_job(Workspace(spark, options.workspace), options)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _build_streaming_job(
    workspace: Workspace, options: argparse.Namespace
) -> DataStreamWriter:
    def read_feed(table: str) -> DataFrame:
        return read_table_stream(
            workspace.spark, options.feed, table, options.files_per_batch
        )

    def read_base_table(table: str) -> DataFrame:
        if not options.base:
            raise MissingInputError(
                f"{options.job} needs a table of {table} to start from; name it with --base."
            )
        return standardize_column_names(
            read_table_at(workspace.spark, options.base, table)
        )

    if options.job == FARE_ALERTS:
        return scores.write_fare_alerts(
            workspace,
            read_feed("fare_quotes"),
            read_base_table("flight_scores"),
            _build_assumptions(options),
        )
    if options.job in UPSERT_TABLES:
        target = UPSERT_TABLES[options.job](workspace)
        if workspace.latest(target.table.name) is None:
            target.load(read_base_table("flights"))
        return flights.apply_corrections(target, read_feed("flight_updates"))
    table, build_writer = STREAMING_JOBS[options.job]
    return build_writer(workspace, read_feed(table))


def _list_stale_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in Workspace(spark, options.workspace).stale_folders():
        print(folder)


def _build_assumptions(options: argparse.Namespace) -> CostAssumptions:
    return CostAssumptions(
        options.transport, options.wage, options.hours, options.denied
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.workspace:
        spark.conf.set(WORKSPACE_CONFIG_KEY, options.workspace)
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_fraction(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not between 0 and 1")
    return float(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimwing", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    workspace_parser = argparse.ArgumentParser(add_help=False)
    workspace_parser.add_argument(
        "--workspace",
        required=True,
        help="folder for the stored tables, reports and models",
    )
    cost_parser = argparse.ArgumentParser(add_help=False)
    cost_parser.add_argument(
        "--transport",
        type=float,
        default=TRANSPORT_EUR,
        help="euros to get to the airport and back",
    )
    cost_parser.add_argument(
        "--wage",
        type=float,
        default=HOURLY_WAGE_EUR,
        help="euros that an hour of travel is worth",
    )
    cost_parser.add_argument(
        "--hours", type=float, default=HOURS_INVESTED, help="hours that a trip takes"
    )
    cost_parser.add_argument(
        "--denied",
        type=_parse_fraction,
        default=P_CLAIM_DENIED,
        help="share of claims that are denied",
    )

    run = commands.add_parser(
        "run",
        parents=[workspace_parser, cost_parser],
        help="run the stages from raw records to reports",
    )
    run.add_argument("--raw", help="folder of raw Parquet or CSV records")
    run.add_argument(
        "--pattern",
        default="*",
        help="names to read in that folder, without their suffix",
    )
    run.add_argument(
        "--delivery",
        action="store_true",
        help="set bad CSV files and lines aside instead of failing",
    )
    run.add_argument(
        "--keep",
        nargs="+",
        default=LOW_COST_CARRIERS,
        metavar="CODE",
        help="carriers to study",
    )
    run.add_argument("--carriers", help="Parquet table of carrier names")
    run.add_argument("--airports", help="raw airport list, for records without mileage")
    run.add_argument(
        "--run-year",
        type=int,
        default=RUN_YEAR,
        help="year against which aircraft ages are measured",
    )
    run.add_argument(
        "--train-tasks",
        type=int,
        help="tasks that fit the trees; by default as many as there are cores",
    )
    run.add_argument(
        "--threshold-metric",
        choices=METRICS,
        default="f1",
        help="what the tuned threshold maximises",
    )
    run.add_argument(
        "--top-routes",
        type=int,
        default=DEFAULT_OPTIONS.n_top_routes,
        help="routes to rank",
    )
    run.add_argument(
        "--base-p",
        type=_parse_fraction,
        default=DEFAULT_OPTIONS.base_p_delay,
        help="delay chance to sweep from",
    )
    run.add_argument(
        "--base-km",
        type=float,
        default=DEFAULT_OPTIONS.base_distance_km,
        help="distance to sweep at",
    )
    run.add_argument(
        "--draws",
        type=int,
        default=DEFAULT_OPTIONS.n_draws,
        help="draws of the uncertainty reports",
    )
    run.add_argument("--stage", choices=STAGES, help="run only this stage")
    run.add_argument(
        "--from-start",
        action="store_true",
        help="start over instead of resuming a stopped run",
    )
    run.set_defaults(action=_run_pipeline)

    score = commands.add_parser(
        "score",
        parents=[workspace_parser],
        help="score new filings with the best saved model",
    )
    score.add_argument("filings", help="Parquet table of filings")
    score.set_defaults(action=_score_flights)

    explain = commands.add_parser(
        "explain", parents=[workspace_parser], help="explain each test flight's score"
    )
    explain.set_defaults(action=_explain_model)

    follow = commands.add_parser(
        "follow",
        parents=[workspace_parser, cost_parser],
        help="keep a table current from arriving files",
    )
    follow.add_argument("job", choices=[*STREAMING_JOBS, *UPSERT_TABLES, FARE_ALERTS])
    follow.add_argument(
        "--feed", required=True, help="folder in which Parquet files arrive"
    )
    follow.add_argument(
        "--base",
        help="Parquet table of the records to correct, or of the scores to alert on",
    )
    follow.add_argument("--files-per-batch", type=int, default=1000)
    follow.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else stop when caught up",
    )
    follow.set_defaults(action=_run_stream)

    query = commands.add_parser("query", help="run one query over a data folder")
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that `list` shows",
    )
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--workspace",
        help="folder for the tables, reports and models that the query stores",
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; else its first rows are shown",
    )
    query.set_defaults(action=_run_query)

    stale = commands.add_parser(
        "stale",
        parents=[workspace_parser],
        help="list the replaced folders, which can be removed",
    )
    stale.set_defaults(action=_list_stale_folders)

    commands.add_parser("list", help="list the queries")
    return parser
