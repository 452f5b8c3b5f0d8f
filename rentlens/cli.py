"""The command line. A project folder holds `raw/` datasets, the `store/` of raw tables, and the `marts/`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rentlens.errors import RejectedInputError, SchemaError, StepsFailedError
from rentlens.plans import dashboard, ingest, questions, warehouse
from rentlens.plans.quality import failed_rules
from rentlens.plans.warehouse import Project
from rentlens.plans.workforce import CURRENT_YEAR
from rentlens.queries import archive, assurance, housing, models, occupations
from rentlens.session import build_session
from rentlens.settings import City
from rentlens.sources.sheets import BOND_LAYOUT, OPEN_LAYOUT

log = logging.getLogger(__name__)


def named_queries() -> dict[str, Callable]:
    """The ready-made queries by name."""
    return {
        name: query
        for module in (models, archive, assurance, housing, occupations)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn landed workbooks and feed pages into five Parquet datasets."""
    raw_dir = Project(spark, args.project).raw_dir
    ingest.ingest_all(
        spark, args.landing, raw_dir, args.strict, args.layout
    ).validate().show(200)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the ingested datasets, or the Parquet files of an inbox, to the raw tables."""
    project = Project(spark, args.project)
    if args.inbox:
        ledger = project.store.load_folder(args.inbox, snapshot=args.snapshot)
    else:
        ledger = project.store.load_datasets(project.raw_dir)
    ledger.groupBy("table_name", "status").sum("rows_loaded").orderBy(
        "table_name", "status"
    ).show(200)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the staging views and the marts from the raw tables."""
    Project(spark, args.project, args.city).build(args.full_refresh)


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Evaluate the assertions on the marts; exits with 1 on any error, but not on a warning."""
    return _exit_code(Project(spark, args.project, args.city).warehouse.test())


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest, load, build and test in one run."""
    _, report = warehouse.refresh(
        spark, args.landing, args.project, args.city, args.strict, args.layout
    )
    return _exit_code(report)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard extracts to the project's `dashboards/` folder."""
    project = Project(spark, args.project, args.city)
    folder = f"{args.project}/dashboards"
    selection = dashboard.Selection(args.suburbs, args.areas, args.quarters, args.years)
    dashboard.refresh_extracts(
        project.store.raw_tables(), folder, selection, project.warehouse.city
    ).show()


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a business question from the project's marts."""
    answer = questions.answer_question(
        spark,
        args.project,
        args.question,
        args.quarter,
        args.year,
        args.suburbs,
        args.areas,
    )
    _write_or_show(answer, args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement that may name the project's ten models."""
    Project(spark, args.project).attach()
    _write_or_show(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    _write_or_show(named_queries()[args.name](spark, args.tables), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _exit_code(report: DataFrame) -> int:
    report.show(200, truncate=False)
    return 1 if failed_rules(report) else 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rentlens", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(job: Callable, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for folder in folders:
            sub.add_argument(folder, help=f"the {folder} folder")
        return sub

    ingest_ = command(_ingest, "landing", "project")
    refresh = command(_refresh, "landing", "project")
    load, build, test, extracts = (
        command(job, "project") for job in (_load, _build, _test, _dashboard)
    )
    for sub in (ingest_, refresh):
        sub.add_argument(
            "--strict", action="store_true", help="fail on a broken download"
        )
        sub.add_argument(
            "--new-quarters",
            dest="layout",
            action="store_const",
            const=OPEN_LAYOUT,
            default=BOND_LAYOUT,
            help="find the quarters by their headers, so that newly published ones are taken in",
        )
    for sub in (build, test, refresh, extracts):
        sub.add_argument(
            "--city", type=City.from_file, help="a JSON file of city settings"
        )
    load.add_argument(
        "--inbox",
        help="a folder of Parquet extracts to load instead of the ingested datasets",
    )
    load.add_argument(
        "--snapshot",
        type=datetime.fromisoformat,
        help="the UTC time of the snapshot that the inbox adds to",
    )
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the housing fact instead of appending",
    )
    for choice in ("suburbs", "areas", "quarters", "years"):
        extracts.add_argument(
            f"--{choice}", nargs="+", type=int if choice == "years" else str
        )
    query = command(_query, "tables")
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    ask = command(_ask, "project")
    sql = command(_sql, "project")
    ask.add_argument("question", choices=questions.QUESTIONS)
    ask.add_argument("--quarter", help="such as 2026-Q1; by default the latest stored")
    ask.add_argument("--year", type=int, default=CURRENT_YEAR)
    for choice in ("suburbs", "areas"):
        ask.add_argument(f"--{choice}", nargs="+")
    sql.add_argument("statement")
    for sub in (query, ask, sql):
        sub.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its start",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit status."""
    try:
        return args.job(spark, args) or 0
    except (
        FileNotFoundError,
        RejectedInputError,
        SchemaError,
        StepsFailedError,
    ) as error:
        log.error("%s", error)
        return 1


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("rentlens").setLevel(logging.INFO)
    with build_session() as spark:
        return run(spark, args)
