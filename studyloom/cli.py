"""Run the library's jobs, streams, reports and queries from a shell or a scheduler."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from studyloom.catalog import all_queries, all_reports, get_input_tables
from studyloom.jobs import (
    campaigns,
    dashboard,
    exports,
    landing,
    refresh,
    sketches,
    updates,
)
from studyloom.jobs.catalog_names import publish_to_catalog
from studyloom.jobs.staging import RejectedRowsError, load_staging
from studyloom.plans.learner_rules import STAGING_RULES
from studyloom.session import build_session
from studyloom.sources.schemas import INPUT_SCHEMAS
from studyloom.sources.tables import read_input, stream_input
from studyloom.sources.warehouse import MissingTableError, Warehouse
from studyloom.streaming import applications, totals
from studyloom.streaming.exports import maintain_export_quality, load_arriving_exports

JOBS = {
    "land": landing.land_extracts,
    "land-reports": landing.land_reports,
    "stage": load_staging,
    "refresh": refresh.refresh_learners,
    "load-campaigns": campaigns.load_campaigns,
    "dashboard": dashboard.publish_dashboard,
    "catalog": publish_to_catalog,
    "ingest-exports": exports.ingest_exports,
    "merge-restatements": exports.merge_restatements,
    "merge-accounts": updates.merge_account_updates,
    "location-history": updates.publish_location_history,
    "learner-sketches": sketches.publish_learner_sketches,
}

# Maps each stream name to its start function and input tables.
STREAMS = {
    "campaign-load": (load_arriving_exports, ["campaign_exports"]),
    "export-quality": (maintain_export_quality, ["campaign_exports"]),
    "campaign-totals": (totals.maintain_campaign_totals, ["raw_campaigns"]),
    "application-counts": (totals.maintain_application_counts, ["raw_applications"]),
    "current-applications": (
        applications.maintain_current_applications,
        ["raw_applications"],
    ),
    "master-rows": (applications.append_master_rows, ["raw_applications"]),
    "early-applications": (
        applications.match_early_applications,
        ["raw_accounts", "raw_applications"],
    ),
}

_ARGUMENTS = {
    "source": {"help": "the folder of input tables"},
    "target": {"help": "the warehouse folder"},
    "table": {"help": "the name of a published table"},
    "statement": {"help": "a SELECT over the published tables"},
    "--tables": {"nargs": "+", "required": True, "choices": list(STAGING_RULES)},
    "--source": {
        "help": "the folder of any input tables that the warehouse does not hold"
    },
    "--strict": {
        "action": "store_true",
        "help": "publish nothing if any row is rejected",
    },
    "--restated": {
        "action": "store_true",
        "help": "use the rows of 'merge-restatements'",
    },
    "--namespace": {
        "required": True,
        "help": "the catalog namespace that gets the names",
    },
    "--load-id": {"help": "skip the load if one with this id has been published"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing a few"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("studyloom").setLevel(logging.INFO)
    try:
        options.run(options)
    except (RejectedRowsError, MissingTableError, FileExistsError) as error:
        print(f"studyloom: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studyloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, handler: Callable, *arguments: str, choices=None, help_from=None
    ) -> None:
        command = subparsers.add_parser(
            name, help=_get_docstring_summary(help_from or handler)
        )
        command.set_defaults(run=handler)
        if choices:
            command.add_argument(
                "name", choices=choices, metavar="name", help="see 'studyloom list'"
            )
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])

    for name, job in JOBS.items():
        flags = [f"--{option.replace('_', '-')}" for option in _get_job_options(job)]
        add_command(name, _run_job, "source", "target", *flags, help_from=job)
    add_command("stream", _run_stream, "source", "target", "--every", choices=STREAMS)
    add_command(
        "report", _run_report, "target", "--source", "--output", choices=all_reports()
    )
    add_command("query", _run_query, "source", "--output", choices=all_queries())
    add_command("show", _show_table, "table", "target", "--output")
    add_command("sql", _run_sql, "statement", "target", "--output")
    add_command("compact", _compact_table, "table", "target")
    add_command("list", _list_names)
    return parser


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.command]
    job_kwargs = {name: getattr(options, name) for name in _get_job_options(job)}
    version = job(build_session(), options.source, options.target, **job_kwargs)
    print(
        f"{options.target} is at version {version.number}: {', '.join(sorted(version.tables))}"
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Incrementally update a table from new files in a source directory."""
    start_stream, tables = STREAMS[options.name]
    spark = build_session()
    streams = [stream_input(spark, options.source, table) for table in tables]
    start_stream(*streams, options.target, every=options.every).awaitTermination()


def _run_report(options: argparse.Namespace) -> None:
    """Compute a report from the published tables of a warehouse."""
    spark = build_session()
    report = all_reports()[options.name]
    version = Warehouse(spark, options.target).current()

    def read_table(table: str) -> DataFrame:
        if options.source and table in INPUT_SCHEMAS:
            return read_input(spark, options.source, table)
        return version.read(table)

    _write_or_show(report(*map(read_table, get_input_tables(report))), options.output)


def _run_query(options: argparse.Namespace) -> None:
    """Run a query directly against a source directory."""
    _write_or_show(
        all_queries()[options.name](build_session(), options.source), options.output
    )


def _show_table(options: argparse.Namespace) -> None:
    """Read a published table."""
    _write_or_show(
        Warehouse(build_session(), options.target).current().read(options.table),
        options.output,
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over the published tables of a warehouse."""
    spark = build_session()
    Warehouse(spark, options.target).current().create_views()
    _write_or_show(spark.sql(options.statement), options.output)


def _compact_table(options: argparse.Namespace) -> None:
    """Compact the small files left in a table by repeated appends or merges."""
    with Warehouse(build_session(), options.target).publish() as draft:
        draft.compact(options.table)


def _list_names(_: argparse.Namespace) -> None:
    """List the streams, reports and queries with their descriptions."""
    streams = {name: start_stream for name, (start_stream, _tables) in STREAMS.items()}
    groups = {"stream": streams, "report": all_reports(), "query": all_queries()}
    for command, functions in groups.items():
        for name, function in functions.items():
            print(f"{command} {name}: {_get_docstring_summary(function)}")


def _get_job_options(job: Callable) -> list[str]:
    """Return a job's parameter names after ``spark``, ``source`` and ``target``."""
    return list(inspect.signature(job).parameters)[3:]


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)
