"""CLI entry point: ``python -m rulebatch`` with ``list``, ``run NAME ...`` or ``change-key``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.deferral import DECISIONS, build_manual_requests
from rulebatch.catalog import AREAS, get_all_queries, get_area_queries
from rulebatch.functions.sealing import Key
from rulebatch.operators.loads import LoadRejectedError
from rulebatch.plans.ledger import JOBS
from rulebatch.session import build_session
from rulebatch.sources.extracts import Extracts, SchemaMismatchError
from rulebatch.sources.scratch import create_literal_df, scratch_scope
from rulebatch.sources.tables import Store, TableSpec
from rulebatch.staff.credentials import ENCRYPTED_CREDENTIALS, change_key
from rulebatch.streaming.runner import Pace

log = logging.getLogger(__name__)

# Maps each query-specific option to the parameter a query must accept to support it.
_COMMAND_SPECIFIC_OPTIONS = {
    "national_id": "national_ids",
    "defer": "requests",
    "email_domain": "email_domain",
    "collation": "collation",
    "key_file": "key",
    "job": "jobs",
    "namespace": "namespace",
    "files_per_batch": "pace",
    "every": "pace",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if an extract or a load is rejected."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(_format_listing())
        return 0
    if options.command == "run":
        query_params = inspect.signature(get_all_queries()[options.name]).parameters
        for option, parameter in _COMMAND_SPECIFIC_OPTIONS.items():
            if getattr(options, option) is not None and parameter not in query_params:
                parser.error(f"{options.name} takes no --{option.replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(spark or build_session(options.master), options)
    except (LoadRejectedError, SchemaMismatchError) as error:
        log.error("%s was refused: %s", options.name, error)
        return 1
    return 0


def _change_key(spark: SparkSession, options: argparse.Namespace) -> None:
    table = Store(spark, options.output)[ENCRYPTED_CREDENTIALS]
    change_key(table, options.old_key_file, options.new_key_file).require_published()


@scratch_scope()
def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_all_queries()[options.name]
    extracts = Extracts(spark, options.source)
    extracts.verify(*extracts.delivered())
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name, value in _build_arguments(spark, options).items()
        if name in query_params
    }
    result = query(spark, options.source, **kwargs)
    if options.defer:
        all_decisions = Store(spark, options.output)[DECISIONS].read().drop("last")
        decisions = all_decisions.join(kwargs["requests"], "request_id", "left_semi")
        decisions.orderBy(F.desc("request_id")).show(
            len(options.defer), False, vertical=True
        )
    if options.save_result or "output" not in query_params:
        spec = TableSpec(
            f"reports/{options.name}", result.schema.toDDL().replace(" NOT NULL", "")
        )
        table = Store(spark, options.output)[spec]
        load = table.replace(result)
        log.info(
            "%s rows written to %s", load.measures["rows"], table.load_path(load.folder)
        )


def _build_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    arguments = {
        "output": options.output,
        "as_of": options.as_of,
        "pace": Pace(options.files_per_batch, options.every),
        "strict": True,
    }
    for option in ("email_domain", "collation", "key_file", "job", "namespace"):
        if value := getattr(options, option):
            arguments[_COMMAND_SPECIFIC_OPTIONS[option]] = value
    if options.national_id:
        ids = [[national_id] for national_id in options.national_id]
        arguments["national_ids"] = create_literal_df(spark, ids, "national_id bigint")
    if options.defer:
        arguments["requests"] = build_manual_requests(
            Store(spark, options.output), options.defer
        )
    return arguments


def _format_listing() -> str:
    lines = []
    for area in AREAS:
        lines.append(f"{area}:")
        for name, query in get_area_queries(area).items():
            lines.append(f"  {name:<30}{inspect.getdoc(query).splitlines()[0]}")
    return "\n".join(lines).replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rulebatch")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and reports")
    run = subparsers.add_parser("run", help="run a job or report")
    run.set_defaults(action=_run)
    rekey = subparsers.add_parser(
        "change-key", help="seal the stored passwords under a new key"
    )
    rekey.set_defaults(action=_change_key, name="the change of key")
    for option in ("--old-key-file", "--new-key-file"):
        rekey.add_argument(
            option, required=True, type=Key.read, help="file with VERSION:HEX"
        )
    for subparser in (run, rekey):
        subparser.add_argument(
            "--output", required=True, help="folder of the result tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    run.add_argument("name", choices=get_all_queries(), metavar="NAME")
    run.add_argument(
        "--source", required=True, help="folder of the extracts, or catalog:DATABASE"
    )
    run.add_argument(
        "--as-of", type=date.fromisoformat, help="process date, else today"
    )
    run.add_argument(
        "--national-id",
        type=int,
        action="append",
        help="points: award only this client",
    )
    run.add_argument(
        "--defer",
        type=int,
        nargs=2,
        action="append",
        metavar=("LOAN_ID", "N"),
        help="deferral: apply this request instead of those in the extracts",
    )
    run.add_argument("--email-domain", help="roster: domain of the doctors' addresses")
    run.add_argument(
        "--collation", help="fines, roster: order of names, such as es_CI_AI"
    )
    run.add_argument(
        "--key-file", type=Key.read, help="credentials: seal them with VERSION:HEX"
    )
    run.add_argument(
        "--job", choices=JOBS, action="append", help="runs of all jobs: only this one"
    )
    run.add_argument(
        "--namespace", help="publish_results: where in the catalog the tables appear"
    )
    run.add_argument(
        "--files-per-batch", type=int, help="streams: most files in one batch"
    )
    run.add_argument(
        "--every", help="streams: keep running at this interval, such as '1 minute'"
    )
    run.add_argument(
        "--save-result",
        action="store_true",
        help="jobs: also store what they return, as a report",
    )
    return parser
