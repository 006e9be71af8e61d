"""The command line: ``python -m gleanery <command> --help`` describes each job."""

import json
import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from gleanery import commands
from gleanery.operators.drives import DRIVE_TYPES
from gleanery.plans.spec import ALL, SAMPLE, SpecProblem
from gleanery.queries.index import ready_made_queries
from gleanery.session import build_session
from gleanery.sinks.database import DatabaseLoader
from gleanery.streaming.routing import MAX_RETRIES


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="the folder to write to; give it again to resume",
    )


def _scope(parser: ArgumentParser) -> None:
    parser.add_argument("--scope", choices=(ALL, SAMPLE), default=ALL)
    parser.add_argument("--sample-size", type=int, help="chunks per task")


def _queue(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--queue", help="a folder of task messages, instead of the table task_messages"
    )


def _kafka(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="brokers with a topic that is named after the collection",
    )


def _keys(parser: ArgumentParser, required: bool = False) -> None:
    explanation = "a sealed key store and the Parquet file of its master key, instead of the table key_catalog"
    parser.add_argument(
        "--key-store",
        nargs=2,
        metavar=("FOLDER", "MASTER"),
        required=required,
        help=explanation,
    )
    parser.set_defaults(cipher="cbc")


def _sealed_table(parser: ArgumentParser) -> None:
    _keys(parser)
    parser.add_argument("table", help="the path of a Parquet table")
    parser.add_argument("--cipher", choices=commands.CIPHERS, default="gcm")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "gleanery", description="Extract, load, check and protect data with Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    choices = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared_options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = choices.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.add_argument("--data", required=True, help="the folder to read from")
        added.set_defaults(run=run)
        for add_options in shared_options:
            add_options(added)
        return added

    extract = command(commands.extract, _output, _kafka)
    extract.add_argument("request", type=Path, help="a JSON file with the request")
    extract.add_argument(
        "--catalog",
        type=Path,
        help="a JSON file that declares sources, instead of the staff's",
    )
    extract.add_argument("--job-id", help="give a stopped job's id to resume it")
    command(commands.transformations)
    command(commands.jobs)
    command(commands.serve_requests, _output).add_argument(
        "sources", choices=("staff", "drives")
    )

    drives = command(commands.extract_drives, _output, _scope)
    drives.add_argument("drive_type", choices=DRIVE_TYPES)
    drives.add_argument(
        "--drive", help="one source id, instead of all drives of the type"
    )
    command(commands.extract_folder, _output)
    command(commands.dispatch, _output, _scope, _keys)
    work = command(commands.work, _output, _queue, _keys)
    work.add_argument(
        "--retries",
        type=int,
        default=MAX_RETRIES,
        help="further attempts at a task that failed",
    )
    work.add_argument("--pause", type=float, default=0, help="seconds between attempts")
    monitor = command(commands.monitor, _output, _queue)
    monitor.add_argument(
        "--jobs", help="the jobs of a dispatch, instead of the table extraction_jobs"
    )
    command(commands.resume, _output)

    load = command(commands.load, _output)
    load.add_argument("--minimal", action="store_true", help="leave out the pay checks")
    load.add_argument(
        "--database",
        type=Path,
        help="a JSON file with a JDBC url and connection properties",
    )
    load.add_argument(
        "--prefix",
        default="",
        help="what precedes each table's name in the database, such as 'hr.'",
    )
    load.add_argument(
        "--loaders",
        type=int,
        default=DatabaseLoader.loaders,
        help="connections per table",
    )
    load.add_argument(
        "--batch-size",
        type=int,
        default=DatabaseLoader.batch_size,
        help="rows per insert",
    )
    stream = command(commands.load_stream, _output, _kafka)
    stream.add_argument("collection", choices=commands.TARGETS)
    stream.add_argument(
        "--compact",
        action="store_true",
        help="end with a snapshot that any Parquet reader can use",
    )

    command(commands.protect, _output, _sealed_table).add_argument("columns", nargs="+")
    command(commands.rotate, _output, _sealed_table).add_argument("column")
    command(commands.seal_stream, _output, _keys)
    _keys(command(commands.add_key), required=True)

    query = command(commands.query, _output)
    queries = ready_made_queries()
    query.add_argument("name", choices=queries, metavar="name")
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print its summary as JSON. A refused request prints its problem and gives status 2."""
    options = _build_parser().parse_args(arguments)
    try:
        summary = options.run(build_session(options.master), options)
    except SpecProblem as problem:
        print(
            json.dumps({"code": problem.code, "message": str(problem)}), file=sys.stderr
        )
        return 2
    print(json.dumps(summary, default=str))
    return 0
