"""Command-line interface for running jobs and for creating, loading, inspecting and maintaining destinations."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside import plans
from quayside.errors import LandingError
from quayside.modes import WRITE_MODES
from quayside.session import build_session
from quayside.sinks.batches import BatchId, write_batch
from quayside.sinks.destination import ROWS, Destination
from quayside.sinks.upkeep import compact_all, superseded_files
from quayside.sources.files import literal_glob

Job = Callable[..., DataFrame]

# EX_TEMPFAIL from sysexits.h: the exit code for a transient failure.
TEMPORARY_FAILURE = 75


class UsageError(Exception):
    """The command-line arguments are invalid, such as an unknown job or parameter."""


def jobs() -> dict[str, Job]:
    """Return the jobs listed in ``JOBS`` by each ``quayside.plans`` module, keyed by name."""
    module_names = [module.name for module in pkgutil.iter_modules(plans.__path__)]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Exit with 2 on a usage error, 1 on a permanent load failure, and 75 on a retryable one."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))
    except LandingError as error:
        parser.exit(
            1 if error.permanent else TEMPORARY_FAILURE,
            f"{type(error).__name__}: {error}\n",
        )


def _list(_: argparse.Namespace) -> None:
    """List the available jobs with a summary of each."""
    for name, job in jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    """Describe a job and its parameters."""
    job = _get_job(arguments.job)
    print(inspect.getdoc(job))
    for name, default in _get_job_parameters(job).items():
        print(f"  --set {name}=... (default: {default})")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job."""
    job = _get_job(arguments.job)
    options = _parse_job_options(
        job, dict(arguments.set) | ({"out_dir": arguments.out} if arguments.out else {})
    )
    _save_or_show(
        job(_get_spark_session(arguments), arguments.data, **options), arguments
    )


def _create(arguments: argparse.Namespace) -> None:
    """Create a destination, unless a matching one already exists."""
    if not arguments.schema and not arguments.existing:
        raise UsageError("give --schema, or an --existing table to take it from")
    spark = _get_spark_session(arguments)
    schema = (
        arguments.schema or spark.read.parquet(literal_glob(arguments.existing)).schema
    )
    Destination.create(
        spark, arguments.destination, schema, arguments.key, arguments.existing
    )


def _publish(arguments: argparse.Namespace) -> None:
    """Publish a destination as a Spark catalog view that tracks the latest commit."""
    _get_destination(arguments).publish(arguments.view)


def _load(arguments: argparse.Namespace) -> None:
    """Load files of any schema into an existing destination as a single batch."""
    destination = _get_destination(arguments)
    source_df = destination.spark.read.load(
        arguments.source, arguments.format, **dict(arguments.option)
    )
    batch_id = BatchId(
        arguments.run, arguments.stream, arguments.batch, arguments.checksum
    )
    print(
        "landed"
        if write_batch(
            destination, source_df, arguments.mode, batch_id, arguments.update
        )
        else "landed before"
    )


def _show(arguments: argparse.Namespace) -> None:
    """Show a destination's rows or an auxiliary table, such as its report or quarantine."""
    snapshot = _get_destination(arguments).snapshot(arguments.version)
    print(f"version {snapshot.version}; key {snapshot.key}; tables {snapshot.tables}")
    _save_or_show(snapshot.read(arguments.table), arguments)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a destination's small files."""
    compact_all(_get_destination(arguments))


def _superseded(arguments: argparse.Namespace) -> None:
    """List the files that a destination no longer needs. Nothing is removed."""
    _save_or_show(
        superseded_files(_get_destination(arguments), arguments.keep),
        arguments,
        truncate=False,
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )
    destination_parser = argparse.ArgumentParser(
        add_help=False, parents=[session_parser]
    )
    destination_parser.add_argument("destination", help="the destination's folder")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", help="write the result to this new folder instead of printing it"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to print"
    )

    parser = argparse.ArgumentParser(
        prog="quayside", description="Land batches and streams in tables, exactly once."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    add_command("describe", _describe).add_argument("job")

    run_parser = add_command("run", _run, session_parser, output_parser)
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--out",
        help="the destination's folder, for a job that writes; give it again to resume",
    )
    run_parser.add_argument(
        "--set",
        type=_pair,
        action="append",
        default=[],
        help="a job's own parameter, as name=value",
    )

    create_parser = add_command("create", _create, destination_parser)
    create_parser.add_argument(
        "--schema", help="the columns, such as 'id bigint not null, tags string'"
    )
    create_parser.add_argument(
        "--key", nargs="+", default=[], help="the columns that merges match on"
    )
    create_parser.add_argument(
        "--existing", help="a Parquet table whose rows the destination starts with"
    )

    load_parser = add_command("load", _load, destination_parser)
    load_parser.add_argument("source", help="the files of the batch")
    load_parser.add_argument("--mode", required=True, choices=WRITE_MODES)
    load_parser.add_argument(
        "--run",
        required=True,
        help="the run that sends the batch; a retry must give the same",
    )
    load_parser.add_argument(
        "--stream", default="files", help="the stream that sends the batch"
    )
    load_parser.add_argument(
        "--batch",
        type=int,
        default=1,
        help="the batch's number; in a refresh, 1 empties the table",
    )
    load_parser.add_argument(
        "--checksum", help="a checksum of the batch; without one, its rows are digested"
    )
    load_parser.add_argument(
        "--update", nargs="+", help="the columns that an upsert updates, if not all"
    )
    load_parser.add_argument(
        "--format",
        default="parquet",
        help="any format that Spark reads, such as csv, json or orc",
    )
    load_parser.add_argument(
        "--option",
        type=_pair,
        action="append",
        default=[],
        help="a reader's option, as name=value",
    )

    show_parser = add_command("show", _show, destination_parser, output_parser)
    show_parser.add_argument("--table", default=ROWS)
    show_parser.add_argument(
        "--version", type=int, help="an earlier version than the current one"
    )

    add_command("publish", _publish, destination_parser).add_argument("view")
    add_command("compact", _compact, destination_parser)
    superseded_parser = add_command(
        "superseded", _superseded, destination_parser, output_parser
    )
    superseded_parser.add_argument(
        "--keep",
        type=int,
        default=1,
        help="how many of the last versions must stay readable",
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    return name, value


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        f"quayside {getattr(arguments, 'job', arguments.name)}", dict(arguments.conf)
    )


def _get_destination(arguments: argparse.Namespace) -> Destination:
    return Destination(_get_spark_session(arguments), arguments.destination)


def _save_or_show(
    df: DataFrame, arguments: argparse.Namespace, truncate: bool = True
) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.show, truncate)


def _get_job(name: str) -> Job:
    if job := jobs().get(name):
        return job
    raise UsageError(f"there is no job {name}; see 'quayside list'")


def _get_job_parameters(job: Job) -> dict[str, object]:
    """Return a job's parameters and their defaults, excluding the session and input directory."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }


def _parse_job_options(job: Job, raw_options: dict[str, str]) -> dict[str, str | int]:
    """Validate option names and convert values to int where the parameter's default is an int."""
    defaults = _get_job_parameters(job)
    if unknown := sorted(raw_options.keys() - defaults.keys()):
        raise UsageError(
            f"{job.__name__} takes no {', '.join(unknown)}; its parameters are {list(defaults)}"
        )
    try:
        return {
            name: int(value) if isinstance(defaults[name], int) else value
            for name, value in raw_options.items()
        }
    except ValueError as error:
        raise UsageError(
            f"a parameter of {job.__name__} must be a whole number: {error}"
        ) from error
