"""Sync a table of auction records from a topic of scraped lots, and run reports on it."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotledger import learning, plans, streaming
from lotledger.plans.sync import Sync
from lotledger.session import session_builder
from lotledger.sources.tables import TableChangedError, VersionedTable
from lotledger.streaming.loading import merge_batches
from lotledger.streaming.runner import run_available_now, start

Job = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (AnalysisException, TableChangedError, ValueError) as error:
        print(f"lotledger: {error}", file=sys.stderr)
        return 1
    return 0


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir)`` functions in the job packages, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, learning)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _get_spark() -> SparkSession:
    return session_builder().getOrCreate()


def _open_existing_table(location: str) -> VersionedTable:
    table = VersionedTable(_get_spark(), location)
    if table.version().number == 0:
        raise ValueError(f"There is no table at {location}.")
    return table


def _build_sync(args: argparse.Namespace) -> Sync:
    return Sync.at(_get_spark(), args.topic, args.staging, args.target, args.quarantine)


def _sync(args: argparse.Namespace) -> None:
    """Read the topic, overwrite staging and merge it into the target."""
    sync = _build_sync(args)
    if args.run_id:
        sync.run_resumable(args.run_id)
    elif args.incremental:
        sync.run_incremental(preview=True)
    elif args.latest:
        sync.run_latest(preview=True)
    else:
        sync.run(strict=args.strict, preview=True)
    print(f"The target is at version {sync.target.version().number}.")


def _stream(args: argparse.Namespace) -> None:
    """Merge each new micro-batch of messages into the target exactly once."""
    sync = _build_sync(args)
    job = partial(
        merge_batches,
        staging=sync.staging,
        target=sync.target,
        quarantine=sync.quarantine,
    )
    stream_args = (_get_spark(), job, args.topic, args.checkpoint, args.batch_size)
    if args.every:
        start(*stream_args, processingTime=args.every).awaitTermination()
    else:
        run_available_now(*stream_args)
    print(f"The target is at version {sync.target.version().number}.")


def _adopt(args: argparse.Namespace) -> None:
    """Register existing Parquet files as a record table's next version, without copying them."""
    version = VersionedTable(_get_spark(), args.table).adopt(args.parquet)
    print(f"The table is at version {version.number}.")


def _rollback(args: argparse.Namespace) -> None:
    """Restore an earlier version of a table."""
    version = _open_existing_table(args.table).roll_back(args.version)
    print(f"The table is at version {version.number}.")


def _unused(args: argparse.Namespace) -> None:
    """List the table folders that no recent version references. Nothing is deleted."""
    for folder in _open_existing_table(args.table).unused_folders(args.keep):
        print(folder)


def _export(args: argparse.Namespace) -> None:
    """Export a version of a record table to a new folder of plain Parquet files."""
    _open_existing_table(args.table).read(args.version).write.parquet(args.parquet)


def _run(args: argparse.Namespace) -> None:
    """Run a named job on a folder of Parquet tables."""
    job = discover_jobs().get(args.job)
    if job is None:
        raise ValueError(
            f"There is no job {args.job!r}. The command 'jobs' lists them."
        )
    result = job(_get_spark(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _jobs(args: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    location_parser = argparse.ArgumentParser(add_help=False)
    location_parser.add_argument(
        "--topic", required=True, help="kafka://HOST:PORT/NAME or Parquet path"
    )
    for table in ("staging", "target", "quarantine"):
        location_parser.add_argument(
            f"--{table}", required=True, help=f"folder of the {table} table"
        )

    mode = add_command("sync", _sync, location_parser).add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="abort if any message is bad"
    )
    mode.add_argument(
        "--incremental", action="store_true", help="read from the saved positions"
    )
    mode.add_argument(
        "--latest", action="store_true", help="merge each lot's last scrape only"
    )
    mode.add_argument(
        "--run-id", help="store progress under this name, and resume from it"
    )

    stream = add_command("stream", _stream, location_parser)
    stream.add_argument(
        "--checkpoint", required=True, help="folder of the stream's progress"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch interval like '10 minutes'"
    )
    stream.add_argument(
        "--batch-size", type=int, help="most messages, or archive files, per batch"
    )

    adopt = add_command("adopt", _adopt)
    adopt.add_argument("table")
    adopt.add_argument("parquet")

    rollback = add_command("rollback", _rollback)
    rollback.add_argument("table")
    rollback.add_argument("version", type=int)

    unused = add_command("unused", _unused)
    unused.add_argument("table")
    unused.add_argument(
        "--keep", type=int, default=10, help="how many versions must stay readable"
    )

    export = add_command("export", _export)
    export.add_argument("table")
    export.add_argument("parquet")
    export.add_argument("--version", type=int, help="by default the current one")

    run = add_command("run", _run)
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="new folder for the result; by default 20 rows are shown"
    )

    add_command("jobs", _jobs)
    return parser
