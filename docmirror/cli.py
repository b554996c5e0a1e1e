"""Sync a relational shop database to a document store, and validate, repair and analyse it."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from docmirror import catalog
from docmirror.defaults import BATCH_SIZE, SYNC_INTERVAL
from docmirror.operators.staging import stage, staging_scope
from docmirror.plans.sync.engine import SyncMode, SyncOptions, run_full_load, run_sync
from docmirror.plans.sync.extraction import changed_rows
from docmirror.plans.sync.refusals import refused_customers
from docmirror.plans.sync.remote import send_outbox, write_outbox
from docmirror.session import build_session
from docmirror.sources import document_server
from docmirror.sources.database import MAX_IN_LIST_IDS, Database
from docmirror.sources.state import open_state
from docmirror.sources.store import Store
from docmirror.sources.tables import Shop, read_shop
from docmirror.streaming.mirror import follow_feeds
from docmirror.streaming.periodic import repeat_until_signalled

log = logging.getLogger(__name__)

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``5m``, ``2h`` or ``1d``."""
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 90s, 5m, 2h or 1d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def local_time(text: str) -> datetime:
    """Parse a timezone-naive ISO timestamp, matching those in the shop tables."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise argparse.ArgumentTypeError(
            f"{text!r} has a zone, but the shop's times have none"
        )
    return timestamp


def setting(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` pair."""
    name, value = text.split("=", 1)
    return name, value


_OPTION_KWARGS_BY_TYPE = {
    datetime: {"type": local_time, "metavar": "TIME"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    Sequence[int]: {"type": int, "nargs": "+", "metavar": "N"},
    str | None: {"metavar": "PATH"},
}
_OPTION_HELP = {
    "target": "folder that the job writes to (default: a new one in spark.checkpoint.dir)",
    "collection": "store that holds the documents (default: the dump in the source folder)",
    "state": "state file (default: state.json in the target)",
    "mark": "time of the last sync, unless a state file has it (default: %(default)s)",
    "clock": "time of the run (default: %(default)s)",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command once or at a fixed interval."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docmirror").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))

    def run_once() -> None:
        with staging_scope(spark):
            args.run(spark, args)

    if args.every is None:
        run_once()
    else:
        repeat_until_signalled(run_once, args.every)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with the operational commands, followed by one command per catalog job."""
    parser = argparse.ArgumentParser(prog="docmirror", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, text: str | None = None
    ) -> argparse.ArgumentParser:
        text = text or inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=text.splitlines()[0], description=text
        )
        subparser.set_defaults(run=handler)
        _add_common_options(subparser)
        return subparser

    _add_location_options(add_command("full-load", _run_full_load))

    sync = add_command("sync", _run_sync)
    _add_location_options(sync)
    _add_sync_options(sync)
    sync.add_argument(
        "--follow-moves", action="store_true", help="clear out orders that moved"
    )
    sync.add_argument(
        "--skip-unchanged", action="store_true", help="write only what differs"
    )
    sync.add_argument(
        "--no-report", dest="report", action="store_false", help="log no counts"
    )

    daemon = add_command("daemon", _run_daemon)
    daemon.add_argument(
        "--source", required=True, help="folder of the shop tables and feeds"
    )
    daemon.add_argument("--target", required=True, help="folder of the collection")
    daemon.set_defaults(every=SYNC_INTERVAL)

    send = add_command("send", _run_send)
    _add_location_options(send)
    _add_sync_options(send)
    send.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="operations per request"
    )
    send.set_defaults(follow_moves=False, skip_unchanged=False, report=True)

    extract = add_command("extract", _run_extract)
    extract.add_argument(
        "--mark", type=local_time, required=True, help="read changes after this"
    )
    extract.add_argument("--output", required=True, help="new folder for the rows")

    superseded = add_command("superseded", _list_superseded_folders)
    superseded.add_argument(
        "--target", required=True, help="folder that jobs have written to"
    )

    for name, job in catalog.jobs().items():
        subparser = add_command(name, partial(_run_job, job), inspect.getdoc(job))
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the whole report, as Parquet"
        )
        for option in catalog.get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            kwargs = _OPTION_KWARGS_BY_TYPE[option.annotation]
            text = _OPTION_HELP.get(option.name, "default: %(default)s")
            subparser.add_argument(flag, default=option.default, help=text, **kwargs)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=duration,
        metavar="DURATION",
        help="run at once, then at this interval until SIGTERM (default: %(default)s)",
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )


def _add_location_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", help="folder of the shop tables (default: the database)"
    )
    parser.add_argument(
        "--target", required=True, help="folder that the command writes to"
    )
    parser.add_argument("--state", help=_OPTION_HELP["state"])
    parser.add_argument(
        "--clock", type=local_time, help="time of the run (default: now)"
    )


def _add_sync_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mode",
        type=SyncMode,
        choices=list(SyncMode),
        default=SyncMode.REBUILD,
        help="send all live orders of a customer, or only the changed ones (default: %(default)s)",
    )
    parser.add_argument(
        "--lookback",
        type=duration,
        default=timedelta(0),
        help="reread this long before the mark",
    )
    parser.add_argument(
        "--track-products", action="store_true", help="follow product changes"
    )


def _run_full_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the entire collection from the source and set the watermark."""
    run_time = args.clock or datetime.now()
    store = Store(spark, args.target)
    run_full_load(
        _load_source(spark, args), store, open_state(store, args.state), run_time
    )
    log.info("Loaded %s as of %s", store.path, run_time)


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge changes since the saved watermark into the collection and advance the watermark."""
    run_time = args.clock or datetime.now()
    store = Store(spark, args.target)
    state = open_state(store, args.state)
    options = _build_sync_options(args)
    shop = _load_source(spark, args, options.needs_rows_since(state.load(run_time)))
    run_sync(shop, store, state, run_time, options)


def _run_daemon(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the collection from both change feeds until stopped."""
    version = follow_feeds(
        spark, args.source, Store(spark, args.target), datetime.now()
    )
    log.info("%s is current after %d batches", args.target, version.batches)


def _run_send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send changes since the saved watermark to a MongoDB server and retry rejected writes."""
    run_time = args.clock or datetime.now()
    store = Store(spark, args.target)
    if (server_uri := document_server.get_server_uri(spark)) is None:
        raise ValueError(
            f"set {document_server.SERVER_URI_ENV_VAR} to the address of the server"
        )
    state = open_state(store, args.state)
    options = _build_sync_options(args)
    watermark = state.load(run_time)
    retry_ids = [
        row.customer_id
        for row in refused_customers(store.version()).take(MAX_IN_LIST_IDS + 1)
    ]
    shop = _load_source(spark, args, options.needs_rows_since(watermark), retry_ids)
    write_outbox(shop, store, watermark, run_time, options, args.batch_size)
    send_outbox(store, document_server.mongodb(server_uri), state, run_time)


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract customers and orders changed since a watermark from the source database."""
    database = Database.from_settings(spark.conf.getAll)
    changed_rows(spark, database, args.mark).write.parquet(args.output)


def _list_superseded_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List target folders that are safe to delete once older versions have no active readers."""
    for folder in Store(spark, args.target).version().superseded_folders():
        print(folder)


def _run_job(job: catalog.Job, spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name)
        for option in catalog.get_job_options(job)
    }
    report_df = job(spark, args.source, **options)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show()


def _load_source(
    spark: SparkSession,
    args: argparse.Namespace,
    since: datetime | None = None,
    also: Sequence[int] = (),
) -> Shop:
    if args.source:
        return read_shop(spark, args.source, added_columns=True)
    # A run reads each table several times, so stage the tables to query the database only once.
    shop = Database.from_settings(spark.conf.getAll).read_shop(spark, since, also)
    return Shop(*map(stage, shop.tables().values()))


def _build_sync_options(args: argparse.Namespace) -> SyncOptions:
    return SyncOptions(
        **{field.name: getattr(args, field.name) for field in fields(SyncOptions)}
    )
