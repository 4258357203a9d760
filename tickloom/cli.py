"""Command-line interface: `live`, `bars`, `read` and `follow` run streams, `run` runs one job, and `jobs` lists the jobs."""

import argparse
import inspect
import json
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import catalog
from tickloom.session import build_session, scoped_conf
from tickloom.sources.feed import DEFAULT_SYMBOLS, FEED_FORMATS, build_watchlist
from tickloom.sources.storage import STORE_SETTING
from tickloom.sources.topics import StartingOffsets, open_topic
from tickloom.streaming.live import (
    OUTPUT_FORMATS,
    LiveSettings,
    start_bar_publisher,
    start_live,
    start_read_back,
)
from tickloom.streaming.runtime import (
    EVERY_MINUTE,
    EVERY_SECOND,
    WITHOUT_PAUSE,
    Stages,
    Trigger,
    stream_conf,
)
from tickloom.streaming.views import VIEWS, ViewSettings


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run one job over a market data folder"
    )
    run_parser.add_argument("job", choices=catalog(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its first rows are shown",
    )
    run_parser.add_argument(
        "--store",
        help="folder in which jobs keep their tables from one run to the next",
    )
    run_parser.set_defaults(command=_run_job)

    live_parser = subparsers.add_parser(
        "live", help="turn feed frames into published bars and read them back"
    )
    _add_stream_options(live_parser, "--raw-topic", "--bar-topic")
    live_parser.add_argument(
        "--feed", required=True, help="folder in which feed frames land"
    )
    live_parser.add_argument("--feed-format", choices=FEED_FORMATS, default="parquet")
    live_parser.add_argument(
        "--checkpoints",
        required=True,
        help="folder in which the stages save their progress",
    )
    live_parser.add_argument(
        "--output",
        help="Parquet folder for the bars read back; by default they are printed",
    )
    live_parser.set_defaults(command=_run_live)

    bars_parser = subparsers.add_parser(
        "bars", help="turn an existing raw topic into published bars"
    )
    _add_stream_options(bars_parser, "--raw-topic", "--bar-topic")
    bars_parser.set_defaults(command=_run_bar_job)

    read_parser = subparsers.add_parser(
        "read", help="print every bar of an existing bar topic"
    )
    _add_stream_options(read_parser, "--bar-topic")
    read_parser.add_argument(
        "--output", help="folder for the bars instead of the console"
    )
    read_parser.add_argument("--output-format", choices=OUTPUT_FORMATS, default="text")
    read_parser.set_defaults(command=_run_reader)

    follow_parser = subparsers.add_parser(
        "follow", help="keep a live view of the raw topic"
    )
    _add_stream_options(follow_parser, "--raw-topic")
    follow_parser.add_argument("view", choices=VIEWS)
    follow_parser.add_argument(
        "--folder", required=True, help="folder for the view's table and checkpoint"
    )
    follow_parser.set_defaults(command=_run_view)

    for subparser in (bars_parser, read_parser):
        subparser.add_argument(
            "--checkpoint",
            required=True,
            help="folder in which the job saves its progress",
        )
    for subparser in (live_parser, bars_parser):
        subparser.add_argument("--width", type=int, default=1, help="seconds per bar")
    for subparser in (live_parser, follow_parser):
        watchlist_group = subparser.add_mutually_exclusive_group()
        watchlist_group.add_argument(
            "--symbols",
            nargs="+",
            default=DEFAULT_SYMBOLS,
            help="symbols whose trades to watch",
        )
        watchlist_group.add_argument(
            "--watchlist", help="Parquet table of the (channel, symbol) pairs to watch"
        )
    return parser


def _add_stream_options(parser: argparse.ArgumentParser, *topic_flags: str) -> None:
    for flag in topic_flags:
        parser.add_argument(
            flag,
            required=True,
            type=open_topic,
            help="a folder, or kafka://host:port/name",
        )
    parser.add_argument(
        "--start",
        type=_parse_starting_offsets,
        default="latest",
        help='latest, earliest or offsets like {"0": 120}',
    )
    parser.add_argument(
        "--every",
        help="time between micro-batches: 1 second, or for the archive 1 minute",
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when the input so far is through"
    )


def _resolve_trigger(
    arguments: argparse.Namespace, default: Trigger = EVERY_SECOND
) -> Trigger:
    if arguments.every:
        return {"processingTime": arguments.every}
    return WITHOUT_PAUSE if arguments.once else default


def _parse_starting_offsets(text: str) -> StartingOffsets:
    return (
        text
        if text in ("latest", "earliest")
        else {
            int(partition): int(offset)
            for partition, offset in dict(json.loads(text)).items()
        }
    )


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        arguments.master, dict(setting.split("=", 1) for setting in arguments.conf)
    )


def _load_watchlist(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return (
        spark.read.parquet(arguments.watchlist)
        if arguments.watchlist
        else build_watchlist(spark, arguments.symbols)
    )


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in catalog().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    with scoped_conf(
        spark, {STORE_SETTING: arguments.store} if arguments.store else {}
    ):
        result = catalog()[arguments.job](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _run_live(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    settings = LiveSettings(
        feed_path=arguments.feed,
        feed_format=arguments.feed_format,
        raw_topic=arguments.raw_topic,
        bar_topic=arguments.bar_topic,
        checkpoints=arguments.checkpoints,
        watchlist=_load_watchlist(spark, arguments),
        output=arguments.output,
        start=arguments.start,
        width=arguments.width,
        trigger=_resolve_trigger(arguments),
    )
    _run_stages(spark, lambda: start_live(spark, settings), arguments.once)


def _run_bar_job(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    args = arguments
    start_query = partial(
        start_bar_publisher,
        spark,
        args.raw_topic,
        args.bar_topic,
        args.checkpoint,
        _resolve_trigger(args),
        args.start,
        args.width,
    )
    _run_stages(spark, lambda: Stages([start_query()]), args.once)


def _run_reader(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    args = arguments
    start_query = partial(
        start_read_back,
        spark,
        args.bar_topic,
        args.output,
        args.checkpoint,
        _resolve_trigger(args),
        args.start,
        args.output_format,
    )
    _run_stages(spark, lambda: Stages([start_query()]), args.once)


def _run_view(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    # Trigger the archive less often because each of its micro-batches creates new directories.
    trigger = _resolve_trigger(
        arguments, EVERY_MINUTE if arguments.view == "archive" else EVERY_SECOND
    )
    watchlist = _load_watchlist(spark, arguments)
    settings = ViewSettings(
        spark,
        arguments.raw_topic,
        watchlist,
        arguments.folder,
        trigger,
        arguments.start,
    )
    _run_stages(
        spark, lambda: Stages([VIEWS[arguments.view](settings)]), arguments.once
    )


def _run_stages(spark: SparkSession, start: Callable[[], Stages], once: bool) -> None:
    with stream_conf(spark), _shutdown_event() as shutdown_requested, start() as stages:
        if once:
            stages.drain()
        else:
            stages.wait(shutdown_requested.is_set)


@contextmanager
def _shutdown_event() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT (Ctrl-C) or SIGTERM, so the stages can be stopped in order."""
    shutdown_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield shutdown_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
