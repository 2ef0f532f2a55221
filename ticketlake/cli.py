"""Publish support tickets, ingest them into a lake, and check that none was lost."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.limits import MAX_PUBLISH_ROWS
from ticketlake.maintenance.export import export_tables
from ticketlake.model import AUDIT_EVERY, MESSAGE_SCHEMA
from ticketlake.operators.audits import to_restored_audits
from ticketlake.plans.catalog import get_all_jobs, get_subject_jobs, list_subjects
from ticketlake.session import build_session, session_settings
from ticketlake.settings import REPORT_SECONDS, Settings
from ticketlake.sources.audits import read_audits
from ticketlake.sources.scratch import require_shared_path
from ticketlake.sources.tables import SCHEMAS, stream_parquet
from ticketlake.sources.topics import Topic, open_topic
from ticketlake.streaming import ingest, live
from ticketlake.streaming.chain import run_pipeline
from ticketlake.streaming.control import run_until
from ticketlake.streaming.monitor import Monitor, reconcile_paths
from ticketlake.streaming.publisher import Publisher
from ticketlake.streaming.sinks import DEFAULT_TRIGGER_INTERVAL

_log = logging.getLogger("ticketlake")

_INGEST_MODES = {
    "all": ingest.start_ingest,
    "first-copies": ingest.start_deduplicating_ingest,
    "quarantine": ingest.start_screening_ingest,
    "queues": ingest.start_fanout,
}
_LIVE_TABLES = {
    "team_hourly": live.TeamHourly,
    "critical_alerts": live.CriticalAlerts,
    "client_latest": live.ClientLatest,
    "client_sessions": live.ClientSessions,
    "feed_activity": live.FeedActivity,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 0 on success or graceful shutdown, and 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    if args.command == "jobs":
        _list_jobs()
        return 0
    spark = build_session(f"ticketlake {args.command}")
    try:
        if data_dir := getattr(args, "data_dir", None):
            require_shared_path(spark, data_dir)
        args.handler(spark, args)
    except (
        Py4JJavaError,
        PySparkException,
        OSError,
        RuntimeError,
        ValueError,
    ) as error:
        _log.error("%s ended abnormally: %s", args.command, error)
        return 1
    return 0


def _list_jobs() -> None:
    for subject in list_subjects():
        print(subject)
        for name, job in get_subject_jobs(subject).items():
            print(f"  {name:28}{_get_job_summary(job)}")


def _cmd_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    topic = _open_topic_from_args(spark, args)
    publisher = Publisher(
        spark, _build_settings(args), topic, max_request_bytes=args.max_request_bytes
    )
    if args.carry_on_from:
        publisher.adopt(to_restored_audits(read_audits(spark, args.carry_on_from)))
    batch_conf = {
        MAX_PUBLISH_ROWS.setting: str(args.batch_size or MAX_PUBLISH_ROWS.of(spark))
    }
    with _shutdown_event() as stop_event, session_settings(spark, batch_conf):
        if args.follow:
            outbox = stream_parquet(spark, args.outbox, SCHEMAS["outbox_tickets"])
            run_until(publisher.start(outbox, args.follow), stop_event)
        else:
            publisher.publish(
                _read_outbox(spark, args), args.batches, stop_event.is_set
            )
    print(*(f"{name}={count}" for name, count in publisher.totals()._asdict().items()))


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_settings(args)
    lake = args.lake or settings.lake_path
    checkpoint = args.checkpoint or settings.checkpoint_path
    start_query = _INGEST_MODES[args.mode]
    with _shutdown_event() as stop_event:
        query = start_query(
            _read_message_stream(spark, args), lake, checkpoint, args.trigger
        )
        run_until(query, stop_event, log_batches=True)


def _cmd_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    table = _LIVE_TABLES[args.table](spark, f"{args.data_dir}/{args.table}")
    with _shutdown_event() as stop_event:
        run_until(
            table.start(_read_message_stream(spark, args), args.trigger),
            stop_event,
            log_batches=True,
        )
    _show(table.read(), args)


def _cmd_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_report(
        reconcile_paths(
            spark, *_get_reconciliation_inputs(spark, args), args.audit_every
        ),
        args,
    )


def _cmd_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    def build_monitor(name: str) -> Monitor:
        path = f"{args.data_dir}/monitor/{name}"
        on_report = partial(_show_report, args=args)
        return Monitor(spark, path, args.every, args.audit_every, on_report)

    with _shutdown_event() as stop_event:
        if args.tables:
            query = build_monitor("tables").follow_tables(args.tables)
        elif args.incremental:
            query = build_monitor("incremental").follow_lake(
                *_get_reconciliation_inputs(spark, args)
            )
        else:
            query = build_monitor("full").poll(*_get_reconciliation_inputs(spark, args))
        run_until(query, stop_event)


def _cmd_chain(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = (
        _read_outbox(spark, args),
        _read_feeds(spark, args),
        _open_topic_from_args(spark, args),
    )
    _show_report(run_pipeline(_build_settings(args), *inputs), args)


def _cmd_export(spark: SparkSession, args: argparse.Namespace) -> None:
    export_tables(
        spark,
        _build_settings(args),
        _open_topic_from_args(spark, args),
        args.tables,
        _read_feeds(spark, args),
    )


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_all_jobs()[args.job]
    result = job(
        spark,
        args.tables,
        **{name: getattr(args, name) for name in _get_job_options(job)},
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result, args)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(args.data_dir, args.topic, args.brokers, args.partitions)


def _open_topic_from_args(spark: SparkSession, args: argparse.Namespace) -> Topic:
    return open_topic(spark, _build_settings(args), _read_feeds(spark, args))


def _read_feeds(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return (
        spark.read.schema(SCHEMAS["feeds"]).parquet(args.feeds) if args.feeds else None
    )


def _read_outbox(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["outbox_tickets"]).parquet(args.outbox)


def _read_message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.messages:
        return stream_parquet(
            spark, args.messages, MESSAGE_SCHEMA, maxFilesPerTrigger=args.limit
        )
    return _open_topic_from_args(spark, args).read_stream(args.limit)


def _get_reconciliation_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[str, str, DataFrame | None]:
    """Return the audit path, lake path and optional feeds table to reconcile."""
    settings = Settings(args.data_dir)
    return (
        args.audit or settings.audit_path,
        args.lake or settings.lake_path,
        _read_feeds(spark, args),
    )


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return the job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.show, truncate=60)


def _show_report(report: DataFrame, args: argparse.Namespace) -> None:
    """Print the reconciliation report in descending order of absolute lag."""
    _show(report.orderBy(F.abs("lag").desc(), "feed_id"), args)


@contextmanager
def _shutdown_event() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so in-flight work can finish."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in signals
    }
    try:
        yield stop_event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _build_parser() -> argparse.ArgumentParser:
    display_opts = argparse.ArgumentParser(add_help=False)
    display_opts.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    data_opts = argparse.ArgumentParser(add_help=False)
    data_opts.add_argument(
        "--data-dir", default=Settings.data_dir, help="folder for all output"
    )
    data_opts.add_argument(
        "--feeds", help="Parquet table of the expected feeds and their topics"
    )

    topic_opts = argparse.ArgumentParser(add_help=False, parents=[data_opts])
    topic_opts.add_argument(
        "--topic", default=Settings.topic, help="name; a pattern for Kafka feeds"
    )
    topic_opts.add_argument(
        "--brokers", help="Kafka brokers; without them the topic is a folder"
    )
    topic_opts.add_argument(
        "--partitions", type=int, default=Settings.partitions, help="of a folder"
    )

    stream_opts = argparse.ArgumentParser(add_help=False, parents=[topic_opts])
    stream_opts.add_argument(
        "--messages", help="Parquet table of messages to read instead of a topic"
    )
    stream_opts.add_argument(
        "--limit", type=int, help="files or Kafka messages per micro-batch"
    )
    stream_opts.add_argument(
        "--trigger", default=DEFAULT_TRIGGER_INTERVAL, help="time between micro-batches"
    )
    stream_opts.add_argument(
        "--once",
        dest="trigger",
        action="store_const",
        const=None,
        help="stop at the topic's end",
    )

    reconcile_opts = argparse.ArgumentParser(
        add_help=False, parents=[data_opts, display_opts]
    )
    reconcile_opts.add_argument(
        "--audit", help="audit file or table, if not the one in the data folder"
    )
    reconcile_opts.add_argument(
        "--lake", help="lake folder, if not the one in the data folder"
    )
    reconcile_opts.add_argument(
        "--audit-every", type=int, default=AUDIT_EVERY, help="sends per audit save"
    )

    parser = argparse.ArgumentParser(prog="ticketlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, summary, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    publish_parser = add_command(
        "publish", _cmd_publish, "send the outbox to the topic", topic_opts
    )
    publish_parser.add_argument("outbox", help="Parquet table of waiting tickets")
    publish_parser.add_argument(
        "--batches", type=int, default=1, help="the audit is saved after each"
    )
    publish_parser.add_argument(
        "--batch-size", type=int, help=f"at most; default: {MAX_PUBLISH_ROWS.default}"
    )
    publish_parser.add_argument(
        "--max-request-bytes", type=int, help="larger entries fail on their own"
    )
    publish_parser.add_argument(
        "--follow", metavar="TRIGGER", help="keep going, e.g. every '30 seconds'"
    )
    publish_parser.add_argument(
        "--carry-on-from", metavar="AUDIT", help="an earlier publisher's audit"
    )

    ingest_parser = add_command(
        "ingest", _cmd_ingest, "stream the topic into the lake", stream_opts
    )
    ingest_parser.add_argument(
        "--lake", help="lake folder, if not the one in the data folder"
    )
    ingest_parser.add_argument(
        "--checkpoint", help="the lake's checkpoint folder, likewise"
    )
    ingest_parser.add_argument(
        "--mode", choices=_INGEST_MODES, default="all", help="what goes where"
    )

    follow_parser = add_command(
        "follow",
        _cmd_follow,
        "keep a live table current from the topic",
        stream_opts,
        display_opts,
    )
    follow_parser.add_argument("table", choices=_LIVE_TABLES)

    add_command(
        "reconcile",
        _cmd_reconcile,
        "compare the audit with the lake once",
        reconcile_opts,
    )
    monitor_parser = add_command(
        "monitor",
        _cmd_monitor,
        "keep comparing the audit with the lake",
        reconcile_opts,
    )
    monitor_parser.add_argument(
        "--every", type=float, default=REPORT_SECONDS, metavar="SECONDS"
    )
    source_group = monitor_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--incremental", action="store_true", help="read only new lake files"
    )
    source_group.add_argument(
        "--tables", help="follow the collected tables in this folder instead"
    )

    chain_parser = add_command(
        "chain",
        _cmd_chain,
        "publish, ingest and reconcile in one go",
        topic_opts,
        display_opts,
    )
    chain_parser.add_argument("outbox", help="Parquet table of waiting tickets")

    export_parser = add_command(
        "export", _cmd_export, "write the deployment as tables for the jobs", topic_opts
    )
    export_parser.add_argument("tables", help="folder for the new tables")

    add_command("jobs", None, "list the jobs")
    run_parser = add_command("run", _cmd_run, "run one job on a folder of tables")
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_all_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, description=inspect.getdoc(job), parents=[display_opts]
        )
        job_parser.add_argument("tables", help="folder with the input tables")
        job_parser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet, not print it"
        )
        for option, default in _get_job_options(job).items():
            arg_type, help_default = (
                (str, "a new folder") if default is None else (type(default), default)
            )
            flag = f"--{option.replace('_', '-')}"
            job_parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {help_default}"
            )
    return parser
