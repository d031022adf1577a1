"""Command-line interface. Options that list an environment variable in their help text default to its value."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from webevents.catalog import discover_queries
from webevents.folders import work_folder
from webevents.operators.metrics import RESULTS
from webevents.plans.backfill import backfill, daily_totals
from webevents.plans.compaction import Compaction
from webevents.schemas import EVENT_SCHEMA, OUTBOX_EVENT_SCHEMA
from webevents.session import get_spark_session
from webevents.sinks.files import FORMATS, PARQUET_ONLY
from webevents.sinks.publish import publish_events
from webevents.sinks.results import ResultStore
from webevents.sources.csv_exports import import_exports, read_export_lines
from webevents.sources.generator import DEFAULT_RATE
from webevents.sources.topics import (
    EARLIEST,
    LATEST,
    KafkaTopic,
    MessageFolder,
    StartPosition,
    Topic,
)
from webevents.streaming.app import run_streams
from webevents.streaming.producer import produce_events
from webevents.streaming.reports import compute_output_totals
from webevents.streaming.settings import ARCHIVE_OUTPUT, OUTPUTS, StreamSettings

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    arguments.run(get_spark_session(arguments.app_name, arguments.log_level), arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="webevents", description="Web-event analytics on Spark."
    )
    _add_option(
        parser,
        "--app-name",
        "name of the Spark application",
        "SPARK_APP_NAME",
        default="webevents",
    )
    _add_option(
        parser, "--log-level", "Spark's log level", "SPARK_LOG_LEVEL", default="WARN"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_stream_options(add_command("stream", _stream))

    produce_parser = add_command("produce", _produce)
    _add_topic_options(produce_parser)
    _add_option(
        produce_parser,
        "--rate",
        "events per second",
        "MSGS_PER_SEC",
        type=int,
        default=DEFAULT_RATE,
    )
    _add_option(produce_parser, "--count", "stop after this many events", type=int)
    _add_option(
        produce_parser,
        "--seed",
        "seed of the draws; by default each producer has its own",
        type=int,
    )
    _add_option(
        produce_parser,
        "--checkpoint",
        "folder that lets a restart carry on where the producer stopped",
    )

    publish_parser = add_command("publish", _publish)
    _add_topic_options(publish_parser)
    _add_option(
        publish_parser, "--events", "Parquet table of typed events", required=True
    )

    _add_option(
        add_command("status", _status),
        "--output-root",
        "folder of the outputs",
        "OUTPUT_PATH",
        required=True,
    )

    backfill_parser = add_command("backfill", _backfill)
    _add_option(
        backfill_parser, "--archive", "Parquet folder of archived events", required=True
    )
    _add_option(backfill_parser, "--target", "folder of the backfills", required=True)

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("output", choices=OUTPUTS)
    _add_option(
        compact_parser,
        "--output-root",
        "folder of outputs written by date",
        "OUTPUT_PATH",
        required=True,
    )
    _add_option(
        compact_parser,
        "--before",
        "first date to leave alone",
        type=date.fromisoformat,
        required=True,
    )
    _add_option(
        compact_parser, "--max-rows-per-file", "most rows in a compacted file", type=int
    )
    _add_option(
        compact_parser, "--target", "folder of the compacted copy", required=True
    )

    import_parser = add_command("import-csv", _import_csv)
    _add_option(import_parser, "--files", "folder of CSV page metrics", required=True)
    _add_option(
        import_parser,
        "--target",
        "new folder for the typed table and the quarantine",
        required=True,
    )

    queries = discover_queries()
    query_help = "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    query_parser = add_command(
        "query",
        _query,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    _add_option(query_parser, "--data", "folder of the input tables", required=True)
    _add_option(
        query_parser,
        "--target",
        "new folder for the whole result as Parquet; without it some rows are printed",
    )
    return parser


def build_stream_settings(arguments: argparse.Namespace) -> StreamSettings:
    """Build the default or production stream settings and apply command-line overrides."""
    settings = StreamSettings(
        _build_topic(arguments),
        arguments.output_root,
        outputs=arguments.outputs or OUTPUTS,
    )
    if arguments.production:
        settings = settings.for_production()
    settings = replace(
        _apply_overrides(settings, arguments),
        files=_apply_overrides(settings.files, arguments),
    )
    return (
        replace(settings.bounded(), batch_cap=arguments.batch_cap)
        if arguments.once
        else settings
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Turn messages into an event archive, page metrics, geo metrics and sessions."""
    run_streams(spark, build_stream_settings(arguments))


def _produce(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish synthetic events at a steady rate."""
    producer_options = {
        "rate": arguments.rate,
        "count": arguments.count,
        "seed": arguments.seed,
    }
    checkpoint = arguments.checkpoint or work_folder(spark, "producer")
    produce_events(
        spark, _build_topic(arguments), checkpoint, wall_clock=True, **producer_options
    )


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish a table of events as JSON messages."""
    publish_events(
        spark.read.schema(OUTBOX_EVENT_SCHEMA).parquet(arguments.events),
        _build_topic(arguments),
    )


def _status(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print totals of what the stream has written."""
    compute_output_totals(ResultStore(spark, arguments.output_root)).show(
        truncate=False
    )


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the three results from archived events."""
    store = backfill(
        spark.read.schema(EVENT_SCHEMA).parquet(arguments.archive), arguments.target
    )
    daily_totals(store).orderBy("dt").show(MAX_DISPLAY_ROWS, truncate=False)
    print(f"results are in {store.root}")


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy the older dates of the archive or a result into few large files."""
    name = arguments.output
    source = ResultStore(spark, arguments.output_root)
    schema = EVENT_SCHEMA if name == ARCHIVE_OUTPUT else RESULTS[name].schema
    layout = _apply_overrides(PARQUET_ONLY, arguments)
    dates = Compaction(source, name, schema, arguments.target, layout).run(
        arguments.before
    )
    print(f"compacted {len(dates)} dates")


def _import_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Read CSV page metrics into a typed table and quarantine damaged lines."""
    imported_df, quarantined_df = import_exports(
        read_export_lines(spark, arguments.files), arguments.target
    )
    print(f"imported {imported_df.count()} lines, quarantined {quarantined_df.count()}")


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result_df = discover_queries()[arguments.name](spark, arguments.data)
    if arguments.target:
        result_df.write.parquet(arguments.target)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_topic_options(parser)
    _add_option(
        parser, "--output-root", "folder of the outputs", "OUTPUT_PATH", required=True
    )
    _add_option(
        parser, "--checkpoint-root", "folder of the checkpoints", "CHECKPOINT_PATH"
    )
    _add_option(parser, "--run-id", "keep this run's state and outputs apart", "RUN_ID")
    _add_option(
        parser,
        "--start-position",
        "earliest, latest or a time",
        "KAFKA_STARTING_OFFSETS",
        type=_parse_start_position,
    )
    _add_option(parser, "--page-window", "window of the page metrics", "PAGE_WINDOW")
    _add_option(parser, "--geo-window", "window of the geo metrics", "GEO_WINDOW")
    _add_option(
        parser, "--session-gap", "silence that ends a session", "SESSION_WINDOW"
    )
    _add_option(
        parser,
        "--watermark-delay",
        "how long to wait for late events",
        "WATERMARK_DELAY",
    )
    _add_option(
        parser, "--trigger-interval", "time between batches", "TRIGGER_INTERVAL"
    )
    _add_option(parser, "--batch-cap", "most messages per batch", type=int)
    _add_option(
        parser,
        "--clock-tolerance",
        "distrust sender clocks that are further ahead than this",
    )
    _add_option(
        parser, "--state-partitions", "tasks that hold each result's state", type=int
    )
    _add_option(parser, "--outputs", f"some of {','.join(OUTPUTS)}", type=_parse_names)
    _add_option(parser, "--formats", f"some of {','.join(FORMATS)}", type=_parse_names)
    _add_option(parser, "--writers", "tasks that write each batch", type=int)
    _add_option(parser, "--max-rows-per-file", "most rows in a result file", type=int)
    _add_option(parser, "--parquet-compression", "codec of Parquet files")
    _add_option(parser, "--csv-compression", "codec of CSV files")
    for flag, help_text in {
        "--production": "start from the production settings",
        "--once": "work off the waiting messages and stop",
        "--by-date": "write to date folders",
        "--taps": "print some messages and events of every batch",
        "--parse-once": "compute the results from the archive instead of the topic",
        "--state-on-disk": "keep state in RocksDB instead of in memory",
    }.items():
        _add_option(parser, flag, help_text, action="store_true", default=None)


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    _add_option(parser, "--folder", "use this folder of message files instead of Kafka")
    _add_option(parser, "--brokers", "Kafka brokers", "KAFKA_BOOTSTRAP_SERVERS")
    _add_option(parser, "--topic", "Kafka topic", "KAFKA_TOPIC", dest="name")
    _add_option(
        parser,
        "--min-partitions",
        "fewest tasks that take the messages of a batch",
        type=int,
    )
    _add_option(
        parser,
        "--fail-on-lost-offsets",
        "stop when offsets have expired",
        action="store_true",
        default=None,
    )
    _add_option(
        parser,
        "--acknowledgement",
        "brokers that confirm a send: 0, 1 or all",
        "MSG_ACKS",
    )
    _add_option(parser, "--retries", "further attempts of a failed send", type=int)
    _add_option(parser, "--compression", "codec of sent messages", "MSG_COMPRESSION")
    _add_option(
        parser,
        "--kafka-options",
        "further options of the connector, as JSON",
        dest="options",
        type=json.loads,
    )


def _add_option(
    parser: argparse.ArgumentParser,
    flag: str,
    help_text: str,
    env_var: str | None = None,
    **kwargs,
) -> None:
    if env_var and os.environ.get(env_var):
        kwargs.update(default=os.environ[env_var], required=False)
    parser.add_argument(
        flag, help=f"{help_text} [{env_var}]" if env_var else help_text, **kwargs
    )


def _build_topic(arguments: argparse.Namespace) -> Topic:
    return _apply_overrides(
        MessageFolder(arguments.folder) if arguments.folder else KafkaTopic(), arguments
    )


def _apply_overrides[Settings](
    defaults: Settings, arguments: argparse.Namespace
) -> Settings:
    """Return a copy of the dataclass with each field overridden by the option of the same name, if set."""
    overrides = {
        field.name: getattr(arguments, field.name, None) for field in fields(defaults)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _parse_start_position(text: str) -> StartPosition:
    return text if text in (EARLIEST, LATEST) else datetime.fromisoformat(text)


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))
