"""Command-line interface for common jobs: ``python -m topicmill <command> --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from topicmill.errors import TopicmillError
from topicmill.model import (
    DEFAULT_GROUP,
    DEFAULT_TABLE,
    MAIN_TOPIC,
    REGISTRY_SCHEMA,
    REQUEST_SCHEMA,
    TARGET_FILE_BYTES,
)
from topicmill.operators.compaction import compact, find_unused_files
from topicmill.operators.json_files import lines_as_requests, load_json_lines
from topicmill.operators.publishing import Encoding, publish_per_topic, publish_requests
from topicmill.plans import decoding, publishing, storage, tables, topics, users
from topicmill.plans import ingest as ingest_plans
from topicmill.session import build_session
from topicmill.sources.files import Folder
from topicmill.sources.messages import KafkaCluster, MessageFolder, MessageStore
from topicmill.sources.partitioned import BatchTable
from topicmill.sources.provider_table import ProviderTable
from topicmill.sources.registry import CHANGE_LOG_TOPIC, Registry
from topicmill.sources.table import Table
from topicmill.sources.warehouse import Warehouse
from topicmill.streaming.consuming import consume
from topicmill.streaming.dead_letters import (
    ingest_with_dead_letters,
    retry_dead_letters,
)
from topicmill.streaming.ingest import ingest
from topicmill.streaming.progress import ingest_with_log
from topicmill.streaming.publishing import Outbox
from topicmill.streaming.runner import Batch

_KAFKA_PREFIX = "kafka://"
_STORE_HELP = f"a Parquet file or folder of messages, or {_KAFKA_PREFIX}host:port"
_SCHEMAS_HELP = f"a Parquet table of schema versions, or the {_KAFKA_PREFIX}host:port behind a registry"
_OPTIONS = {
    "--warehouse": {"required": True, "help": "the folder that holds the tables"},
    "--database": {
        "default": "default",
        "help": "the catalog database that names them",
    },
    "--checkpoints": {
        "help": "where streams keep their progress (default: in the warehouse)"
    },
    "--table": {"default": DEFAULT_TABLE},
    "--provider": {
        "help": "use a table of this format, such as iceberg; give its full name"
    },
    "--schemas": {"required": True, "help": _SCHEMAS_HELP},
    "--topic": {"default": MAIN_TOPIC},
    "--group": {"default": DEFAULT_GROUP},
    "--source": {"required": True, "help": _STORE_HELP},
    "--store": {"required": True, "help": _STORE_HELP},
    "--every": {"help": 'keep running at this interval, such as "10 seconds"'},
    "--requests": {"required": True, "help": "Parquet table of send requests"},
    "--schema-version": {"type": int, "help": "default: the latest"},
    "--merge-schema": {
        "action": "store_true",
        "help": "add the fields that the table lacks",
    },
    "--strict": {"action": "store_true", "help": "stop at a corrupt message"},
    "--lines": {"required": True, "help": "a folder of JSON-lines files"},
    "--target-bytes": {"type": int, "default": TARGET_FILE_BYTES},
    "--min-input-files": {"type": int, "default": 2},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--into": {
        "dest": "warehouse",
        "help": "a lasting warehouse, for jobs that take one",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a job setting",
    },
    "--days": {"type": float, "default": 3, "help": "how old a file must be"},
    "statement": {},
    "job": {"help": "see the jobs command"},
    "data_dir": {"help": "the folder of input tables"},
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--database", "--checkpoints")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("topicmill").setLevel(logging.INFO)
    try:
        args.command(args)
    except TopicmillError as error:
        print(f"topicmill: {error}", file=sys.stderr)
        return 1
    return 0


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``topicmill.plans``, keyed by name."""
    return {
        name: job
        for module in (
            decoding,
            publishing,
            ingest_plans,
            tables,
            users,
            topics,
            storage,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_table(args: argparse.Namespace) -> None:
    """Create the empty user table; fails if it exists."""
    _resolve_table(args).create()


def _publish(args: argparse.Namespace) -> None:
    """Publish JSON requests using the schemas of --topic; invalid ones go to rejected_requests."""
    publish_requests(
        _read_requests(args),
        _resolve_encoding(args),
        _open_message_store(args.store),
        _get_quarantine_table(args),
    )


def _publish_lines(args: argparse.Namespace) -> None:
    """Like publish, but send each line of JSON-lines files to --topic with a generated key."""
    requests = lines_as_requests(build_session(), args.lines, args.topic)
    publish_requests(
        requests,
        _resolve_encoding(args),
        _open_message_store(args.store),
        _get_quarantine_table(args),
    )


def _publish_per_topic(args: argparse.Namespace) -> None:
    """Like publish, but encode each request with the latest schemas of its target topic."""
    publish_per_topic(
        _read_requests(args),
        _load_registry(args),
        _open_message_store(args.store),
        _get_quarantine_table(args),
    )


def _publish_stream(args: argparse.Namespace) -> None:
    """Publish each new request in a folder once; invalid ones stay in the outbox."""
    warehouse = _get_warehouse(args)
    requests = Folder(warehouse.spark, args.requests).stream(REQUEST_SCHEMA)
    Outbox(warehouse).publish(
        requests, _resolve_encoding(args), _open_message_store(args.store), args.every
    )


def _ingest(args: argparse.Namespace) -> None:
    """Stream a topic into a table using the latest schema, resuming from the table's checkpoint."""
    job_args = (
        _open_message_store(args.source),
        args.topic,
        _load_registry(args),
        _resolve_table(args),
    )
    options = {
        "merge_schema": args.merge_schema,
        "strict": args.strict,
        "every": args.every,
    }
    ingest(*job_args, **options).awaitTermination()


def _ingest_logged(args: argparse.Namespace) -> None:
    """Like ingest, but create the target table and log every batch to <table>_log."""
    tables = [_get_batch_table(args, suffix) for suffix in ("", "_log", "_arrivals")]
    job_args = (_open_message_store(args.source), args.topic, _load_registry(args))
    ingest_with_log(*job_args, *tables, args.every).awaitTermination()


def _ingest_readable(args: argparse.Namespace) -> None:
    """Decode messages by schema ID into an auto-created table; failures go to <table>_dead_letters."""
    job_args = (
        _open_message_store(args.source),
        args.topic,
        _load_registry(args),
        _get_batch_table(args),
    )
    options = {"merge_schema": args.merge_schema, "every": args.every}
    ingest_with_dead_letters(*job_args, **options).awaitTermination()


def _retry(args: argparse.Namespace) -> None:
    """Retry the messages in <table>_dead_letters and move those that now decode into the table."""
    print(
        f"moved {retry_dead_letters(_get_batch_table(args), _load_registry(args))} messages"
    )


def _consume(args: argparse.Namespace) -> None:
    """Decode a consumer group's unconsumed messages and append them to a folder of JSON lines."""

    def write_batch(batch: Batch) -> None:
        batch.rows.write.json(args.lines, mode="append", ignoreNullFields=False)

    job_args = (
        _open_message_store(args.source),
        args.topic,
        _load_registry(args),
        _get_warehouse(args),
    )
    consume(*job_args, write_batch, args.group, every=args.every).awaitTermination()


def _load_json(args: argparse.Namespace) -> None:
    """Append a folder of JSON lines to a table; invalid lines go to <table>_rejected_lines."""
    load_json_lines(args.lines, _table(args), _table(args, "_rejected_lines"))


def _compact(args: argparse.Namespace) -> None:
    """Compact a table's small files. Safe to run during ingestion."""
    table = _resolve_table(args)
    limits = (args.target_bytes, args.min_input_files)
    if isinstance(table, ProviderTable):
        table.spark.sql(table.compaction_call(*limits)).show()
    else:
        print(compact(table, *limits))


def _removable(args: argparse.Namespace) -> None:
    """List a table's superseded and orphaned data files without deleting them."""
    _write_or_show(
        find_unused_files(_table(args), timedelta(days=args.days)), args.output
    )


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement over the warehouse's tables."""
    warehouse = _get_warehouse(args)
    warehouse.spark.catalog.setCurrentDatabase(args.database)
    _write_or_show(warehouse.sql(args.statement), args.output)


def _run(args: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    job = get_builtin_jobs().get(args.job)
    if job is None:
        raise TopicmillError(f"there is no job {args.job}; the jobs command lists them")
    defaults = job.__kwdefaults__ or {}
    job_kwargs = {"warehouse": _get_warehouse(args)} if args.warehouse else {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        job_kwargs[name] = _parse_setting(defaults.get(name), text)
    if unknown := job_kwargs.keys() - defaults.keys():
        raise TopicmillError(f"job {args.job} takes no {', '.join(sorted(unknown))}")
    _write_or_show(job(build_session(), args.data_dir, **job_kwargs), args.output)


def _jobs(args: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in get_builtin_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        if job.__kwdefaults__:
            print(f"{'':28}Takes: {', '.join(job.__kwdefaults__)}")


def _build_parser() -> argparse.ArgumentParser:
    table_options = (*_WAREHOUSE_OPTIONS, "--table")
    source_options = ("--source", "--schemas", "--topic", "--every")
    sink_options = (*_WAREHOUSE_OPTIONS, "--store", "--schemas")
    schema_options = ("--topic", "--schema-version")
    commands = {
        "create-table": (_create_table, (*table_options, "--provider")),
        "publish": (_publish, ("--requests", *sink_options, *schema_options)),
        "publish-lines": (_publish_lines, ("--lines", *sink_options, *schema_options)),
        "publish-per-topic": (_publish_per_topic, ("--requests", *sink_options)),
        "publish-stream": (
            _publish_stream,
            ("--requests", *sink_options, *schema_options, "--every"),
        ),
        "ingest": (
            _ingest,
            (
                *table_options,
                *source_options,
                "--provider",
                "--merge-schema",
                "--strict",
            ),
        ),
        "ingest-logged": (_ingest_logged, (*table_options, *source_options)),
        "ingest-readable": (
            _ingest_readable,
            (*table_options, *source_options, "--merge-schema"),
        ),
        "retry": (_retry, (*table_options, "--schemas")),
        "consume": (
            _consume,
            (*_WAREHOUSE_OPTIONS, *source_options, "--group", "--lines"),
        ),
        "load-json": (_load_json, (*table_options, "--lines")),
        "compact": (
            _compact,
            (*table_options, "--provider", "--target-bytes", "--min-input-files"),
        ),
        "removable": (_removable, (*table_options, "--days", "--output")),
        "sql": (_sql, (*_WAREHOUSE_OPTIONS, "--output", "statement")),
        "run": (
            _run,
            ("--into", *_WAREHOUSE_OPTIONS[1:], "--set", "--output", "job", "data_dir"),
        ),
        "jobs": (_jobs, ()),
    }
    parser = argparse.ArgumentParser(prog="topicmill")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.database, args.checkpoints)


def _table(args: argparse.Namespace, suffix: str = "") -> Table:
    return _get_warehouse(args).table(args.table + suffix)


def _get_batch_table(args: argparse.Namespace, suffix: str = "") -> BatchTable:
    return _get_warehouse(args).batch_table(args.table + suffix)


def _resolve_table(args: argparse.Namespace) -> Table | ProviderTable:
    warehouse = _get_warehouse(args)
    if args.provider:
        checkpoint = warehouse.checkpoint(args.table)
        return ProviderTable(warehouse.spark, args.table, args.provider, checkpoint)
    return warehouse.table(args.table)


def _load_registry(args: argparse.Namespace) -> Registry:
    if args.schemas.startswith(_KAFKA_PREFIX):
        return Registry.from_change_log(
            _open_message_store(args.schemas).read(CHANGE_LOG_TOPIC)
        )
    return Registry.load(
        build_session().read.schema(REGISTRY_SCHEMA).parquet(args.schemas)
    )


def _resolve_encoding(args: argparse.Namespace) -> Encoding:
    return Encoding.of(
        _load_registry(args), args.topic, value_version=args.schema_version
    )


def _read_requests(args: argparse.Namespace) -> DataFrame:
    return build_session().read.schema(REQUEST_SCHEMA).parquet(args.requests)


def _get_quarantine_table(args: argparse.Namespace) -> Table:
    return _get_warehouse(args).table("rejected_requests")


def _open_message_store(address: str) -> MessageStore:
    if address.startswith(_KAFKA_PREFIX):
        return KafkaCluster(build_session(), address.removeprefix(_KAFKA_PREFIX))
    return MessageFolder(build_session(), address)


def _parse_setting(default: object, text: str) -> object:
    """Parse a job setting into the type of its default value."""
    if isinstance(default, datetime):
        return _parse_timestamp(text)
    return type(default)(text) if isinstance(default, int | float) else text


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()
