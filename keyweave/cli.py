"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyweave.jobs.archive import start_archive
from keyweave.jobs.backfill import backfill_join
from keyweave.jobs.failover import FailoverConsumer, plan_failover
from keyweave.jobs.join import start_join_job
from keyweave.jobs.lookup import (
    run_batch_lookup,
    lookup_entries,
    lookup_entry,
    lookup_key,
)
from keyweave.jobs.mirror import TopicMirror
from keyweave.jobs.publish import publish_updates
from keyweave.jobs.running_sum import start_sum_job
from keyweave.jobs.screening import validate_records
from keyweave.operators.logs import LEFT, RIGHT
from keyweave.operators.offsets import EARLIEST, LATEST, get_latest_commits
from keyweave.operators.records import compact_records, in_topics
from keyweave.plans.catalog import discover_queries
from keyweave.session import session_builder
from keyweave.sources.brokers import Brokers
from keyweave.sources.tables import (
    CHECKPOINTS_SCHEMA,
    COMMITS_SCHEMA,
    RECORDS_SCHEMA,
    REQUESTS_SCHEMA,
    UPDATES_SCHEMA,
    read_table,
)
from keyweave.sources.topic_folder import DEFAULT_PARTITIONS, TopicFolder
from keyweave.sources.topics import RoutedTopics, StartPolicy, Topic, TopicStore
from keyweave.streaming.consumer import Consumer
from keyweave.streaming.join_state import JoinState
from keyweave.streaming.progress import get_offsets_table
from keyweave.streaming.runner import (
    DEFAULT_BATCH_RECORDS,
    DEFAULT_INTERVAL_SECONDS,
    JobFolder,
    Schedule,
)

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

_BROKER_SCHEME = "kafka://"
_STORE_HELP = f"a folder of topics, or {_BROKER_SCHEME}HOST:PORT[,HOST:PORT]"
_PREVIEW_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("keyweave").setLevel(logging.INFO)
    spark = session_builder().appName(f"keyweave {args.command}").getOrCreate()
    return args.run(spark, args) or 0


def build_parser() -> Parser:
    """Build the argument parser, using each handler's docstring as its subcommand's help."""
    parser = Parser(prog="keyweave", description="Jobs for keyed change streams.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler, option_groups in (
        (
            "join",
            _run_join,
            (
                _add_join_topic_args,
                _add_consumer_args,
                _add_start_offset_args,
                _add_sink_args,
                _add_broker_args,
            ),
        ),
        (
            "sum",
            _run_sum,
            (
                _add_topics_arg,
                _add_consumer_args,
                _add_start_offset_args,
                _add_sink_args,
                _add_broker_args,
            ),
        ),
        ("lookup", _run_lookup, (_add_lookup_args,)),
        ("lookup-entry", _run_lookup_entry, (_add_lookup_args, _add_side_arg)),
        (
            "mirror",
            _run_mirror,
            (
                _add_records_arg,
                _add_topics_arg,
                _add_checkpoint_log_args,
                _add_mirror_args,
            ),
        ),
        (
            "failover",
            _run_failover,
            (_add_checkpoint_log_args, _add_group_arg, _output),
        ),
        (
            "resume-join",
            _run_resume_join,
            (_add_join_topic_args, _add_resume_args, _add_sink_args, _add_broker_args),
        ),
        (
            "resume-sum",
            _run_resume_sum,
            (_add_topics_arg, _add_resume_args, _add_sink_args, _add_broker_args),
        ),
        (
            "publish",
            _run_publish,
            (_add_publish_args, _add_sink_args, _add_broker_args),
        ),
        ("backfill", _run_backfill, (_add_records_arg, _add_join_topic_args, _output)),
        (
            "archive",
            _run_archive,
            (_add_topics_arg, _add_streaming_args, _output, _add_broker_args),
        ),
        ("screen", _run_screen, (_add_records_arg, _add_screen_args, _output)),
        ("compact", _run_compact, (_add_records_arg, _add_topics_arg, _output)),
        ("export-state", _run_export_state, (_add_job_folder_arg, _output)),
        ("query", _run_query, (_add_query_args,)),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def _run_join(spark: SparkSession, args: Arguments) -> None:
    """Join child topics to parent topics, publishing results and maintaining a view."""
    consumer = _build_consumer(
        spark, args, _build_start_policy(spark, args, default_reset=LATEST)
    )
    start_join_job(
        consumer, args.left, args.right, _resolve_output_topic(spark, args)
    ).awaitTermination()


def _run_sum(spark: SparkSession, args: Arguments) -> None:
    """Publish each key's running total after every increment."""
    consumer = _build_consumer(
        spark, args, _build_start_policy(spark, args, default_reset=EARLIEST)
    )
    start_sum_job(
        consumer, args.topics, _resolve_output_topic(spark, args, needed=True)
    ).awaitTermination()


def _run_lookup(spark: SparkSession, args: Arguments) -> int:
    """Look up the latest join result for a single key or a table of requests."""
    if args.key is not None:
        return _print_lookup_result(args.key, lookup_key(spark, args.folder, args.key))
    run_batch_lookup(_read_requests(spark, args), args.folder, args.output)
    return 0


def _run_lookup_entry(spark: SparkSession, args: Arguments) -> int:
    """Look up left or right join state for a single key or a table of requests."""
    if args.key is not None:
        return _print_lookup_result(
            args.key, lookup_entry(spark, args.folder, args.side, args.key)
        )
    lookup_entries(_read_requests(spark, args), args.folder).write.parquet(args.output)
    return 0


def _run_mirror(spark: SparkSession, args: Arguments) -> None:
    """Replicate new records to a standby cluster and translate new offset commits."""
    records = read_table(spark, args.records, RECORDS_SCHEMA)
    commits = read_table(spark, args.commit_log, COMMITS_SCHEMA)
    TopicMirror(spark, args.cluster, args.standby, args.checkpoints).run(
        records, commits, args.topics
    )


def _run_failover(spark: SparkSession, args: Arguments) -> None:
    """Translate a group's offsets to the standby cluster and report each topic's start offset."""
    checkpoints = read_table(spark, args.checkpoints, CHECKPOINTS_SCHEMA)
    plan = plan_failover(checkpoints, args.cluster, args.group, args.output)
    _show_preview(plan.orderBy("topic", "partition_id"))


def _run_resume_join(spark: SparkSession, args: Arguments) -> None:
    """Resume the join on the standby cluster, restoring its previous state."""
    output = _resolve_output_topic(spark, args)
    _build_failover_consumer(spark, args).start_join(
        args.left, args.right, output
    ).awaitTermination()


def _run_resume_sum(spark: SparkSession, args: Arguments) -> None:
    """Resume the sum on the standby cluster, restoring its previous totals."""
    output = _resolve_output_topic(spark, args, needed=True)
    _build_failover_consumer(spark, args).start_sum(
        args.topics, output
    ).awaitTermination()


def _run_publish(spark: SparkSession, args: Arguments) -> None:
    """Append a table of typed updates to a topic, in the wire format."""
    publish_updates(
        read_table(spark, args.table, UPDATES_SCHEMA),
        _resolve_output_topic(spark, args, needed=True),
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Write the join's changelog for all stored records in one batch, with control totals."""
    records = read_table(spark, args.records, RECORDS_SCHEMA)
    totals = backfill_join(records, args.left, args.right, args.output)
    _show_preview(totals.orderBy("record_date", "topic"))


def _run_archive(spark: SparkSession, args: Arguments) -> None:
    """Archive each record of the given topics exactly once, partitioned by topic and date."""
    records = _open_source_store(spark, args).stream(args.topics, StartPolicy())
    start_archive(
        records, args.output, args.folder, Schedule(_get_trigger_interval(args))
    ).awaitTermination()


def _run_screen(spark: SparkSession, args: Arguments) -> None:
    """Validate stored records, quarantine invalid ones, and count rejections by reason."""
    validation = validate_records(
        read_table(spark, args.records, RECORDS_SCHEMA), args.left, args.output
    )
    _show_preview(
        validation.quarantined.groupBy("topic", "reason")
        .count()
        .orderBy("topic", "reason")
    )


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Write a compacted copy of upsert topics so that a rebuild replays fewer records."""
    records = read_table(spark, args.records, RECORDS_SCHEMA).filter(
        in_topics(*args.topics)
    )
    compact_records(records).write.parquet(args.output)


def _run_export_state(spark: SparkSession, args: Arguments) -> None:
    """Write the left and right state of a stopped join as tables."""
    JoinState(spark, args.folder).export(args.output)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on the fleet's tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_preview(result)


def _read_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    if not args.output:
        raise SystemExit("--requests needs --output")
    return read_table(spark, args.requests, REQUESTS_SCHEMA)


def _print_lookup_result(key: str, result: str | int | None) -> int:
    if result is None:
        print(f"no result for {key!r}", file=sys.stderr)
        return 1
    print(result)
    return 0


def _show_preview(df: DataFrame) -> None:
    """Print a preview to the terminal. Full results are written to the output directories."""
    df.show(_PREVIEW_ROWS, truncate=False)


def _open_topic_store(
    spark: SparkSession, location: str, args: Arguments
) -> TopicStore:
    partition_counts = {topic: int(count) for topic, count in args.partitions}
    if location.startswith(_BROKER_SCHEME):
        servers = location.removeprefix(_BROKER_SCHEME)
        return Brokers(spark, servers, partition_counts, dict(args.broker_option))
    return TopicFolder(spark, location, partition_counts)


def _resolve_output_topic(
    spark: SparkSession, args: Arguments, needed: bool = False
) -> Topic | None:
    if args.sink and args.sink_topic:
        return Topic(_open_topic_store(spark, args.sink, args), args.sink_topic)
    if needed or args.sink or args.sink_topic:
        raise SystemExit("publishing needs both --sink and --sink-topic")
    return None


def _open_source_store(spark: SparkSession, args: Arguments) -> TopicStore:
    stores_by_prefix = {
        prefix: _open_topic_store(spark, location, args)
        for prefix, location in args.source_for
    }
    return RoutedTopics(_open_topic_store(spark, args.source, args), stores_by_prefix)


def _get_trigger_interval(args: Arguments) -> int | None:
    return None if args.catch_up else args.interval


def _build_consumer(
    spark: SparkSession, args: Arguments, start_policy: StartPolicy
) -> Consumer:
    schedule = Schedule(_get_trigger_interval(args), args.batch_records)
    return Consumer(
        _open_source_store(spark, args),
        args.group,
        args.folder,
        start_policy,
        schedule,
        args.strict,
    )


def _build_failover_consumer(spark: SparkSession, args: Arguments) -> FailoverConsumer:
    return FailoverConsumer(
        _build_consumer(spark, args, StartPolicy()),
        args.cluster,
        checkpoints=read_table(spark, args.checkpoints, CHECKPOINTS_SCHEMA),
        records=read_table(spark, args.records, RECORDS_SCHEMA),
    )


def _build_start_policy(
    spark: SparkSession, args: Arguments, default_reset: str
) -> StartPolicy:
    offset_reset = args.reset or default_reset
    if args.commit_log:
        committed_offsets = get_latest_commits(
            read_table(spark, args.commit_log, COMMITS_SCHEMA)
        )
    elif args.after_job:
        committed_offsets = get_offsets_table(spark, args.after_job).required().read()
    else:
        return StartPolicy(offset_reset)
    return StartPolicy(
        offset_reset, committed_offsets.filter(col("group_id") == args.group)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_join_topic_args(parser: Parser) -> None:
    parser.add_argument(
        "--left", required=True, nargs="+", help="topics of children, with keys ID:FK"
    )
    parser.add_argument(
        "--right", required=True, nargs="+", help="topics of parents, with keys FK"
    )


def _add_topics_arg(parser: Parser) -> None:
    parser.add_argument("--topics", required=True, nargs="+", help="topics to read")


def _add_group_arg(parser: Parser) -> None:
    parser.add_argument("--group", required=True, help="consumer group")


def _add_job_folder_arg(parser: Parser) -> None:
    parser.add_argument(
        "--folder",
        required=True,
        type=JobFolder,
        help="the job's checkpoint and result tables",
    )


def _add_records_arg(parser: Parser) -> None:
    parser.add_argument(
        "--records", required=True, help="table or archive of raw records"
    )


def _output(parser: Parser) -> None:
    parser.add_argument("--output", required=True, help="folder to write to")


def _add_streaming_args(parser: Parser) -> None:
    parser.add_argument("--source", required=True, help=_STORE_HELP)
    _add_key_value_arg(
        parser,
        "--source-for",
        "PREFIX=SOURCE",
        "another source for topics with this prefix",
    )
    _add_job_folder_arg(parser)
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval",
        type=int,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds between checkpoints (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--catch-up", action="store_true", help="stop when all input is processed"
    )


def _add_consumer_args(parser: Parser) -> None:
    _add_streaming_args(parser)
    _add_group_arg(parser)
    parser.add_argument("--strict", action="store_true", help="fail on a bad record")
    parser.add_argument(
        "--batch-records",
        type=int,
        default=DEFAULT_BATCH_RECORDS,
        help="the most records between two checkpoints (default: %(default)s)",
    )


def _add_start_offset_args(parser: Parser) -> None:
    start_group = parser.add_argument_group(
        "first start", "ignored once the job has a checkpoint"
    )
    commits_group = start_group.add_mutually_exclusive_group()
    commits_group.add_argument(
        "--commit-log", help="start at the group's last commits in this table"
    )
    commits_group.add_argument(
        "--after-job", type=JobFolder, help="start at the offsets a job has saved"
    )
    start_group.add_argument(
        "--reset",
        choices=(EARLIEST, LATEST),
        help="where to start without a commit (default: latest for join, earliest for sum)",
    )


def _add_sink_args(parser: Parser) -> None:
    parser.add_argument("--sink", help=_STORE_HELP)
    parser.add_argument("--sink-topic", help="topic to publish to")


def _add_broker_args(parser: Parser) -> None:
    partitions_help = f"partitions of a topic (default for a new one in a folder: {DEFAULT_PARTITIONS})"
    _add_key_value_arg(parser, "--partitions", "TOPIC=COUNT", partitions_help)
    _add_key_value_arg(
        parser, "--broker-option", "NAME=VALUE", "option of the connector"
    )


def _add_key_value_arg(
    parser: Parser, option: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        option,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _add_checkpoint_log_args(parser: Parser) -> None:
    parser.add_argument(
        "--checkpoints", required=True, help="table of the copier's checkpoints"
    )
    parser.add_argument(
        "--cluster", required=True, help="name of the cluster that is copied"
    )


def _add_resume_args(parser: Parser) -> None:
    _add_consumer_args(parser)
    _add_checkpoint_log_args(parser)
    _add_records_arg(parser)


def _add_publish_args(parser: Parser) -> None:
    parser.add_argument("--table", required=True, help="table of typed updates")


def _add_screen_args(parser: Parser) -> None:
    parser.add_argument(
        "--left", nargs="*", default=[], help="topics whose keys must be ID:FK"
    )


def _add_lookup_args(parser: Parser) -> None:
    _add_job_folder_arg(parser)
    lookup_group = parser.add_mutually_exclusive_group(required=True)
    lookup_group.add_argument("--key", help="one key")
    lookup_group.add_argument("--requests", help="table of requests")
    parser.add_argument("--output", help="folder for the answers to the requests")


def _add_side_arg(parser: Parser) -> None:
    parser.add_argument(
        "--side",
        choices=(LEFT, RIGHT),
        default=LEFT,
        help="whether --key is a child or a parent",
    )


def _add_mirror_args(parser: Parser) -> None:
    parser.add_argument(
        "--commit-log", required=True, help="table of all groups' commits"
    )
    parser.add_argument("--standby", required=True, help="folder of topics to copy to")


def _add_query_args(parser: Parser) -> None:
    queries = discover_queries()
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
