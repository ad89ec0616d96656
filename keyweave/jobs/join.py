"""Join job: join raw child and parent topics into a result topic and a materialized view."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyweave.functions.results import render_result
from keyweave.functions.wire import encode_text
from keyweave.operators.join import find_hot_parents, join_entries
from keyweave.operators.logs import (
    combine_join_topics,
    build_log_from_decoded,
    build_log_from_records,
)
from keyweave.operators.ordering import ARRIVAL_ORDER
from keyweave.operators.records import RECORD_ID, Topics, normalize_topics
from keyweave.session import run_concurrently
from keyweave.sources.keyed_table import SEED_VERSION
from keyweave.sources.topics import Messages, Topic
from keyweave.streaming.consumer import Consumer, consume
from keyweave.streaming.join_state import JoinState, get_view_table
from keyweave.streaming.runner import JobFolder


def start_join_job(
    consumer: Consumer, left: Topics, right: Topics, output: Topic | None = None
) -> StreamingQuery:
    """Join child topics to parent topics, maintaining the view returned by ``get_view_table``.

    Each key has a single value across all topics on its side. If ``output`` is set, every emission
    is published to it at least once, with a UTF-8 key and result string. Otherwise, emissions are
    not computed.
    """
    spark = consumer.source.spark
    topics = combine_join_topics(left, right)
    state = JoinState(spark, consumer.folder, ARRIVAL_ORDER)
    view = get_view_table(spark, consumer.folder)

    def publish_results(df: DataFrame) -> None:
        if output is not None:
            encoded_result = encode_text(render_result())
            output.append(
                Messages(state.emissions(df), encoded_result, ARRIVAL_ORDER, RECORD_ID)
            )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        with state.with_partners(build_log_from_decoded(records, left), batch_id) as df:
            run_concurrently(
                spark,
                lambda: publish_results(df),
                lambda: state.save_with_view(df, view, batch_id),
            )

    return consume(consumer, topics, process_batch, child_topics=normalize_topics(left))


def bootstrap_join_job(history: DataFrame, left: Topics, folder: JobFolder) -> None:
    """Initialize a new job's state and view as if it had consumed the ``history`` records.

    ``history`` must contain only records from the child and parent topics. Nothing is published,
    and bootstrapping the same folder again is a no-op.
    """
    spark = history.sparkSession
    folder.check(spark)
    state = JoinState(spark, folder, ARRIVAL_ORDER)
    state.seed(build_log_from_records(history, left))
    view = get_view_table(spark, folder)
    if view.last_version() is None:
        entries = state.table.read(ranked=True)
        view.upsert(join_entries(entries, find_hot_parents(entries)), SEED_VERSION)
