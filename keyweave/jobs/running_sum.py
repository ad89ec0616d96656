"""Sum job: aggregate raw topics of increments into a topic of running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from keyweave.functions.wire import encode_int32
from keyweave.operators.ordering import ARRIVAL_ORDER
from keyweave.operators.records import RECORD_ID
from keyweave.session import run_concurrently
from keyweave.sources.topics import Messages, Topic
from keyweave.streaming.consumer import Consumer, consume
from keyweave.streaming.sums import SumState


def start_sum_job(
    consumer: Consumer, topics: Sequence[str], output: Topic
) -> StreamingQuery:
    """Publish the key's updated 32-bit total after each increment, in the input wire format.

    Totals span partitions and topics. Each record is counted exactly once and published at least
    once.
    """
    spark = consumer.source.spark
    state = SumState(spark, consumer.folder, ARRIVAL_ORDER)

    def publish_totals(df: DataFrame) -> None:
        total = encode_int32(col("total"))
        output.append(Messages(state.emissions(df), total, ARRIVAL_ORDER, RECORD_ID))

    def process_batch(records: DataFrame, batch_id: int) -> None:
        with state.with_openings(records, batch_id) as df:
            run_concurrently(
                spark, lambda: publish_totals(df), lambda: state.save(df, batch_id)
            )

    return consume(consumer, topics, process_batch)
