"""Publish job: write a table of typed updates to an input topic for the other jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keyweave.functions.wire import encode_int32
from keyweave.operators.logs import SEQ_ORDER
from keyweave.sources.topics import Messages, Topic

SEQ_HEADER = "seq bigint"


def publish_updates(updates: DataFrame, topic: Topic) -> None:
    """Append rows in wire format and ``seq`` order, without validation. Nulls are preserved."""
    value = encode_int32(col("record_value"))
    topic.append(Messages(updates, value, order=SEQ_ORDER, headers=SEQ_ORDER))
