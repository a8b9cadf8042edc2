"""Publish routed messages to the message queue.

One keyless message per row: topic from the ``topic`` column, value the
UTF-8 text.  Messages of one topic are written by one task in window_end
order, since the value carries no time; the leader alone acknowledges
(``acks=1``) and at most one request is in flight, so retries keep order.
Delivery is at least once: a replayed batch may send a window again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.enable.idempotence": "false",
}


def ordered_messages(messages: DataFrame) -> DataFrame:
    """The rows to send: one partition per topic, sorted by window_end."""
    return (messages.select("window_end", "topic", "value")
            .repartition("topic").sortWithinPartitions("topic", "window_end"))


def publish(messages: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Send ``(window_end, topic, value)`` rows as keyless messages."""
    out = ordered_messages(messages).select("topic", F.col("value").cast("string").alias("value"))
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in {**PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(k, v)
    writer.save()


def publisher(bootstrap_servers: str | None, options: dict | None = None):
    """A callable for stream jobs, or None when no servers are configured."""
    if not bootstrap_servers:
        return None
    return lambda df: publish(df, bootstrap_servers, options)
