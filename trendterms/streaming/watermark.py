"""The event-time watermark rule, evaluated over a table of arrivals.

A stream whose micro-batches are the arrival minutes keeps a watermark
``W = (largest event time seen in earlier batches) - delay``; before the
first batch there is none.  A row whose event time is missing or earlier
than ``W`` is late and is dropped from every window.

``late_rows`` evaluates that rule for a whole arrival history at once, so a
backfill or an audit gets exactly the rows the live job drops.  The
per-minute maxima form a series bounded by the time span (one row per
arrival minute), whatever the number of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60_000_000


def with_watermark(rows: DataFrame, delay_minutes: int = 0, arrival: str = "received_at",
                   event: str = "created_at") -> DataFrame:
    """Rows with ``watermark``: the watermark in force for their arrival minute."""
    batch = F.date_trunc("minute", F.col(arrival))
    per_batch = rows.groupBy(batch.alias("batch")).agg(F.max(event).alias("batch_max"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch", F.timestamp_micros(
        F.unix_micros(F.max("batch_max").over(earlier)) - delay_minutes * MINUTE_US).alias("watermark"))
    return rows.withColumn("batch", batch).join(marks, "batch", "left").drop("batch")


def is_late(event: str = "created_at") -> F.Column:
    return F.col(event).isNull() | F.coalesce(F.col(event) < F.col("watermark"), F.lit(False))


def late_rows(rows: DataFrame, delay_minutes: int = 0, arrival: str = "received_at",
              event: str = "created_at") -> DataFrame:
    """The rows the watermark drops, each with the watermark of its batch."""
    return with_watermark(rows, delay_minutes, arrival, event).where(is_late(event))


def on_time_rows(rows: DataFrame, delay_minutes: int = 0, arrival: str = "received_at",
                 event: str = "created_at") -> DataFrame:
    return with_watermark(rows, delay_minutes, arrival, event).where(~is_late(event)).drop("watermark")
