"""Keep emitting one message per topic every minute while no posts arrive.

Posts are stamped with their arrival time when a micro-batch sees them, and
a ``rate`` source adds a wall-clock heartbeat row every second.  The
heartbeat moves the progress mark even when no post arrives, so every
minute tick is emitted, with an empty payload when its window is empty.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendterms.plans.pipeline import TermRules
from trendterms.streaming.jobs import trending_emitter


def heartbeat_union(posts: DataFrame, spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    beat = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select(F.lit(None).cast("long").alias("post_id"), F.col("timestamp").alias("beat"),
                    F.lit(None).cast("string").alias("text")))
    p = posts.select("post_id", F.lit(None).cast("timestamp").alias("beat"), "text")
    return p.unionByName(beat)


def start_idle_ticks(stream: DataFrame, rules: TermRules, out_dir: str, checkpoint: str, k: int = 10,
                     profile: str = "dictionary", interval: str = "10 seconds"):
    """Start the heartbeat-driven trending query over a live post stream."""
    emitter = trending_emitter(rules, out_dir, k, profile)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("post_id", F.coalesce("beat", F.current_timestamp()).alias("ts"), "text")
        emitter(rows, batch_id)

    q = (heartbeat_union(stream, stream.sparkSession).writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint).trigger(processingTime=interval).start())
    return q, emitter


def run_idle_ticks(spark: SparkSession, posts: DataFrame, rules: TermRules, out_dir: str, k: int = 10,
                   seconds: int = 75) -> DataFrame:
    """Replay landed posts once through a live heartbeat stream; return the messages.

    The stream runs for ``seconds`` at least, and until all posts are processed:
    these are in its first batch, so it may end once a second one is through.
    """
    landing = f"{out_dir}/landing"
    posts.where(F.col("text").isNotNull()).select("post_id", "received_at", "text").write.parquet(landing)
    stream = spark.readStream.schema("post_id long, received_at timestamp, text string").parquet(landing)
    q, emitter = start_idle_ticks(stream, rules, f"{out_dir}/data", f"{out_dir}/checkpoint", k)
    until = time.monotonic() + seconds
    while time.monotonic() < until or q.lastProgress is None or q.lastProgress["batchId"] < 1:
        if not q.isActive:
            raise q.exception() or RuntimeError("the stream has stopped")
        time.sleep(1)
    q.stop()
    return emitter.read_messages(spark)
