"""Streaming jobs: trending rankings, event-time rankings, the pane table and queue ingestion.

Each ``start_*`` function takes a streaming DataFrame and folders for its
output and checkpoint, starts the query and returns it.  Posts must
arrive in arrival-time order for the arrival-time jobs, as a queue or a
landing folder delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendterms.plans.pipeline import TermRules
from trendterms.sinks.tables import merge_by_key, read_stored
from trendterms.sources.posts import decode_feed, deletion_notices, record_texts
from trendterms.streaming.engine import TickEmitter, _trigger, _write_partition


def trending_emitter(rules: TermRules, out_dir: str, k: int, profile: str,
                     report: str | None = None, publish=None) -> TickEmitter:
    one = TermRules(rules.tokenizer, rules.keywords, rules.text_rules, rules.gate_pattern, (profile,), rules.min_length)
    return TickEmitter(root=out_dir, to_terms=lambda b: one.terms(b).select("ts", "term"),
                       k=k, profile=profile, report=report, publish=publish)


def start_trending(posts: DataFrame, rules: TermRules, out_dir: str, checkpoint: str, k: int = 10,
                   profile: str = "dictionary", trigger: dict | None = None, report: str | None = "print",
                   publish=None) -> tuple[StreamingQuery, TickEmitter]:
    """Rank ``profile`` terms every minute over arriving posts (landed-post schema).

    Null-text posts go to ``<out_dir>/quarantine``; messages, panes, progress
    and the report live under ``out_dir``.
    """
    emitter = trending_emitter(rules, out_dir, k, profile, report, publish)

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch.where(F.col("text").isNull()).select("post_id", "received_at"),
                         f"{out_dir}/quarantine", batch_id)
        ok = batch.where(F.col("text").isNotNull()).select(
            "post_id", F.col("received_at").alias("ts"), "text", "created_at", "user_id", "lang")
        emitter(ok, batch_id)

    writer = posts.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(), emitter


def start_queue_trending(records: DataFrame, rules: TermRules, out_dir: str, checkpoint: str, k: int = 10,
                         profile: str = "dictionary", trigger: dict | None = None, report: str | None = "print",
                         publish=None, replay_span: str = "1 hour") -> tuple[StreamingQuery, TickEmitter]:
    """Rank terms every minute straight from queue records (``read_queue``), with record times.

    A record counts once however often it is replayed: its (partition, offset)
    is remembered for ``replay_span`` of record time, and records older than that are
    dropped.  Records that are no posts go to ``<out_dir>/quarantine``, but move time on.
    """
    emitter = trending_emitter(rules, out_dir, k, profile, report, publish)
    once = records.withWatermark("record_ts", replay_span).dropDuplicates(["partition", "offset", "record_ts"])

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()        # or each step would look up the replays again
        rows, bad = record_texts(batch)
        _write_partition(bad, f"{out_dir}/quarantine", batch_id)
        emitter(rows, batch_id)
        batch.unpersist()

    writer = once.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(), emitter


def start_event_time_trending(posts: DataFrame, rules: TermRules, out_dir: str, checkpoint: str, k: int = 10,
                              delay_minutes: int = 10, trigger: dict | None = None) -> tuple[StreamingQuery, TickEmitter]:
    """Dictionary rankings by posting time with a watermark; late rows go to ``<out_dir>/late``."""
    one = TermRules(rules.tokenizer, rules.keywords, rules.text_rules, rules.gate_pattern, ("dictionary",), rules.min_length)
    emitter = TickEmitter(root=out_dir, to_terms=lambda b: one.terms(b, keep=("post_id", "created_at")).select("created_at", "term"),
                          k=k, profile="dictionary", time_col="created_at", delay_minutes=delay_minutes,
                          emit_empty=False, late_keep=("post_id", "created_at", "received_at"))

    def each(batch: DataFrame, batch_id: int) -> None:
        emitter(batch.where(F.col("text").isNotNull()).select("post_id", "created_at", "received_at", "text"), batch_id)

    writer = posts.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(), emitter


def start_pane_table(posts: DataFrame, rules: TermRules, pane_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append closed one-minute panes ``(pane_start, term, n)`` to a Parquet table, exactly once.

    A zero-delay watermark on arrival time closes a pane once a later post
    has arrived; the file sink's commit log makes each pane appear once
    across restarts.  Every post yields at least one row (a null term when
    it has none), so posts without terms still move the watermark.
    """
    one = TermRules(rules.tokenizer, rules.keywords, rules.text_rules, rules.gate_pattern, ("dictionary",), rules.min_length)
    s = posts.where(F.col("text").isNotNull()).select("post_id", F.col("received_at").alias("ts"), "text")
    s = s.withWatermark("ts", "0 seconds")
    terms = one.stream_terms(s)
    panes = (terms.groupBy(F.window("ts", "1 minute").alias("w"), "term").agg(F.count("term").alias("n"))
             .where(F.col("term").isNotNull())
             .select(F.col("w.start").alias("pane_start"), "term", "n"))
    writer = panes.writeStream.format("parquet").outputMode("append").option("path", pane_dir) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_pane_windows(panes: DataFrame, out_dir: str, checkpoint: str, k: int = 10,
                       lengths=(60,), trigger: dict | None = None) -> tuple[StreamingQuery, TickEmitter]:
    """Window rankings from a stream of closed panes (one window query per length)."""
    emitter = TickEmitter(root=out_dir, to_terms=lambda b: b, k=k, profile="dictionary", lengths=tuple(lengths),
                          time_col="pane_start", closed_minutes=1)

    def each(batch: DataFrame, batch_id: int) -> None:
        emitter(batch.select("pane_start", "term", "n"), batch_id)

    writer = panes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(), emitter


INGESTED_SCHEMA = ("post_id long, ts timestamp, created_at timestamp, user_id long, lang string, text string, "
                   "retweet_of long, hashtags array<string>, partition int, offset long")


def start_feed_ingest(records: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                      trigger: dict | None = None, notices_dir: str | None = None) -> StreamingQuery:
    """Decode queue records into a post table keyed by post_id, with a quarantine.

    Each micro-batch is decoded and merged into the post table (the earliest
    record of a post wins, then the lowest partition and offset), so a replayed
    record or a replayed batch changes nothing.  Invalid records are appended
    per batch id.  With ``notices_dir``, deletion notices are kept there and the
    posts that they name leave the table, whichever of the two came first.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good, bad = decode_feed(batch, positions=True)
        _write_partition(bad, quarantine_dir, batch_id)
        removed = None
        if notices_dir:
            _write_partition(deletion_notices(batch), notices_dir, batch_id)
            removed = spark.read.schema("post_id long").parquet(notices_dir)
        merge_by_key(spark, table_dir, good, "post_id", ("ts", "partition", "offset"), removed)

    writer = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The post table that :func:`start_feed_ingest` keeps."""
    return read_stored(spark, table_dir, INGESTED_SCHEMA).drop("partition", "offset")
