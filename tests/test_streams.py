"""Stream jobs equal their batch counterparts, across micro-batch cuts and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import diff, spark_rows
from fixtures import BASE, write_tables
from trendterms.operators.windows import MINUTE_US, TickRange
from trendterms.plans import ingest, trending
from trendterms.plans.context import Context
from trendterms.plans.pipeline import trending_messages
from trendterms.sources.posts import decode_feed, queue_records, read_feed, read_posts
from trendterms.sources.tables import FEED_RECORDS_SCHEMA
from trendterms.streaming import jobs

ONE_FILE = {"maxFilesPerTrigger": "1"}


def land(df, dest, chunk, upto=None):
    """Write one file per chunk value in chunk order; the test's own replay of the tables."""
    keys = [r[0] for r in df.select(chunk.alias("c")).distinct().orderBy("c").collect()]
    for i, k in enumerate(keys[:upto]):
        df.where(chunk == F.lit(k)).coalesce(1).write.mode("append").parquet(f"{dest}/part-{i:05d}")
    return keys


def messages_upto(df, mx):
    return spark_rows(df.where(F.col("window_end") <= F.lit(mx)))


def test_trending_stream_equals_batch_with_restart(spark, sf001, tmp_path):
    ctx = Context(spark, sf001)
    settings = ctx.settings("default")
    rules = ctx.config_rules(settings, ("dictionary",))
    posts = ctx.posts()
    chunk = F.floor(F.unix_seconds("received_at") / (8 * 3600))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    keys = land(posts, landing, chunk, upto=4)
    # first run over part of the input, then more files arrive and the job restarts
    stream = read_posts(spark, landing + "/*", streaming=True, options=ONE_FILE)
    q, _ = jobs.start_trending(stream, rules, out + "/data", out + "/ckpt", settings.k, "dictionary", report="table")
    q.awaitTermination()
    for i, k in enumerate(keys[4:], start=4):
        posts.where(chunk == F.lit(k)).coalesce(1).write.parquet(f"{landing}/part-{i:05d}")
    stream = read_posts(spark, landing + "/*", streaming=True, options={"maxFilesPerTrigger": "2"})
    q, emitter = jobs.start_trending(stream, rules, out + "/data", out + "/ckpt", settings.k, "dictionary", report="table")
    q.awaitTermination()
    got = spark_rows(emitter.read_messages(spark))
    mx = ctx.stream().agg(F.max("ts")).first()[0]
    want = messages_upto(trending.trending_dictionary_terms(spark, sf001), mx)
    assert got == want, diff(got, want)
    assert spark.read.parquet(out + "/data/quarantine").count() == posts.where("text is null").count()
    assert spark.read.parquet(out + "/data/report").where("line_no = 0").count() == sum(want.values())


def test_replayed_batch_is_idempotent(spark, sf001, tmp_path):
    ctx = Context(spark, sf001)
    settings = ctx.settings("default")
    rules = ctx.config_rules(settings, ("nouns",))
    emitter = jobs.trending_emitter(rules, str(tmp_path), settings.k, "nouns")
    s = ctx.stream()
    cut = F.lit("2026-04-18 00:00:00").cast("timestamp")
    emitter(s.where(F.col("ts") < cut), 0)
    emitter(s.where(F.col("ts") >= cut), 1)
    first = spark_rows(emitter.read_messages(spark))
    emitter(s.where(F.col("ts") >= cut), 1)      # the same batch again after a failure
    assert spark_rows(emitter.read_messages(spark)) == first
    mx = s.agg(F.max("ts")).first()[0]
    assert first == messages_upto(trending.trending_nouns(spark, sf001), mx)


def test_event_time_stream_equals_backfill(spark, sf001, tmp_path):
    ctx = Context(spark, sf001)
    settings = ctx.settings("default")
    rules = ctx.config_rules(settings, ("dictionary",))
    landing = str(tmp_path / "landing")
    land(ctx.posts(), landing, F.floor(F.unix_seconds("received_at") / (5 * 3600)))
    stream = read_posts(spark, landing + "/*", streaming=True, options=ONE_FILE)
    q, emitter = jobs.start_event_time_trending(stream, rules, str(tmp_path / "out"), str(tmp_path / "ckpt"), settings.k)
    q.awaitTermination()
    got, want = spark_rows(emitter.read_messages(spark)), spark_rows(trending.event_time_trending(spark, sf001))
    assert got == want, diff(got, want)
    late = emitter.read_late(spark).select("post_id").collect()
    assert len(late) > 0


def test_pane_table_stream(spark, sf001, tmp_path):
    ctx = Context(spark, sf001)
    settings = ctx.settings("default")
    rules = ctx.config_rules(settings, ("dictionary",))
    landing = str(tmp_path / "landing")
    land(ctx.posts(), landing, F.floor(F.unix_seconds("received_at") / (12 * 3600)))
    stream = read_posts(spark, landing + "/*", streaming=True, options=ONE_FILE)
    q = jobs.start_pane_table(stream, rules, str(tmp_path / "panes"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = spark_rows(spark.read.parquet(str(tmp_path / "panes")).select("pane_start", "term", "n"))
    mx = ctx.stream().agg(F.max("ts")).first()[0]
    terms = rules.terms(ctx.stream())
    want = spark_rows(terms.groupBy(F.date_trunc("minute", "ts").alias("p"), "term").count()
                      .where(F.col("p") + F.expr("interval 1 minute") <= F.lit(mx)))
    assert got == want, diff(got, want)


def test_feed_ingest_with_restart(spark, sf001, tmp_path):
    recs = Context(spark, sf001).tables.feed_records()
    landing = str(tmp_path / "landing")
    chunk = F.floor(F.col("offset") / 25)
    keys = land(recs, landing, chunk, upto=3)
    args = (str(tmp_path / "posts"), str(tmp_path / "bad"), str(tmp_path / "ckpt"))
    jobs.start_feed_ingest(read_feed(spark, landing + "/*", streaming=True, options=ONE_FILE), *args).awaitTermination()
    for i, k in enumerate(keys[3:], start=3):
        recs.where(chunk == F.lit(k)).coalesce(1).write.parquet(f"{landing}/part-{i:05d}")
    # replay one earlier file as a new file: its records must not be counted twice
    recs.where(chunk == F.lit(keys[0])).coalesce(1).write.parquet(f"{landing}/part-99999")
    jobs.start_feed_ingest(read_feed(spark, landing + "/*", streaming=True, options=ONE_FILE), *args).awaitTermination()
    got = spark_rows(jobs.read_ingested(spark, args[0]))
    want = spark_rows(ingest.feed_decode(spark, sf001))
    assert got == want, diff(got, want)


def test_messages_before_any_term_was_counted(spark, sf001, tmp_path):
    """Posts without terms still give one empty message per topic and minute."""
    ctx = Context(spark, sf001)
    emitter = jobs.trending_emitter(ctx.config_rules(ctx.settings("default"), ("dictionary",)), str(tmp_path), 10, "dictionary")
    posts = spark.sql("select 1L post_id, timestamp'2026-04-17 00:00:30' + make_interval(0,0,0,0,0,id*3) ts, 'あ' text, "
                      "timestamp'2026-04-17 00:00:00' created_at, 1L user_id, 'ja' lang from range(3)")
    emitter(posts, 0)
    messages = emitter.read_messages(spark)
    assert messages.count() > 0 and messages.where("value <> ''").count() == 0
    assert messages.groupBy("window_end").count().where("count <> 2").count() == 0


def test_later_jobs_see_posts_that_arrived_meanwhile(spark, sf001, tmp_path):
    posts = Context(spark, sf001).posts()
    folder = str(tmp_path)
    posts.where("received_at < '2026-04-18'").write.parquet(folder + "/posts.parquet")
    before = Context(spark, folder).ticks()
    posts.where("received_at >= '2026-04-18'").write.mode("append").parquet(folder + "/posts.parquet")
    assert Context(spark, folder).ticks().last_us > before.last_us


def test_event_time_rows_of_a_split_arrival_minute(spark, folder):
    """The watermark stands still within an arrival minute, also when the minute spans batches."""
    at = lambda minute, second=0: BASE + dt.timedelta(minutes=minute, seconds=second)
    times = [(20, at(60)), (40, at(61)), (12, at(61, 30)), (12, at(62))]       # posted at minute, arrived
    posts = [(i, at(m), arrived, 1, "u", "ja", None, "ねこの騎士とあ", None, []) for i, (m, arrived) in enumerate(times)]
    write_tables(spark, folder, posts=posts)
    ctx = Context(spark, folder)
    rules = ctx.config_rules(ctx.settings("default"), ("dictionary",))
    want = {(at(t), "ikazuchi0"): "ねこの騎士:%d," % (1 if t <= 20 else 2) for t in range(13, 31)}
    want |= {(at(t), "ikazuchi0.view"): "ねこの騎士:1," for t in (*range(13, 18), *range(21, 26))}
    for name, chunk in (("whole", F.date_trunc("minute", "received_at")), ("split", F.col("received_at"))):
        land(ctx.posts(), f"{folder}/{name}", chunk)
        stream = read_posts(spark, f"{folder}/{name}/*", streaming=True, options=ONE_FILE)
        q, emitter = jobs.start_event_time_trending(stream, rules, f"{folder}/{name}-out", f"{folder}/{name}-ckpt")
        q.awaitTermination()
        assert {(r[0], r[1]): r[2] for r in emitter.read_messages(spark).collect()} == want
        assert [r["post_id"] for r in emitter.read_late(spark).collect()] == [3]
    assert {(r[0], r[1]): r[2] for r in trending.event_time_trending(spark, folder).collect()} == want


def test_live_queue_with_restart_and_replay(spark, sf001, tmp_path):
    ctx = Context(spark, sf001)
    settings = ctx.settings("default")
    rules = ctx.config_rules(settings, ("dictionary",))
    records = ctx.tables.feed_records()
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    chunk = F.floor(F.unix_seconds("record_ts") / (20 * 3600))
    keys = land(records, landing, chunk, upto=2)
    for part in range(2):
        stream = read_feed(spark, landing + "/*", streaming=True, options=ONE_FILE)
        q, emitter = jobs.start_queue_trending(stream, rules, out, str(tmp_path / "ckpt"), settings.k, report="table")
        q.awaitTermination()
        if part == 0:
            # the queue delivers the second chunk again before it goes on
            for i, key in enumerate([keys[1], *keys[2:]], start=2):
                records.where(chunk == F.lit(key)).coalesce(1).write.parquet(f"{landing}/part-{i:05d}")
    posts, invalid = decode_feed(records, dedupe_posts=False)
    lo, hi = records.agg(F.unix_micros(F.date_trunc("minute", F.min("record_ts"))),
                         F.unix_micros(F.date_trunc("minute", F.max("record_ts")))).first()
    ticks = TickRange(lo + MINUTE_US, hi)
    want = spark_rows(trending_messages(posts.select("post_id", "ts", "text"), rules, ticks, settings.k, "dictionary"))
    got = spark_rows(emitter.read_messages(spark))
    assert got == want, diff(got, want)
    assert sum(want.values()) == 2 * ticks.count
    assert spark.read.parquet(out + "/quarantine").count() == invalid.count()
    assert len([f for f in os.listdir(out + "/panes") if f.startswith("batch_id=")]) <= 4       # two of each run


def test_queue_columns(spark):
    """The binary columns that Spark's Kafka source delivers."""
    messages = spark.sql("select cast(null as binary) key, cast('{\"id\":1,\"text\":\"あ\"}' as binary) value, 'posts.raw' topic, "
                         "0 partition, 5L offset, timestamp'2026-04-17 00:00:00' timestamp, 0 timestampType")
    records = queue_records(messages)
    assert records.schema.names == FEED_RECORDS_SCHEMA.names
    assert [t.dataType for t in records.schema] == [t.dataType for t in FEED_RECORDS_SCHEMA]
    assert [(r["post_id"], r["text"]) for r in decode_feed(records)[0].collect()] == [(1, "あ")]
