"""The post stream: landed posts and raw queue records as post frames.

Everything here is a ``DataFrame -> DataFrame`` function, so the same code
serves ``spark.read`` backfills and ``spark.readStream`` streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendterms.functions.text import matches_keywords
from trendterms.sources.tables import FEED_RECORDS_SCHEMA, POSTS_SCHEMA

POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
               options: dict | None = None) -> DataFrame:
    """Landed posts with the declared schema, as a batch or a streaming frame."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).schema(POSTS_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def post_source(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed posts into the post stream and a quarantine of null-text rows.

    Stream rows: post_id, ts (arrival time), text, created_at, user_id, lang.
    Every delivery is kept; text is passed through unchanged.
    """
    ok = posts.where(F.col("text").isNotNull()).select(
        "post_id", F.col("received_at").alias("ts"), "text", "created_at", "user_id", "lang")
    bad = posts.where(F.col("text").isNull()).select("post_id", "received_at")
    return ok, bad


def as_posts(df: DataFrame, id_col: str = "post_id", ts_col: str = "received_at", text_col: str = "text",
             names=("id", "ts", "body")) -> DataFrame:
    """Project any frame to caller-named id, time and text columns, without filtering."""
    return df.select(F.col(id_col).cast("long").alias(names[0]), F.col(ts_col).cast("timestamp").alias(names[1]),
                     F.col(text_col).cast("string").alias(names[2]))


def keyword_filter(stream: DataFrame, phrases, text_col: str = "text") -> DataFrame:
    """Posts whose lower-cased text contains every word of at least one phrase."""
    if not phrases:
        return stream
    return stream.where(matches_keywords(F.col(text_col), phrases))


def first_delivery(posts: DataFrame) -> DataFrame:
    """One row per post_id: the delivery with the smallest received_at.

    Written as a min over a struct led by received_at, so it aggregates
    partially before the shuffle; copies share (post_id, received_at) and
    are identical, so which copy wins does not matter.
    """
    rest = [c for c in POST_COLUMNS if c not in ("post_id", "received_at")]
    best = F.min(F.struct("received_at", *rest)).alias("b")
    return posts.groupBy("post_id").agg(best).select(
        "post_id", "b.created_at", "b.received_at", *[f"b.{c}" for c in rest if c != "created_at"])


# -- raw queue records ------------------------------------------------------

_CREATED_FORMAT = "MMM dd HH:mm:ss xx yyyy"    # after dropping the leading day-of-week 'Dow '


def _decoded(records: DataFrame) -> DataFrame:
    v = F.expr("try_parse_json(value)")
    return records.withColumn("v", v).withColumns({
        "id_type": F.expr("schema_of_variant(variant_get(v, '$.id'))"),
        "text_type": F.expr("schema_of_variant(variant_get(v, '$.text'))"),
    }).withColumn("valid", F.coalesce((F.col("id_type") == "BIGINT") & (F.col("text_type") == "STRING"), F.lit(False)))


def decode_feed(records: DataFrame, dedupe_posts: bool = True, positions: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decode queue records into posts and a quarantine of invalid records.

    A record is (partition, offset); replays are dropped.  A record is a post
    when its value is a JSON object whose ``id`` is an integer and whose
    ``text`` is a string; everything else (unparseable, deletion notices,
    string ids, missing text) goes to the quarantine with partition, offset
    and value.  ``dedupe_posts`` keeps one row per post_id, the earliest record;
    ``positions`` adds the partition and offset that each row comes from.
    """
    unique = records.dropDuplicates(["partition", "offset"])
    dec = _decoded(unique)
    created = F.expr(f"try_to_timestamp(substring(try_variant_get(v, '$.created_at', 'string'), 5), '{_CREATED_FORMAT}')")
    hashtags = F.expr("transform(try_variant_get(v, '$.entities.hashtags', 'array<struct<text:string>>'), h -> h.text)")
    posts = dec.where("valid").select(
        F.expr("variant_get(v, '$.id', 'bigint')").alias("post_id"),
        F.col("record_ts").alias("ts"),
        created.alias("created_at"),
        F.expr("try_variant_get(v, '$.user.id', 'bigint')").alias("user_id"),
        F.expr("try_variant_get(v, '$.lang', 'string')").alias("lang"),
        F.expr("variant_get(v, '$.text', 'string')").alias("text"),
        F.expr("try_variant_get(v, '$.retweeted_status.id', 'bigint')").alias("retweet_of"),
        hashtags.alias("hashtags"),
        "partition", "offset",
    )
    if dedupe_posts:
        best = F.min(F.struct("ts", "partition", "offset", "created_at", "user_id", "lang", "text",
                              "retweet_of", "hashtags")).alias("b")
        posts = posts.groupBy("post_id").agg(best).select(
            "post_id", "b.ts", "b.created_at", "b.user_id", "b.lang", "b.text", "b.retweet_of", "b.hashtags",
            "b.partition", "b.offset")
    if not positions:
        posts = posts.drop("partition", "offset")
    bad = dec.where(~F.col("valid")).select("partition", "offset", "value")
    return posts, bad


def record_texts(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every record as (post_id, ts, text), text null unless it is a post; and a quarantine of those that are none."""
    dec = _decoded(records)
    rows = dec.select(F.when(F.col("valid"), F.expr("try_variant_get(v, '$.id', 'bigint')")).alias("post_id"),
                      F.col("record_ts").alias("ts"),
                      F.when(F.col("valid"), F.expr("try_variant_get(v, '$.text', 'string')")).alias("text"))
    return rows, dec.where(~F.col("valid")).select("partition", "offset", "value")


def queue_records(messages: DataFrame) -> DataFrame:
    """Messages with the columns of Spark's Kafka source as queue records."""
    return messages.select("topic", "partition", "offset", F.col("timestamp").alias("record_ts"),
                           F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def read_queue(spark: SparkSession, bootstrap_servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """The live queue as a stream of records; needs Spark's Kafka connector."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    return queue_records(reader.options(**(options or {})).load())


def deletion_notices(records: DataFrame) -> DataFrame:
    """Ids of the posts that their authors deleted: records with an integer at ``delete.status.id``."""
    notice = records.select(F.expr("variant_get(try_parse_json(value), '$.delete.status.id')").alias("id"))
    return (notice.where(F.expr("schema_of_variant(id)") == "BIGINT")
            .select(F.expr("variant_get(id, '$', 'bigint')").alias("post_id")).distinct())


def without_deleted(posts: DataFrame, notices: DataFrame) -> DataFrame:
    return posts.join(notices, "post_id", "left_anti")


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
              options: dict | None = None) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).schema(FEED_RECORDS_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)
