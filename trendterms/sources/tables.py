"""Declared schemas of the input tables and a reader for a folder of them.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader passes a declared schema, so nothing is inferred and a
streaming reader can use the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_of", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

FEED_RECORDS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

DICT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("surface", T.StringType()),
    T.StructField("left_id", T.IntegerType()),
    T.StructField("right_id", T.IntegerType()),
    T.StructField("cost", T.IntegerType()),
    T.StructField("pos1", T.StringType()),
    T.StructField("pos2", T.StringType()),
    T.StructField("pos3", T.StringType()),
    T.StructField("pos4", T.StringType()),
    T.StructField("conj_type", T.StringType()),
    T.StructField("conj_form", T.StringType()),
    T.StructField("base_form", T.StringType()),
    T.StructField("reading", T.StringType()),
])

APP_PROPERTIES_SCHEMA = T.StructType([
    T.StructField("config_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TITLE_ALIASES_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "feed_records": FEED_RECORDS_SCHEMA,
    "dict_lines": DICT_LINES_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "app_properties": APP_PROPERTIES_SCHEMA,
    "title_aliases": TITLE_ALIASES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The input tables of one table folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def posts(self) -> DataFrame:
        return read_table(self.spark, self.root, "posts")

    def feed_records(self) -> DataFrame:
        return read_table(self.spark, self.root, "feed_records")

    def dict_lines(self) -> DataFrame:
        return read_table(self.spark, self.root, "dict_lines")

    def lexicon(self) -> DataFrame:
        return read_table(self.spark, self.root, "lexicon")

    def app_properties(self) -> DataFrame:
        return read_table(self.spark, self.root, "app_properties")

    def title_aliases(self) -> DataFrame:
        return read_table(self.spark, self.root, "title_aliases")
